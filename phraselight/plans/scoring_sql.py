"""DuckDB reference queries for the results of `scoring`."""

from phraselight.plans import sql_parts as sql
from phraselight.plans.scoring import MULTILINGUAL_STOP_WORDS

RANKING = (
    f"SELECT k AS id, n_phrases, score, {sql.rank('score', 'k')} AS rank FROM scores"
)
SCORES = "SELECT k::BIGINT AS id, n_phrases, score FROM scores"

RANK_CORPUS_VS_KEYWORDS = sql.scoring(sql.keyword_text()) + RANKING
RANK_CORPUS_VS_DOCUMENT = sql.scoring(sql.FIRST_DOCUMENT) + RANKING
RANK_CORPUS_VS_FILES = sql.scoring(sql.GENERAL_LINES) + RANKING
RANK_CORPUS_VS_STORED_MODEL = RANK_CORPUS_VS_FILES
RANK_CORPUS_VS_TEXT = sql.scoring(sql.BASELINE) + RANKING
WRITE_SCORES = sql.scoring(sql.INBOX_LINES) + RANKING

_ALL_BODIES = "string_agg(body, '' ORDER BY file_path)"
_CONCATENATED_INBOX = f"""
    SELECT 0, 0, {sql.concatenated_tokens(_ALL_BODIES)} FROM text_files WHERE folder = 'inbox'"""

SCORE_FILES_VS_KEYWORDS = (
    sql.scoring(sql.keyword_text(), sql.INBOX_LINES, _CONCATENATED_INBOX) + SCORES
)
SCORE_FILES_VS_DOCUMENT = (
    sql.scoring(sql.FIRST_DOCUMENT, sql.INBOX_LINES, _CONCATENATED_INBOX) + SCORES
)
SCORE_FILES_VS_FILES = (
    sql.scoring(sql.GENERAL_LINES, sql.INBOX_LINES, _CONCATENATED_INBOX) + SCORES
)
SCORE_FILES_VS_TEXT = (
    sql.scoring(sql.BASELINE, sql.INBOX_LINES, _CONCATENATED_INBOX) + SCORES
)

_CONCATENATED_FOLDERS = f"""
    SELECT folder, 0, {sql.concatenated_tokens(_ALL_BODIES)} FROM text_files GROUP BY folder"""
SCORE_EACH_FOLDER = f"""{sql.scoring(sql.GENERAL_LINES, sql.file_lines(key="folder"), _CONCATENATED_FOLDERS)}
    SELECT k AS folder, n_phrases, score FROM scores"""

_OURS = ["topic_02", "inbox", "topic_01"]
_THEIRS = ["general", "topic_03", "topic_04", "topic_03"]
_LISTED_BODIES = (
    f"string_agg(body, '' ORDER BY list_position({_OURS}, folder), file_path)"
)
_LIST_SCORING = sql.scoring(
    *(" UNION ALL ".join(map(sql.file_lines, folders)) for folders in (_THEIRS, _OURS)),
    f"SELECT 0, 0, {sql.concatenated_tokens(_LISTED_BODIES)} FROM text_files WHERE folder IN {_OURS}",
)
SCORE_PATH_LISTS = _LIST_SCORING + SCORES

_BASELINE_SUBJECT = (
    "SELECT 0, 0, max(text) FROM saved_texts WHERE text_name = 'baseline'"
)
SCORE_TEXT = sql.scoring(sql.WHOLE_CRAWL, sql.BASELINE, _BASELINE_SUBJECT) + SCORES


def _request_scores(kind: str, background_key: str, background: str) -> str:
    from_clause = f"FROM score_requests WHERE bg_kind = '{kind}'"
    texts = f"SELECT DISTINCT request_id, fg_text {from_clause}"
    subjects = f"SELECT DISTINCT request_id, {background_key}, fg_text {from_clause}"
    final_select = "SELECT k AS request_id, n_phrases, score FROM scores"
    return sql.scoring(background, texts, subjects) + final_select


SCORE_TEXTS_VS_KEYWORDS = _request_scores("keywords", "0", sql.keyword_text())
SCORE_TEXTS_VS_DOCUMENT = _request_scores("document", "bg_id", sql.EACH_DOCUMENT)
SCORE_TEXTS_VS_FILES = _request_scores(
    "files", "bg_folder", sql.file_lines(key="folder")
)
SCORE_TEXTS_VS_TEXT = _request_scores(
    "text", "request_id", "SELECT DISTINCT request_id, bg_text FROM score_requests"
)

RUN_SCORE_REQUESTS = f"""
    WITH checked AS (
        SELECT DISTINCT request_id, CASE
            WHEN bg_kind = 'keywords'
                OR bg_kind = 'document' AND bg_id IN (SELECT id FROM crawl_docs)
                OR bg_kind = 'files' AND bg_folder IN (SELECT folder FROM text_files)
                OR bg_kind = 'text' AND bg_text IS NOT NULL THEN 'ok'
            WHEN bg_kind IN ('document', 'files', 'text') THEN 'no_background'
            ELSE 'bad_kind' END AS status
        FROM score_requests),
    scored AS (
        ({SCORE_TEXTS_VS_KEYWORDS}) UNION ALL ({SCORE_TEXTS_VS_DOCUMENT})
        UNION ALL ({SCORE_TEXTS_VS_FILES}) UNION ALL ({SCORE_TEXTS_VS_TEXT}))
    SELECT c.request_id, status, n_phrases, score
    FROM checked c LEFT JOIN scored s ON s.request_id = c.request_id AND status = 'ok'"""

SCORE_CORPUS = (
    sql.scoring(
        "SELECT 0, text FROM documents WHERE source = 'src0'",
        "SELECT doc_id, text FROM documents",
        "SELECT doc_id, 0, text FROM documents",
        is_stop=f"contains('{MULTILINGUAL_STOP_WORDS}', token)",
    )
    + f"SELECT k AS doc_id, n_phrases, score, {sql.rank('score', 'k')} AS rank FROM scores"
)

SCORE_PHRASES = f"""{sql.scoring(sql.GENERAL_LINES, sql.INBOX_LINES, sql.ONE_SUBJECT, choose="true")}
    SELECT phrase, fg_count, bg_count, phraseness, informativeness, score FROM measured"""
