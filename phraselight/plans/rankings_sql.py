"""DuckDB reference queries for the `rankings` plans."""

from phraselight.plans import sql_parts as sql
from phraselight.plans.scoring_sql import (
    RANK_CORPUS_VS_FILES,
    RANK_CORPUS_VS_TEXT,
    RANKING,
)

_IS_EXACT_STOP_WORD = f"token IN ({sql.STOP_ENTRIES})"
RANK_CORPUS_EXACT_STOPS = (
    sql.scoring(sql.GENERAL_LINES, is_stop=_IS_EXACT_STOP_WORD) + RANKING
)
RANK_CORPUS_WORD_VOCABULARY = (
    sql.scoring(sql.GENERAL_LINES, word_vocabulary="words_of_both") + RANKING
)
RANK_CORPUS_VS_REST = sql.scoring(sql.WHOLE_CRAWL, leave_out=True) + RANKING

_BY_KEYWORD = "SELECT id, coalesce(keyword, ''), text FROM crawl_docs"
RANK_WITHIN_KEYWORD = f"""{sql.scoring(sql.keyword_text(sql.EACH_KEYWORD), subjects=_BY_KEYWORD)}
    SELECT k AS id, bk AS keyword, n_phrases, score, {sql.rank("score", "k", "bk")} AS rank
    FROM scores JOIN subjects USING (k)"""

_EACH_FILE = f"SELECT file_path, 0, {sql.concatenated_tokens('body')} FROM text_files"
RANK_FILES_VS_CORPUS = f"""
    {sql.scoring(sql.WHOLE_CRAWL, sql.file_lines(key="file_path"), _EACH_FILE)}
    SELECT k AS file_path, n_phrases, score, {sql.rank("score", "k")} AS rank FROM scores"""

WEIGHTED_SCORE_SWEEP = f"""{sql.scoring(sql.GENERAL_LINES)}
    SELECT *, {sql.rank("score", "id", "phrase_weight, info_weight")} AS rank
    FROM (
        SELECT k AS id, phrase_weight, info_weight,
            coalesce(avg(phrase_weight * phraseness + info_weight * informativeness), 0) AS score
        FROM (
            SELECT k, unnest([1, 1, 0, 1, 1])::BIGINT AS phrase_weight,
                unnest([1, 0, 1, 5, 20])::BIGINT AS info_weight
            FROM subjects)
        LEFT JOIN measured USING (k) GROUP BY ALL)"""

_NORMALIZED = (
    f"SELECT id, 0, {sql.join_with_spaces(sql.tokens('text'))} FROM crawl_docs"
)
COMPARE_MATCH_MODES = " UNION ALL ".join(
    f"({scoring} SELECT k AS id, '{mode}' AS match_mode, n_phrases, score FROM scores)"
    for mode, scoring in (
        ("raw", sql.scoring(sql.GENERAL_LINES)),
        ("normalized", sql.scoring(sql.GENERAL_LINES, subjects=_NORMALIZED)),
        ("tokens", sql.scoring(sql.GENERAL_LINES, choose="is_own")),
    )
)

BACKGROUND_RANK_SHIFT = f"""
    SELECT id, g.score AS general_score, t.score AS topic_score,
        g.rank AS general_rank, t.rank AS topic_rank, g.rank - t.rank AS shift
    FROM ({RANK_CORPUS_VS_FILES}) g
    JOIN ({sql.scoring(sql.file_lines("topic_01")) + RANKING}) t USING (id)"""

CLOSEST_BACKGROUND = f"""
    WITH {sql.ngram_ctes("doc", sql.EACH_DOCUMENT)},
    {sql.ngram_ctes("folder", "SELECT folder, body FROM text_files")},
    sizes AS (
        SELECT folder, (SELECT count(DISTINCT word) FROM folder_words)
            + (SELECT coalesce(sum(n), 0) FROM folder_words WHERE k = folder) AS size
        FROM (SELECT DISTINCT folder FROM text_files)),
    fits AS (
        SELECT d.k AS id, folder, sum(d.n)::BIGINT AS n_known,
            sum(-d.n * ln((coalesce(b.n, 0) + 1) / size)) / sum(d.n) AS cross_entropy
        FROM doc_words d JOIN sizes s ON d.word IN (SELECT word FROM folder_words)
        LEFT JOIN folder_words b ON b.k = s.folder AND b.word = d.word
        GROUP BY d.k, folder),
    best AS (
        SELECT * FROM fits QUALIFY {sql.rank("-cross_entropy", "folder", "id")} = 1)
    SELECT id, folder, coalesce(n_known, 0) AS n_known, cross_entropy
    FROM crawl_docs LEFT JOIN best USING (id)"""

KEYWORD_SCORE_SUMMARY = f"""{sql.scoring(sql.FIRST_DOCUMENT)}
    SELECT coalesce(keyword, '') AS keyword, count(*) AS n_docs,
        count(*) FILTER (n_phrases = 0) AS n_unmatched,
        avg(score) AS mean_score, median(score) AS median_score, max(score) AS max_score
    FROM scores JOIN crawl_docs ON id = k GROUP BY ALL"""

EXPLAIN_DOCUMENT_SCORES = f"""{sql.scoring(sql.GENERAL_LINES)}
    SELECT k AS id, count(phrase) AS n_phrases, count(*) FILTER (fg_count = 0) AS n_background_only,
        coalesce(avg(phraseness), 0) AS mean_phraseness,
        coalesce(avg(informativeness), 0) AS mean_informativeness,
        first(phrase ORDER BY {sql.round_significant("score")} DESC, phrase) AS best_phrase
    FROM subjects LEFT JOIN measured USING (k) GROUP BY k"""

_REVISIONS = """(
    SELECT f.fetch_id, f.id, f.text, lag(f.fetch_id) OVER history AS previous_fetch_id,
        CASE WHEN previous_fetch_id IS NULL THEN d.text ELSE lag(f.text) OVER history END AS bg_text
    FROM (
        SELECT DISTINCT * FROM crawl_feed
        WHERE id IS NOT NULL AND fetched_at IS NOT NULL AND NOT gone) f
    LEFT JOIN crawl_docs d USING (id)
    WINDOW history AS (PARTITION BY f.id ORDER BY fetched_at, fetch_id))"""
_REVISION_SCORING = sql.scoring(
    f"SELECT fetch_id, bg_text FROM {_REVISIONS}",
    f"SELECT fetch_id, text FROM {_REVISIONS}",
    f"SELECT fetch_id, fetch_id, text FROM {_REVISIONS}",
)
SCORE_REVISIONS = f"""{_REVISION_SCORING}
    SELECT fetch_id, id, previous_fetch_id, n_phrases, score
    FROM scores JOIN {_REVISIONS} ON fetch_id = k"""

EVALUATE_RANKING = f"""
    SELECT 1 + 10 * (rank - 1) // (SELECT count(*) FROM crawl_docs) AS decile,
        count(DISTINCT id) AS n_docs, count(grade) AS n_ratings, avg(grade) AS mean_grade
    FROM ({RANK_CORPUS_VS_TEXT}) LEFT JOIN (SELECT DISTINCT * FROM doc_ratings) USING (id)
    GROUP BY 1"""
