"""DuckDB reference queries for the `modelling` plans."""

from phraselight.plans import sql_parts as sql

_MATCHED_SCORING = sql.scoring(sql.GENERAL_LINES)
_FOREGROUND_SCORING = sql.scoring(sql.GENERAL_LINES, choose="is_own")
_POOLED_FOREGROUND_SCORING = sql.scoring(
    sql.GENERAL_LINES, sql.WHOLE_CRAWL, sql.ONE_SUBJECT, choose="is_own"
)
_POOLED_ALL_SCORING = sql.scoring(
    sql.GENERAL_LINES, sql.WHOLE_CRAWL, sql.ONE_SUBJECT, choose="true"
)


def _folder_pairs(word_column: str) -> str:
    return f"""
    WITH {sql.ngram_ctes("folder", sql.file_lines(key="folder"))}
    SELECT p.k AS folder, w1, w2, p.n, w.n AS {word_column}_count
    FROM folder_pairs p JOIN folder_words w ON w.k = p.k AND w.word = p.{word_column}"""


MODEL_TOTALS = f"""{_FOREGROUND_SCORING}
    SELECT k AS id, pair_vocabulary, fg_pairs, bg_pairs, word_vocabulary, fg_words FROM totals"""
BIGRAM_TOTALS = (
    _POOLED_FOREGROUND_SCORING
    + "SELECT pair_vocabulary, fg_pairs, bg_pairs FROM totals"
)
UNIGRAM_TOTALS = (
    _POOLED_FOREGROUND_SCORING + "SELECT word_vocabulary, fg_words FROM totals"
)

ALIGN_BIGRAMS = (
    _POOLED_ALL_SCORING
    + "SELECT w1, w2, fg_count, bg_count, w1_count, w2_count FROM measured"
)
ALIGN_UNIGRAMS = f"""{_POOLED_ALL_SCORING}
    SELECT word, coalesce(f.n, 0) AS fg_count, coalesce(b.n, 0) AS bg_count
    FROM fg_words f FULL JOIN bg_words b USING (word)"""
ATTACH_FIRST_WORD = _folder_pairs("w1")
ATTACH_SECOND_WORD = _folder_pairs("w2")

SMOOTHED_PROBABILITIES = (
    _FOREGROUND_SCORING + "SELECT k AS id, w1, w2, p_fg, p_bg, p_w1, p_w2 FROM measured"
)
PHRASENESS = (
    _POOLED_FOREGROUND_SCORING
    + "SELECT phrase, p_fg, p_w1, p_w2, phraseness FROM measured"
)
INFORMATIVENESS = (
    _POOLED_FOREGROUND_SCORING
    + "SELECT phrase, p_fg, p_bg, informativeness FROM measured"
)
WEIGHTED_SCORE = f"""{_POOLED_FOREGROUND_SCORING}
    SELECT phrase, phraseness, informativeness, phraseness + 5 * informativeness AS score
    FROM measured"""

MATCH_PHRASES = (
    _MATCHED_SCORING + "SELECT k AS id, phrase, fg_count, bg_count FROM measured"
)
DOCUMENT_SCORE = f"""{_MATCHED_SCORING}
    SELECT k AS id, count(phrase) AS n_phrases, coalesce(avg(phraseness), 0) AS phraseness,
        coalesce(avg(informativeness), 0) AS informativeness, coalesce(avg(score), 0) AS score
    FROM subjects LEFT JOIN measured USING (k) GROUP BY k"""
RANK_DOCUMENTS = f"SELECT *, {sql.rank('score', 'id')} AS rank FROM ({DOCUMENT_SCORE})"
