"""DuckDB reference queries for the final results of `streams`."""

from phraselight.plans import sql_parts as sql
from phraselight.plans.upkeep_sql import LATEST_FETCHES

_FETCHES = "(SELECT DISTINCT * FROM crawl_feed WHERE NOT gone)"


def _fetch_scoring(background: str, fetches: str) -> str:
    texts = f"SELECT fetch_id, text FROM {fetches}"
    return sql.scoring(background, texts, f"SELECT fetch_id, 0, text FROM {fetches}")


STREAM_SCORE_FETCHES = f"""{_fetch_scoring(sql.GENERAL_LINES, _FETCHES)}
    SELECT fetch_id, id, n_phrases, score FROM scores JOIN {_FETCHES} ON fetch_id = k"""

_ACTIVE_FETCHES = f"(SELECT * FROM ({LATEST_FETCHES}) WHERE NOT gone)"
STREAM_LIVE_RANKING = f"""{_fetch_scoring(sql.BASELINE, _ACTIVE_FETCHES)}
    SELECT id, fetch_id, score, {sql.rank("score", "id")} AS rank
    FROM scores JOIN {_ACTIVE_FETCHES} ON fetch_id = k QUALIFY rank <= 100"""

_INBOX_FILES = f"""
    SELECT file_path, 0, {sql.concatenated_tokens("body")}
    FROM text_files WHERE folder = 'inbox' AND body <> ''"""
STREAM_SCORE_FILES = f"""
    {sql.scoring(sql.FIRST_DOCUMENT, sql.file_lines("inbox", "file_path"), _INBOX_FILES)}
    SELECT k AS file_path, n_phrases, score FROM scores"""

STREAM_BIGRAM_COUNTS = f"""
    WITH {sql.ngram_ctes("feed", f"SELECT 0, text FROM {_FETCHES}")}
    SELECT w1, w2, n, n_docs AS n_fetches FROM feed_pairs"""

_ON_TIME_FETCHES = f"""
    SELECT fetched_at::DATE, text FROM {_FETCHES}
    WHERE received_at <= fetched_at + INTERVAL 48 HOURS"""
STREAM_DAILY_TOP_KEYWORDS = (
    f"SELECT k AS fetch_day, word, n, rank FROM ({sql.top_words(_ON_TIME_FETCHES)})"
)

STREAM_NEW_PHRASES = f"""
    WITH {sql.ngram_ctes("feed", f"SELECT fetch_id, text FROM {_FETCHES}")},
    {sql.ngram_ctes("crawl", sql.WHOLE_CRAWL)}
    SELECT phrase, count(DISTINCT id) AS n_docs,
        first(fetch_id ORDER BY fetched_at, fetch_id) AS first_fetch_id,
        min(fetched_at)::DATE AS first_day
    FROM feed_pairs JOIN {_FETCHES} ON fetch_id = k
    WHERE id IS NOT NULL AND fetched_at IS NOT NULL
        AND phrase NOT IN (SELECT phrase FROM crawl_pairs)
    GROUP BY phrase HAVING count(DISTINCT id) >= 2"""

_WEEK_START = "date_trunc('week', fetched_at)::DATE"
_WEEKLY_TEXTS = f"SELECT {_WEEK_START}, text FROM {_FETCHES}"
_WEEKLY_SUBJECTS = (
    f"SELECT DISTINCT {_WEEK_START}, {_WEEK_START} - 7, '' FROM {_FETCHES}"
)
STREAM_TRENDING_PHRASES = f"""{sql.scoring(_WEEKLY_TEXTS, _WEEKLY_TEXTS, _WEEKLY_SUBJECTS, choose="is_own")}
    SELECT k AS week_start, phrase, score, {sql.rank("score", "phrase", "k")} AS rank
    FROM measured QUALIFY rank <= 20"""
