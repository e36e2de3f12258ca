"""DuckDB reference queries for the results of `upkeep`."""

from phraselight.plans import sql_parts as sql
from phraselight.plans.scoring_sql import SCORES

SAVE_BACKGROUND_MODELS = f"""
    WITH {sql.ngram_ctes("folder", sql.file_lines(key="folder"))}
    SELECT folder, count(*) AS n_files,
        (SELECT count(*) FROM folder_words WHERE k = folder) AS distinct_words,
        (SELECT coalesce(sum(n), 0)::BIGINT FROM folder_words WHERE k = folder) AS total_words,
        (SELECT count(*) FROM folder_pairs WHERE k = folder) AS distinct_pairs,
        (SELECT coalesce(sum(n), 0)::BIGINT FROM folder_pairs WHERE k = folder) AS total_pairs
    FROM text_files GROUP BY folder"""

RESUME_CORPUS_SCORING = sql.scoring(sql.file_lines()) + SCORES

LATEST_FETCHES = """
    SELECT * FROM crawl_feed WHERE id IS NOT NULL AND fetched_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC) = 1"""

MERGE_CRAWL_FEED = f"""
    WITH latest AS ({LATEST_FETCHES})
    SELECT id, text, keyword, fetch_id FROM latest WHERE NOT gone
    UNION ALL SELECT id, text, keyword, NULL FROM crawl_docs ANTI JOIN latest USING (id)"""

UPDATE_CORPUS_COUNTS = f"""
    WITH {sql.ngram_ctes("old", sql.WHOLE_CRAWL)},
    {sql.ngram_ctes("new", f"SELECT 0, text FROM ({MERGE_CRAWL_FEED})")}
    SELECT w1, w2, coalesce(a.n, 0) AS n_before, coalesce(b.n, 0) AS n_after
    FROM old_pairs a FULL JOIN new_pairs b USING (w1, w2) WHERE n_before <> n_after"""

UPSERT_CHANGED_SCORES = (
    sql.scoring(
        sql.GENERAL_LINES,
        f"SELECT id, text FROM ({MERGE_CRAWL_FEED})",
        f"SELECT id, 0, text FROM ({MERGE_CRAWL_FEED})",
    )
    + SCORES
)
