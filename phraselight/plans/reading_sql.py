"""DuckDB reference queries for the `reading` plans."""

from phraselight.plans import sql_parts as sql

_SEGMENT = f"{sql.join_with_spaces(sql.tokens('text'))} AS segment, len({sql.tokens('text')}) AS n_tokens"


def _pair_counts(source_sql: str, key: str | None = None) -> str:
    columns = f"k AS {key}, w1, w2, n" if key else "w1, w2, n"
    return f"WITH {sql.ngram_ctes('bg', source_sql)} SELECT {columns} FROM bg_pairs"


PROJECT_DOCUMENTS = "SELECT doc_id AS id, text, source AS keyword FROM documents"

FILTER_BY_ID = """
    SELECT id, text, keyword FROM crawl_docs
    WHERE id IN (SELECT bg_id FROM score_requests WHERE bg_kind = 'document')"""

SCAN_STOPWORDS = sql.STOP_ENTRIES

READ_FILE_SEGMENTS = rf"""
    SELECT file_path, line_no, {_SEGMENT}
    FROM (
        SELECT file_path, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS text
        FROM (
            SELECT file_path, regexp_extract_all(body, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+') AS lines
            FROM text_files))"""

BACKGROUND_FROM_FILES = _pair_counts(sql.GENERAL_LINES)
BACKGROUND_FROM_KEYWORDS = _pair_counts(sql.keyword_text())
BACKGROUND_FROM_DOCUMENT = _pair_counts(f"SELECT id, text FROM ({FILTER_BY_ID})", "id")
BACKGROUND_FROM_TEXT = _pair_counts(
    "SELECT DISTINCT request_id, bg_text FROM score_requests WHERE bg_kind = 'text'",
    "request_id",
)

FOREGROUND_FROM_TABLE = (
    f"SELECT id, coalesce(text, '') AS match_text, {_SEGMENT} FROM crawl_docs"
)

FOREGROUND_FROM_TEXT = f"""
    SELECT request_id, coalesce(text, '') AS match_text, {_SEGMENT}
    FROM (SELECT DISTINCT request_id, fg_text AS text FROM score_requests)"""

FOREGROUND_FROM_FILES = f"""
    WITH inbox AS (SELECT * FROM text_files WHERE folder = 'inbox'),
    lines AS (SELECT segment FROM ({READ_FILE_SEGMENTS}) SEMI JOIN inbox USING (file_path)),
    longest AS (SELECT max(length(t)) AS n FROM lines, unnest(string_split(segment, ' ')) u(t)),
    glued AS (
        SELECT string_split({sql.concatenated_tokens("string_agg(body, '' ORDER BY file_path)")}, ' ') AS t
        FROM inbox)
    SELECT 0::BIGINT AS id, 'segment' AS part, segment AS tokens FROM lines
    UNION ALL
    SELECT DISTINCT 0, 'gap', right(a, n) || ' ' || left(b, n)
    FROM (SELECT unnest(t) AS a, unnest(t[2:]) AS b FROM glued), longest WHERE b IS NOT NULL"""
