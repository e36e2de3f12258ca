"""DuckDB reference queries for the `counting` plans."""

from phraselight.plans import sql_parts as sql

_DOCUMENT_CTES = f"WITH {sql.ngram_ctes('doc', sql.EACH_DOCUMENT)} "
_CRAWL_CTES = f"WITH {sql.ngram_ctes('crawl', sql.WHOLE_CRAWL)} "

NORMALIZE_TEXT = r"""
    SELECT id, regexp_replace(
        regexp_replace(lower(coalesce(text, '')), '\p{P}', '', 'g'), '[ \t\n\x0B\f\r]+', ' ', 'g'
    ) AS normalized
    FROM crawl_docs"""

TOKENIZE = _DOCUMENT_CTES + "SELECT k AS id, pos, token FROM doc_places"

UNIGRAMS = rf"""
    SELECT file_path, line_no, generate_subscripts(t, 1) AS pos, unnest(t) AS token
    FROM (
        SELECT file_path, line_no, {sql.tokens("text")} AS t
        FROM (
            SELECT file_path, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS text
            FROM (
                SELECT file_path, string_split_regex(body, '\r\n|\r|\n') AS lines
                FROM text_files)))"""

BIGRAMS = f"""
    WITH places AS ({UNIGRAMS})
    SELECT a.file_path, a.line_no, a.pos, a.token AS w1, b.token AS w2, w1 || ' ' || w2 AS phrase
    FROM places a
    JOIN places b ON b.file_path = a.file_path AND b.line_no = a.line_no AND b.pos = a.pos + 1"""

FILTER_STOP_UNIGRAMS = f"""{_DOCUMENT_CTES}
    SELECT k AS id, pos, w1 AS word FROM doc_places WHERE w1 IS NOT NULL"""

FILTER_STOP_BIGRAMS = f"""{_DOCUMENT_CTES}
    SELECT k AS id, pos, w1, w2, w1 || ' ' || w2 AS phrase
    FROM doc_places WHERE phrase IS NOT NULL"""

UNIGRAM_COUNTS = _DOCUMENT_CTES + "SELECT k AS id, word, n FROM doc_words"
BIGRAM_COUNTS = _DOCUMENT_CTES + "SELECT k AS id, w1, w2, n FROM doc_pairs"

RANK_NGRAMS = f"""{_CRAWL_CTES}
    SELECT *, row_number() OVER (PARTITION BY n_words ORDER BY n DESC, term) AS rank
    FROM (
        SELECT 1::BIGINT AS n_words, word AS term, n FROM crawl_words
        UNION ALL SELECT 2, phrase, n FROM crawl_pairs)"""

TOP_KEYWORDS = f"SELECT word, n, rank FROM ({sql.top_words(sql.WHOLE_CRAWL)})"

STOP_RULE_LOSSES = f"""
    WITH {sql.ngram_ctes("crawl", sql.WHOLE_CRAWL, f"token IN ({sql.STOP_ENTRIES})")}
    SELECT w.word AS token, min(e.word) AS entry, n, n_docs
    FROM crawl_words w JOIN ({sql.STOP_ENTRIES}) e ON contains(e.word, w.word) GROUP BY ALL"""

DERIVE_STOP_LISTS = f"""
    WITH {sql.ngram_ctes("lang", "SELECT coalesce(lang, ''), text FROM documents", "false")}
    SELECT k AS lang, word AS token, n_docs, n,
        n_docs / (SELECT count(*) FROM documents d WHERE coalesce(d.lang, '') = k) AS doc_share,
        row_number() OVER (PARTITION BY k ORDER BY n_docs DESC, n DESC, word) AS rank
    FROM lang_words QUALIFY rank <= 50"""
