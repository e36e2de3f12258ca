"""DuckDB SQL fragments used to build the reference queries in the `_sql` modules.

They implement the definitions directly, using plain `contains` and ignoring scalability, so they
verify the library's optimizations independently instead of duplicating them.
"""

from __future__ import annotations

IS_STOP_LINE_SUBSTRING = "EXISTS (SELECT 1 FROM stop_lines WHERE contains(line, token))"
EACH_DOCUMENT = "SELECT id, text FROM crawl_docs"
WHOLE_CRAWL = "SELECT 0, text FROM crawl_docs"
EACH_KEYWORD = "SELECT coalesce(keyword, ''), text FROM crawl_docs"
FIRST_DOCUMENT = "SELECT 0, text FROM crawl_docs WHERE id = 1"
BASELINE = "SELECT 0, text FROM saved_texts WHERE text_name = 'baseline'"
RAW_DOCUMENTS = "SELECT id, 0, text FROM crawl_docs"
EACH_SAVED_TEXT = "SELECT text_name, 0, '' FROM saved_texts"
ONE_SUBJECT = "SELECT 0, 0, ''"


def pieces(text: str) -> str:
    return rf"list_filter(string_split_regex({text}, '[ \t\n\x0B\f\r]+'), lambda x: x <> '')"


def cased_tokens(text: str) -> str:
    return pieces(rf"regexp_replace(coalesce({text}, ''), '\p{{P}}', '', 'g')")


def tokens(text: str) -> str:
    return cased_tokens(f"lower({text})")


def join_with_spaces(items: str) -> str:
    return f"coalesce(array_to_string({items}, ' '), '')"


def concatenated_tokens(text: str) -> str:
    return join_with_spaces(tokens(rf"regexp_replace({text}, '[\r\n]', '', 'g')"))


def round_significant(value: str) -> str:
    return f"printf('%.8e', {value})::DOUBLE"


def rank(score: str, tiebreaker: str, partition_by: str = "NULL") -> str:
    order_by = f"{round_significant(score)} DESC, {tiebreaker}"
    return f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"


def file_lines(folder: str | None = None, key: str = "0") -> str:
    condition = f"folder = '{folder}'" if folder else "true"
    line = r"unnest(string_split_regex(body, '[\r\n]'))"
    return f"SELECT {key}, {line} FROM text_files WHERE {condition}"


STOP_ENTRIES = f"SELECT DISTINCT unnest({pieces('line')}) AS word FROM stop_lines"
GENERAL_LINES = file_lines("general")
INBOX_LINES = file_lines("inbox")


def ngram_ctes(prefix: str, source: str, is_stop: str = IS_STOP_LINE_SUBSTRING) -> str:
    """Build token, word count and bigram count CTEs from a source of (key `k`, text) rows.

    `<prefix>_places` has one row per token. Its columns w1, w2 and w3 hold that token and the
    next two, with stop words set to null.
    """
    return f"""
    {prefix}_places AS MATERIALIZED (
        SELECT *, lead(w1) OVER text_order AS w2, lead(w1, 2) OVER text_order AS w3
        FROM (
            SELECT *, CASE WHEN NOT ({is_stop}) THEN token END AS w1
            FROM (
                SELECT k, segment, generate_subscripts(t, 1) AS pos, unnest(t) AS token
                FROM (
                    SELECT k, row_number() OVER () AS segment, {tokens("text")} AS t
                    FROM ({source}) source(k, text))) place)
        WINDOW text_order AS (PARTITION BY segment ORDER BY pos)),
    {prefix}_words AS (
        SELECT k, w1 AS word, count(*) AS n, count(DISTINCT segment) AS n_docs
        FROM {prefix}_places WHERE w1 IS NOT NULL GROUP BY ALL),
    {prefix}_pairs AS (
        SELECT k, w1, w2, w1 || ' ' || w2 AS phrase,
            count(*) AS n, count(DISTINCT segment) AS n_docs
        FROM {prefix}_places WHERE w1 IS NOT NULL AND w2 IS NOT NULL GROUP BY ALL)"""


def top_words(source: str, k: int = 20) -> str:
    return f"""
    WITH {ngram_ctes("corpus", source)}
    SELECT k, word, n, row_number() OVER (PARTITION BY k ORDER BY n DESC, word) AS rank
    FROM corpus_words QUALIFY rank <= {k}"""


def keyword_text(source: str = WHOLE_CRAWL) -> str:
    return f"SELECT k, string_agg(word, ' ' ORDER BY rank) FROM ({top_words(source)}) GROUP BY k"


def scoring(
    background: str,
    foreground: str = EACH_DOCUMENT,
    subjects: str = RAW_DOCUMENTS,
    *,
    choose: str = "contains(match_text, phrase)",
    is_stop: str = IS_STOP_LINE_SUBSTRING,
    word_vocabulary: str = "fg_distinct_words + bg_distinct_pairs",
    leave_out: bool = False,
) -> str:
    """Build a WITH clause scoring `subjects`: rows of (foreground key, background key, match text).

    Defines the per-subject CTEs `totals` and `scores`, plus `measured` for each candidate phrase
    matching the `choose` predicate. `is_own` is true for candidates from the foreground.
    """
    leave_out_factor = int(leave_out)
    return f"""
    WITH {ngram_ctes("fg", foreground, is_stop)}, {ngram_ctes("bg", background, is_stop)},
    subjects(k, bk, match_text) AS MATERIALIZED ({subjects}),
    pair_sums AS (
        SELECT s.k, sum(f.n) AS n, count_if(coalesce(b.n, 0) = {leave_out_factor} * f.n) AS novel
        FROM subjects s JOIN fg_pairs f ON f.k = s.k
        LEFT JOIN bg_pairs b ON b.k = s.bk AND b.phrase = f.phrase GROUP BY ALL),
    word_sums AS (
        SELECT s.k, sum(f.n) AS n, count(*) AS kinds, count_if(b.n IS NULL) AS novel
        FROM subjects s JOIN fg_words f ON f.k = s.k
        LEFT JOIN bg_words b ON b.k = s.bk AND b.word = f.word GROUP BY ALL),
    totals AS MATERIALIZED (
        SELECT s.k,
            coalesce(p.n, 0)::BIGINT AS fg_pairs,
            coalesce(w.n, 0)::BIGINT AS fg_words,
            coalesce(w.kinds, 0) AS fg_distinct_words,
            coalesce(p.novel, 0) AS novel_pairs,
            coalesce(w.novel, 0) + coalesce(bw.kinds, 0) AS words_of_both,
            (coalesce(bp.n, 0) - {leave_out_factor} * fg_pairs)::BIGINT AS bg_pairs,
            coalesce(bp.kinds, 0) - {leave_out_factor} * novel_pairs AS bg_distinct_pairs,
            (bg_distinct_pairs + novel_pairs)::BIGINT AS pair_vocabulary,
            ({word_vocabulary})::BIGINT AS word_vocabulary
        FROM subjects s
        LEFT JOIN pair_sums p ON p.k = s.k
        LEFT JOIN word_sums w ON w.k = s.k
        LEFT JOIN (SELECT k, sum(n) AS n, count(*) AS kinds FROM bg_pairs GROUP BY k) bp
            ON bp.k = s.bk
        LEFT JOIN (SELECT k, count(*) AS kinds FROM bg_words GROUP BY k) bw ON bw.k = s.bk),
    chosen AS (
        SELECT DISTINCT k, bk, w1, w2, phrase
        FROM (
            SELECT s.*, w1, w2, phrase, true AS is_own FROM subjects s JOIN fg_pairs f ON f.k = s.k
            UNION ALL
            SELECT s.*, w1, w2, phrase, false FROM subjects s JOIN bg_pairs b ON b.k = s.bk)
        WHERE {choose}),
    measured AS (
        SELECT c.k, c.w1, c.w2, c.phrase,
            coalesce(f.n, 0) AS fg_count,
            coalesce(b.n, 0) - {leave_out_factor} * fg_count AS bg_count,
            coalesce(u1.n, 0) AS w1_count,
            coalesce(u2.n, 0) AS w2_count,
            (fg_count + 1) / (t.pair_vocabulary + t.fg_pairs) AS p_fg,
            (bg_count + 1) / (t.pair_vocabulary + t.bg_pairs) AS p_bg,
            (w1_count + 1) / (t.word_vocabulary + t.fg_words) AS p_w1,
            (w2_count + 1) / (t.word_vocabulary + t.fg_words) AS p_w2,
            p_fg * ln(p_fg / (p_w1 * p_w2)) AS phraseness,
            p_fg * ln(p_fg / p_bg) AS informativeness,
            phraseness + informativeness AS score
        FROM chosen c JOIN totals t ON t.k = c.k
        LEFT JOIN fg_pairs f ON f.k = c.k AND f.phrase = c.phrase
        LEFT JOIN bg_pairs b ON b.k = c.bk AND b.phrase = c.phrase
        LEFT JOIN fg_words u1 ON u1.k = c.k AND u1.word = c.w1
        LEFT JOIN fg_words u2 ON u2.k = c.k AND u2.word = c.w2),
    scores AS (
        SELECT k, count(score) AS n_phrases, coalesce(avg(score), 0) AS score
        FROM subjects LEFT JOIN measured USING (k) GROUP BY k)
    """
