"""DuckDB reference queries for the `mining` plans with an exact definition. Loops are unrolled."""

from phraselight.plans import sql_parts as sql

GROW_LONG_PHRASES = f"""
    WITH RECURSIVE {sql.ngram_ctes("doc", sql.EACH_DOCUMENT)},
    runs AS (
        SELECT k, pos AS last_pos, w1 AS phrase, 1::BIGINT AS n_words
        FROM doc_places WHERE w1 IS NOT NULL
        UNION ALL
        SELECT r.k, p.pos, r.phrase || ' ' || p.w1, r.n_words + 1
        FROM runs r JOIN doc_places p ON p.k = r.k AND p.pos = r.last_pos + 1
        WHERE p.w1 IS NOT NULL AND r.n_words < 8),
    frequent AS (
        SELECT phrase, n_words, count(DISTINCT k) AS n_docs
        FROM runs WHERE n_words >= 2 GROUP BY ALL HAVING n_docs >= 5)
    SELECT * FROM frequent
    WHERE phrase NOT IN (SELECT regexp_replace(phrase, '^[^ ]+ ', '') FROM frequent)
        AND phrase NOT IN (SELECT regexp_replace(phrase, ' [^ ]+$', '') FROM frequent)"""


def _feedback_step(number: int) -> str:
    foreground_sql = f"""
        SELECT text_name, text FROM saved_texts
        UNION ALL SELECT text_name, text FROM members_{number} JOIN crawl_docs USING (id)"""
    return f"""
    members_{number} AS MATERIALIZED (
        SELECT DISTINCT text_name, k AS id FROM winners_{number - 1} JOIN doc_pairs USING (phrase)),
    winners_{number} AS MATERIALIZED (
        {sql.scoring(sql.WHOLE_CRAWL, foreground_sql, sql.EACH_SAVED_TEXT, choose="is_own")}
        SELECT k AS text_name, {number}::BIGINT AS round_no, phrase, score,
            {sql.rank("score", "phrase", "k")} AS rank,
            (SELECT count(*) FROM members_{number} m WHERE m.text_name = k) AS n_docs
        FROM measured WHERE bg_count >= 3 QUALIFY rank <= 10)"""


EXPAND_TOPIC_PHRASES = f"""
    WITH {sql.ngram_ctes("doc", sql.EACH_DOCUMENT)},
    winners_0 AS (SELECT '' AS text_name, '' AS phrase WHERE false),
    {", ".join(map(_feedback_step, (1, 2, 3)))}
    FROM winners_1 UNION ALL FROM winners_2 UNION ALL FROM winners_3"""


def _page_rank_step(number: int) -> str:
    return f"""
    weights_{number} AS MATERIALIZED (
        SELECT b AS word, sum(c)::BIGINT AS strength,
            0.15 / (SELECT count(*) FROM weights_0)
                + 0.85 * sum(w.weight * c / w.strength) AS weight
        FROM edges JOIN weights_{number - 1} w ON w.word = a GROUP BY b)"""


WORD_GRAPH_RANK = f"""
    WITH {sql.ngram_ctes("crawl", sql.WHOLE_CRAWL)},
    edges AS MATERIALIZED (
        SELECT unnest([w1, w2]) AS a, unnest([w2, w1]) AS b, n AS c
        FROM crawl_pairs WHERE w1 <> w2),
    weights_0 AS MATERIALIZED (
        SELECT a AS word, sum(c) AS strength, 1 / count(*) OVER () AS weight FROM edges GROUP BY a),
    {", ".join(map(_page_rank_step, range(1, 11)))}
    FROM weights_10"""


def _mixture_step(number: int) -> str:
    return f"""
    mixture_{number} AS (
        SELECT k, word, n, g, e / sum(e) OVER (PARTITION BY k) AS t
        FROM (SELECT *, n * 0.2 * t / (0.2 * t + 0.8 * g) AS e FROM mixture_{number - 1}))"""


KEYWORD_WORD_MIXTURE = f"""
    WITH {sql.ngram_ctes("keyword", sql.EACH_KEYWORD)},
    mixture_0 AS (
        SELECT k, word, n, sum(n) OVER (PARTITION BY word) / sum(n) OVER () AS g,
            n / sum(n) OVER (PARTITION BY k) AS t
        FROM keyword_words),
    {", ".join(map(_mixture_step, range(1, 11)))}
    SELECT k AS keyword, word, n, t AS weight, {sql.rank("t", "word", "k")} AS rank
    FROM mixture_10 QUALIFY rank <= 20"""

PHRASE_FAMILIES = f"""
    WITH RECURSIVE {sql.ngram_ctes("crawl", sql.WHOLE_CRAWL)},
    cohesive AS MATERIALIZED (
        SELECT phrase, w1, w2, p.n
        FROM crawl_pairs p JOIN crawl_words a ON a.word = w1 JOIN crawl_words b ON b.word = w2
        WHERE p.n >= 3 AND 20 * p.n >= greatest(a.n, b.n)),
    members AS MATERIALIZED (SELECT phrase, unnest([w1, w2]) AS word FROM cohesive),
    reached AS (
        SELECT phrase, phrase AS origin FROM cohesive
        UNION
        SELECT b.phrase, origin
        FROM reached r JOIN members a ON a.phrase = r.phrase JOIN members b ON b.word = a.word
        WHERE origin < b.phrase)
    SELECT *, count(*) OVER (PARTITION BY family) AS family_size
    FROM (
        SELECT phrase, n, min(origin) AS family
        FROM cohesive JOIN reached USING (phrase) GROUP BY ALL)"""
