"""DuckDB reference queries for the `phrases` plans."""

from phraselight.plans import sql_parts as sql
from phraselight.plans.counting_sql import DERIVE_STOP_LISTS

_DOCUMENT_CTES = f"WITH {sql.ngram_ctes('doc', sql.EACH_DOCUMENT)}"
_FOREGROUND_SCORING = sql.scoring(sql.GENERAL_LINES, choose="is_own")
_PHRASE_RANK = f"{sql.rank('score', 'phrase', 'k')} AS rank"

DOCUMENT_TOP_PHRASES = f"""{_FOREGROUND_SCORING}
    SELECT k AS id, phrase, fg_count, score, {_PHRASE_RANK} FROM measured QUALIFY rank <= 10"""

_KEYWORDS = "SELECT DISTINCT coalesce(keyword, ''), 0, '' FROM crawl_docs"
KEYWORD_TOP_PHRASES = f"""
    {sql.scoring(sql.WHOLE_CRAWL, sql.EACH_KEYWORD, _KEYWORDS, choose="is_own", leave_out=True)}
    SELECT k AS keyword, phrase, fg_count, bg_count, score, {_PHRASE_RANK}
    FROM measured QUALIFY rank <= 20"""

_LANGUAGE = "[coalesce(lang, '')]"
_SOURCE = "[coalesce(lang, ''), coalesce(source, '')]"
_SOURCE_SCORING = sql.scoring(
    f"SELECT {_LANGUAGE}, text FROM documents",
    f"SELECT {_SOURCE}, text FROM documents",
    f"SELECT DISTINCT {_SOURCE}, {_LANGUAGE}, '' FROM documents",
    choose="is_own",
    is_stop=f"[k[1], token] IN (SELECT [lang, token] FROM ({DERIVE_STOP_LISTS}))",
    leave_out=True,
)
SOURCE_TOP_PHRASES = f"""{_SOURCE_SCORING}
    SELECT k[1] AS lang, k[2] AS source, phrase, score, {_PHRASE_RANK}
    FROM measured QUALIFY rank <= 10"""

CORPUS_COLLOCATIONS = f"""
    WITH {sql.ngram_ctes("crawl", sql.WHOLE_CRAWL)},
    u AS (SELECT word, (n + 1) / sum(n + 1) OVER () AS p FROM crawl_words),
    b AS (SELECT *, (n + 1) / sum(n + 1) OVER () AS p FROM crawl_pairs)
    SELECT *, {sql.rank("phraseness", "phrase")} AS rank
    FROM (
        SELECT phrase, n, b.p * ln(b.p / (u1.p * u2.p)) AS phraseness
        FROM b JOIN u u1 ON u1.word = w1 JOIN u u2 ON u2.word = w2)
    QUALIFY rank <= 1000"""

_TRIGRAM_COUNTS_TEMPLATE = "SELECT w1, w2, w3, count(*) AS n FROM {} WHERE w1 || w2 || w3 IS NOT NULL GROUP BY ALL"
SCORE_TRIGRAMS = f"""
    WITH {sql.ngram_ctes("fg", sql.WHOLE_CRAWL)}, {sql.ngram_ctes("bg", sql.GENERAL_LINES)},
    triples AS (
        SELECT w1, w2, w3, coalesce(f.n, 0) AS fg_count, coalesce(b.n, 0) AS bg_count
        FROM ({_TRIGRAM_COUNTS_TEMPLATE.format("fg_places")}) f
        FULL JOIN ({_TRIGRAM_COUNTS_TEMPLATE.format("bg_places")}) b USING (w1, w2, w3)),
    t AS (
        SELECT *, (fg_count + 1) / sum(fg_count + 1) OVER () AS p,
            (bg_count + 1) / sum(bg_count + 1) OVER () AS q
        FROM triples),
    u AS (
        SELECT word,
            (n + 1) / (sum(n + 1) OVER () + (SELECT count(*) FROM triples WHERE bg_count > 0)) AS p
        FROM fg_words)
    SELECT concat_ws(' ', w1, w2, w3) AS phrase, fg_count, bg_count,
        t.p * ln(t.p / (u1.p * u2.p * u3.p)) AS phraseness, t.p * ln(t.p / q) AS informativeness,
        phraseness + informativeness AS score
    FROM t JOIN u u1 ON u1.word = w1 JOIN u u2 ON u2.word = w2 JOIN u u3 ON u3.word = w3
    WHERE fg_count > 0"""

PHRASE_INDEX = f"""{_DOCUMENT_CTES}
    SELECT *, count(*) OVER (PARTITION BY phrase) AS n_docs
    FROM (
        SELECT w1 || ' ' || w2 AS phrase, k AS id, count(*) AS n, min(pos) AS first_pos
        FROM doc_places WHERE phrase IS NOT NULL GROUP BY ALL)"""

_SAVED_TEXT_SCORING = sql.scoring(
    sql.WHOLE_CRAWL,
    "SELECT text_name, text FROM saved_texts",
    sql.EACH_SAVED_TEXT,
    choose="is_own",
)
SEARCH_BY_PHRASES = f"""{_SAVED_TEXT_SCORING}, {sql.ngram_ctes("doc", sql.EACH_DOCUMENT)}
    SELECT *, {sql.rank("relevance", "id", "text_name")} AS rank
    FROM (
        SELECT m.k AS text_name, d.k AS id, count(*) AS n_shared, sum(score) AS relevance
        FROM measured m JOIN doc_pairs d USING (phrase) GROUP BY ALL)
    QUALIFY rank <= 20"""

PHRASE_CONTEXTS = f"""{_DOCUMENT_CTES}
    SELECT id, pos, w1 || ' ' || w2 AS phrase,
        {sql.join_with_spaces("t[greatest(pos - 5, 1):pos - 1]")} AS left_context,
        {sql.join_with_spaces("t[pos + 2:pos + 6]")} AS right_context
    FROM doc_places JOIN (SELECT id, {sql.tokens("text")} AS t FROM crawl_docs) ON id = k
    WHERE w1 || ' ' || w2 IN (
        SELECT phrase FROM doc_pairs GROUP BY phrase ORDER BY sum(n) DESC, phrase LIMIT 20)"""

PHRASE_SPELLINGS = f"""{_DOCUMENT_CTES},
    cased AS (
        SELECT id, generate_subscripts(t, 1) AS pos, unnest(t) AS token
        FROM (SELECT id, {sql.cased_tokens("text")} AS t FROM crawl_docs)),
    spelled AS (
        SELECT w1 || ' ' || w2 AS phrase, a.token || ' ' || b.token AS written, count(*) AS uses
        FROM doc_places p
        JOIN cased a ON a.id = p.k AND a.pos = p.pos
        JOIN cased b ON b.id = p.k AND b.pos = p.pos + 1
        WHERE phrase IS NOT NULL GROUP BY ALL)
    SELECT phrase, first(written ORDER BY uses DESC, written) AS spelling, sum(uses)::BIGINT AS n,
        count(*) AS n_spellings, coalesce(sum(uses) FILTER (written = phrase), 0)::BIGINT AS n_lower
    FROM spelled GROUP BY phrase"""

PHRASE_COOCCURRENCE = f"""{_DOCUMENT_CTES},
    widespread AS (
        SELECT phrase, count(*) AS holders FROM doc_pairs
        GROUP BY phrase ORDER BY holders DESC, phrase LIMIT 500),
    held AS (SELECT k, phrase, holders FROM doc_pairs JOIN widespread USING (phrase))
    SELECT a.phrase AS phrase_a, b.phrase AS phrase_b, count(*) AS n_both,
        a.holders AS n_a, b.holders AS n_b,
        count(*) * (SELECT count(*) FROM crawl_docs) / (a.holders * b.holders) AS lift
    FROM held a JOIN held b ON a.k = b.k AND a.phrase < b.phrase
    GROUP BY a.phrase, b.phrase, a.holders, b.holders"""

_HITS = " UNION ALL ".join(
    f"""SELECT '{measure}' AS measure, count(*) AS n_docs, count(*) FILTER (good) AS n_hits
    FROM (SELECT good FROM judged QUALIFY {sql.rank(column, "phrase", "k")} = 1)"""
    for measure, column in (
        ("phraseness", "phraseness"),
        ("informativeness", "informativeness"),
        ("sum", "score"),
    )
)
EVALUATE_PHRASE_MEASURES = f"""{_FOREGROUND_SCORING},
    judged AS (
        SELECT * FROM measured JOIN (
            SELECT id AS k, phrase, bool_or(accepted) AS good
            FROM phrase_labels WHERE accepted IS NOT NULL GROUP BY ALL) USING (k, phrase))
    {_HITS}"""

KEYWORD_PHRASE_OVERLAP = f"""
    WITH {sql.ngram_ctes("own", sql.EACH_KEYWORD)},
    shares AS (SELECT k, phrase, n / sum(n) OVER (PARTITION BY k) AS share FROM own_pairs)
    SELECT a.k AS keyword_a, b.k AS keyword_b, count(*) AS n_shared,
        sum(least(a.share, b.share)) AS overlap
    FROM shares a JOIN shares b ON a.phrase = b.phrase AND a.k < b.k GROUP BY ALL"""

_SENTENCES = r"""
    SELECT id, generate_subscripts(pieces, 1) AS sentence_no, unnest(pieces) AS sentence
    FROM (
        SELECT id, regexp_extract_all(
            regexp_replace(text, '([.!?])[ \t\x0B\f]', '\1' || chr(10), 'g'),
            '[^ \t-\r](?:[^\r\n]*[^ \t-\r])?') AS pieces
        FROM crawl_docs)"""
SUMMARIZE_DOCUMENTS = f"""{_FOREGROUND_SCORING}, sentences AS ({_SENTENCES}),
    {sql.ngram_ctes("cut", "SELECT [id, sentence_no], sentence FROM sentences")},
    sums AS (
        SELECT m.k AS id, c.k[2] AS sentence_no, sum(score) AS score
        FROM cut_pairs c JOIN measured m ON m.k = c.k[1] AND m.phrase = c.phrase GROUP BY ALL)
    SELECT id, sentence_no, sentence, score, {sql.rank("score", "sentence_no", "id")} AS rank
    FROM sums JOIN sentences USING (id, sentence_no) QUALIFY rank <= 3"""
