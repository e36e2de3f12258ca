"""Finding and redacting credentials, including those that only several parts together give away.

Some patterns are evidence by themselves. Others, such as a user name, an address or a short
password, are everywhere; these *weak* candidates are reported only if a complementary part lies
anywhere in the same scope. A scope ends at a blank line or a '[section]' header.

Only built-in expressions are used. The texts are scanned in place, and only the positions of
candidates are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phraselight.functions.literals import array_literal
from phraselight.llm.documents import select_keyed_texts, text_or_empty, join_findings
from phraselight.operators.partitioning import repartition_by_document
from phraselight.storage.scratch import materialize


@dataclass(frozen=True)
class PartKind:
    """One kind of part of a credential.

    Attributes:
        name: what its spans are called.
        pattern: a Java pattern, whose leftmost non-overlapping matches are the candidates.
        check: a pattern that must be found within a candidate, or else it is dropped.
        needs: kinds of which one must be in its scope. Without any, every candidate is reported.
    """

    name: str
    pattern: str
    check: str | None = None
    needs: tuple[str, ...] = ()


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_NAME_START = r"(?<![a-z0-9])"

KINDS = (
    PartKind(
        "assign",
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]+",
        check=r"""^[^:=]*+[:=]\x20*+["']?+.{12}""",
    ),
    PartKind("access", r"AKIA[A-Z0-9]{14,}"),
    PartKind("hex", r"[0-9a-f]{16,}"),
    PartKind(
        "user",
        rf"(?i)(?:user(?:_?(?:name|id))?|login|(?:client|account|key)_?s?id){_ASSIGNMENT_PATTERN}[\w.@+-]+",
        needs=("assign", "password", "key"),
    ),
    PartKind(
        "password",
        rf"""(?i)(?:p(?:ass(?:word|wd)?|wd)|secret|token){_ASSIGNMENT_PATTERN}[^\s"',;]{{4,}}"""
        r"|(?<=://)[^\s/:@]++:[^\s/@]++(?=@)",
        needs=("access", "user", "endpoint"),
    ),
    PartKind(
        "key",
        r"(?<![\w+/-])[\w+/-]{30,}+={0,2}",
        check=r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
        needs=("access", "user"),
    ),
    PartKind(
        "endpoint",
        rf"""(?i){_NAME_START}(?:[a-z][a-z0-9]*+://|(?:host|server|endpoint){_ASSIGNMENT_PATTERN})"""
        r"""[^\s"'<>,;]+""",
        needs=("assign", "access", "password"),
    ),
)

_SCOPE_END = PartKind("scope", r"\n(?=[ \t\r]*+(?:\n|\[[^\]\n]*+\][ \t\r]*+\n))")
_CHUNK_CHARS = 1024


def find_secrets(
    documents: DataFrame,
    kinds: Sequence[PartKind] = KINDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """For every row: `doc_id` and `spans`, a list of `kind`, `start` and `end`.

    Positions count code points from 0, and the end is exclusive. Spans are ordered by start and
    then as `kinds` lists them. Those of different kinds may overlap, but a weak span that lies
    within a strong one is left out.

    Texts of any length are read whole, and a null text is empty. Every row gets the spans of its
    own text, even if its id is null or repeated.
    """
    scanned = _with_spans(documents, kinds, id_column, text_column)
    return scanned.select("document.doc_id", "spans")


def redact_secrets(
    documents: DataFrame,
    placeholder: str = "[REDACTED]",
    kinds: Sequence[PartKind] = KINDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    length_column: str | None = None,
) -> DataFrame:
    """All rows and columns, with a placeholder for each run of text that `find_secrets` reports.

    A redacted text's new length goes into `length_column`, if one is named. Rows without a span
    stay as they are, null texts included.
    """
    scanned = _with_spans(documents, kinds, id_column, text_column)
    redacted = _redact_spans(
        text_or_empty(f"row.{text_column}"), F.col("covered"), placeholder
    )
    changed = F.col("row").withField(text_column, F.col("redacted"))
    if length_column:
        length = F.length("redacted").cast(documents.schema[length_column].dataType)
        changed = changed.withField(length_column, length)
    return (
        scanned.withColumn("redacted", F.when(F.size("spans") > 0, redacted))
        .select(
            F.when(F.col("redacted").isNull(), F.col("row"))
            .otherwise(changed)
            .alias("row")
        )
        .select("row.*")
    )


def _with_spans(
    documents: DataFrame,
    kinds: Sequence[PartKind],
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Each `row` with its `spans`, and the disjoint runs of text that they have `covered`."""
    parts = _find_candidate_parts(
        select_keyed_texts(documents, id_column, text_column), kinds
    )
    reported = _filter_reportable_parts(parts, kinds)

    in_order = Window.partitionBy("document").orderBy("start", "kind")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    names = array_literal((kind.name for kind in kinds), "string")
    spans = F.transform(
        F.sort_array(F.collect_list(F.struct("start", "kind", "end"))),
        lambda span: F.struct(
            names[span.kind].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    opens_run = F.col("reached").isNull() | (F.col("start") > F.col("reached"))
    ends = F.array_append(
        F.collect_list(F.when(opens_run, F.col("reached"))), F.max("end")
    )
    covered = F.struct(
        F.sort_array(F.collect_list(F.when(opens_run, F.col("start")))).alias("starts"),
        F.sort_array(ends).alias("ends"),
    )
    findings = (
        reported.withColumn("reached", reached)
        .groupBy("document")
        .agg(spans.alias("spans"), covered.alias("covered"))
    )
    scanned = join_findings(documents, findings, id_column, text_column)
    return scanned.withColumn("spans", F.coalesce("spans", F.array()))


def _find_candidate_parts(texts: DataFrame, kinds: Sequence[PartKind]) -> DataFrame:
    """All candidates: `document`, `scope`, the number of their `kind`, `start` and `end`."""
    text = F.col("text")

    def matches(kind: PartKind) -> Column:
        return F.regexp_extract_all(text, F.lit(kind.pattern), 0)

    def measured(kind: PartKind, found: Column) -> Column:
        """For each match, the length of the text since the previous one and its own."""

        def measure(match: Column, gap: Column) -> Column:
            is_valid = match.rlike(kind.check) if kind.check else match.isNotNull()
            lengths = (F.length(gap).alias("gap"), F.length(match).alias("length"))
            return F.struct(*lengths, is_valid.alias("is_valid"))

        return F.when(
            F.size(found) > 0, F.zip_with(found, F.split(text, kind.pattern), measure)
        )

    def by_kind(found: Column) -> Column:
        # Scopes only matter where there are two parts to link.
        scope_ends = F.when(
            F.size(F.flatten(found)) > 1, measured(_SCOPE_END, matches(_SCOPE_END))
        )
        return F.array(
            *(measured(kind, found[i]) for i, kind in enumerate(kinds)), scope_ends
        )

    lists = _let(F.array(*map(matches, kinds)), by_kind)
    pieces = (
        texts.select("document", F.posexplode(lists).alias("kind", "pieces"))
        .select("document", "kind", F.posexplode("pieces").alias("number", "piece"))
        .select("document", "kind", "number", "piece.*")
    )
    of_kind = Window.partitionBy("document", "kind").orderBy("number")
    in_text = Window.partitionBy("document").orderBy("start")
    is_scope_end = F.col("kind") == len(kinds)
    return materialize(
        repartition_by_document(pieces, ["document"])
        .distinct()
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(of_kind))
        .filter("is_valid")
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("scope", F.count_if(is_scope_end).over(in_text))
        .filter(~is_scope_end)
        .select("document", "scope", "kind", "start", "end")
    )


def _filter_reportable_parts(parts: DataFrame, kinds: Sequence[PartKind]) -> DataFrame:
    """The strong parts, and the weak ones with a complement in their scope and within no strong."""
    names = [kind.name for kind in kinds]
    needs = array_literal(
        ([names.index(name) for name in kind.needs] for kind in kinds), "array<int>"
    )[F.col("kind")]
    is_strong = F.size(needs) == 0
    scope = Window.partitionBy("document", "scope")
    is_completed = F.arrays_overlap(needs, F.collect_set("kind").over(scope))
    strong_end = F.max(F.when(is_strong, F.col("end")).otherwise(-1)).over(
        scope.orderBy("start")
    )
    return (
        repartition_by_document(parts, ["document"])
        .withColumn(
            "is_reported", is_strong | (is_completed & (F.col("end") > strong_end))
        )
        .filter("is_reported")
        .drop("is_reported")
    )


def _redact_spans(text: Column, covered: Column, placeholder: str) -> Column:
    """The text with the placeholder for each of the runs from `covered.starts` to `.ends`."""
    starts = F.array_prepend(covered.ends, 0)
    ends = F.array_append(covered.starts, F.length(text))

    # Finding a position means scanning up to it, so a long text is first cut into short chunks.
    def kept(chunks: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / _CHUNK_CHARS)
            around = F.slice(chunks, first + 1, F.floor(end / _CHUNK_CHARS) - first + 1)
            return F.substring(
                F.array_join(around, ""), start % _CHUNK_CHARS + 1, end - start
            )

        return F.array_join(F.zip_with(starts, ends, between), placeholder)

    return _let(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0), kept
    )


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]
