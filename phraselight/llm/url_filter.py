"""Allow or block URLs by host and path, using rule lists with many millions of entries.

Rules are stored in a `DigestIndex`, so pages are evaluated map-side without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phraselight.llm.digest_index import DigestIndex, IndexLayout, build_index
from phraselight.llm.documents import text_or_empty
from phraselight.operators.joins import LookupTable

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """Extract the host: the text after the first '://' up to '/', '?' or '#', ASCII-lowercased."""
    return _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path: the text after the host up to '?' or '#'."""
    return F.regexp_extract(url, _HOST_AND_PATH, 2)


@dataclass(frozen=True)
class UrlFilter:
    """URL filter whose rules match on a host, including its subdomains, and a path prefix.

    A rule's key is its host followed by its path. The longest matching rule applies, with ties
    broken by the longer host. If no rule matches, the verdict is `default`.
    """

    index: DigestIndex
    longest_host: int
    default: str

    def judge(
        self, pages: DataFrame, id_column: str = "page_id", url_column: str = "url"
    ) -> DataFrame:
        """Return `page_id`, `host`, `path`, the matching `rule` or null, and `verdict` per row.

        Duplicate rows are preserved. A URL that is null or has no '://' gets an empty host and
        path, and matches no rule.
        """
        url = text_or_empty(url_column)
        parsed = pages.select(id_column, url_host(url), url_path(url))
        parsed = parsed.toDF("page_id", "host", "path")
        evaluated = parsed.withColumn(
            "judgement", self._judgement(F.col("host"), F.col("path"))
        )
        return evaluated.select(*parsed.columns, "judgement.*")

    def keep_allowed(self, pages: DataFrame, url_column: str = "url") -> DataFrame:
        """Return the rows that `judge` allows, unchanged."""
        url = text_or_empty(url_column)
        return pages.filter(
            self._judgement(url_host(url), url_path(url))["verdict"] == ALLOW
        )

    def _judgement(self, host: Column, path: Column) -> Column:
        def evaluate_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
            decisions = self._decide(hosts.to_pylist(), paths.to_pylist())
            return pa.array(
                decisions, pa.struct({"rule": pa.string(), "verdict": pa.string()})
            )

        return F.arrow_udf(evaluate_rules, "rule string, verdict string")(host, path)

    def _decide(
        self, hosts: list[str], paths: list[str]
    ) -> list[tuple[str | None, str]]:
        """Return the longest matching rule and the verdict for each URL.

        Domains are looked up first, so path prefixes are probed only for domains that have rules.
        """
        domains = {host: self._domains(host) for host in set(hosts)}
        prefix_lengths = self.index.get(list(set().union(*domains.values())), "lengths")
        candidates = [
            [
                domain + path[:length]
                for domain in domains[host]
                for length in prefix_lengths.get(domain, ())
                if length <= len(path)
            ]
            for host, path in zip(hosts, paths)
        ]
        verdicts = self.index.get(list(set().union(*candidates)), "verdict")
        matches = (
            max(filter(verdicts.get, keys), key=len, default=None)
            for keys in candidates
        )
        return [(rule, verdicts.get(rule, self.default)) for rule in matches]

    def _domains(self, host: str) -> list[str]:
        """Return the host and parent domains no longer than `longest_host`, longest first."""
        labels = host[-self.longest_host - 1 :].split(".")
        return [
            ".".join(labels[i:])
            for i in range(len(host) > self.longest_host, len(labels))
        ]


def build_url_filter(
    rules: DataFrame, default: str = ALLOW, layout: IndexLayout = IndexLayout()
) -> UrlFilter:
    """Build a `UrlFilter` from rules with `host`, `path` and `verdict` columns.

    A null or empty path matches every path. If a rule has conflicting verdicts, 'block' takes
    precedence. Rows are ignored if they have no host, a verdict other than 'allow' or 'block', or
    a non-empty path that does not start with '/'.
    """
    host = _ascii_lower(text_or_empty("host")).alias("host")
    path = text_or_empty("path").alias("path")
    valid_rules = rules.select(host, path, "verdict").filter(
        F.col("host").rlike(r"^[^/]+\z")
        & F.col("path").rlike(r"^(/|\z)")
        & F.col("verdict").isin(ALLOW, BLOCK)
    )
    # Each host entry stores its rules' path lengths, so only those prefixes need to be probed.
    entries = LookupTable.of(
        valid_rules.selectExpr(
            "stack(2, host || path, verdict, NULL, host, NULL, length(path))"
            " AS (key, verdict, path_length)"
        )
        .groupBy("key")
        .agg(
            F.max("verdict").alias("verdict"),
            F.collect_set("path_length").alias("lengths"),
        )
    )
    longest_host = (
        entries.rows.filter("size(lengths) > 0").agg(F.max(F.length("key"))).first()
    )
    return UrlFilter(build_index(entries, layout), longest_host[0] or 0, default)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
