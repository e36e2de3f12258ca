"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import duckdb
import numpy as np
import pytest

from phraselight.llm import plans, plans_sql
from phraselight.llm.batches import lengths_to_offsets
from phraselight.llm.jaccard import JoinOptions, drop_near_duplicates, jaccard_join
from phraselight.llm.set_join import OverlapCache, SetIndex, spanning_links
from tests.comparing import assert_same_rows
from tests.llm.helpers import (
    documents,
    replace_random_words,
    add_conflicting_columns,
    words,
)


def shingles(text):
    tokens = re.findall(rb"\S+", (text or "").encode().lower())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def find_similar_pairs(sets, percent=75):
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]


def find_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for a, b, *_ in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def build_set_index(sets, percent):
    sizes = np.array([len(members) for members in sets])
    return SetIndex(
        sizes,
        lengths_to_offsets(sizes),
        np.concatenate([sorted(s) for s in sets]),
        percent,
    )


@pytest.mark.parametrize("percent", [50, 75, 90, 100])
def test_local_join_components_match_brute_force(percent):
    rng = random.Random(percent)
    bases = [rng.sample(range(150), rng.randint(1, 60)) for _ in range(12)]
    sets = [
        {
            *(x for x in rng.choice(bases) if rng.random() < 0.9),
            rng.randrange(rng.choice([2, 150])),
        }
        for _ in range(400)
    ]
    index = build_set_index(sets, percent)
    pairs = find_similar_pairs(sets, percent)
    assert all(a in index.candidates(b) or b in index.candidates(a) for a, b in pairs)
    edges = list(spanning_links(index, np.arange(400)))
    assert all(overlap == len(sets[a] & sets[b]) for a, b, overlap in edges)
    assert find_connected_components(400, edges) == find_connected_components(
        400, pairs
    )
    assert len(edges) == 400 - len(set(find_connected_components(400, pairs)))


def test_cache_derives_overlaps_for_similar_set_without_rescanning(monkeypatch):
    sets = [set(range(start, start + 50)) for start in range(20)]
    index = build_set_index(sets, 75)
    candidates = np.arange(2, 20)
    cache = OverlapCache(index, base=0)
    cache.overlaps(0, candidates)
    monkeypatch.setattr(
        index, "count_by_sets", lambda _, uncached: np.full(len(uncached), -99)
    )
    assert cache.overlaps(1, candidates).tolist() == [
        len(sets[1] & other) for other in sets[2:]
    ]


@pytest.mark.parametrize("is_large", [False, True])
def test_groups_match_brute_force(spark, request, is_large):
    """Cover near-threshold clusters, transitive matches, boilerplate and 1/3 exact duplicates."""
    if is_large:
        request.getfixturevalue("at_scale")
    rng = random.Random(6)
    boilerplate = words(rng, 60)
    chain = [words(rng, 60)]
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1], 1))
    originals = [words(rng, size) for size in (12, 50, 90, 90, 150)]
    variants = [
        replace_random_words(rng, rng.choice(originals), rng.randint(1, 3))
        for _ in range(200)
    ]
    prefixed = [boilerplate + words(rng, rng.randint(5, 25)) for _ in range(60)]
    short = [words(rng, rng.randint(1, 9), vocabulary=2) for _ in range(60)]
    texts = [
        " ".join(text)
        for text in chain + variants + prefixed + short + [words(rng, 30)] * 180
    ]
    rng.shuffle(texts)

    options = JoinOptions(chunk_shingles=1500) if is_large else JoinOptions()
    result = jaccard_join(documents(spark, enumerate(texts)), options)
    sets = [shingles(text) for text in texts]
    expected = find_connected_components(len(sets), find_similar_pairs(sets))
    assert_same_rows(result.groups, zip(range(len(sets)), map(len, sets), expected))
    edges = result.links.collect()
    assert all(
        similarity == len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b, similarity in edges
    )
    assert find_connected_components(len(sets), edges) == expected and len(
        edges
    ) < 10 * len(sets)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = " ".join(f"w{i}" for i in range(200_000))
    rows = [
        (1, None, 0, 1),
        (2, " \t\n", 0, 2),
        (3, "", 0, 3),
        (-4, "Two\x0bWORDS ", 1, -4),
        (5, "two words", 1, -4),
        (None, "two words", 1, None),
        (6, "two\xa0words", 1, 6),
        (7, "Ä", 1, 7),
        (8, "ä", 1, 8),
        (9, "a b c d e f g", 3, 9),
        (10, "a b c d e f g h", 4, 9),
        (11, "a b c d e f", 2, 11),
        (12, "repeated row", 1, 12),
        (12, "repeated row", 1, 12),
        (13, long_text, 199_996, 13),
        (14, long_text[100_000:], len(shingles(long_text[100_000:])), 13),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, [row[:2] for row in rows]), "row block component_id stays"
    )
    assert_same_rows(
        jaccard_join(docs_df).groups,
        [(doc_id, n, group) for doc_id, _, n, group in rows],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id"), {(group,) for *_, group in rows})


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert_same_rows(
        jaccard_join(documents(spark, rows)).groups, [(1, 0, 1)] * len(rows)
    )


def test_plan_matches_reference_sql(spark, data_root):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_root}/sf0.01/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(plans_sql.NEAR_DUPLICATE_GROUPS).fetchall()
    assert_same_rows(
        plans.near_duplicate_groups(spark, f"{data_root}/sf0.01"), expected
    )
