"""Tests for benchmark overlap detection, checked against a brute-force sliding-window search."""

import random

import pytest

from phraselight.llm import plans
from phraselight.llm.decontamination import (
    OverlapRule,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
    find_ignored_items,
)
from tests.comparing import assert_same_rows
from tests.llm.helpers import (
    assert_no_python_or_cross_join,
    documents,
    replace_random_words,
    table,
    add_conflicting_columns,
    words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_alignments(document, item):
    min_matches = max(min(len(item), 13), 8)
    for offset in range(-len(item), len(document)):
        aligned = range(max(offset, 0), min(offset + len(item), len(document)))
        matches = [i for i in aligned if document[i] == item[i - offset]]
        windows = (
            matches[i : i + min_matches] for i in range(len(matches) - min_matches + 1)
        )
        positions = {
            pos for window in windows if window[-1] - window[0] < 16 for pos in window
        }
        if positions:
            yield min(positions), max(positions) + 1, len(positions)


@pytest.mark.parametrize("is_large", [False, True])
def test_overlaps_match_brute_force(spark, request, is_large):
    if is_large:
        request.getfixturevalue("at_scale")
    rng = random.Random(3)
    items = [words(rng, size) for size in (0, 7, 8, 9, 12, 13, 14, 16, 16, 25, 60)] + [
        ["a"] * 15
    ]
    texts = [["a"] * 20]
    for _ in range(400):
        item = rng.choice(items)
        excerpt = item[rng.choice([0, 0, 0, 2, 9]) :]
        mutated = replace_random_words(rng, excerpt, rng.randint(0, len(excerpt) // 4))
        texts.append(
            words(rng, rng.choice([0, 3, 30]))
            + mutated
            + words(rng, rng.choice([0, 20]))
        )
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for overlap in brute_force_alignments(text, item)
    ]
    benchmark_df = table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    overlaps_df = find_benchmark_overlaps(
        documents(spark, enumerate(map(" ".join, texts))), benchmark_df
    )
    assert 100 < len({row[0] for row in expected}) < 300
    assert_same_rows(overlaps_df, expected)
    assert_no_python_or_cross_join(overlaps_df)


def test_handles_edge_case_rows(spark):
    rng = random.Random(4)
    item, other = (" ".join(words(rng, 20)) for _ in range(2))
    benchmark_df = table(
        spark, [(7, item), (5, item), (None, other), (1, None), (2, "")], ITEMS_SCHEMA
    )
    clean = [
        (1, None),
        (2, ""),
        (None, "clean"),
        (4, "clean"),
        (9, "same"),
        (9, "same"),
    ]
    contaminated = [
        (None, item),
        (4, item.upper().replace(" ", ",\n")),
        (6, "filler " * 300_000 + item),
    ]
    docs_df = documents(spark, [*clean, *contaminated, contaminated[0], (8, other)])
    docs_df = add_conflicting_columns(docs_df, "row document item_id n_items tokens")
    assert_same_rows(
        flag_contaminated(
            docs_df, add_conflicting_columns(benchmark_df, "tokens item")
        ),
        [(doc_id, False, 0, None, 0) for doc_id, _ in clean]
        + [(doc_id, True, 1, 5, 20) for doc_id in (None, None, 4, 6)]
        + [(8, True, 1, None, 20)],
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), clean)


def test_handles_unsegmented_scripts_and_short_items(spark, caplog):
    # Synthetic benchmark items.
    items = [
        "小明有五个苹果，他给了妹妹两个，请问还剩下几个苹果",
        "きのうコンビニで買ったりんごはいくつですか",
        "แมวสามตัวกินปลาไปทั้งหมดกี่ตัว",
        "Characterise photosynthetic electron transportation mechanisms",
        "Pneumonoultramicroscopicsilicovolcanoconiosis",
        "Yes or no?",
        None,
    ]
    expected = {
        f"老师问道{items[0]}呢": 0,
        f"老师问道{items[0].replace('两', '三')}呢": 0,
        f"では{items[1]}と聞いた": 1,
        f"ถามว่า{items[2]}ครับ": 2,
        f"Task: {items[3].upper()}. Go on.": 3,
        items[3].replace("electron", "proton"): None,
        items[4]: 4,
        "小明有五个苹果": None,
        "Is it yes or no?": None,
    }
    benchmark_df = table(spark, enumerate(items), ITEMS_SCHEMA)
    flagged_df = flag_contaminated(documents(spark, enumerate(expected)), benchmark_df)
    assert_same_rows(
        flagged_df.select("doc_id", "item_id"), enumerate(expected.values())
    )
    assert_no_python_or_cross_join(flagged_df)
    assert_same_rows(find_ignored_items(benchmark_df), [(5, items[5]), (6, None)])
    assert "Ignoring 2 benchmark items" in caplog.text


def test_handles_empty_inputs(spark):
    single_doc_df = documents(spark, [(1, "a b")])
    empty_benchmark_df = table(spark, [], ITEMS_SCHEMA)
    assert_same_rows(
        flag_contaminated(single_doc_df, empty_benchmark_df), [(1, False, 0, None, 0)]
    )
    single_item_df = table(spark, [(1, "a " * 9)], ITEMS_SCHEMA)
    assert flag_contaminated(documents(spark, []), single_item_df).collect() == []


def test_rejects_masks_that_would_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(masks=("111111",))


def test_plan_flags_exactly_the_documents_containing_benchmark_items(spark, data_root):
    data_dir = f"{data_root}/sf0.01"

    def read_normalized_texts(table_name):
        rows = plans.read_table(spark, data_dir, table_name).collect()
        return {row[0]: "".join(filter(str.isalnum, row.text.lower())) for row in rows}

    items = read_normalized_texts("benchmark").values()
    expected = [
        (doc_id, any(i in text for i in items))
        for doc_id, text in read_normalized_texts("documents").items()
    ]
    flagged_df = plans.contaminated_documents(spark, data_dir)
    assert_same_rows(flagged_df.select("doc_id", "contaminated"), expected)
