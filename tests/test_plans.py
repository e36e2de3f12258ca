"""Test plans against reference SQL and Python on both the small- and large-table code paths."""

from importlib import import_module
from importlib.util import find_spec
from inspect import getmembers, isfunction

import pytest

from phraselight.plans.catalogue import all_plans
from tests import expectations
from tests.comparing import assert_matches_sql, assert_same_rows


def get_reference_sql(plan):
    module = f"{plan.__module__}_sql"
    return find_spec(module) and getattr(
        import_module(module), plan.__name__.upper(), None
    )


PLANS_WITH_SQL = {
    name: plan for name, plan in all_plans().items() if get_reference_sql(plan)
}
PLANS_WITH_EXPECTATIONS = [
    name
    for name, function in getmembers(expectations, isfunction)
    if function.__module__ == expectations.__name__ and not name.startswith("_")
]

# One representative plan for each remaining use of `lookup`.
PLANS_WITH_LOOKUPS = (
    "rank_corpus_vs_rest",
    "rank_corpus_word_vocabulary",
    "rank_files_vs_corpus",
    "compare_match_modes",
    "run_score_requests",
    "score_each_folder",
    "score_phrases",
    "stream_new_phrases",
)


@pytest.mark.parametrize("plan", PLANS_WITH_SQL.values(), ids=PLANS_WITH_SQL)
def test_plan_matches_reference_sql(spark, awkward_dir, plan):
    assert_matches_sql(plan(spark, awkward_dir), get_reference_sql(plan), awkward_dir)


@pytest.mark.parametrize("name", PLANS_WITH_EXPECTATIONS)
def test_plan_at_scale_matches_reference_python(spark, at_scale, tiny_dir, name):
    expected = list(getattr(expectations, name)())
    assert expected
    assert_same_rows(all_plans()[name](spark, tiny_dir), expected)


@pytest.mark.parametrize("name", PLANS_WITH_LOOKUPS)
def test_plan_at_scale_matches_reference_sql(spark, at_scale, tiny_dir, name):
    plan = PLANS_WITH_SQL[name]
    assert_matches_sql(plan(spark, tiny_dir), get_reference_sql(plan), tiny_dir)
