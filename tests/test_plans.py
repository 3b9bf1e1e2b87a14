"""Plan shape: filters reach the scan, top-k is a window group limit, no Python or cartesian products."""

import os

import pytest

from wayfarer import queries
from wayfarer.plans import publish

PURE = ["route_profiles", "pack_routes", "today_routes", "blended_routes", "user_responses", "evaluate_predictions",
        "backtest_hit_rates", "read_columns", "read_families", "read_raw", "scan_filtered", "scan_versions",
        "lookup_keys", "read_wide", "upsert_cells", "put_nested", "delete_cells", "fare_key", "fares_to_wide",
        "flatten_fare_flights", "cheapest_fares", "flights_json", "fare_route_coverage", "encode_cells",
        "decode_cells", "custom_cell_types", "profile_report", "row_counts"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", PURE)
def test_no_python_and_no_cartesian(spark, root, name):
    text = plan(getattr(queries, name)(spark, root))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


def test_profile_scan_is_pruned_and_filtered(spark, root):
    text = plan(queries.route_profiles(spark, root))
    assert "WindowGroupLimit" in text
    pushed = text.split("PushedFilters: [")[1].split("]")[0]
    assert "GreaterThanOrEqual(dt," in pushed and "LessThanOrEqual(dt," in pushed
    assert "search_ts" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_responses_cut_each_ranking_before_its_shuffle(spark, root):
    assert plan(queries.user_responses(spark, root)).count("WindowGroupLimit") >= 2


def test_chances_of_new_routes_are_not_shuffled(spark, root):
    # Searches meet once by user and route, to add up the scores, and once by user. A row for each user and reachable route would need more.
    assert plan(queries.suggest_new_routes(spark, root)).count("Exchange hashpartitioning(userid") == 2


def test_ageing_sorts_only_cells_in_the_merge(spark, root, monkeypatch):
    sources = []

    def note_sources(rows, *_, **__):
        leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
        sources.extend(leaves.apply(i).nodeName() for i in range(leaves.size()))

    monkeypatch.setattr(publish, "create_table", note_sources)
    queries.age_profiles(spark, root)
    # The cells that change and those that don't; what is written and deleted comes ready from the cache.
    assert len([x for x in sources if x != "InMemoryRelation"]) == 2, sources
