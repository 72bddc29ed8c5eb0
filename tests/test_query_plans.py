"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from shelfcast.operators.frames import join_lookup
from shelfcast.operators.labels import forward_label, labelled
from shelfcast.operators.panel import partition_for_series_windows
from shelfcast.plans.feature_jobs import build_features
from shelfcast.queries.catalog import QUERIES
from shelfcast.queries.snapshot import AS_OF, Snapshot

# Shuffles: the rollup and the repartition by series. Sorts: the radix sort and the window sort.
SHUFFLES, SORTS = 2, 2


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_features_and_label_share_sort_order_after_pruned_scan_and_partial_aggregation(
    spark, tiny, plan_of
):
    plan = plan_of(Snapshot(spark, tiny).labelled(forward_label))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(sale_date.*LessThan\(sale_date", plan
    )
    assert "loaded_at" not in plan
    assert plan.index("partial_sum") < plan.index("hashpartitioning")
    assert (nodes(plan, "Exchange"), nodes(plan, "Sort")) == (SHUFFLES, SORTS)
    assert "Python" not in plan


def test_bucketed_feature_table_is_labelled_without_shuffle(spark, tiny, plan_of):
    features_df = build_features(
        spark, Snapshot(spark, tiny).sales_path, AS_OF, "bucketed_features"
    )
    assert (
        nodes(
            plan_of(labelled(partition_for_series_windows(features_df), forward_label)),
            "Exchange",
        )
        == 0
    )


@pytest.mark.parametrize(
    "name",
    [
        "series_date_grid",
        "stockout_runs",
        "stockout_masked_features",
        "lag_autocorrelation",
        "demand_outliers",
    ],
)
def test_per_series_queries_avoid_joins_and_extra_shuffles(spark, tiny, plan_of, name):
    plan = plan_of(QUERIES[name](spark, tiny))
    assert (nodes(plan, "Exchange"), nodes(plan, "Sort"), nodes(plan, "Scan")) == (
        SHUFFLES,
        SORTS,
        1,
    )


@pytest.mark.parametrize(
    "name",
    [
        "model_leaderboard",
        "weekly_gate_backtest",
        "absent_feature_impact",
        "baseline_components",
    ],
)
def test_python_udfs_run_in_single_arrow_pass(spark, tiny, plan_of, name):
    plan = plan_of(QUERIES[name](spark, tiny))
    assert (nodes(plan, "ArrowEvalPython"), nodes(plan, "BatchEvalPython")) == (1, 0)


@pytest.mark.parametrize(
    "name", ["score_requests", "score_request_batches", "request_feature_vectors"]
)
def test_request_body_is_decoded_once_and_shuffled_once(spark, tiny, plan_of, name):
    plan = plan_of(QUERIES[name](spark, tiny))
    assert (plan.count("decode("), nodes(plan, "Exchange")) == (1, 1)


@pytest.mark.parametrize(
    "name", ["baseline_error_by_lead", "baseline_interval_coverage"]
)
def test_sales_without_forecast_are_filtered_before_rollup(spark, tiny, plan_of, name):
    plan = plan_of(QUERIES[name](spark, tiny))
    assert plan.index("Join type: LeftSemi") < plan.index("partial_sum(units_sold")
    assert len(set(re.findall(r"GreaterThanOrEqual\(sale_date,[^)]*", plan))) == 2


def test_sales_outside_holiday_windows_are_filtered_before_rollup(spark, tiny, plan_of):
    plan = plan_of(QUERIES["holiday_lift"](spark, tiny))
    assert re.search(
        r"Condition : .*cast\(sale_date\S* as date\) INSET",
        plan[: plan.index("partial_sum(units_sold")],
    )


@pytest.mark.parametrize("name", ["panel_counts", "next_week_intervals"])
def test_result_does_not_rescan_sales(spark, tiny, plan_of, name):
    assert "pos_daily" not in plan_of(QUERIES[name](spark, tiny))


def test_join_to_aggregate_splits_skewed_partition(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    skewed_df = session.range(100_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 = 0, id, 0) AS key"
    )
    joined_df = join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in plan_of(joined_df)
