"""Incremental runs on the same output directory match a full rebuild, with writes proportional to the new rows."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfcast.operators.features import feature_table
from shelfcast.operators.panel import build_daily_panel
from shelfcast.plans.incremental import StoredFeatures
from shelfcast.queries import features, streams
from shelfcast.queries.snapshot_sql import FEATURES, PANEL
from shelfcast.schema import SERIES_DAY_SCHEMA
from shelfcast.sources.batch_log import BatchLog
from shelfcast.sources.merged_table import MergedTable, month_partition
from shelfcast.streaming.sales import ForecastErrorJob, LiveForecastJob, LivePanelJob
from tests.by_hand import (
    assert_rows,
    date_for_day,
    make_forecast_run,
    make_sale_row,
    tables,
)
from tests.support import (
    assert_same_rows,
    day,
    frame,
    run_sql,
    make_sale,
    sales,
    inject_failure_once,
    make_decision_stump,
)

LAST_WEEK = date(2025, 6, 23)


def count_rows_written(directory: Path, action) -> int:
    existing_files = set(directory.rglob("*.parquet"))
    action()
    return sum(
        pq.read_metadata(path).num_rows
        for path in set(directory.rglob("*.parquet")) - existing_files
    )


@pytest.mark.parametrize(
    "known_at_first", ["loaded_at < '2025-06-24 06:00:00'", "true"]
)
def test_consecutive_weekly_runs_match_full_rebuild(
    spark, tiny, tmp_path, known_at_first
):
    initial_data_dir = str(tmp_path)
    output_dir = str(tmp_path / "output")
    pq.write_table(
        run_sql(tiny, f"FROM pos_daily WHERE {known_at_first}"),
        tmp_path / "pos_daily.parquet",
    )
    features.daily_rollup_upsert(spark, initial_data_dir, LAST_WEEK, output_dir)
    features.feature_table_refresh(spark, initial_data_dir, LAST_WEEK, output_dir)

    panel = features.daily_rollup_upsert(spark, tiny, output_dir=output_dir)
    assert_same_rows(panel.drop("first_load", "last_load"), run_sql(tiny, PANEL))
    assert (
        features.feature_table_refresh(spark, tiny, output_dir=output_dir).count() > 0
    )
    assert_same_rows(
        StoredFeatures(spark, f"{output_dir}/stored_features").read(),
        run_sql(tiny, FEATURES),
    )


def test_stream_resumed_with_later_as_of_catches_up_or_raises(spark, tmp_path):
    data_dir = tables(
        tmp_path,
        pos_daily=[make_sale_row(1, 3), make_sale_row(2, 4)],
        past_forecasts=make_forecast_run(1, 3, issued=0),
    )
    output_dir = str(tmp_path / "output")
    for query in (streams.daily_rollup_stream, streams.forecast_error_stream):
        assert_rows(
            query(spark, data_dir, date_for_day(1), output_dir).select("ds", "units"),
            [(date_for_day(1), 3)],
        )
        assert_rows(
            query(spark, data_dir, date_for_day(2), output_dir).select("ds", "units"),
            [(date_for_day(1), 3), (date_for_day(2), 4)],
        )
    streams.live_demand_forecast_stream(spark, data_dir, date_for_day(1), output_dir)
    with pytest.raises(ValueError, match=f"started with as_of {date_for_day(1)}"):
        streams.live_demand_forecast_stream(
            spark, data_dir, date_for_day(2), output_dir
        )


HISTORICAL_SALES = [
    make_sale(day_index, 1.0, sku=f"K{sku}")
    for day_index in range(150)
    for sku in range(20)
]
INCREMENTAL_SALES = [
    make_sale(150, 2.0, sku="K1"),
    make_sale(150, 2.0, sku="K2"),
    make_sale(148, 2.0, sku="K3", loaded=151),
]


def test_rows_written_are_proportional_to_batch_size(spark, tmp_path):
    forecast_rows = [
        ("S1", f"K{sku}", day(day_index), 1.0)
        for day_index in range(151)
        for sku in range(20)
    ]
    jobs = [
        LivePanelJob(str(tmp_path / "panel")),
        LiveForecastJob(str(tmp_path / "forecast"), make_decision_stump(spark)),
        ForecastErrorJob(
            str(tmp_path / "errors"),
            frame(spark, {**SERIES_DAY_SCHEMA, "yhat": "double"}, forecast_rows),
        ),
    ]
    for job in jobs:
        job.process(sales(spark, HISTORICAL_SALES), 0)
        assert (
            0
            < count_rows_written(
                tmp_path, lambda: job.process(sales(spark, INCREMENTAL_SALES), 1)
            )
            <= 3 * len(INCREMENTAL_SALES)
        )


def test_refresh_writes_only_new_and_changed_rows(spark, tmp_path):
    stored_features = StoredFeatures(spark, str(tmp_path))
    stored_features.create(sales(spark, HISTORICAL_SALES), day(149))
    # Pass only the incremental sales: a refresh does not need the historical input again.
    assert (
        count_rows_written(
            tmp_path,
            lambda: stored_features.refresh(sales(spark, INCREMENTAL_SALES), day(150)),
        )
        == 3 + 4
    )
    assert_same_rows(
        stored_features.read(),
        feature_table(
            build_daily_panel(
                sales(spark, HISTORICAL_SALES + INCREMENTAL_SALES), day(150)
            )
        ),
    )


def test_refresh_lookback_is_row_based_regardless_of_row_age(spark, tmp_path):
    sparse_sales = [
        make_sale(day_index, float(day_index)) for day_index in range(0, 700, 20)
    ]
    # The late-arriving zero changes no values in the latest rows, but shortens their lookback span, delaying expiry.
    zero_sales = [
        make_sale(day_index, 0.0, sku="K2")
        for day_index in range(34)
        if day_index != 20
    ]
    late_sales = [
        make_sale(700, 1.0, loaded=701),
        make_sale(20, 0.0, sku="K2", loaded=701),
    ]
    stored_features = StoredFeatures(spark, str(tmp_path))
    all_sales_df = sales(spark, sparse_sales + zero_sales + late_sales)
    stored_features.create(sales(spark, sparse_sales + zero_sales), day(699))
    for as_of in (day(700), day(733), day(650)):
        stored_features.refresh(all_sales_df, as_of)
        assert_same_rows(
            stored_features.read(),
            feature_table(build_daily_panel(all_sales_df, as_of)),
        )


@pytest.mark.parametrize(
    "stopped_at", [None, "staged/_change", "applied/batch-3", "commit"]
)
def test_batches_are_applied_exactly_once_across_compactions_and_failures(
    spark, tmp_path, monkeypatch, stopped_at
):
    def merge_counts(existing_df, new_df):
        return existing_df.union(new_df).groupBy("ds").sum("n").toDF("ds", "n")

    schema = {"ds": "date", "n": "bigint"}
    log = BatchLog(
        MergedTable(spark, str(tmp_path), schema, month_partition("ds")),
        merge_counts,
        compact_every=3,
    )
    inject_failure_once(
        monkeypatch,
        MergedTable,
        "_write_note",
        lambda _table, name, _content: name == stopped_at,
    )
    inject_failure_once(
        monkeypatch,
        BatchLog,
        "_commit",
        lambda _log, batch_id, _metadata: (stopped_at, batch_id) == ("commit", 3),
    )
    for batch_id in range(5):
        batch_df = frame(spark, schema, [(day(0), 10**batch_id)])
        if stopped_at and batch_id == 3:
            with pytest.raises(InterruptedError):
                log.append(batch_df, batch_id, note=batch_id)
        for _ in range(2):
            log.append(batch_df, batch_id, note=batch_id)
        assert (log.count(), log.last_note()) == (batch_id + 1, batch_id)
    assert log.read().collect() == [(day(0), 11111)]
    assert sorted(path.name for path in (tmp_path / "waiting").iterdir()) == ["1", "2"]
    with pytest.raises(ValueError, match="cannot follow"):
        log.append(batch_df, 9)
