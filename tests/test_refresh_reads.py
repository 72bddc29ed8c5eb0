"""Check that refreshing stored tables avoids redundant input scans, including on synthetic edge-case sales."""

from pyspark.sql.functions import col

from shelfcast.operators.features import feature_table
from shelfcast.operators.panel import build_daily_panel
from shelfcast.plans import incremental
from shelfcast.plans.incremental import StoredFeatures, StoredPanel
from tests.support import assert_same_rows, day, timestamp_for_day, make_sale, sales

EXISTING_SALES = [
    make_sale(day_index, float(day_index), store=store)
    for store in ("S1", None)
    for day_index in range(32)
]
LATE_ARRIVING_SALES = [
    make_sale(30, 2.0, store=store, loaded=40) for store in ("S1", None)
] * 2 + [make_sale(32, None, None, loaded=41)]


def test_incremental_load_scans_sales_once_and_skips_processed_loads(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    stored_panel = StoredPanel(spark, str(tmp_path))
    sales_df = sales(spark, EXISTING_SALES + LATE_ARRIVING_SALES)
    stored_panel.catch_up(sales_df, timestamp_for_day(35))
    for loaded_before in (timestamp_for_day(35), None):
        stored_panel.catch_up(
            sales_df.mapInArrow(count_rows, sales_df.schema), loaded_before
        )
    assert rows_read.value == len(EXISTING_SALES + LATE_ARRIVING_SALES)
    assert_same_rows(stored_panel.read(), build_daily_panel(sales_df, day(60)))


def test_initial_feature_build_does_not_reaggregate_stored_panel(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(
        incremental,
        "feature_table",
        lambda daily_df: daily_df.explain() or feature_table(daily_df),
    )
    StoredFeatures(spark, str(tmp_path)).create(sales(spark, EXISTING_SALES), day(60))
    plan = capsys.readouterr().out
    assert "Window" in plan and "Aggregate" not in plan


def test_initial_feature_build_includes_uncompacted_loads(spark, tmp_path):
    stored_features = StoredFeatures(spark, str(tmp_path))
    sales_df = sales(spark, EXISTING_SALES + LATE_ARRIVING_SALES)
    stored_features.panel.catch_up(sales_df, timestamp_for_day(35))
    stored_features.create(sales_df, day(60))
    assert_same_rows(
        stored_features.read(), feature_table(build_daily_panel(sales_df, day(60)))
    )


def test_ignores_empty_loads_and_sales_with_null_date_or_load_time(spark, tmp_path):
    null_date_row = ("S1", "K1", None, 5.0, 2.0, 0, timestamp_for_day(42))
    null_loaded_at_row = (*make_sale(3, 5.0)[:-1], None)
    stored_panel = StoredPanel(spark, str(tmp_path))
    sales_df = sales(
        spark,
        [*EXISTING_SALES, *LATE_ARRIVING_SALES, null_date_row, null_loaded_at_row],
    )
    for source_df in (
        sales_df.limit(0),
        sales(spark, [*EXISTING_SALES, null_loaded_at_row]),
        sales_df.limit(0),
        sales_df,
        sales_df,
    ):
        stored_panel.catch_up(source_df)
    assert stored_panel.log.count() == 2
    assert_same_rows(
        stored_panel.read(),
        build_daily_panel(sales_df.filter(col("loaded_at").isNotNull()), day(60)),
    )
