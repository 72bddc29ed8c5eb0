from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from shelfcast.functions import calendar
from shelfcast.operators import features, panel
from shelfcast.schema import FEATURE_TABLE_SCHEMA, SERIES_KEYS
from tests.support import assert_same_rows, column, day, frame, make_sale, sales, series


def test_lookback_includes_both_boundary_days(spark):
    sales_df = sales(
        spark, [make_sale(day_index, 1.0) for day_index in (-731, -730, 0, 1)]
    )
    assert column(panel.build_daily_panel(sales_df, as_of=day(0)), "ds") == [
        day(-730),
        day(0),
    ]


def test_rollup_includes_duplicates_ignores_nulls_and_uses_unweighted_prices(spark):
    rows = [
        make_sale(0, 10.0, 1.0),
        make_sale(0, 10.0, 1.0),
        make_sale(0, -1.0, 4.0),
        make_sale(0, None, None),
        make_sale(1, None, None),
    ]
    daily_df = panel.build_daily_panel(sales(spark, rows), day(1))
    assert column(daily_df, "units") == [19.0, None]
    assert column(daily_df, "avg_price") == [2.0, None]


def test_rollup_groups_by_exact_id_including_null(spark):
    stores = ["S1", "s1", "S1 ", None, None]
    daily_df = panel.build_daily_panel(
        sales(spark, [make_sale(0, 1.0, store=store) for store in stores]), day(0)
    )
    assert dict(daily_df.select("store_id", "units").collect()) == {
        "S1": 1.0,
        "s1": 1.0,
        "S1 ": 1.0,
        None: 2.0,
    }


@pytest.mark.parametrize(
    ("convention", "means"),
    [
        (features.WAREHOUSE, [None, 1, 1.5, 2, 2.5, 3, 3.5, 4.5, 5.5, 6.5]),
        (features.OFFLINE, [None, 1, 1.5, 2, 2.5, 3, 3.5, 4, 5, 6]),
    ],
)
def test_moving_average_per_convention(spark, convention, means):
    assert (
        column(
            features.with_features(series(spark, range(1, 11)), convention),
            "units_ma_7",
        )
        == means
    )


def test_lags_skip_missing_days(spark):
    assert column(
        features.with_features(series(spark, {0: 1, 5: 2, 90: 3})), "units_lag_1"
    ) == [None, 1, 2]


@pytest.mark.parametrize(("n_days", "n_rows"), [(28, 0), (29, 1)])
def test_feature_table_drops_28_warmup_rows(spark, n_days, n_rows):
    features_df = features.feature_table(series(spark, [1] * n_days))
    assert features_df.count() == n_rows
    assert features_df.dtypes == list(FEATURE_TABLE_SCHEMA.items())


def test_calendar_features_match_standard_library(spark):
    dates = [date(2020, 1, 1) + timedelta(offset) for offset in range(3000)]
    dates_df = frame(spark, {"ds": "date"}, zip(dates))
    calendar_df = dates_df.withColumns(features.calendar_features()).withColumns(
        {
            "iso_week": features.OFFLINE.week_of_year("ds"),
            "week_start": calendar.week_start("ds"),
        }
    )
    for row in calendar_df.collect():
        days_since_sunday = row.ds.isoweekday() % 7
        assert (row.dow, row.is_weekend) == (
            days_since_sunday + 1,
            days_since_sunday in (0, 6),
        )
        assert (row.week_of_year, row.iso_week) == (
            int(row.ds.strftime("%U")),
            row.ds.isocalendar().week,
        )
        assert row.week_start == row.ds - timedelta(days_since_sunday)


def test_hour_start_preserves_hour_in_session_timezone_dst_gap(spark):
    timestamps_df = frame(
        spark, {"at": "timestamp_ntz"}, [(datetime(2025, 3, 9, 2, 30),)]
    )
    assert timestamps_df.select(calendar.hour_start("at")).first()[0] == datetime(
        2025, 3, 9, 2
    )


@pytest.mark.parametrize("n_days", [1, 5, 29, 60])
def test_features_from_history_array_match_window_features(spark, n_days):
    daily_df = series(
        spark,
        [None if day_index % 5 == 3 else day_index**2 for day_index in range(n_days)],
    )
    history_df = features.get_recent_history(daily_df, "units").withColumn(
        "ds", col("history.ds")[0]
    )
    feature_exprs = features.features_from_history(col("history.units"))
    expected_df = features.get_latest_rows(features.with_features(daily_df)).select(
        *SERIES_KEYS, "ds", *feature_exprs
    )
    assert_same_rows(history_df.withColumns(feature_exprs).drop("history"), expected_df)


def test_date_grid_fills_gaps_with_nulls(spark):
    grid_df = panel.fill_date_gaps(
        panel.filter_observed_units(series(spark, {0: None, 1: 0, 2: None, 4: 5}))
    )
    assert column(grid_df, "units") == [0, None, None, 5]
    assert column(grid_df, "observed") == [True, False, False, True]
