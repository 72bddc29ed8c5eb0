"""Test each exploration query on small handwritten datasets covering boundaries, ties and null handling."""

import pytest

from shelfcast.queries.catalog import QUERIES
from tests.by_hand import (
    AS_OF_DAY_INDEX,
    assert_rows,
    at,
    date_for_day,
    make_sale_row,
    tables,
)


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, sales, **other_tables: QUERIES[name](
        spark, tables(tmp_path, pos_daily=sales, **other_tables)
    )


RECENT_SALES = [
    make_sale_row(AS_OF_DAY_INDEX - 181, 100, hour=23),
    make_sale_row(AS_OF_DAY_INDEX - 180, 1, hour=0),
    *[make_sale_row(AS_OF_DAY_INDEX, 2, hour=23)] * 2,
    make_sale_row(AS_OF_DAY_INDEX, -1),
    make_sale_row(AS_OF_DAY_INDEX, None),
    make_sale_row(AS_OF_DAY_INDEX, 5, store=None),
    make_sale_row(AS_OF_DAY_INDEX, 7, store="s1"),
    make_sale_row(AS_OF_DAY_INDEX + 1, 100, hour=0),
    make_sale_row(0, None),
    ("S1", "K1", None, 100, 2.0, 0, at(0)),
]


def test_recent_units_rollup(query):
    daily_units = [
        ("S1", AS_OF_DAY_INDEX - 180, 1),
        ("S1", AS_OF_DAY_INDEX, 3),
        (None, AS_OF_DAY_INDEX, 5),
        ("s1", AS_OF_DAY_INDEX, 7),
        ("S1", 0, None),
    ]
    assert_rows(
        query("recent_units_rollup", RECENT_SALES),
        [(store, "K1", date_for_day(t), units) for store, t, units in daily_units],
    )


def test_total_units_by_day(query):
    assert_rows(
        query("total_units_by_day", RECENT_SALES),
        [
            (date_for_day(AS_OF_DAY_INDEX - 180), 1),
            (date_for_day(0), None),
            (date_for_day(AS_OF_DAY_INDEX), 15),
        ],
    )


def test_panel_counts(query):
    sales = [
        make_sale_row(t, 1)
        for t in (*range(70), 0, AS_OF_DAY_INDEX - 731, AS_OF_DAY_INDEX + 1)
    ] + [make_sale_row(t, 1, store=None) for t in range(40)]
    expected = [
        (
            "raw",
            114,
            3,
            date_for_day(AS_OF_DAY_INDEX - 731),
            date_for_day(AS_OF_DAY_INDEX + 1),
            None,
        ),
        ("daily", 110, 2, date_for_day(0), date_for_day(69), None),
        ("features", 42 + 12, 2, date_for_day(28), date_for_day(69), None),
        ("train", 7, 1, date_for_day(34), date_for_day(40), date_for_day(40)),
        ("holdout", 28, 1, date_for_day(41), date_for_day(68), date_for_day(40)),
    ]
    assert_rows(
        query("panel_counts", [*sales, ("S9", None, None, 1, 2.0, 0, at(0))]), expected
    )


def test_pos_quality_profile(query):
    sales = [
        make_sale_row(0, 1),
        make_sale_row(0, 1, late=2),
        make_sale_row(1, 0, sku=None, price=None),
        make_sale_row(AS_OF_DAY_INDEX, -1, promo=None, hour=23),
    ]
    sales += [
        make_sale_row(AS_OF_DAY_INDEX + 1, 1, hour=0),
        *[(None, "K1", None, None, 2.0, 0, at(9))] * 3,
    ]
    expected = [
        ("S1", 5, 1, 1, 0, 0, 1, 1, 1, 1, 1),
        (None, 3, 2, 0, 3, 3, 0, 0, 0, 0, 0),
    ]
    assert_rows(query("pos_quality_profile", sales), expected)


def test_sales_arrival_curve(query):
    sales = [make_sale_row(0, 1, late=delay) for delay in (-3, 0, 1, 5)] + [
        make_sale_row(0, None, store=None),
        make_sale_row(AS_OF_DAY_INDEX + 1, 1),
    ]
    expected = [("S1", 0, 2, 0.5), ("S1", 1, 1, 0.75), ("S1", 5, 1, 1), (None, 1, 1, 1)]
    assert_rows(query("sales_arrival_curve", sales), expected)


def test_series_coverage(query):
    sales = [
        make_sale_row(0, 6),
        make_sale_row(2, 3),
        make_sale_row(2, -3),
        make_sale_row(4, None),
        make_sale_row(6, -3),
        make_sale_row(9, None),
        make_sale_row(3, 5, sku="K2"),
    ]
    expected = [
        ("S1", "K1", date_for_day(0), date_for_day(6), 3, 4, 3, 1, 1),
        ("S1", "K2", date_for_day(3), date_for_day(3), 1, 0, 0, 0, 5),
    ]
    assert_rows(
        query("series_coverage", [*sales, make_sale_row(0, 1, sku=None)]), expected
    )


def test_assortment_coverage(query):
    series_lengths = {
        ("S1", "K1"): 208,
        ("S1", "K2"): 207,
        ("S2", "K1"): 29,
        ("S2", "K2"): 28,
        (None, "K1"): 50,
    }
    sales = [
        make_sale_row(AS_OF_DAY_INDEX - t, 1, *series_key)
        for series_key, length in series_lengths.items()
        for t in range(length)
    ]
    expected = [
        ("store", "S1", 2, 2, 1, 415, 415, 208),
        ("store", "S2", 3, 1, 0, 57, 29, 0),
        ("sku", "K1", 2, 2, 1, 237, 237, 208),
        ("sku", "K2", 2, 1, 0, 235, 207, 0),
        ("sku", "K3", 1, 0, 0, 0, 0, 0),
    ]
    assert_rows(
        query("assortment_coverage", [*sales, make_sale_row(0, None, "S2", "K3")]),
        expected,
    )


def test_weekly_seasonality(query):
    sales = [
        make_sale_row(5, 8),
        make_sale_row(12, 0),
        make_sale_row(19, None),
        make_sale_row(11, -2),
        make_sale_row(5, 0, sku="K2"),
    ]
    expected = [
        ("S1", "K1", 1, 2, 4, 2),
        ("S1", "K1", 7, 1, -2, -1),
        ("S1", "K2", 1, 1, 0, None),
    ]
    assert_rows(query("weekly_seasonality", sales), expected)


def test_yearly_seasonality(query):
    june = AS_OF_DAY_INDEX
    previous_june = AS_OF_DAY_INDEX - 365
    may = AS_OF_DAY_INDEX - 30
    sales = [
        make_sale_row(june, 1),
        make_sale_row(previous_june, 2),
        make_sale_row(may, 9),
        make_sale_row(june, 20, store="S2"),
        make_sale_row(may, -1, sku="K2"),
    ]
    expected = [
        ("K1", 6, 3, 23, 4 + 4 + 20, 23 / 28),
        ("K1", 5, 1, 9, 4, 2.25),
        ("K2", 5, 1, -1, -1, None),
    ]
    assert_rows(query("yearly_seasonality", sales), expected)


def test_demand_outliers(query):
    units_by_sku = {"K1": [5, 5, 5, 5, 11, 11.5, -2], "K2": [8, 10, 14, 33]}
    sales = [
        make_sale_row(t, value, sku=sku)
        for sku, values in units_by_sku.items()
        for t, value in enumerate(values)
    ]
    expected = [
        ("K1", date_for_day(5), 11.5, 5, 0, 6.5),
        ("K1", date_for_day(6), -2, 5, 0, -7),
        ("K2", date_for_day(3), 33, 12, 3, 7),
    ]
    assert_rows(query("demand_outliers", sales).drop("store_id"), expected)


def test_holiday_lift(query):
    holidays = [
        (date_for_day(10), "Spring"),
        (date_for_day(30), "Fair"),
        (date_for_day(37), "Feast"),
    ]
    sales = [
        make_sale_row(t, units)
        for t, units in {
            3: 2,
            9: 99,
            10: 9,
            17: 4,
            23: 5,
            30: 20,
            37: 50,
            44: None,
        }.items()
    ]
    sales += [
        make_sale_row(10, 3, store="S2"),
        make_sale_row(17, 1, store="S2"),
        make_sale_row(3, 0, sku="K2"),
        make_sale_row(10, 1, sku="K2"),
    ]
    expected = [
        ("K1", "Spring", 2, 12, 3 + 1, 3),
        ("K1", "Fair", 1, 20, 5, 4),
        ("K2", "Spring", 1, 1, 0, None),
    ]
    assert_rows(query("holiday_lift", sales, us_holidays=holidays), expected)


def test_promo_lift(query):
    sales = [
        make_sale_row(0, 9, promo=1, price=1),
        make_sale_row(1, 3, promo=2, price=None),
        make_sale_row(2, 2, price=4),
        make_sale_row(3, None),
    ]
    sales += [
        make_sale_row(4, 99, promo=None),
        make_sale_row(5, 99, promo=-1),
        make_sale_row(0, 1, sku="K3"),
    ]
    sales += [
        make_sale_row(0, 5, sku="K2", promo=1),
        make_sale_row(1, 0, sku="K2", price=0),
    ]
    expected = [("S1", "K1", 2, 1, 6, 2, 3, 0.25), ("S1", "K2", 1, 1, 5, 0, None, None)]
    assert_rows(query("promo_lift", sales), expected)


def test_stockout_masked_features(query):
    # Days 26 to 28 are a stockout. The zero-sales run on days 10 and 11 is too short to qualify.
    sales = [make_sale_row(t, 0 if t in (10, 11, 26, 27, 28) else 6) for t in range(30)]
    expected = [
        ("S1", "K1", date_for_day(28), True, 4, 6 * 23 / 27, 6, 6 * 23 / 25),
        ("S1", "K1", date_for_day(29), False, 3, 6 * 22 / 27, 6, 6 * 22 / 24),
    ]
    assert_rows(query("stockout_masked_features", sales), expected)
