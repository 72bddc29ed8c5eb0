import math
from datetime import date

import pytest
from pyspark.sql.functions import avg, count

from shelfcast.operators import labels, splits
from shelfcast.operators.features import OFFLINE, feature_table
from shelfcast.plans import feature_jobs
from shelfcast.plans.feature_jobs import build_frames
from shelfcast.schema import FEATURE_TABLE_SCHEMA, LABEL, MODEL_FEATURES, SERIES_KEYS
from shelfcast.sources.synthetic import generate_synthetic_panel
from tests.support import (
    assert_same_rows,
    column,
    day,
    frame,
    series,
    inject_failure_once,
)


@pytest.mark.parametrize(
    ("label", "horizon", "expected"),
    [
        (labels.partial_forward_label, 3, [9, 12, 15, 18, 21, 24, 27, 19, 10, None]),
        (labels.forward_label, 3, [9, 12, 15, 18, 21, 24, 27, None, None, None]),
        (labels.placeholder_label, 3, [None, None, 9, 12, 15, 18, 21, 24, 27, None]),
        (labels.placeholder_label, 1, [2, 3, 4, 5, 6, 7, 8, 9, 10, None]),
    ],
)
def test_labels_for_linearly_increasing_series(spark, label, horizon, expected):
    assert (
        column(series(spark, range(1, 11)).withColumn(LABEL, label(horizon)), LABEL)
        == expected
    )


def test_null_units_propagate_to_complete_label_but_not_partial_label(spark):
    label_exprs = {
        "partial": labels.partial_forward_label(2),
        "complete": labels.forward_label(2),
    }
    labelled_df = series(spark, [1, 2, None, 4, 5]).withColumns(label_exprs)
    assert column(labelled_df, "partial") == [2, 4, 9, 5, None]
    assert column(labelled_df, "complete") == [None, None, 9, None, None]


@pytest.fixture
def uneven_series(spark):
    """Return three series: one full-length, one ending within the holdout period and one ending before it."""
    return (
        series(spark, [1] * 40)
        .union(series(spark, [2] * 33, sku="K2"))
        .union(series(spark, [3] * 12, sku="K3"))
    )


def test_split_uses_global_cutoff_for_all_series(uneven_series):
    split = splits.split_by_date(uneven_series, 10)
    assert split.cutoff == day(29)
    assert dict(split.holdout.groupBy("sku_id").count().collect()) == {
        "K1": 10,
        "K2": 3,
    }
    assert_same_rows(splits.extract_holdout(uneven_series, 10), split.holdout)


def test_build_frames_overwrites_train_and_holdout_partitions(
    spark, uneven_series, tmp_path
):
    build_frames(uneven_series, str(tmp_path), labels.placeholder_label)
    frames = build_frames(uneven_series, str(tmp_path), horizon=2, holdout_days=10)
    expected = splits.split_by_date(
        labels.labelled(uneven_series, labels.forward_label, 2), 10
    )
    assert frames.cutoff == expected.cutoff
    assert_same_rows(spark.read.parquet(str(tmp_path / "split=train")), expected.train)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "split=holdout")), expected.holdout
    )


def test_failure_before_computing_cutoff_preserves_existing_frames(
    spark, uneven_series, tmp_path, monkeypatch
):
    build_frames(uneven_series, str(tmp_path))
    existing_files = set(tmp_path.rglob("*.parquet"))
    inject_failure_once(monkeypatch, feature_jobs, "split_by_date", lambda *_: True)
    with pytest.raises(InterruptedError):
        build_frames(uneven_series, str(tmp_path), holdout_days=10)
    assert set(tmp_path.rglob("*.parquet")) == existing_files


def test_frames_without_labels_are_empty_but_readable(spark, tmp_path):
    frames = build_frames(series(spark, [1, 2]), str(tmp_path))
    assert (frames.cutoff, frames.marked.count()) == (None, 0)
    assert LABEL in spark.read.parquet(str(tmp_path / "split=train")).columns


def test_synthetic_features_are_complete_and_deterministic(spark):
    features_df = feature_table(
        generate_synthetic_panel(spark, 2, 2, 220, seed=7), OFFLINE
    )
    assert features_df.dtypes == list(FEATURE_TABLE_SCHEMA.items())
    assert features_df.dropna().count() == 768
    assert set(features_df.select(*SERIES_KEYS).collect()) == {
        (store, sku) for store in ("S00", "S01") for sku in ("K000", "K001")
    }
    assert_same_rows(
        generate_synthetic_panel(spark, seed=7),
        generate_synthetic_panel(spark, seed=7).repartition(3),
    )
    assert (
        generate_synthetic_panel(spark, seed=7)
        .exceptAll(generate_synthetic_panel(spark, seed=8))
        .count()
        > 6000
    )


def test_synthetic_promotions_increase_demand_and_reduce_prices(spark):
    promo_groups = generate_synthetic_panel(spark, 10, 10).groupBy("promo_touches")
    regular, promo = (
        promo_groups.agg(count("*"), avg("units"), avg("avg_price"))
        .orderBy("promo_touches")
        .collect()
    )
    assert [promo[i] / regular[i] for i in (1, 2, 3)] == pytest.approx(
        [0.08 / 0.92, 1.48, 0.85], rel=0.05
    )


@pytest.mark.parametrize(
    ("label", "n_train", "cutoff"),
    [
        (labels.placeholder_label, 5724, date(2022, 5, 26)),
        (labels.forward_label, 5724, date(2022, 5, 20)),
        (labels.partial_forward_label, 5796, date(2022, 5, 26)),
    ],
)
def test_split_sizes_for_default_synthetic_panel(spark, label, n_train, cutoff):
    features_df = feature_table(generate_synthetic_panel(spark), OFFLINE)
    split = splits.split_by_date(labels.labelled(features_df, label))
    assert (
        features_df.count(),
        split.train.count(),
        split.holdout.count(),
        split.cutoff,
    ) == (6144, n_train, 336, cutoff)


def make_training_df(spark, targets):
    schema = dict.fromkeys([*MODEL_FEATURES, LABEL], "double")
    return frame(
        spark, schema, ([None] * len(MODEL_FEATURES) + [target] for target in targets)
    )
