"""Prediction intervals for the tree model, calibrated on its recent residuals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    floor,
    greatest,
    isnull,
    lit,
    log2,
    map_from_arrays,
    percentile_approx,
    when,
)

from shelfcast.functions import calendar, windows
from shelfcast.models.trees import TreeModel
from shelfcast.operators.features import is_newest
from shelfcast.operators.labels import forward_label, label_end
from shelfcast.operators.panel import drop_null_ids
from shelfcast.operators.splits import split_by_date
from shelfcast.schema import HOLDOUT_DAYS, LABEL, SERIES_DAY_KEYS
from shelfcast.sources.staging import stage

MIN_BAND_ROWS = 50
CALIBRATION_DAYS = 35


def with_intervals(
    forecast_df: DataFrame, calibration_df: DataFrame, coverage: float = 0.8
) -> DataFrame:
    """Add prediction intervals for ``yhat`` using relative holdout residuals from forecasts of similar magnitude.

    Forecasts are bucketed by powers of two, so at most 1,024 buckets are collected. Buckets with too few calibration
    rows fall back to the overall quantiles. Bounds are null if ``calibration_df`` is empty.
    """
    yhat = col("yhat")
    scale = greatest(F.abs(yhat), lit(1.0))
    bucket = floor(log2(scale))
    quantiles_agg = percentile_approx(
        (col(LABEL) - yhat) / scale, [(1 - coverage) / 2, (1 + coverage) / 2]
    )
    buckets_df = (
        calibration_df.withColumn("band", bucket)
        .rollup("band")
        .agg(quantiles_agg.alias("tails"), count("*").alias("n"))
    )
    quantiles_by_bucket = dict(
        buckets_df.filter(isnull("band") | (col("n") >= MIN_BAND_ROWS))
        .drop("n")
        .collect()
    )

    quantiles = lit(quantiles_by_bucket.pop(None, None)).cast("array<double>")
    if quantiles_by_bucket:
        quantile_map = map_from_arrays(
            lit(list(quantiles_by_bucket)), lit(list(quantiles_by_bucket.values()))
        )
        quantiles = coalesce(quantile_map[bucket.cast("int")], quantiles)
    return forecast_df.withColumns(
        {
            "yhat_lower": yhat + scale * quantiles[0],
            "yhat_upper": yhat + scale * quantiles[1],
        }
    )


def _score_recent_rows(
    features_df: DataFrame, model: TreeModel, lookback_days: int
) -> DataFrame:
    """Score and stage each series' latest row and most recent labelled days in one pass over the features."""
    derived_cols = {
        LABEL: forward_label(),
        "label_end": label_end(),
        "is_newest": is_newest(),
    }
    df = drop_null_ids(features_df).withColumns(derived_cols)
    last_labelled_date = F.max(when(col(LABEL).isNotNull(), col("ds"))).over(
        windows.series_window()
    )
    df = df.withColumn(
        "is_recent", col("ds") > date_sub(last_labelled_date, lookback_days)
    ).filter("is_recent OR is_newest")
    return stage(
        df.select(
            *SERIES_DAY_KEYS,
            LABEL,
            "label_end",
            "is_newest",
            model.predict().alias("yhat")
        ),
        "scores",
    )


def next_week(features_df: DataFrame, model: TreeModel) -> DataFrame:
    """Forecast demand for the week after each series' latest feature row, with intervals calibrated on the holdout."""
    scored_df = _score_recent_rows(features_df, model, HOLDOUT_DAYS)
    version = lit(model.model_version).cast("int").alias("model_version")
    forecast_df = scored_df.filter("is_newest").select(
        *SERIES_DAY_KEYS, version, "yhat"
    )
    return with_intervals(
        forecast_df, split_by_date(scored_df.dropna(subset=LABEL)).holdout
    )


def backtest(features_df: DataFrame, model: TreeModel) -> DataFrame:
    """Return the holdout with intervals and a ``covered`` flag, calibrating on recent labels complete by the cutoff."""
    split = split_by_date(
        _score_recent_rows(features_df, model, HOLDOUT_DAYS + CALIBRATION_DAYS).dropna(
            subset=LABEL
        )
    )
    cutoff = lit(split.cutoff).cast("date")
    calibration_df = split.rows.filter(
        (col("ds") > date_sub(cutoff, CALIBRATION_DAYS)) & (col("label_end") <= cutoff)
    )
    intervals_df = with_intervals(
        split.holdout.select(*SERIES_DAY_KEYS, LABEL, "yhat"), calibration_df
    )
    return intervals_df.withColumn(
        "covered", col(LABEL).between(col("yhat_lower"), col("yhat_upper"))
    )


def compute_coverage_rates(backtest_df: DataFrame) -> dict[str, float | None]:
    """Return a backtest's interval coverage rate, ``overall`` and per week (starting on Sunday)."""
    coverage_df = backtest_df.select(
        calendar.week_start("ds").cast("string").alias("week"),
        col("covered").cast("int"),
    )
    rates = coverage_df.rollup("week").avg("covered").orderBy("week").collect()
    return {"overall": None} | {week or "overall": rate for week, rate in rates}
