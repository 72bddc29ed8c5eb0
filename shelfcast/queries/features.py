"""Full and incremental builds of the daily panel, feature table, labels and training frames."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.operators import panel, stockouts
from shelfcast.operators.features import OFFLINE
from shelfcast.operators.frames import union_with_source
from shelfcast.operators.labels import (
    forward_label,
    partial_forward_label,
    placeholder_label,
)
from shelfcast.operators.validation import validation_report
from shelfcast.plans import feature_jobs
from shelfcast.plans.incremental import StoredFeatures, StoredPanel
from shelfcast.queries.snapshot import AS_OF, Snapshot
from shelfcast.schema import HOLDOUT_DAYS, HORIZON, LABEL, SERIES_DAY_KEYS
from shelfcast.sources.staging import stage
from shelfcast.sources.tables import read_daily_frame

# A day's sales are normally loaded by this time the next morning.
NIGHTLY_LOAD_DONE = time(6)


def _get_load_cutoff(as_of: date, weeks: int) -> datetime:
    return datetime.combine(as_of + timedelta(days=1, weeks=-weeks), time.min)


def daily_rollup(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Aggregate units, mean price and promotion count by store, product and day over the last two years."""
    return Snapshot(spark, data_dir, as_of).panel()


def series_date_grid(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Fill date gaps so that each series has one row per consecutive day."""
    return panel.fill_date_gaps(
        panel.partition_for_series_windows(Snapshot(spark, data_dir, as_of).observed())
    )


def series_sorted_export(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the panel sorted by store, product and day, with global and per-series row numbers."""
    snapshot = Snapshot(spark, data_dir, as_of, output_dir)
    return feature_jobs.export_sorted_panel(
        snapshot.panel(), snapshot.output("sorted_panel")
    )


def feature_table_build(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite and export the table of lag, moving-average and calendar features, and return its rows."""
    snapshot = Snapshot(spark, data_dir, as_of, output_dir)
    return feature_jobs.build_features(
        spark,
        snapshot.sales_path,
        as_of,
        snapshot.output("features"),
        snapshot.output("export"),
    )


def feature_table_offline(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write features using the offline convention: full 7- and 28-row moving averages and ISO weeks."""
    snapshot = Snapshot(spark, data_dir, as_of, output_dir)
    output_path = snapshot.output("offline_features")
    return feature_jobs.build_features(
        spark, snapshot.sales_path, as_of, output_path, convention=OFFLINE
    )


def feature_query_backfill(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2024, 12, 31),
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the feature table with the stored SQL query, using sales loaded by the morning after ``as_of``."""
    snapshot = Snapshot(spark, data_dir, as_of, output_dir)
    loaded_before = datetime.combine(as_of + timedelta(1), NIGHTLY_LOAD_DONE)
    output_path = snapshot.output("backfilled_features")
    export_path = snapshot.output("backfilled_export")
    return feature_jobs.run_feature_query(
        spark, snapshot.sales_path, as_of, loaded_before, output_path, export_path
    )


def forward_label_table(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Label each stored feature row with total units over its series' next ``horizon`` rows, allowing partial windows."""
    features_df = read_daily_frame(
        spark, Snapshot(spark, data_dir, as_of, output_dir).store_features()
    )
    return panel.partition_stored_for_series_windows(features_df).select(
        *SERIES_DAY_KEYS, partial_forward_label(horizon).alias(LABEL)
    )


def multi_horizon_labels(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    horizons: tuple[int, ...] = (1, 7, 14, 28),
) -> DataFrame:
    """Compute full-window forward labels for several replenishment horizons, sorting each series only once."""
    label_columns = (
        forward_label(horizon).alias(f"y_units_h{horizon}") for horizon in horizons
    )
    return (
        Snapshot(spark, data_dir, as_of)
        .features()
        .select(*SERIES_DAY_KEYS, *label_columns)
    )


def training_frames(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
    horizon: int = HORIZON,
    holdout_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Write train and holdout frames with the placeholder label, from the exported feature files."""
    snapshot = Snapshot(spark, data_dir, as_of, output_dir)
    features_df = panel.partition_stored_for_series_windows(
        read_daily_frame(spark, snapshot.store_features())
    )
    return feature_jobs.build_frames(
        features_df, snapshot.output("frames"), placeholder_label, horizon, holdout_days
    ).marked


def training_frames_forward(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
    horizon: int = HORIZON,
    holdout_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Write train and holdout frames with the forward label, which includes only future sales."""
    snapshot = Snapshot(spark, data_dir, as_of, output_dir)
    frames_dir = snapshot.output("forward_frames")
    return feature_jobs.build_frames(
        snapshot.features(), frames_dir, forward_label, horizon, holdout_days
    ).marked


def frame_validation(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report whether the unlabelled, partial-label and training frames are valid trainer inputs."""
    label_columns = {
        "forward": partial_forward_label(),
        "placeholder": placeholder_label(),
    }
    labelled_df = stage(
        Snapshot(spark, data_dir, as_of).features().withColumns(label_columns),
        "labelled",
    )
    frames = {
        "unlabelled": labelled_df.drop(*label_columns),
        "forward": labelled_df.withColumnRenamed("forward", LABEL),
        "training": panel.drop_null_ids(labelled_df)
        .withColumnRenamed("placeholder", LABEL)
        .filter(col(LABEL).isNotNull()),
    }
    return union_with_source(
        {name: validation_report(df) for name, df in frames.items()}, "frame"
    )


def stockout_masked_features(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute moving averages with and without stockout days, whose zero sales would bias forecasts downward."""
    return stockouts.build_stockout_masked_features(
        Snapshot(spark, data_dir, as_of).series()
    )


def daily_rollup_upsert(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Store the panel as of two weeks earlier, then upsert any later weekly loads not yet applied."""
    snapshot = Snapshot(spark, data_dir, as_of, output_dir)
    sales_df = snapshot.sales()
    stored_panel = StoredPanel(spark, snapshot.output("stored_panel"))
    for loaded_before in (_get_load_cutoff(as_of, 2), _get_load_cutoff(as_of, 1), None):
        stored_panel.catch_up(sales_df, loaded_before)
    return panel.filter_days_to_lookback(
        stored_panel.read("first_load", "last_load"), as_of
    )


def feature_table_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Store features excluding the last week's loads, refresh with those loads, and return the changed rows."""
    snapshot = Snapshot(spark, data_dir, as_of, output_dir)
    sales_df = snapshot.sales()
    stored_features = StoredFeatures(spark, snapshot.output("stored_features"))
    stored_features.create(sales_df, as_of, loaded_before=_get_load_cutoff(as_of, 1))
    return stored_features.refresh(sales_df, as_of)
