"""Full-refresh jobs for the feature table and the train and holdout datasets."""

import uuid
from datetime import date, datetime
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, row_number

from shelfcast.functions import windows
from shelfcast.operators.features import WAREHOUSE, FeatureConvention, feature_table
from shelfcast.operators.frames import with_row_numbers
from shelfcast.operators.labels import Label, forward_label, labelled
from shelfcast.operators.panel import build_partitioned_panel, estimate_num_partitions
from shelfcast.operators.splits import Split, split_by_date
from shelfcast.schema import (
    HOLDOUT_DAYS,
    HORIZON,
    LOADED_SALES_SCHEMA,
    LOOKBACK_DAYS,
    SALES_SCHEMA,
    SERIES_KEYS,
)
from shelfcast.sources import files
from shelfcast.sources.sinks import (
    get_output_file_count,
    overwrite_parquet,
    overwrite_partitions,
    overwrite_table,
)
from shelfcast.sources.staging import scratch_scope, stage
from shelfcast.sources.tables import read_table


def _publish(
    features: DataFrame, destination: str, export_folder: str | None
) -> DataFrame:
    table = overwrite_table(features, destination, bucket_by=SERIES_KEYS)
    if export_folder:
        overwrite_parquet(table, export_folder)
    return table


def build_features(
    spark: SparkSession,
    source: str,
    as_of: date,
    destination: str,
    export_folder: str | None = None,
    convention: FeatureConvention = WAREHOUSE,
) -> DataFrame:
    """Rebuild and overwrite the feature table from raw sales, optionally export it, and return its rows.

    ``source`` and ``destination`` are catalog tables or Parquet locations. A catalog table is bucketed by series,
    so labels and baselines can be computed from it without a shuffle.
    """
    panel = build_partitioned_panel(read_table(spark, source, SALES_SCHEMA), as_of)
    return _publish(feature_table(panel, convention), destination, export_folder)


def run_feature_query(
    spark: SparkSession,
    source: str,
    as_of: date,
    loaded_before: datetime,
    destination: str,
    export_folder: str | None = None,
    sql_file: str | None = None,
) -> DataFrame:
    """Run the SQL equivalent of ``build_features`` on sales loaded before ``loaded_before``.

    ``sql_file`` defaults to the packaged ``daily_features.sql``. Values are bound as parameters, not interpolated.
    """
    default_sql_file = resources.files(__package__) / "daily_features.sql"
    query = (
        files.read_text(spark, sql_file) if sql_file else default_sql_file.read_text()
    )
    view = f"sales_{uuid.uuid4().hex}"
    read_table(spark, source, LOADED_SALES_SCHEMA).createTempView(view)
    try:
        params = {
            "as_of": as_of,
            "lookback_days": LOOKBACK_DAYS,
            "loaded_before": loaded_before.isoformat(),
        }
        return _publish(
            spark.sql(query, args={"source": view, **params}),
            destination,
            export_folder,
        )
    finally:
        spark.catalog.dropTempView(view)


def build_frames(
    features: DataFrame,
    folder: str,
    label: Label = forward_label,
    horizon: int = HORIZON,
    holdout_days: int = HOLDOUT_DAYS,
) -> Split:
    """Label the features and replace the frames in ``folder/split=train`` and ``folder/split=holdout``.

    The labelled rows are staged until the cutoff is known, so no row is ever published in the wrong part. Both
    earlier frames are cleared first. Each part is then written on its own, as a partitioned write would sort all rows.
    """
    spark = features.sparkSession
    with scratch_scope(spark):
        split = split_by_date(
            stage(labelled(features, label, horizon), "labelled"), holdout_days
        )
        overwrite_partitions(split.marked.limit(0), folder, "split", keep_others=False)
        overwrite_parquet(split.holdout, f"{folder}/split=holdout")
        overwrite_parquet(split.train, f"{folder}/split=train")
    return Split(
        spark.read.schema(split.marked.schema).parquet(folder).drop("split"),
        split.cutoff,
    )


def export_sorted_panel(panel: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with the row-numbered panel, globally sorted by store, product and day in file name order.

    Range partitioning uses both store and product, so a large store spans many partitions and a series stays in one.
    """
    series_order = [asc_nulls_last(name) for name in SERIES_KEYS]
    panel = stage(panel, "panel")
    n_files = get_output_file_count(
        panel.sparkSession, at_least=estimate_num_partitions(panel, panel.count())
    )
    sorted_panel = (
        panel.repartitionByRange(n_files, *series_order)
        .sortWithinPartitions(windows.series_day_sort_key())
        .withColumn("series_row_no", row_number().over(windows.ordered_series_window()))
        .sortWithinPartitions(*series_order, "ds")
    )
    numbered_panel = with_row_numbers(sorted_panel, "row_no")
    return overwrite_parquet(
        numbered_panel.select(*panel.columns, "row_no", "series_row_no"), folder
    )
