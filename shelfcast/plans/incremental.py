"""Incremental jobs that maintain stored tables. Each job is idempotent and safe to rerun after an interruption."""

import uuid
from datetime import date, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    dense_rank,
    desc,
    lag,
    lit,
    size,
    when,
)

from shelfcast.functions import windows
from shelfcast.functions.calendar import timestamp_ntz_literal
from shelfcast.functions.numeric import differs
from shelfcast.operators import forecast_runs, panel
from shelfcast.operators.features import LAGS, feature_table
from shelfcast.operators.frames import overlay, null_safe_join_condition
from shelfcast.schema import (
    FEATURE_TABLE_SCHEMA,
    FORECAST_RUNS_SCHEMA,
    LOOKBACK_DAYS,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    SERIES_DAY_SCHEMA,
    Schema,
)
from shelfcast.sources.batch_log import BatchLog
from shelfcast.sources.merged_table import MergedTable, month_partition
from shelfcast.sources.staging import scratch_scope, stage, stage_and_observe

STORED_PANEL: Schema = {
    **SERIES_DAY_SCHEMA,
    **panel.TOTALS_SCHEMA,
    "first_load": "int",
    "last_load": "int",
}

# ``reaches_back`` is the date of a row's longest lag. The row expires when that date leaves the lookback window.
STORED_FEATURES: Schema = {
    **FEATURE_TABLE_SCHEMA,
    "reaches_back": "date",
    "batch": "int",
    "is_deleted": "boolean",
}

# A refresh first scans this many days for lag history, and reads older data only for series that need more rows.
RECENT_DAYS = 90


def _merge_loads(stored: DataFrame, totals: DataFrame) -> DataFrame:
    load_range_aggs = [
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    ]
    return panel.merge_totals(stored.unionByName(totals), *load_range_aggs)


def _filter_loaded_before(sales: DataFrame, cutoff: datetime | None) -> DataFrame:
    return (
        sales.filter(col("loaded_at") < timestamp_ntz_literal(cutoff))
        if cutoff
        else sales
    )


class StoredPanel:
    """The daily panel for all sale dates, stored as additive totals so each load writes only its own delta."""

    def __init__(self, spark: SparkSession, root: str):
        self.log = BatchLog(
            MergedTable(spark, root, STORED_PANEL, month_partition("ds")),
            _merge_loads,
            first_is_combined=True,
        )

    def merge(self, sales: DataFrame, load_id: int, note: str | None = None) -> None:
        """Merge the next load's sales into the panel, skipping a load that has already been applied."""
        totals = panel.aggregate_daily_totals_autosized(
            sales.filter(col("sale_date").isNotNull())
        )
        self.log.append(
            totals.withColumns({"first_load": lit(load_id), "last_load": lit(load_id)}),
            load_id,
            note,
        )

    def catch_up(
        self, loaded_sales: DataFrame, loaded_before: datetime | None = None
    ) -> None:
        """Ingest rows from the last watermark up to the optional, exclusive ``loaded_before`` cutoff as one load.

        Each load records a watermark, so ``loaded_at`` must be the row's actual arrival time.
        Incremental loads are small, so they are staged in one scan. The initial load reads the source directly.
        """
        self.log.recover()
        watermark = (
            datetime.fromisoformat(note) if (note := self.log.last_note()) else None
        )
        if watermark and loaded_before and loaded_before <= watermark:
            return
        new_sales = _filter_loaded_before(loaded_sales, loaded_before)
        max_loaded_at_expr = F.max("loaded_at").cast("string")
        with scratch_scope(new_sales.sparkSession):
            if watermark:
                unprocessed = new_sales.filter(
                    col("loaded_at") >= timestamp_ntz_literal(watermark)
                )
                new_sales, max_loaded_at = stage_and_observe(
                    unprocessed, "new-sales", max_loaded_at_expr
                )
            else:
                max_loaded_at = (
                    None
                    if loaded_before
                    else new_sales.agg(max_loaded_at_expr).first()[0]
                )
            if loaded_before is None and max_loaded_at:
                loaded_before = datetime.fromisoformat(max_loaded_at) + timedelta(
                    microseconds=1
                )
            if loaded_before:
                self.merge(
                    _filter_loaded_before(new_sales, loaded_before),
                    self.log.count(),
                    loaded_before.isoformat(),
                )

    def totals(self) -> DataFrame:
        """Return the stored partial totals, which may include multiple rows per series and day."""
        return DataFrame.unionByName(*self.log.parts())

    def read(self, *extra: str) -> DataFrame:
        """Read the panel, optionally including ``n_rows``, ``first_load`` and ``last_load``."""
        return panel.panel_from_totals(self.log.read(), *extra)


class StoredForecasts:
    """A table of the latest baseline forecast for each series and day."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = MergedTable(
            spark, root, forecast_runs.MERGED_RUNS, month_partition("ds")
        )

    def merge(self, forecasts: DataFrame) -> None:
        """Upsert forecasts from one or more runs, which may arrive in any order."""
        self._table.merge(
            f"runs-{uuid.uuid4().hex}", forecasts, forecast_runs.merge_runs
        )

    def read(self) -> DataFrame:
        """Read the forecasts with the number of runs that covered each series and day."""
        return self._table.read().select(
            *FORECAST_RUNS_SCHEMA, size("runs").cast("bigint").alias("n_runs")
        )


def _diff_features(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows that differ between two feature tables. Deleted rows retain their old values.

    ``change_type`` is null when only ``reaches_back`` changed and the feature values are the same.
    """
    joined = old.alias("old").join(
        new.alias("new"),
        null_safe_join_condition("old", "new", SERIES_DAY_KEYS),
        "full",
    )
    value_columns = (
        name for name in FEATURE_TABLE_SCHEMA if name not in SERIES_DAY_KEYS
    )
    values_changed = reduce(
        or_, (differs(col(f"old.{name}"), col(f"new.{name}")) for name in value_columns)
    )
    is_deleted = col("new.ds").isNull()
    lag_date_changed = col("old.reaches_back") != col("new.reaches_back")
    change_type = (
        when(is_deleted, "delete")
        .when(col("old.ds").isNull(), "insert")
        .when(values_changed, "update")
    )
    output_columns = (
        when(is_deleted, col(f"old.{name}")).otherwise(col(f"new.{name}")).alias(name)
        for name in FEATURE_TABLE_SCHEMA
    )
    changed_rows = joined.filter(change_type.isNotNull() | lag_date_changed)
    return changed_rows.select(
        *output_columns, "new.reaches_back", change_type.alias("change_type")
    )


def _build_panel_from_totals(totals: DataFrame, n_rows: int) -> DataFrame:
    """Aggregate ``n_rows`` partial totals into a panel, partitioned and sorted for per-series window functions."""
    daily_panel = panel.panel_from_totals(
        panel.merge_totals(panel.repartition_by_series(totals, n_rows))
    )
    return daily_panel.sortWithinPartitions(windows.series_day_sort_key())


def _build_features_from_panel(days: DataFrame) -> DataFrame:
    return feature_table(
        days.withColumn(
            "reaches_back", lag("ds", max(LAGS)).over(windows.ordered_series_window())
        )
    )


def _filter_to_affected_series(
    rows: DataFrame, affected_series: DataFrame, *conditions: Column
) -> DataFrame:
    """Return the rows of affected series that match ``conditions``, adding each series' ``since`` date."""
    joined = rows.alias("rows").join(
        affected_series.alias("touched"),
        [*null_safe_join_condition("rows", "touched", SERIES_KEYS), *conditions],
    )
    return joined.select("rows.*", "since")


def _get_days_to_recompute(
    totals: DataFrame, affected_series: DataFrame, recent_start: date
) -> DataFrame:
    """Return each affected series' panel from ``since`` onward, plus at least ``max(LAGS)`` prior rows if available."""
    is_before_change = col("ds") < col("since")
    recent = _filter_to_affected_series(
        totals.filter(col("ds") >= recent_start), affected_series
    )
    recent, n_recent = stage_and_observe(recent, "recent-totals", count("*"))
    history_counts = (
        recent.filter(is_before_change)
        .groupBy(*SERIES_KEYS)
        .agg(count_distinct("ds").alias("n_days"))
    )
    history_counts = history_counts.filter(col("n_days") >= max(LAGS)).alias("supplied")
    short_history_series = affected_series.alias("touched").join(
        history_counts,
        null_safe_join_condition("touched", "supplied", SERIES_KEYS),
        "left_anti",
    )

    older = _filter_to_affected_series(
        totals.filter(col("ds") < recent_start),
        stage(short_history_series, "series-lacking-rows"),
    )
    recency_rank = dense_rank().over(
        Window.partitionBy(*SERIES_KEYS, is_before_change).orderBy(desc("ds"))
    )
    required_older = older.withColumn("rows_back", recency_rank).filter(
        ~is_before_change | (col("rows_back") <= max(LAGS))
    )
    required_older, n_older = stage_and_observe(
        required_older.drop("rows_back"), "older-totals", count("*")
    )
    return _build_panel_from_totals(
        recent.unionByName(required_older), n_recent + n_older
    )


def _apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return overlay(stored, changes, SERIES_DAY_KEYS).filter(~col("is_deleted"))


class StoredFeatures:
    """The feature table, its source daily panel, and a checkpoint of the as-of date and loads processed.

    A refresh reads only new sales, recomputes window functions only around the affected dates, and writes only
    changed rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.panel = StoredPanel(spark, f"{root}/panel")
        table = MergedTable(
            spark, f"{root}/features", STORED_FEATURES, month_partition("ds")
        )
        self.log = BatchLog(table, _apply_changes, first_is_combined=True)

    def create(
        self,
        loaded_sales: DataFrame,
        as_of: date,
        loaded_before: datetime | None = None,
    ) -> None:
        """Run the initial load of the table. Subsequent calls are no-ops."""
        if not self.log.count():
            self.panel.catch_up(loaded_sales, loaded_before)
            daily_panel = panel.partition_stored_for_series_windows(
                panel.filter_days_to_lookback(self.panel.read(), as_of)
            )
            self._append(_build_features_from_panel(daily_panel), lit(False), as_of)

    def refresh(
        self,
        loaded_sales: DataFrame,
        as_of: date,
        loaded_before: datetime | None = None,
    ) -> DataFrame:
        """Update the table to match a full rebuild for any ``as_of``, and return the changed rows."""
        self.log.recover()
        self.panel.catch_up(loaded_sales, loaded_before)
        totals = panel.filter_days_to_lookback(self.panel.totals(), as_of)
        checkpoint = self.log.last_note()
        if checkpoint and checkpoint["as_of"] <= as_of.isoformat():
            old, new = self._rows_affected(
                totals,
                as_of,
                date.fromisoformat(checkpoint["as_of"]),
                checkpoint["loads"],
            )
        else:
            old = self.log.read()
            new = _build_features_from_panel(
                _build_panel_from_totals(totals, totals.count())
            )
        changes = stage(_diff_features(old, new), "feature-changes")
        self._append(changes, col("change_type").eqNullSafe("delete"), as_of)
        return changes.filter(col("change_type").isNotNull()).drop("reaches_back")

    def read(self) -> DataFrame:
        """Read the stored feature table."""
        return self.log.read().select(*FEATURE_TABLE_SCHEMA)

    def _rows_affected(
        self, totals: DataFrame, as_of: date, stored_as_of: date, n_stored_loads: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return (stored, recomputed) rows from each series' first changed date onward; stored includes expired rows."""
        unprocessed = totals.filter(
            (col("last_load") >= n_stored_loads) | (col("ds") > stored_as_of)
        )
        affected_series = stage(
            unprocessed.groupBy(*SERIES_KEYS).agg(F.min("ds").alias("since")),
            "touched-series",
        )
        recent_start = as_of - timedelta(RECENT_DAYS)
        is_affected = col("ds") >= col("since")
        backfill_series = stage(
            affected_series.filter(col("since") < recent_start),
            "series-changed-long-ago",
        )

        stored = self.log.read()
        is_expired = col("reaches_back") < as_of - timedelta(LOOKBACK_DAYS)
        recent = _filter_to_affected_series(
            stored.filter(~is_expired & (col("ds") >= recent_start)),
            affected_series,
            is_affected,
        )
        older = _filter_to_affected_series(
            stored.filter(~is_expired & (col("ds") < recent_start)),
            backfill_series,
            is_affected,
        )
        old = (
            recent.unionByName(older)
            .drop("since")
            .unionByName(stored.filter(is_expired))
        )
        return old, _filter_to_affected_series(
            _build_features_from_panel(
                _get_days_to_recompute(totals, affected_series, recent_start)
            ),
            affected_series,
            is_affected,
        )

    def _append(self, rows: DataFrame, is_deleted: Column, as_of: date) -> None:
        batch_id = self.log.count()
        checkpoint = {"as_of": as_of.isoformat(), "loads": self.panel.log.count()}
        self.log.append(
            rows.withColumns({"batch": lit(batch_id), "is_deleted": is_deleted}),
            batch_id,
            checkpoint,
        )
