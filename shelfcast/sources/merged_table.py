"""Restartable upserts into a plain partitioned Parquet table."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, month, year

from shelfcast.schema import Schema
from shelfcast.sources import files
from shelfcast.sources.sinks import overwrite_parquet, overwrite_partitions
from shelfcast.sources.tables import read_parquet, create_summary_frame

PARTITION_COLUMN = "part"

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def month_partition(date_col: Column | str) -> Column:
    """Return a YYYYMM partition value. New and late rows cluster in recent months, so merges skip older partitions."""
    return year(date_col) * 100 + month(date_col)


@dataclass(frozen=True)
class MergedTable:
    """A Parquet table under ``root/data`` that applies each change exactly once, tracked by change ID.

    A merge rewrites only the affected partitions. It stages their new contents in ``root/staged``, overwrites them
    in the table, then writes a commit marker to ``root/applied``. If a run is interrupted, the next one completes
    the merge from the staged data. Concurrent writers are not supported.

    ``partition`` is a non-null integer expression that must be valid for both existing rows and changes.
    """

    spark: SparkSession
    root: str
    schema: Schema
    partition: Column

    def read(self, partitions: list[int] | None = None) -> DataFrame:
        """Read the table, optionally limited to ``partitions``. The result is empty before the first merge."""
        if self._is_new():
            return self._empty()
        df = self._scan("data")
        return (
            df
            if partitions is None
            else df.filter(col(PARTITION_COLUMN).isin(partitions))
        ).drop(PARTITION_COLUMN)

    def has(self, change_id: str) -> bool:
        """Return whether a change has been committed."""
        return self._has_note(f"applied/{change_id}")

    def merge(
        self, change_id: str, changes_df: DataFrame, merge_fn: MergeFunction
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing rows, changes_df)``, unless already committed."""
        self.recover()
        if self._is_new():
            self._replace("data", merge_fn(self._empty(), changes_df))
            self._write_note(f"applied/{change_id}", None)
        elif not self.has(change_id):
            self._stage(change_id, changes_df, merge_fn)
            self.recover()

    def recover(self) -> None:
        """Apply and commit any staged change that has not been committed yet."""
        pending_change = (
            self._read_note("staged/_change")
            if self._has_note("staged/_change")
            else None
        )
        if pending_change is None or self.has(pending_change["change_id"]):
            return
        overwrite_partitions(
            self._scan("staged"),
            f"{self.root}/data",
            PARTITION_COLUMN,
            keep_others=True,
        )
        for partition in pending_change["partitions"]:
            # Dynamic partition overwrite skips partitions that are now empty, so clear them explicitly.
            if not files.exists(
                self.spark, f"{self.root}/staged/{PARTITION_COLUMN}={partition}"
            ):
                self._empty().write.mode("overwrite").parquet(
                    f"{self.root}/data/{PARTITION_COLUMN}={partition}"
                )
        self._write_note(
            f"applied/{pending_change['change_id']}", pending_change["partitions"]
        )

    def _stage(
        self, change_id: str, changes_df: DataFrame, merge_fn: MergeFunction
    ) -> None:
        changes_df = overwrite_parquet(changes_df, f"{self.root}/incoming")
        affected_partitions = sorted(
            changes_df.agg(collect_set(self.partition)).first()[0]
        )
        self._replace("staged", merge_fn(self.read(affected_partitions), changes_df))
        self._write_note(
            "staged/_change",
            {"change_id": change_id, "partitions": affected_partitions},
        )

    def _replace(self, folder: str, df: DataFrame) -> None:
        # Rebalancing coalesces small partitions into one file each and splits large ones across tasks.
        rebalanced_df = df.select(
            *self.schema, self.partition.alias(PARTITION_COLUMN)
        ).hint("rebalance", PARTITION_COLUMN)
        overwrite_partitions(
            rebalanced_df, f"{self.root}/{folder}", PARTITION_COLUMN, keep_others=False
        )

    def _scan(self, folder: str) -> DataFrame:
        return read_parquet(
            self.spark,
            f"{self.root}/{folder}",
            {**self.schema, PARTITION_COLUMN: "int"},
        )

    def _empty(self) -> DataFrame:
        return create_summary_frame(self.spark, [], self.schema)

    def _is_new(self) -> bool:
        return not files.has_entry_with_suffix(
            self.spark, f"{self.root}/applied", suffix=".json"
        )

    def _has_note(self, name: str) -> bool:
        return files.exists(self.spark, f"{self.root}/{name}.json")

    def _read_note(self, name: str) -> Any:
        return json.loads(files.read_text(self.spark, f"{self.root}/{name}.json"))

    def _write_note(self, name: str, metadata: Any) -> None:
        files.create_text_file_atomically(
            self.spark, f"{self.root}/{name}.json", json.dumps(metadata)
        )
