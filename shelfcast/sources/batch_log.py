"""A merge-on-read table whose append cost is proportional to the batch size."""

import json
from bisect import bisect_left
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from shelfcast.schema import to_ddl
from shelfcast.sources import files
from shelfcast.sources.merged_table import MergeFunction, MergedTable
from shelfcast.sources.sinks import overwrite_parquet
from shelfcast.sources.tables import create_summary_frame


@dataclass(frozen=True)
class BatchLog:
    """A log of batches, with consecutive IDs from 0, that are stored alongside a base table and merged on read.

    Every ``compact_every``-th batch is compacted into the base table along with the pending batches, whose folders
    are then reused. A batch is committed once its commit file is written, so appends are idempotent. Concurrent
    writers are not supported, and ``compact_every`` must not change between runs.

    Set ``first_is_combined`` only if combining the first batch with an empty table would leave the batch unchanged.
    """

    table: MergedTable
    combine: MergeFunction
    compact_every: int = 16
    first_is_combined: bool = False

    def count(self) -> int:
        """Count committed batches using exponential search, since the cost of a listing would grow with the log."""
        upper_bound = 1
        while self._has(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda batch_id: not self._has(batch_id),
        )

    def last_note(self) -> Any:
        """Return the latest batch's commit metadata, or None if the log is empty."""
        batch_count = self.count()
        return (
            json.loads(
                files.read_text(self.table.spark, self._note_file(batch_count - 1))
            )
            if batch_count
            else None
        )

    def recover(self) -> None:
        """Complete an interrupted compaction. Writers must call this before reading."""
        self.table.recover()
        if self.table.has(f"batch-{(batch_id := self.count())}"):
            self._commit(
                batch_id, files.read_text(self.table.spark, self._note_file("merging"))
            )

    def append(self, df: DataFrame, batch_id: int, note: Any = None) -> None:
        """Append a batch with ``note`` as its commit metadata, unless it is already committed."""
        self.recover()
        if self._has(batch_id):
            return
        if batch_id and not self._has(batch_id - 1):
            raise ValueError(f"batch {batch_id} cannot follow {self.count()} batches")
        df = df.select(*self.table.schema)
        if batch_id % self.compact_every:
            overwrite_parquet(df, self._folder(batch_id))
        else:
            files.write_text(
                self.table.spark, self._note_file("merging"), json.dumps(note)
            )
            merge_fn = (
                DataFrame.unionByName
                if self.first_is_combined and not batch_id
                else self.combine
            )
            self.table.merge(
                f"batch-{batch_id}",
                df.unionByName(self._waiting()) if batch_id else df,
                merge_fn,
            )
        self._commit(batch_id, json.dumps(note))

    def parts(self, partitions: list[int] | None = None) -> tuple[DataFrame, DataFrame]:
        """Return the base and pending rows, optionally limited to ``partitions``, for filtering before a merge."""
        pending_df = self._waiting()
        if partitions is not None:
            pending_df = pending_df.filter(self.table.partition.isin(partitions))
        return self.table.read(partitions), pending_df

    def read(self) -> DataFrame:
        """Return the base table merged with the pending batches, or as stored if none are pending."""
        return (
            self.combine(*self.parts())
            if self._waiting_numbers()
            else self.table.read()
        )

    def _waiting_numbers(self) -> range:
        batch_count = self.count()
        if not batch_count or self.table.has(f"batch-{batch_count}"):
            return range(0)
        return range(batch_count - (batch_count - 1) % self.compact_every, batch_count)

    def _waiting(self) -> DataFrame:
        spark = self.table.spark
        schema = self.table.schema
        if not (batch_ids := self._waiting_numbers()):
            return create_summary_frame(spark, [], schema)
        return spark.read.schema(to_ddl(schema)).parquet(*map(self._folder, batch_ids))

    def _commit(self, batch_id: int, note: str) -> None:
        files.create_text_file_atomically(
            self.table.spark, self._note_file(batch_id), note
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.table.root}/waiting/{batch_id % self.compact_every}"

    def _note_file(self, name: int | str) -> str:
        return f"{self.table.root}/batches/{name}.json"

    def _has(self, batch_id: int) -> bool:
        return files.exists(self.table.spark, self._note_file(batch_id))
