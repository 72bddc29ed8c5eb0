"""Streaming results match batch results regardless of batch boundaries, input order and restarts."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.queries import streams, streams_sql
from shelfcast.streaming.requests import (
    BatchScoringJob,
    SingleScoringJob,
    HourlyTrafficJob,
)
from shelfcast.streaming.sales import ForecastErrorJob, LiveForecastJob, LivePanelJob
from tests.support import assert_same_rows, run_sql

N_BATCHES = 3

STREAMS = {
    "daily_rollup_stream": (LivePanelJob, ["pos_daily"]),
    "live_demand_forecast_stream": (LiveForecastJob, ["pos_daily"]),
    "forecast_error_stream": (ForecastErrorJob, ["pos_daily"]),
    "score_request_stream": (SingleScoringJob, ["predict_requests"]),
    "score_batch_stream": (BatchScoringJob, ["batch_requests"]),
    "request_traffic_stream": (
        HourlyTrafficJob,
        ["predict_requests", "batch_requests"],
    ),
}


def write_input_batch(
    source_dir: str, input_dir: Path, table: str, batch_index: int
) -> None:
    """Write one random split of a table to its input directory, adding duplicates of some first-batch requests."""
    rows = pq.read_table(f"{source_dir}/{table}.parquet")
    split_indices = np.array_split(
        np.random.default_rng(1).permutation(len(rows)), N_BATCHES
    )
    duplicate_indices = split_indices[0][
        : 8 if "request_id" in rows.column_names else 0
    ]
    (input_dir / f"{table}.parquet").mkdir(exist_ok=True)
    batch = pa.concat_tables(
        [rows.take(split_indices[batch_index]), rows.take(duplicate_indices)]
    )
    pq.write_table(batch, input_dir / f"{table}.parquet" / f"{batch_index}.parquet")


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_out_of_order_input_and_batch_replay(
    spark, tiny, tmp_path, monkeypatch, name
):
    job_cls, tables = STREAMS[name]
    for static_table in ("saved_models", "past_forecasts"):
        shutil.copy(f"{tiny}/{static_table}.parquet", tmp_path)

    def run_stream():
        return getattr(streams, name)(
            spark, str(tmp_path), output_dir=str(tmp_path / "state")
        )

    def process_then_fail(self, batch_df, batch_id, original_process=job_cls.process):
        original_process(self, batch_df, batch_id)
        raise InterruptedError("stopped before the batch was committed")

    for batch_index in range(N_BATCHES):
        for table in tables:
            write_input_batch(tiny, tmp_path, table, batch_index)
        if batch_index == 1:
            with monkeypatch.context() as patched, pytest.raises(
                StreamingQueryException, match="stopped before"
            ):
                patched.setattr(job_cls, "process", process_then_fail)
                run_stream()
        else:
            result = run_stream()
    assert_same_rows(result, run_sql(tiny, getattr(streams_sql, name.upper())))
