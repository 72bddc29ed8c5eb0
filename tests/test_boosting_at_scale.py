"""Tests for large-table training optimizations, which must not change the fitted trees."""

import gc
import pickle
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from shelfcast.models import explain
from shelfcast.models.trees import TreeArrays
from shelfcast.operators.features import feature_table
from shelfcast.schema import LABEL, MODEL_FEATURES
from shelfcast.sources import files
from tests.support import column, frame, series, make_decision_stump

N_ROWS = 3000


@pytest.fixture(scope="module")
def values():
    return (
        np.random.default_rng(0)
        .integers(0, 40, (len(MODEL_FEATURES), N_ROWS))
        .astype(float)
    )


@pytest.fixture(scope="module")
def rows(spark, values):
    columns = {
        **dict(zip(MODEL_FEATURES, values)),
        LABEL: values[0] * values[4] + values[6],
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(1)


def test_node_audit_skips_per_row_traversal_for_shallow_model(spark, monkeypatch):
    monkeypatch.setattr(TreeArrays, "paths", None)
    train_df = frame(
        spark,
        {"units_lag_1": "double", LABEL: "double"},
        [(4, 10), (5, 20), (6, 40), (None, 50)],
    )
    train_df = train_df.withColumns(
        {name: lit(0) for name in MODEL_FEATURES if name != "units_lag_1"}
    )
    audit_df = (
        explain.node_audit(make_decision_stump(spark), train_df)
        .orderBy("node")
        .select("n_rows", "mean_residual", "gain")
    )
    assert list(map(tuple, audit_df.collect())) == [
        (4, 30, 800),
        (1, 10, None),
        (2, 30, None),
        (1, 50, None),
    ]
