import json
import math

import pytest
from pyspark.sql.functions import col

from shelfcast.functions.metrics import error_metrics
from shelfcast.operators import evaluation
from shelfcast.operators.features import feature_table
from shelfcast.operators.labels import forward_label, labelled
from shelfcast.schema import FORECAST_RUNS_SCHEMA, LABEL
from tests.support import frame, series, make_decision_stump

NAN = math.nan


@pytest.mark.parametrize(
    ("y", "yhat", "expected"),
    [
        (
            [10, 20, 30],
            [10, 20, 30],
            {"mae": 0, "rmse": 0, "wmape": 0, "mape": 0, "bias": 0},
        ),
        ([10, 20], [12, 18], {"wmape": 4 / 30, "bias": 0}),
        ([10, 20], [12, 22], {"bias": 4 / 30}),
        ([10, 20], [8, 18], {"bias": -4 / 30}),
        ([100, 200], [110, 180], {"mape": 0.1}),
        ([-10, 10], [0, 0], {"wmape": 1, "bias": 0}),
        (
            [0, 0],
            [3, 4],
            {"mae": 3.5, "rmse": 12.5**0.5, "wmape": NAN, "mape": 3.5, "bias": NAN},
        ),
        (
            [1, 2],
            [1, None],
            {"mae": NAN, "rmse": NAN, "wmape": NAN, "mape": NAN, "bias": NAN},
        ),
        (
            [],
            [],
            {"mae": None, "rmse": None, "wmape": None, "mape": None, "bias": None},
        ),
    ],
)
def test_error_metrics(spark, y, yhat, expected):
    predictions_df = frame(spark, {"y": "double", "yhat": "double"}, zip(y, yhat))
    metrics = predictions_df.agg(
        *error_metrics(col("y"), col("yhat"), expected)
    ).first()
    assert metrics.asDict() == pytest.approx(expected, nan_ok=True)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        pytest.param([(100, 135, None)], (1, 0.35, NAN, True), id="at the threshold"),
        pytest.param(
            [(100, 136, 100)], (1, 0.36, 0, False), id="a good baseline does not help"
        ),
        pytest.param(
            [(10, 10, 5), (90, 90, None)],
            (2, 0, 0.05, True),
            id="baseline over all demand",
        ),
        pytest.param(
            [(0, 3, None), (0, 4, None)], (2, 7e9, NAN, False), id="no demand"
        ),
        pytest.param(
            [(10, 10, None), (10, None, None)],
            (2, NAN, NAN, False),
            id="a missing prediction",
        ),
        pytest.param([], (0, NAN, NAN, False), id="empty holdout"),
    ],
)
def test_quality_gate(spark, rows, expected):
    predictions_df = frame(
        spark,
        dict.fromkeys([LABEL, evaluation.BOOSTED, evaluation.BASELINE], "double"),
        rows,
    )
    assert tuple(evaluation.gate(predictions_df).first()) == pytest.approx(
        expected, nan_ok=True
    )


@pytest.fixture
def steady_sales(spark):
    """Return feature rows with a label of 7, for which the decision stump predicts 1."""
    return labelled(feature_table(series(spark, [1] * 50)), forward_label)
