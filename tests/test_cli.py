import json

import pytest

from shelfcast.cli import main
from shelfcast.models.registry import Registry
from shelfcast.models.trees import ModelNotFoundError
from shelfcast.schema import MODELS_SCHEMA
from tests.support import assert_same_rows, column, frame, make_model_row


@pytest.fixture
def shelfcast(spark, tiny, tmp_path):
    """Return a CLI runner that expands the ``{out}``, ``{data}`` and ``{brief}`` path placeholders."""
    overrides_path = tmp_path / "brief.json"
    overrides_path.write_text(
        '{"n_estimators": 4, "max_depth": 5, "learning_rate": 0.5}'
    )
    return lambda command: main(
        [
            arg.format(out=tmp_path, data=tiny, brief=overrides_path)
            for arg in command.split()
        ]
    )


def test_commands_run_end_to_end_from_sample_data_to_report(shelfcast, tmp_path):
    shelfcast("sample {out}/features --days 300")
    shelfcast("frames {out}/features {out}/frames")
    shelfcast("train {out}/frames {out}/model --overrides {brief}")
    shelfcast(
        "baseline {out}/features {out}/forecast --holidays {data}/us_holidays.parquet"
    )
    shelfcast("report {out}/frames {out}/model {out}/forecast {out}/report.json")
    assert json.loads((tmp_path / "report.json").read_text())["boosted"]["wmape"] < 0.35
    shelfcast(
        "gate {out}/frames/split=holdout {out}/model {out}/forecast {out}/gate.json --threshold 0.001"
    )
    assert json.loads((tmp_path / "gate.json").read_text())["passed"] is False


def test_backfill_with_all_sales_loaded_matches_feature_build(
    spark, shelfcast, tmp_path
):
    shelfcast("features {data}/pos_daily.parquet {out}/built --as-of 2024-06-30")
    shelfcast(
        "backfill {data}/pos_daily.parquet {out}/backfilled --as-of 2024-06-30 --loaded-before 2030-01-01"
    )
    assert_same_rows(
        *(spark.read.parquet(str(tmp_path / name)) for name in ("built", "backfilled"))
    )


def test_full_pipeline_registers_model_under_given_name(spark, shelfcast, tmp_path):
    path_args = "{data}/pos_daily.parquet {out}/features {out}/run {out}/registry"
    shelfcast(
        f"run {path_args} --as-of 2025-06-30 --overrides {{brief}} --model-name outlets"
    )
    assert Registry(spark, str(tmp_path / "registry")).models().first()[1:3] == (
        "outlets",
        1,
    )


def test_serving_uses_pinned_version_after_rollback(spark, shelfcast, tmp_path):
    model_rows = [make_model_row(1, 1, base=10.0), make_model_row(2, 2, base=20.0)]
    Registry(spark, str(tmp_path / "registry")).adopt(
        frame(spark, MODELS_SCHEMA, model_rows)
    )
    shelfcast("serve {data}/predict_requests.parquet {out}/registry {out}/before")
    shelfcast("pin {out}/registry 1")
    shelfcast(
        "serve {data}/predict_requests.parquet {out}/registry {out}/after --files-per-batch 1"
    )
    for output_dir, yhat in {"before": 20, "after": 10}.items():
        assert set(
            column(
                spark.read.parquet(str(tmp_path / output_dir / "responses")),
                "yhat",
                "request_id",
            )
        ) == {yhat}


def test_model_lifecycle_train_gate_register_pin_and_unpin(spark, shelfcast, tmp_path):
    registry = Registry(spark, str(tmp_path / "registry"))
    holdout_path = "{out}/frames/split=holdout"
    registry.adopt(frame(spark, MODELS_SCHEMA, [make_model_row(1, 1, base=10.0)]))
    shelfcast("sample {out}/features --days 120")
    shelfcast("frames {out}/features {out}/frames")
    shelfcast("train {out}/frames {out}/model --overrides {brief}")
    shelfcast(
        f"gate {holdout_path} {{out}}/model {{data}}/past_forecasts.parquet {{out}}/gate.json"
    )
    assert json.loads((tmp_path / "gate.json").read_text())["passed"]

    register_command = f"register {holdout_path} {{out}}/model {{out}}/registry"
    steps = [
        (f"{register_command} --threshold 0.001", 1),
        ("pin {out}/registry 1", 1),
        (register_command, 1),
        ("unpin {out}/registry", 2),
        (register_command, 2),
        ("train {out}/frames {out}/model --overrides {brief}", 2),
        (register_command, 3),
    ]
    for command, expected_version in steps:
        shelfcast(command)
        assert registry.served().model_version == expected_version, command
    for command in (
        "pin {out}/registry 9",
        register_command.replace("/model", "/missing"),
    ):
        with pytest.raises(ModelNotFoundError):
            shelfcast(command)
    assert (registry.served().model_version, registry.models().count()) == (3, 3)


def test_weekly_forecast_uses_served_model(spark, shelfcast, tmp_path):
    Registry(spark, str(tmp_path / "registry")).adopt(
        frame(spark, MODELS_SCHEMA, [make_model_row(1, 1, base=10.0)])
    )
    shelfcast(
        "forecast {data}/pos_daily.parquet {out}/registry {out}/weekly --as-of 2025-06-30"
    )
    assert set(
        column(spark.read.parquet(str(tmp_path / "weekly" / "history")), "yhat")
    ) == {10}


def test_query_saves_its_result(spark, shelfcast, tmp_path):
    shelfcast("query total_units_by_day {data} --as-of 2025-01-31 --save {out}/totals")
    assert (
        str(spark.read.parquet(str(tmp_path / "totals")).agg({"ds": "max"}).first()[0])
        == "2025-01-31"
    )


def test_query_rejects_unsupported_option(shelfcast):
    with pytest.raises(SystemExit, match="does not take as_of"):
        shelfcast("query score_requests {data} --as-of 2025-01-31")
