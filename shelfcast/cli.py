"""Command-line interface: ``python -m shelfcast COMMAND ...``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfcast import schema
from shelfcast.functions.request_body import BATCH, SINGLE
from shelfcast.models import boosting
from shelfcast.models.registry import Registry
from shelfcast.models.trees import load_model
from shelfcast.operators.features import OFFLINE, WAREHOUSE, feature_table
from shelfcast.operators.labels import LABELS
from shelfcast.operators.panel import partition_stored_for_series_windows
from shelfcast.plans import feature_jobs, forecast_run, model_jobs
from shelfcast.plans.weekly_forecast import WeeklyForecast
from shelfcast.queries.catalog import QUERIES
from shelfcast.session import get_session
from shelfcast.sources.sinks import overwrite_table
from shelfcast.sources.synthetic import generate_synthetic_panel
from shelfcast.sources.tables import read_daily_frame, read_stream, read_table
from shelfcast.streaming.requests import BatchScoringJob, SingleScoringJob

Arguments = argparse.Namespace


def _run_query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query over a folder of tables."""
    query = QUERIES[args.name]
    query_kwargs = {
        name: value
        for name in ("as_of", "output_dir")
        if (value := getattr(args, name))
    }
    if unsupported := sorted(
        query_kwargs.keys() - inspect.signature(query).parameters.keys()
    ):
        raise SystemExit(f"{args.name} does not take {' or '.join(unsupported)}")
    result = query(spark, args.data_dir, **query_kwargs)
    return overwrite_table(result, args.save) if args.save else result


def _build_features(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild the feature table from raw sales."""
    convention = OFFLINE if args.offline else WAREHOUSE
    return feature_jobs.build_features(
        spark, args.sales, args.as_of, args.destination, args.export, convention
    )


def _backfill_features(spark: SparkSession, args: Arguments) -> DataFrame:
    """Overwrite the feature table by running a SQL file on a point-in-time snapshot of sales."""
    return feature_jobs.run_feature_query(
        spark,
        args.sales,
        args.as_of,
        args.loaded_before,
        args.destination,
        args.export,
        args.sql,
    )


def _generate_sample_features(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a feature table of synthetic demand, to try the other commands without sales data."""
    panel = generate_synthetic_panel(
        spark, args.stores, args.skus, args.days, args.seed
    )
    return overwrite_table(feature_table(panel, OFFLINE), args.destination)


def _write_train_holdout(spark: SparkSession, args: Arguments) -> DataFrame:
    """Label a feature table and write the train and holdout sets."""
    features = partition_stored_for_series_windows(
        read_daily_frame(spark, args.features)
    )
    frames = feature_jobs.build_frames(
        features, args.folder, LABELS[args.label], args.horizon, args.holdout_days
    )
    return frames.marked.groupBy("split").count()


def _train_model(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train a tree model on a labelled dataset and save it."""
    return model_jobs.train_model(
        spark, args.labelled, args.model, args.overrides, holdout_days=args.holdout_days
    )


def _write_baseline_forecast(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the seasonal baseline forecast with prediction intervals."""
    holidays = (
        read_table(spark, args.holidays, schema.HOLIDAYS_SCHEMA)
        if args.holidays
        else None
    )
    return model_jobs.forecast_baseline(
        spark,
        args.features,
        args.folder,
        args.horizon,
        args.min_history,
        holidays,
        intervals=True,
    )


def _report_metrics(spark: SparkSession, args: Arguments) -> DataFrame:
    """Evaluate a saved model and a baseline forecast on the last days of a labelled dataset."""
    labelled = read_daily_frame(spark, args.labelled)
    forecast = read_daily_frame(spark, args.forecast)
    return model_jobs.write_report(
        labelled,
        load_model(spark, args.model),
        forecast,
        args.json_file,
        args.holdout_days,
    )


def _run_quality_gate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Check whether a saved model passes the quality gate on a holdout set."""
    holdout = read_daily_frame(spark, args.holdout)
    forecast = read_daily_frame(spark, args.forecast)
    return model_jobs.run_gate(
        holdout, load_model(spark, args.model), forecast, args.json_file, args.threshold
    )


def _run_pipeline(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the full pipeline, from raw sales to a registered model."""
    run_config = forecast_run.ForecastRun(
        sales=args.sales,
        feature_table=args.feature_table,
        folder=args.folder,
        registry=args.registry,
        as_of=args.as_of,
        horizon=args.horizon,
        holdout_days=args.holdout_days,
        params=model_jobs.read_params(spark, boosting.THOROUGH, args.overrides),
        threshold=args.threshold,
        model_name=args.model_name,
    )
    run_fn = (
        forecast_run.run_with_forward_label
        if args.label == "forward"
        else forecast_run.run_with_placeholder_label
    )
    return run_fn(spark, run_config)


def _register_model(spark: SparkSession, args: Arguments) -> DataFrame:
    """Register a saved model as the next version of a model name, if it passes the quality gate on a holdout set."""
    holdout = read_daily_frame(spark, args.holdout)
    registry = Registry(spark, args.registry)
    return model_jobs.register_model(
        holdout, args.model, registry, args.model_name, args.threshold
    )


def _list_versions(registry: Registry) -> DataFrame:
    return registry.models().drop("nodes").orderBy("display_name", "model_version")


def _pin_version(spark: SparkSession, args: Arguments) -> DataFrame:
    """Pin serving to a registered version, to roll back or forward to it."""
    registry = Registry(spark, args.registry)
    registry.pin(args.version, args.model_name)
    return _list_versions(registry)


def _unpin_version(spark: SparkSession, args: Arguments) -> DataFrame:
    """Remove the version pin so that the latest version is always served."""
    registry = Registry(spark, args.registry)
    registry.unpin(args.model_name)
    return _list_versions(registry)


def _forecast(spark: SparkSession, args: Arguments) -> DataFrame:
    """Forecast each series' next week with the served model, and add the results to the forecast history."""
    job = WeeklyForecast(
        spark, args.folder, Registry(spark, args.registry).served(args.model_name)
    )
    job.run(args.sales, args.as_of, args.loaded_before)
    return job.history().filter(col("as_of") == args.as_of)


def _serve(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score requests streamed from a folder with the pinned version, or the latest if none is pinned."""
    model = Registry(spark, args.registry).served(args.model_name)
    job = (BatchScoringJob if args.route == BATCH else SingleScoringJob)(
        args.folder, model
    )
    request_stream = read_stream(
        spark, args.requests, schema.REQUEST_LOG_SCHEMA, args.files_per_batch
    )
    job.start(
        request_stream.withColumn("route", lit(args.route)), args.interval
    ).awaitTermination()
    return job.read(spark)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Retail demand forecasting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    shared_options = {
        "--as-of": {
            "type": date.fromisoformat,
            "default": date.today(),
            "help": "last sale day (default: today)",
        },
        "--export": {"help": "folder for a Parquet copy of the table"},
        "--label": {"choices": LABELS, "default": "forward"},
        "--horizon": {"type": int, "default": schema.HORIZON},
        "--holdout-days": {"type": int, "default": schema.HOLDOUT_DAYS},
        "--threshold": {
            "type": float,
            "default": schema.WMAPE_THRESHOLD,
            "help": "highest WMAPE that passes",
        },
        "--model-name": {"default": schema.MODEL_NAME},
        "--overrides": {"help": "JSON file with training parameters"},
    }

    def add_command(name: str, handler: Callable, *arguments: str) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **shared_options.get(argument, {}))
        return subparser.add_argument

    add_arg = add_command("query", _run_query)
    add_arg("name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s")
    add_arg("data_dir")
    add_arg(
        "--as-of",
        type=date.fromisoformat,
        help="last sale day (default: the query's own)",
    )
    add_arg("--output-dir", help="where the query keeps the tables and files it writes")
    add_arg("--save", help="table or folder to replace with the result")

    add_arg = add_command(
        "features", _build_features, "sales", "destination", "--as-of", "--export"
    )
    add_arg(
        "--offline", action="store_true", help="full 7- and 28-row means and ISO weeks"
    )

    add_arg = add_command(
        "backfill", _backfill_features, "sales", "destination", "--as-of", "--export"
    )
    add_arg("--loaded-before", type=datetime.fromisoformat, required=True)
    add_arg("--sql", help="your own copy of daily_features.sql")

    add_arg = add_command("sample", _generate_sample_features, "destination")
    for option, default in {
        "--stores": 3,
        "--skus": 4,
        "--days": 540,
        "--seed": 42,
    }.items():
        add_arg(option, type=int, default=default)

    add_command(
        "frames",
        _write_train_holdout,
        "features",
        "folder",
        "--label",
        "--horizon",
        "--holdout-days",
    )
    add_command(
        "train", _train_model, "labelled", "model", "--overrides", "--holdout-days"
    )

    add_arg = add_command(
        "baseline", _write_baseline_forecast, "features", "folder", "--horizon"
    )
    add_arg("--min-history", type=int, default=schema.MIN_HISTORY)
    add_arg("--holidays", help="table of ds and holiday")

    add_command(
        "report",
        _report_metrics,
        "labelled",
        "model",
        "forecast",
        "json_file",
        "--holdout-days",
    )
    add_command(
        "gate",
        _run_quality_gate,
        "holdout",
        "model",
        "forecast",
        "json_file",
        "--threshold",
    )

    options = (
        "--as-of",
        "--label",
        "--horizon",
        "--holdout-days",
        "--overrides",
        "--threshold",
        "--model-name",
    )
    add_command(
        "run", _run_pipeline, "sales", "feature_table", "folder", "registry", *options
    )

    add_command(
        "register",
        _register_model,
        "holdout",
        "model",
        "registry",
        "--model-name",
        "--threshold",
    )
    add_arg = add_command("pin", _pin_version, "registry", "--model-name")
    add_arg("version", type=int)
    add_command("unpin", _unpin_version, "registry", "--model-name")

    add_arg = add_command(
        "forecast", _forecast, "sales", "registry", "folder", "--as-of", "--model-name"
    )
    add_arg(
        "--loaded-before",
        type=datetime.fromisoformat,
        default=datetime.max,
        help="ignore sales loaded from then on",
    )

    add_arg = add_command(
        "serve", _serve, "requests", "registry", "folder", "--model-name"
    )
    add_arg("--route", choices=(SINGLE, BATCH), default=SINGLE)
    add_arg(
        "--interval",
        help="keep running, with a batch every so often, such as '1 minute'",
    )
    add_arg("--files-per-batch", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.handler(get_session(), args).show()
