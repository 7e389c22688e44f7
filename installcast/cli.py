"""Command-line interface. Each subcommand runs a job that reads input paths and writes to an output directory."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from installcast.jobs import deliveries, explore, export, ingest, labels, retrain, train
from installcast.ml.logistic import DEFAULT_FIT, FitOptions
from installcast.ml.rate_model import RateModel
from installcast.operators import metrics
from installcast.operators.balancing import BALANCING_METHODS
from installcast.operators.sampling import DEFAULT_SEED
from installcast.plans.catalog import find_queries
from installcast.schema import PREDICTION
from installcast.session import build_session
from installcast.sources.tables import write_table
from installcast.streaming import counters, scoring, verdicts
from installcast.streaming.ingest import start_loading
from installcast.streaming.learning import OnlineModel
from installcast.streaming.runtime import read_table_stream

_DELIVERY_TABLES = {
    "hour-stats": deliveries.HourStatsTable,
    "daily-features": deliveries.DailyFeatureTable,
}

# Streaming aggregation name -> (table that defines the input schema, function that starts the query).
_COUNTERS = {
    "rates": ("click_log", counters.start_rates),
    "hourly-clicks": ("click_log", counters.start_hourly_clicks),
    "origin-diversity": ("click_log", counters.start_origin_diversity),
    "hourly-metrics": ("click_scores", counters.start_hourly_metrics),
}

_MAX_DISPLAY_ROWS = 40


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("installcast").setLevel(logging.INFO)
    try:
        args.run(build_session(f"installcast {args.command}", args.master), args)
    except (AnalysisException, FileExistsError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _read_clicks(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return ingest.read_clicks(spark, args.input, args.output, args.format)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV exports into a typed table and quarantine invalid lines."""
    ingest.read_clicks(spark, args.input, args.output, "csv")


def _run_explore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile a click log."""
    profile = explore.explore_files(spark, args.input, args.output, args.format)
    profile.orderBy("section", "column_name", "item").show(
        profile.count(), truncate=False
    )


def _run_rates(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the weighted rates for a click log."""
    export.export_rates(_read_clicks(spark, args), args.output)


def _run_features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the feature table for a click log."""
    if args.balance == "none":
        export.export_features(
            spark, args.input, args.output, args.on_null_ip, args.format
        )
    else:
        clicks = _read_clicks(spark, args)
        export.export_balanced_features(
            clicks, args.output, args.balance, args.seed, args.on_null_ip
        )


def _run_train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Balance the classes, build features, fit and save a model, and report its training metrics."""
    options = train.TrainingOptions(
        balancing=None if args.balance == "none" else args.balance,
        seed=args.seed,
        fit=FitOptions(args.max_iterations, args.penalty, args.l1_share),
        threshold=args.threshold,
        on_null_ip=args.on_null_ip,
        store_features=args.store_features,
    )
    train.train_on_files(spark, args.input, args.output, options, args.format).orderBy(
        "label"
    ).show()


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score clicks with a saved model and show how many could be scored."""
    scores = train.score_files(
        spark, args.model, args.input, args.output, args.format, args.threshold
    )
    scores.groupBy("scored", PREDICTION).count().orderBy(PREDICTION).show()


def _run_adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a model from catalog weights, using rates and feature ranges computed from a click log."""
    catalog = spark.read.parquet(args.catalog)
    train.publish_catalogued(_read_clicks(spark, args), catalog, args.name, args.output)


def _run_retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retrain on a Parquet log and its label reports, replacing the saved model if the new one is better."""
    click_log = spark.read.parquet(args.input)
    label_reports = spark.read.parquet(args.reports)
    retrain.retrain(click_log, label_reports, args.output, args.hold_out_from).show()


def _run_evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report evaluation metrics for a Parquet table of labels and probabilities."""
    outcome_counts = metrics.to_outcome_counts(spark.read.parquet(args.input), args.by)
    report = write_table(
        metrics.label_report(outcome_counts, args.by, args.threshold),
        f"{args.output}/report",
    )
    report.orderBy(*args.by, "label").show(_MAX_DISPLAY_ROWS)


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a table with the unprocessed daily deliveries in a Parquet log."""
    table = _DELIVERY_TABLES[args.table](spark, args.output)
    deliveries.apply_deliveries(table, spark.read.parquet(args.input), args.on_growth)


def _run_merge_labels(spark: SparkSession, args: argparse.Namespace) -> None:
    """Insert new clicks from a Parquet log into the click table, then merge in label reports."""
    click_log = spark.read.parquet(args.input)
    table = labels.LabelledClickTable(spark, args.output, click_log.schema.toDDL())
    table.store(click_log)
    table.merge(spark.read.parquet(args.reports))


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query over a directory of tables and write the result."""
    result = find_queries()[args.name](spark, args.input)
    write_table(result, f"{args.output}/{args.name}").show(_MAX_DISPLAY_ROWS)


def _run_stream_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV exports as they land in a directory."""
    start_loading(
        spark, args.input, args.output, args.every, args.in_parts
    ).awaitTermination()


def _run_stream_count(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update an aggregate table as Parquet files land in a directory."""
    source_table, start_query = _COUNTERS[args.table]
    start_query(
        read_table_stream(spark, args.input, source_table), args.output, args.every
    ).awaitTermination()


def _run_stream_match(spark: SparkSession, args: argparse.Namespace) -> None:
    """Join the click and label report streams, matching reports made within one day of the click."""
    clicks = read_table_stream(spark, args.input, "click_log")
    label_reports = read_table_stream(spark, args.reports, "label_reports")
    verdicts.start_matching(
        clicks, label_reports, args.output, args.every
    ).awaitTermination()


def _run_stream_learn(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score streaming labelled clicks, then use them to update an online model on the four rate features."""
    clicks = read_table_stream(spark, args.input, "click_log")
    OnlineModel(spark, args.output).start(clicks, args.every).awaitTermination()


def _run_stream_score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score streaming clicks with a saved model that uses the four rate features."""
    clicks = read_table_stream(spark, args.input, "new_clicks")
    model = RateModel.load(spark, args.model)
    scoring.start_scoring(
        clicks, model, args.output, args.every, args.threshold
    ).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="installcast", description="Predict app installs from ad clicks."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, input_format: str | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("input", help="the file or folder to read")
        subparser.add_argument("output", help="the folder to write below")
        if input_format:
            subparser.add_argument(
                "--format",
                choices=ingest.INPUT_FORMATS,
                default=input_format,
                help="default: %(default)s",
            )
        if name.startswith("stream-"):
            subparser.add_argument(
                "--every", help="keep running with this interval, such as '5 minutes'"
            )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("ingest", _run_ingest)
    add_command("explore", _run_explore, "csv")
    add_command("rates", _run_rates, "parquet")
    _add_feature_options(
        add_command("features", _run_features, "parquet"), balance="none"
    )
    _add_training_options(add_command("train", _run_train, "csv"))
    _add_scoring_options(add_command("score", _score, "parquet"))

    adopt_parser = add_command("adopt", _run_adopt, "parquet")
    adopt_parser.add_argument(
        "--catalog",
        required=True,
        help="a Parquet table of model_name, slot and weight",
    )
    adopt_parser.add_argument("--name", required=True, help="the model_name to take")

    retrain_parser = add_command("retrain", _run_retrain)
    retrain_parser.add_argument("--reports", required=True, help="the verdicts")
    retrain_parser.add_argument(
        "--hold-out-from",
        type=datetime.fromisoformat,
        required=True,
        help="a date or time in UTC",
    )

    evaluate_parser = add_command("evaluate", _run_evaluate)
    evaluate_parser.add_argument(
        "--by", nargs="*", default=[], help="columns to report separately by"
    )
    _add_threshold(evaluate_parser)

    refresh_parser = add_command("refresh", _run_refresh)
    refresh_parser.add_argument(
        "--table", choices=list(_DELIVERY_TABLES), required=True
    )
    refresh_parser.add_argument(
        "--on-growth",
        choices=deliveries.LATE_DATA_POLICIES,
        default="error",
        help="if an applied day has grown",
    )
    add_command("merge-labels", _run_merge_labels).add_argument(
        "--reports", required=True, help="the verdicts"
    )
    add_command("query", _run_query).add_argument(
        "--name",
        choices=sorted(find_queries()),
        required=True,
        metavar="NAME",
        help="one of %(choices)s",
    )

    add_command("stream-ingest", _run_stream_ingest).add_argument(
        "--in-parts",
        action="store_true",
        help="each export is a folder file_name=<name> of parts",
    )
    add_command("stream-count", _run_stream_count).add_argument(
        "--table", choices=list(_COUNTERS), required=True
    )
    add_command("stream-match", _run_stream_match).add_argument(
        "--reports", required=True, help="the verdicts"
    )
    add_command("stream-learn", _run_stream_learn)
    _add_scoring_options(add_command("stream-score", _run_stream_score))
    return parser


def _add_threshold(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--threshold",
        type=float,
        default=metrics.DEFAULT_THRESHOLD,
        help="predict 1 above this probability",
    )


def _add_feature_options(parser: argparse.ArgumentParser, balance: str) -> None:
    parser.add_argument(
        "--balance", choices=["none", *BALANCING_METHODS], default=balance
    )
    parser.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="the seed of the balancing"
    )
    parser.add_argument("--on-null-ip", choices=["skip", "error"], default="skip")


def _add_training_options(parser: argparse.ArgumentParser) -> None:
    _add_feature_options(parser, balance="downsample")
    parser.add_argument(
        "--max-iterations", type=int, default=DEFAULT_FIT.max_iterations
    )
    parser.add_argument(
        "--penalty",
        type=float,
        default=DEFAULT_FIT.penalty,
        help="elastic-net strength",
    )
    parser.add_argument(
        "--l1-share",
        type=float,
        default=DEFAULT_FIT.l1_share,
        help="the penalty's L1 part",
    )
    parser.add_argument(
        "--store-features", action="store_true", help="also write the feature table"
    )
    _add_threshold(parser)


def _add_scoring_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--model", required=True, help="the folder of the stored model")
    _add_threshold(parser)
