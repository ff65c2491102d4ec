"""Commands that train models or build sketches from the archive and save them."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from logtally.cli.arguments import (
    ARCHIVE_HELP,
    LABELS_HELP,
    add_report,
    read_archived_records,
    instant,
)
from logtally.models import bots
from logtally.models.clusters import cluster_addresses
from logtally.models.forecast import backtest_week, forecast_week
from logtally.plans.estimates import daily_sketches, distinct_per_period
from logtally.sinks.folders import save_parquet
from logtally.sources.archive import read_csv_archive

_MODEL_HELP = "the model's folder"


def score_bots(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute a bot score for each archived IP; with --labels, train the model first."""
    archive_df = read_csv_archive(spark, args.archive)
    if args.labels:
        return bots.train_and_score(
            archive_df, spark.read.parquet(args.labels), args.model
        )
    return bots.score_with_saved_model(archive_df, args.model)


def cluster_clients(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cluster the archived IPs by behaviour, and save the centroids and cluster sizes."""
    return cluster_addresses(
        read_archived_records(spark, args), args.model, args.clusters
    )


def forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    """Forecast a week of hourly counts from the preceding three weeks."""
    forecast_fn = backtest_week if args.backtest else forecast_week
    return forecast_fn(read_archived_records(spark, args), args.start, args.model)


def distinct_addresses(spark: SparkSession, args: Namespace) -> DataFrame:
    """Estimate distinct IPs per day, week and overall; with --archive, build the sketches first."""
    if args.archive:
        save_parquet(daily_sketches(read_archived_records(spark, args)), args.sketches)
    return distinct_per_period(spark.read.parquet(args.sketches))


def add_commands(subparsers) -> None:
    score_parser = add_report(
        subparsers, score_bots, archive=ARCHIVE_HELP, model=_MODEL_HELP
    )
    score_parser.add_argument("--labels", help=LABELS_HELP)
    cluster_parser = add_report(
        subparsers, cluster_clients, archive=ARCHIVE_HELP, model=_MODEL_HELP
    )
    cluster_parser.add_argument("--clusters", type=int, default=5, help="default 5")
    forecast_parser = add_report(
        subparsers, forecast, archive=ARCHIVE_HELP, model=_MODEL_HELP
    )
    forecast_parser.add_argument(
        "--start", type=instant, required=True, help="the week's first UTC date"
    )
    forecast_parser.add_argument(
        "--backtest", action="store_true", help="compare with the archived week"
    )
    distinct_parser = add_report(
        subparsers, distinct_addresses, sketches="the daily sketches' folder"
    )
    distinct_parser.add_argument("--archive", help=ARCHIVE_HELP)
