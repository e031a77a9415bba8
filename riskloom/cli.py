"""Command-line interface for the batch jobs; see ``python -m riskloom --help``."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import SparkSession

from riskloom.plans.client_model import (
    SCORING_TABLES,
    TRAINING_TABLES,
    fit_client_model,
    score_new_clients,
)
from riskloom.plans.delay_store import NUM_BUCKETS, DelayStore
from riskloom.plans.end_to_end import raw_files_to_predictions
from riskloom.plans.scoring import FULL_SIZE, ModelSizes
from riskloom.plans.staged_build import StageStore, build_features
from riskloom.runtime.scratch import scratch_scope
from riskloom.runtime.session import build_session
from riskloom.sources.schemas import RAW_SCHEMAS
from riskloom.sources.tables import read_raw_tables, read_tables

_log = logging.getLogger("riskloom")


def _predict(spark: SparkSession, args: argparse.Namespace) -> None:
    sizes = ModelSizes(**{name: getattr(args, name) for name in asdict(FULL_SIZE)})
    raw_files_to_predictions(spark, args.input, args.output, sizes, args.line_breaks_in)


def _build_features(spark: SparkSession, args: argparse.Namespace) -> None:
    build_features(read_raw_tables(spark, args.input), StageStore(spark, args.output))


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    fit_client_model(read_tables(spark, args.input, TRAINING_TABLES)).save(
        spark, args.model
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    score_new_clients(
        read_tables(spark, args.input, SCORING_TABLES), args.model, args.output
    )


def _refresh_delays(spark: SparkSession, args: argparse.Namespace) -> None:
    store = DelayStore(spark, args.store, spark.read.parquet(args.bureau), args.buckets)
    applied = store.apply(spark.read.parquet(args.reports), args.delivery)
    _log.info(
        "Delivery %s %s",
        args.delivery,
        "is applied" if applied else "was already applied",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Credit default scoring on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    predict = subparsers.add_parser(
        "predict", help="from eight raw CSV extracts to five prediction files"
    )
    predict.set_defaults(run=_predict)
    predict.add_argument(
        "input", help="folder with one CSV file or folder per raw table"
    )
    predict.add_argument(
        "output",
        help="folder for the stage tables and predictions; earlier ones are replaced",
    )
    for name, default in asdict(FULL_SIZE).items():
        default_help = "by the size of the table" if default is None else default
        predict.add_argument(
            "--" + name.replace("_", "-"),
            type=int,
            default=default,
            help=f"default: {default_help}",
        )
    predict.add_argument(
        "--line-breaks-in",
        nargs="*",
        choices=list(RAW_SCHEMAS),
        default=list(RAW_SCHEMAS),
        metavar="TABLE",
        help="the only tables whose fields may hold line breaks, which keep a file from being split; default: any",
    )

    build = subparsers.add_parser(
        "build-features", help="build the feature tables from Parquet, resumably"
    )
    build.set_defaults(run=_build_features)
    build.add_argument("input", help="folder with one <table>.parquet per raw table")
    build.add_argument(
        "output", help="folder for the stages; those already finished there are kept"
    )

    train = subparsers.add_parser(
        "train", help="fit a logistic model with its feature build, and save both"
    )
    train.set_defaults(run=_train)
    train.add_argument(
        "input",
        help="folder with one <table>.parquet per raw table but application_test",
    )
    train.add_argument(
        "model", help="JSON file for the model; an earlier one is replaced"
    )

    score = subparsers.add_parser("score", help="score new clients with a saved model")
    score.set_defaults(run=_score)
    score.add_argument(
        "input",
        help="folder with one <table>.parquet per raw table but application_train",
    )
    score.add_argument("model", help="JSON file that the train command wrote")
    score.add_argument(
        "output", help="folder for the predictions; earlier ones are replaced"
    )

    refresh = subparsers.add_parser(
        "refresh-delays", help="merge new bureau reports into stored client features"
    )
    refresh.set_defaults(run=_refresh_delays)
    refresh.add_argument("bureau", help="Parquet table of outside loans")
    refresh.add_argument(
        "reports", help="Parquet table with the newly delivered monthly reports"
    )
    refresh.add_argument("store", help="folder of the stored features")
    refresh.add_argument(
        "--delivery",
        required=True,
        help="name of the delivery; a known name changes nothing",
    )
    refresh.add_argument(
        "--buckets",
        type=int,
        default=NUM_BUCKETS,
        help="parts that a new store is divided into",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Exit with an error message and status 1 if the input is missing or malformed."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    _log.setLevel(logging.INFO)
    spark = build_session()
    try:
        with scratch_scope(spark):
            args.run(spark, args)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
