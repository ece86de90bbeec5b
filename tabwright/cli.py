"""Command-line interface. Run ``python -m tabwright <group> <job> ...``, or pass the same arguments to spark-submit."""

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tabwright.classifiers.forest import RandomForest
from tabwright.domains import purchases, wines
from tabwright.domains.tables import SCHEMAS
from tabwright.errors import TabwrightError
from tabwright.operators.labels import LabelDomains
from tabwright.plans import (
    evaluation,
    ingestion,
    patient_records,
    patient_segmentation,
    purchase_calibration,
    purchase_targets,
    upload_loading,
    wine_grading,
    wine_uploads,
)
from tabwright.plans.patient_segmentation import PatientScorer
from tabwright.plans.purchase_targets import PurchaseScorer
from tabwright.plans.upload_loading import FEEDS
from tabwright.plans.wine_grading import WineScorer
from tabwright.session import build_session
from tabwright.sources.inputs import read_input
from tabwright.sources.lines import read_lines
from tabwright.streaming.monitors import daily_recall, daily_rejections, latest_segments
from tabwright.streaming.scoring import start_scoring_stream
from tabwright.streaming.streams import read_parquet_stream

Step = Callable[[SparkSession, Namespace], DataFrame | None]

MAX_DISPLAY_ROWS = 30

FOREST_OPTIONS = "max-depth max-training-rows"

OPTIONS = {
    "input": {"required": True, "help": "file or folder to read"},
    "red": {"required": True, "help": "red wines, as Parquet or semicolon CSV"},
    "white": {"required": True, "help": "white wines, as Parquet or semicolon CSV"},
    "model": {"required": True, "help": "folder of the saved model"},
    "requests": {"required": True, "help": "new records to score"},
    "output": {"required": True, "help": "folder for the results"},
    "feed": {"required": True, "choices": FEEDS, "help": "the kind of file"},
    "domains": {
        "help": "Parquet table of target, label and label_no; by default the built-in labels"
    },
    "interval": {
        "help": "keep running, with a batch this often, such as '1 minute'; by default stop once caught up"
    },
    "deduplicate": {
        "action": "store_true",
        "help": "drop duplicate wines before splitting",
    },
    "fallback": {
        "help": "purchases to train on if the input is absent; all results are then flagged as placeholder"
    },
    "max-depth": {"type": int, "help": "depth limit of a forest's trees, up to 30"},
    "max-training-rows": {
        "type": int,
        "help": "grow a forest on a sample of about this many rows; by default on all",
    },
    "multi-line": {
        "action": "store_true",
        "help": "quoted CSV fields may hold line breaks",
    },
    "strict": {
        "action": "store_true",
        "help": "fail on a faulty file instead of reporting it",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job's steps in order, stopping at the first failure, and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tabwright").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    try:
        for step in args.steps:
            if (result_df := step(spark, args)) is not None:
                result_df.show(MAX_DISPLAY_ROWS)
    except TabwrightError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tabwright", description="Segment and classify large tables on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf",
        action="append",
        type=_parse_setting,
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    groups = parser.add_subparsers(required=True, dest="group")

    def add_group(name: str, help_text: str):
        return groups.add_parser(
            name, help=help_text, description=help_text
        ).add_subparsers(required=True, dest="job")

    jobs = add_group("patients", "segment patients")
    score_step = _make_scoring_step(patient_segmentation.score)
    _add_workflow(
        jobs,
        "input",
        _train_patients,
        score_step,
        _make_streaming_step(PatientScorer.load, "patient_requests"),
    )
    score_step = _make_scoring_step(patient_records.score_files)
    _add_job(
        jobs,
        "records",
        "score free-form records, as CSV or JSON lines",
        "model requests output",
        score_step,
    )

    jobs = add_group("wines", "grade wines")
    score_step = _make_scoring_step(wine_grading.score)
    options = f"red white {FOREST_OPTIONS}"
    _add_workflow(
        jobs,
        f"{options} deduplicate",
        _train_wines,
        score_step,
        _make_streaming_step(WineScorer.load, "wine_requests"),
    )
    _add_job(
        jobs,
        "train-uploads",
        "train on the columns that CSV headers name",
        f"{options} model strict",
        _train_uploads,
    )

    jobs = add_group("purchases", "predict the labels of purchases")
    options = f"input domains fallback multi-line {FOREST_OPTIONS}"
    score_step = _make_scoring_step(purchase_targets.score)
    _add_workflow(
        jobs,
        options,
        _train_purchases,
        score_step,
        _make_streaming_step(PurchaseScorer.load, "purchase_requests"),
    )
    options = f"input multi-line model {FOREST_OPTIONS}"
    _add_job(
        jobs,
        "calibrate",
        "train models whose confidence is a calibrated probability",
        options,
        _calibrate_purchases,
    )

    jobs = add_group("monitor", "keep a table current from a stream")
    monitor_options = "input output interval"
    _add_job(
        jobs,
        "rejections",
        "daily counts of patient requests by first error",
        monitor_options,
        _monitor_rejections,
    )
    _add_job(
        jobs,
        "recall",
        "daily hit rate per class of a prediction log",
        f"{monitor_options} domains",
        _monitor_recall,
    )
    _add_job(
        jobs,
        "segments",
        "each person's current cluster",
        f"{monitor_options} model",
        _monitor_segments,
    )

    jobs = add_group("uploads", "read CSV files whose headers and lines may be faulty")
    _add_job(
        jobs,
        "load",
        "load into a training table, refusing faulty files",
        "feed input output strict",
        _load_uploads,
    )
    _add_job(
        jobs,
        "ingest",
        "parse into typed rows and set unreadable lines aside",
        "feed input output",
        _ingest,
    )
    _add_job(
        jobs,
        "types",
        "infer the type of every column of every file",
        "feed input output",
        _infer_types,
    )
    _add_job(
        jobs,
        "check",
        "vet purchase files before training",
        "input output domains strict",
        _check_files,
    )

    _add_job(
        groups,
        "evaluate",
        "report on every model in a prediction log",
        "input output domains",
        _evaluate,
    )
    return parser


def _add_workflow(
    subparsers, train_options: str, train: Step, score: Step, stream: Step
) -> None:
    score_options = "model requests output"
    _add_job(
        subparsers,
        "train",
        "train, evaluate and save a model",
        f"{train_options} model",
        train,
    )
    _add_job(
        subparsers,
        "score",
        "score new records with the saved model",
        score_options,
        score,
    )
    _add_job(
        subparsers,
        "run",
        "train, then score",
        f"{train_options} {score_options}",
        train,
        score,
    )
    _add_job(
        subparsers,
        "stream",
        "score Parquet files of requests as they arrive",
        f"{score_options} interval",
        stream,
    )


def _add_job(subparsers, name: str, help_text: str, options: str, *steps: Step) -> None:
    """Register a subcommand that accepts the space-separated ``options`` and runs ``steps``."""
    job_parser = subparsers.add_parser(name, help=help_text, description=help_text)
    for option in options.split():
        job_parser.add_argument(f"--{option}", **OPTIONS[option])
    job_parser.set_defaults(steps=steps)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} is not of the form KEY=VALUE")
    return key, value


def _get_label_domains(spark: SparkSession, args: Namespace) -> LabelDomains:
    if args.domains:
        return LabelDomains.from_table(spark.read.parquet(args.domains))
    return LabelDomains.of({**purchases.LABELS, wines.LABEL: wines.GRADES})


def _train_patients(spark: SparkSession, args: Namespace) -> DataFrame:
    return patient_segmentation.train(spark, args.input, args.model).drop(
        *patient_segmentation.MEAN_COLUMNS
    )


def _configure_forest(default: RandomForest, args: Namespace) -> RandomForest:
    max_depth = default.max_depth if args.max_depth is None else args.max_depth
    return replace(
        default, max_depth=max_depth, max_training_rows=args.max_training_rows
    )


def _train_wines(spark: SparkSession, args: Namespace) -> DataFrame:
    candidates = [
        _configure_forest(wine_grading.BALANCED_FOREST, args),
        wine_grading.BOOSTING,
        wine_grading.NEIGHBOURS,
    ]
    return wine_grading.train(
        spark,
        args.red,
        args.white,
        args.model,
        candidates,
        deduplicate=args.deduplicate,
    )


def _train_uploads(spark: SparkSession, args: Namespace) -> DataFrame:
    lines_df = upload_loading.read_folders(
        spark, {"red": args.red, "white": args.white}
    )
    result_df = wine_uploads.train(
        lines_df,
        args.model,
        _configure_forest(wine_uploads.FULL_DEPTH_FOREST, args),
        strict=args.strict,
    )
    return result_df.groupBy("status").count()


def _train_purchases(spark: SparkSession, args: Namespace) -> DataFrame:
    layout = replace(purchases.CSV, multi_line=args.multi_line)
    forest = _configure_forest(purchase_targets.FOREST, args)
    fallback_df = (
        read_input(spark, args.fallback, layout, purchases.ID)
        if args.fallback
        else None
    )
    domains = _get_label_domains(spark, args)
    return purchase_targets.train(
        spark,
        args.input,
        args.model,
        domains,
        fallback_df,
        forest,
        multi_line=args.multi_line,
    )


def _calibrate_purchases(spark: SparkSession, args: Namespace) -> DataFrame:
    forest = _configure_forest(purchase_targets.FOREST, args)
    evaluation_df = purchase_calibration.calibrate(
        spark, args.input, args.model, forest, multi_line=args.multi_line
    )
    return evaluation_df.groupBy("target").avg("raw_brier", "brier")


def _make_scoring_step(score: Callable) -> Step:
    return lambda spark, args: score(
        spark, args.model, args.requests, args.output
    ).scored


def _make_streaming_step(load_scorer: Callable, table_name: str) -> Step:
    def run_stream(spark: SparkSession, args: Namespace) -> None:
        requests_df = read_parquet_stream(spark, args.requests, SCHEMAS[table_name])
        start_scoring_stream(
            load_scorer(spark, args.model), requests_df, args.output, args.interval
        ).awaitTermination()

    return run_stream


def _monitor_rejections(spark: SparkSession, args: Namespace) -> DataFrame:
    requests_df = read_parquet_stream(spark, args.input, SCHEMAS["patient_requests"])
    return daily_rejections(requests_df).run(args.output, args.interval)


def _monitor_recall(spark: SparkSession, args: Namespace) -> DataFrame:
    predictions_df = read_parquet_stream(spark, args.input, SCHEMAS["past_predictions"])
    return daily_recall(predictions_df, _get_label_domains(spark, args)).run(
        args.output, args.interval
    )


def _monitor_segments(spark: SparkSession, args: Namespace) -> DataFrame:
    requests_df = read_parquet_stream(spark, args.input, SCHEMAS["patient_requests"])
    return latest_segments(
        requests_df, PatientScorer.load(spark, args.model).model
    ).run(args.output, args.interval)


def _load_uploads(spark: SparkSession, args: Namespace) -> DataFrame:
    return upload_loading.load(
        read_lines(spark, args.input, args.feed), args.output, strict=args.strict
    )


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    ingested_df = ingestion.ingest_folder(
        spark, args.input, args.feed, FEEDS[args.feed].layout, args.output
    )
    return ingested_df.groupBy("status").count()


def _infer_types(spark: SparkSession, args: Namespace) -> DataFrame:
    separators = {args.feed: FEEDS[args.feed].layout.separator}
    return ingestion.publish_types(
        read_lines(spark, args.input, args.feed), separators, args.output
    )


def _check_files(spark: SparkSession, args: Namespace) -> DataFrame:
    lines_df = read_lines(spark, args.input, "purchases")
    return ingestion.check_purchase_files(
        lines_df, _get_label_domains(spark, args), args.output, strict=args.strict
    )


def _evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    predictions_df = spark.read.parquet(args.input)
    domains = _get_label_domains(spark, args)
    evaluation.publish_run_documents(predictions_df, domains, f"{args.output}/runs")
    return evaluation.publish_model_reports(
        predictions_df, domains, f"{args.output}/models"
    )
