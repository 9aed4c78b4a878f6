"""Command-line interface with one subcommand per job, generated from the job's signature.

Parameters without a default become positional arguments; DataFrames are passed as Parquet or CSV paths.
Parameters with a default, and the fields of config dataclasses, become options.
"""

import argparse
import inspect
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stayscope.errors import StayscopeError
from stayscope.jobs import (
    diagnosis,
    evaluation,
    experiments,
    ingestion,
    maintenance,
    preparation,
    scoring,
    training,
)
from stayscope.session import build_session
from stayscope.sources.tables import read_extract
from stayscope.streaming import customers, scores, uploads

PROGRAM = "stayscope"
DESCRIPTION = "Customer-churn analytics on Apache Spark."
COMMANDS: dict[str, Callable] = {
    "ingest": ingestion.ingest_folder,
    "validate": preparation.validate_extract,
    "build-features": preparation.build_feature_table,
    "diagnose": diagnosis.diagnose_dataset,
    "select-features": diagnosis.select_features,
    "prepare": preparation.prepare_training_data,
    "train-tree": training.train_boosted,
    "train-net": training.train_network,
    "train-and-compare": training.train_and_compare,
    "cross-validate": experiments.cross_validate,
    "tune": experiments.tune_boosted,
    "simplify": experiments.train_simplified,
    "score": scoring.score_customers,
    "score-uploads": scoring.score_upload_folder,
    "score-ensemble": scoring.score_with_ensemble,
    "backtest": scoring.backtest_models,
    "search-ensembles": scoring.search_ensembles,
    "spot-check": scoring.spot_check,
    "sweep-thresholds": evaluation.store_threshold_table,
    "apply-policies": evaluation.store_policy_decisions,
    "update-risk": maintenance.update_current_risk,
    "follow-score-log": maintenance.follow_score_log,
    "refresh-training-table": maintenance.refresh_training_table,
    "stream-uploads": uploads.start_upload_ingestion,
    "stream-scoring": customers.start_scoring,
    "stream-unseen": customers.start_unseen_monitor,
    "stream-alerts": scores.start_retention_alerts,
    "stream-daily-risk": scores.start_daily_risk,
    "stream-outcomes": scores.start_outcome_matching,
}


def _add_option(
    parser: argparse.ArgumentParser, name: str, default: Any, arg_type: type = str
) -> None:
    if is_dataclass(default):
        for field, value in vars(default).items():
            _add_option(parser, f"{name}.{field}", value)
        return
    if isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, tuple):
        kwargs = {
            "nargs": "*",
            "type": type(default[0]) if default else arg_type,
            "metavar": "VALUE",
        }
    else:
        kwargs = {
            "type": arg_type if default is None else type(default),
            "metavar": "VALUE",
        }
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        dest=name,
        default=default,
        help=f"default: {default}",
        **kwargs,
    )


def _get_option_value(args: dict[str, Any], name: str, default: Any) -> Any:
    if is_dataclass(default):
        fields = {
            field: _get_option_value(args, f"{name}.{field}", value)
            for field, value in vars(default).items()
        }
        return replace(default, **fields)
    return tuple(args[name]) if isinstance(default, tuple) else args[name]


def build_parser(
    jobs: Mapping[str, Callable] = COMMANDS,
    program: str = PROGRAM,
    description: str = DESCRIPTION,
) -> argparse.ArgumentParser:
    """Build the parser for all subcommands, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.default is not parameter.empty:
                arg_type = float if parameter.annotation == float | None else str
                _add_option(subparser, parameter.name, parameter.default, arg_type)
            elif parameter.annotation is not SparkSession:
                subparser.add_argument(parameter.name)
    return parser


def _run_job(spark: SparkSession, job: Callable, args: dict[str, Any]) -> None:
    job_kwargs = {}
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation is SparkSession:
            job_kwargs[name] = spark
        elif parameter.annotation is DataFrame:
            job_kwargs[name] = read_extract(spark, args[name])
        else:
            job_kwargs[name] = _get_option_value(args, name, parameter.default)
    result = job(**job_kwargs)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show()
    elif isinstance(result, dict):
        for name, report in result.items():
            print(name)
            report.show()


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = COMMANDS,
    program: str = PROGRAM,
    description: str = DESCRIPTION,
) -> int:
    """Run one command and return the process exit code."""
    args = vars(build_parser(jobs, program, description).parse_args(argv))
    try:
        _run_job(
            build_session(f"{program} {args['command']}"), jobs[args["command"]], args
        )
    except StayscopeError as error:
        print(f"{program}: {error}", file=sys.stderr)
        return 1
    return 0
