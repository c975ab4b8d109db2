"""Command-line interface with one subcommand per job, plus ``query`` for named queries.

Each subcommand's options are generated from its job's parameters. Configure settings objects with
``--set section.field=value``, or with sections of a TOML file passed to ``--settings``.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import sys
import tomllib
import types
import typing
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from modelwatch.jobs import (
    approvals,
    evaluate,
    inference,
    lifecycle,
    mixed_batches,
    monitoring,
    own_columns,
    own_drift,
    own_evaluation,
    prepare,
    prepared_refits,
    registration,
    retraining,
    selection,
    train,
    upload_monitoring,
    uploads,
)
from modelwatch.plans.catalog import run_query
from modelwatch.streaming.approvals import run_approvals_stream
from modelwatch.streaming.degradation import run_degradation_stream
from modelwatch.streaming.monitoring import (
    run_drift_stream,
    run_metrics_stream,
    run_statistics_stream,
)
from modelwatch.streaming.retraining import run_retraining_stream
from modelwatch.streaming.scoring import run_champion_swap_stream, run_scoring_stream
from modelwatch.streaming.uploads import run_upload_stream

Job = Callable[..., DataFrame]

COMMANDS: dict[str, Job] = {
    "prepare": prepare.run_prepare,
    "fit": train.run_fit,
    "train": train.run_train,
    "quick-train": train.run_quick_train,
    "tracked-train": train.run_tracked_train,
    "evaluate": evaluate.run_evaluate,
    "assign-versions": registration.run_version_assignment,
    "register": registration.run_registration,
    "selection": selection.run_selection,
    "majority-selection": selection.run_majority_selection,
    "approval-decisions": approvals.run_approval_decisions,
    "approval-state": approvals.run_approval_state,
    "compare-versions": approvals.run_version_comparison,
    "inference": inference.run_inference,
    "saved-model-inference": inference.run_saved_model_inference,
    "role-champion-inference": inference.run_role_champion_inference,
    "shadow-scoring": inference.run_shadow_scoring,
    "monitoring": monitoring.run_monitoring,
    "drift-report": monitoring.run_drift_report,
    "record-metrics": monitoring.run_metric_recording,
    "retrain": retraining.run_retraining,
    "refit-promotion": retraining.run_refit_promotion,
    "lifecycle": lifecycle.run_lifecycle,
    "import-uploads": uploads.run_upload_import,
    "validate-uploads": uploads.run_upload_validation,
    "resolve-sources": uploads.run_source_resolution,
    "split-uploads": prepared_refits.run_upload_split,
    "prepared-refit": prepared_refits.run_prepared_refit,
    "upload-inference": uploads.run_upload_inference,
    "upload-monitoring": upload_monitoring.run_upload_monitoring,
    "upload-retrain": retraining.run_upload_retraining,
    "prepare-sources": own_columns.run_source_preparation,
    "own-columns-train": own_columns.run_own_columns_training,
    "own-features-evaluate": own_evaluation.run_own_features_evaluation,
    "mixed-inference": mixed_batches.run_mixed_inference,
    "own-columns-drift": own_drift.run_own_columns_drift,
    "stream-scoring": run_scoring_stream,
    "stream-champion-swap": run_champion_swap_stream,
    "stream-statistics": run_statistics_stream,
    "stream-metrics": run_metrics_stream,
    "stream-drift": run_drift_stream,
    "stream-degradation": run_degradation_stream,
    "stream-approvals": run_approvals_stream,
    "stream-uploads": run_upload_stream,
    "stream-retraining": run_retraining_stream,
    "query": run_query,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand, validating its arguments before starting Spark."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("modelwatch").setLevel(logging.INFO)
    parser = build_parser()
    options = parser.parse_args(argv)
    job = COMMANDS[options.command]
    try:
        job_kwargs = resolve_job_arguments(job, options)
    except (OSError, TypeError, ValueError) as error:
        parser.error(str(error))

    spark = SparkSession.builder.appName(f"modelwatch {options.command}").getOrCreate()
    try:
        job(spark, **job_kwargs).show(options.show, truncate=False)
    except (FileNotFoundError, ValueError) as error:
        print(f"modelwatch {options.command}: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="modelwatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0],
            description=description,
            epilog=_describe_settings(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in _get_job_parameters(job):
            if not dataclasses.is_dataclass(parameter.default):
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    **_build_option_kwargs(parameter),
                )
        if _get_default_settings(job):
            subparser.add_argument(
                "--settings", type=Path, metavar="FILE", help="a TOML file"
            )
            subparser.add_argument(
                "--set", action="append", metavar="SECTION.FIELD=VALUE"
            )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
    return parser


def resolve_job_arguments(job: Job, options: argparse.Namespace) -> dict[str, object]:
    """Build a job's keyword arguments. Precedence is ``--set``, then the settings file, then defaults.

    File sections that the job does not use are ignored, so all jobs can share one settings file.
    """
    cli_args, sections = vars(options), _get_default_settings(job)
    overrides = [tomllib.loads(assignment) for assignment in cli_args.get("set") or ()]
    unknown_sections = {
        name for override in overrides for name in override
    } - sections.keys()
    if unknown_sections:
        raise ValueError(f"no such settings: {', '.join(sorted(unknown_sections))}")
    if cli_args.get("settings"):
        overrides.insert(0, tomllib.loads(options.settings.read_text(encoding="utf-8")))
    for override in overrides:
        sections = {
            name: dataclasses.replace(value, **override.get(name, {}))
            for name, value in sections.items()
        }
    return {
        parameter.name: cli_args.get(parameter.name)
        for parameter in _get_job_parameters(job)
    } | sections


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the Spark session."""
    return list(inspect.signature(job, eval_str=True).parameters.values())[1:]


def _get_default_settings(job: Job) -> dict[str, object]:
    return {
        p.name: p.default
        for p in _get_job_parameters(job)
        if dataclasses.is_dataclass(p.default)
    }


def _describe_settings(job: Job) -> str | None:
    lines = [
        f"  {section}.{field} = {value!r}"
        for section, settings in _get_default_settings(job).items()
        for field, value in vars(settings).items()
    ]
    return "\n".join(["settings and their defaults:", *lines]) if lines else None


def _build_option_kwargs(parameter: inspect.Parameter) -> dict[str, object]:
    param_type = parameter.annotation
    if isinstance(param_type, types.UnionType):
        param_type = typing.get_args(param_type)[0]
    if param_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(param_type) is dict:
        kwargs = {"type": lambda text: tomllib.loads(f"table = {text}")["table"]}
    elif typing.get_origin(param_type) in (list, tuple):
        kwargs = {"nargs": "+"}
    else:
        kwargs = {"type": param_type}
    if parameter.default is inspect.Parameter.empty:
        return {**kwargs, "required": True}
    return {**kwargs, "default": parameter.default, "help": "default: %(default)s"}
