"""CLI entry point: `python -m rinkline <job> <data_dir> [options]`. Options are derived from each job's signature."""

import argparse
import inspect
from collections.abc import Callable, Iterator, Sequence
from types import ModuleType, UnionType
from typing import Unpack, get_args, get_origin

from pyspark.sql import DataFrame

from rinkline.plans import (
    analytics,
    evaluation,
    explanations,
    games,
    ingest,
    live,
    preparation,
    reports,
    selection,
    serving,
    shots,
    training,
    tuning,
)
from rinkline.session import build_session

_JOB_MODULES = (
    *(ingest, games, shots, analytics, reports, evaluation),
    *(preparation, selection, training, tuning, serving, explanations, live),
)
# These jobs and the live jobs resume from state persisted by the previous run, so `--path` is required.
_RESUMABLE_JOBS = (
    ingest.land_season_feeds,
    ingest.refresh_feed_archive,
    ingest.refresh_shot_table,
    ingest.import_saved_feeds,
    ingest.tidy_shot_export,
    reports.publish_season_report,
    serving.model_swap_history,
)

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> Jobs:
    """Return the public functions in `modules` whose first two parameters are `spark` and `data_dir`."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(
    jobs: Jobs | None = None, program: str = "rinkline"
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Run a job on Spark, and show or save its result."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or discover_jobs()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--save",
            help="write the result as Parquet to this new folder instead of showing it",
        )
        for option_name, spec in _iter_job_options(job):
            subparser.add_argument(f"--{option_name.replace('_', '-')}", **spec)
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    options = vars((parser or build_parser()).parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    result_df = job(build_session(), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=False)


def _iter_job_options(job: Callable[..., DataFrame]) -> Iterator[tuple[str, dict]]:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        if get_origin(parameter.annotation) is Unpack:
            for name, annotation in get_args(parameter.annotation)[
                0
            ].__annotations__.items():
                yield name, {
                    **_get_argument_spec(annotation),
                    "default": argparse.SUPPRESS,
                }
        elif parameter.name == "path" and (
            job in _RESUMABLE_JOBS or job.__module__ == live.__name__
        ):
            yield "path", {
                "required": True,
                "help": "where the job keeps its table between runs",
            }
        elif spec := _get_argument_spec(parameter.annotation):
            yield parameter.name, {
                **spec,
                "default": parameter.default,
                "help": "default: %(default)s",
            }


def _get_argument_spec(annotation: object) -> dict | None:
    """Return the `add_argument` kwargs for a type annotation, or None if the CLI doesn't support the type."""
    arg_type = (
        get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation
    )
    if arg_type is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(arg_type) is Sequence:
        item_spec = _get_argument_spec(get_args(arg_type)[0])
        return item_spec and {**item_spec, "nargs": "+"}
    return {"type": arg_type} if arg_type in (int, float, str) else None
