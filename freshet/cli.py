"""Run any job from the command line: ``python -m freshet JOB DATA_DIR [options]``.

A job is a public function whose first parameters are ``spark`` and ``data_dir``. Its remaining
parameters are exposed as command-line options.
"""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from importlib import import_module

from pyspark.sql import DataFrame

from freshet import models, plans, streaming
from freshet.session import build_session
from freshet.streaming.runner import DEFAULT_TRIGGER, Pace

Job = Callable[..., DataFrame]


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


# argparse settings for each supported parameter type. Other types can only be set from Python.
_OPTIONS = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    bool: {"action": "store_true"},
    Sequence[str]: {"nargs": "+"},
    timedelta: {"type": _seconds, "metavar": "SECONDS"},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
}


def find_jobs() -> dict[str, Job]:
    """Discover all jobs and return them keyed by name."""
    jobs = {}
    for package in (plans, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="freshet", description="Run one job and show or save its result."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    if "follow" in options:
        options["pace"] = Pace(options.pop("follow"), options.pop("files_per_batch"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("freshet").setLevel(logging.INFO)

    result = job(build_session(job.__name__), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.annotation is Pace:
        subparser.add_argument(
            "--follow",
            nargs="?",
            const=DEFAULT_TRIGGER.every,
            help="keep running, with a batch every SECONDS (10 if left out), instead of ending with the backlog",
            **_OPTIONS[timedelta],
        )
        subparser.add_argument(
            "--files-per-batch", type=int, help="default: all new files"
        )
    elif parameter.annotation in _OPTIONS:
        flag = "--" + parameter.name.replace("_", "-")
        option_kwargs = _OPTIONS[parameter.annotation]
        if parameter.default is parameter.empty:
            subparser.add_argument(flag, required=True, **option_kwargs)
        else:
            subparser.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **option_kwargs,
            )
