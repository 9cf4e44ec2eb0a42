"""The command line: `python -m tillscope <job> <input folder> --output-dir <folder>`."""

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path

from tillscope.plans import registry
from tillscope.plans.output import publish_table
from tillscope.session import build_session
from tillscope.settings import Settings
from tillscope.sources.csv_files import EncodingError
from tillscope.sources.masters import StaleMasterError
from tillscope.sources.schemas import MissingColumnsError
from tillscope.sources.tables import MissingTableError
from tillscope.streaming.feeds import ChangedInputError

# Input and path errors, reported without a traceback because their messages are self-explanatory.
USER_ERRORS = (
    MissingTableError,
    MissingColumnsError,
    StaleMasterError,
    EncodingError,
    ChangedInputError,
    FileExistsError,
)


def read_settings(path: str) -> Settings:
    """Load settings from a JSON file, using defaults for omitted keys."""
    values = json.loads(Path(path).read_text(encoding="utf-8"))
    for name in values.keys() & {"free_price_limit", "free_shipping_cost"}:
        values[name] = Decimal(str(values[name]))
    for name in values.keys() & {"category_keywords", "category_families"}:
        values[name] = tuple(map(tuple, values[name]))
    return Settings(**values)


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if isinstance(default, Settings):
        subparser.add_argument(
            flag,
            type=read_settings,
            default=default,
            metavar="JSON_FILE",
            help="the shop's rules",
        )
    elif isinstance(default, tuple):
        subparser.add_argument(
            flag, nargs="+", choices=default, default=default, help="default: all"
        )
    else:
        converter = {date: date.fromisoformat, int: int}.get(type(default), str)
        subparser.add_argument(
            flag,
            type=converter,
            default=default,
            help=default and f"default: {default}",
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and step, deriving options from each function's signature."""
    parser = argparse.ArgumentParser(
        prog="tillscope", description="Run one job over a folder of shop tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (registry.jobs() | registry.steps()).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("input_dir", help="the folder of input tables")
        subparser.add_argument(
            "--output-dir",
            help="where to store tables; without it the result is only shown",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.name != "output_dir":
                _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show its first rows. If the job does not write its own output, write it to `--output-dir` if set."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    result_dir = (
        None
        if "output_dir" in inspect.signature(job).parameters
        else options.pop("output_dir")
    )
    try:
        result = job(build_session(), **options)
        (
            publish_table(result, result_dir, job.__name__) if result_dir else result
        ).show()
    except USER_ERRORS as exc:
        raise SystemExit(f"tillscope: {exc}") from exc
