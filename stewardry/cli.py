"""Command-line interface with one subcommand per job, exposing its keyword arguments as options."""

import argparse
import inspect
import logging
import shlex
import sys
from collections.abc import Mapping, Sequence
from dataclasses import is_dataclass
from datetime import UTC, date, datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from stewardry import storage
from stewardry.catalog import Job, load_jobs, get_job_description
from stewardry.errors import InvalidSetting, StewardryError
from stewardry.session import build_session

_PARSERS = {datetime: datetime.fromisoformat, date: date.fromisoformat}

# Help text for common options. Job-specific options are documented in each job's docstring.
_OPTION_HELP = {
    "cutoff": "the time before which data is old, or after which work is recent",
    "login_cutoff": "the time after which a login is recent",
    "run_time": "the time with which changes are stamped",
    "protected": "user names whose roles stay as they are",
    "remaining_roles": "the roles that demoted people are left with",
    "credit_style_editors": "credit the edit of a style to its editor, not its creator",
    "case_sensitive": "compare user names as a database with a case-sensitive collation does",
    "kinds": "the kinds of content to delete",
    "language": "the language code of the exports to read",
    "server": "the platform's address, for links",
    "strict": "stop before any write if a list or one of its pages is missing or unusable",
    "output_dir": "where to write; give the same folder again to resume",
    "preview": "show what would happen and write nothing",
    "files_per_batch": "the most files that one batch takes in",
    "every_seconds": "keep running, and look for new files this often",
}


class _Pairs(argparse.Action):
    """Parse ``KEY=VALUE`` arguments into a dictionary."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes KEY=VALUE pairs")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


def _settings(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    param_type, default = param.annotation, param.default
    if is_dataclass(param_type):
        for field in inspect.signature(param_type).parameters.values():
            _add_option(parser, field)
        return
    if isinstance(param_type, UnionType):
        (param_type,) = (
            member for member in get_args(param_type) if member is not NoneType
        )
    if param_type is bool:
        kwargs: dict[str, Any] = {"action": argparse.BooleanOptionalAction}
    elif get_origin(param_type) is Sequence:
        (item_type,) = get_args(param_type)
        kwargs = {"nargs": "+", "type": _PARSERS.get(item_type, item_type)}
    elif get_origin(param_type) is Mapping:
        kwargs = {"nargs": "+", "action": _Pairs, "metavar": "KEY=VALUE"}
    else:
        kwargs = {"type": _PARSERS.get(param_type, param_type)}
    if default is inspect.Parameter.empty:
        kwargs["required"], default = True, None
    default_label = (
        shlex.join(map(str, default)) if isinstance(default, tuple) else default
    )
    if param.name == "run_time":
        default, default_label = datetime.now(UTC), "now"
    help_text = _OPTION_HELP.get(param.name, "") + (
        f" (default: {default_label})" if default_label else ""
    )
    flag = "--" + param.name.replace("_", "-")
    parser.add_argument(
        flag, default=default, help=help_text.replace("%", "%%"), **kwargs
    )


def _get_option_value(args: argparse.Namespace, param: inspect.Parameter) -> Any:
    if is_dataclass(param_type := param.annotation):
        return param_type(
            **{
                name: getattr(args, name)
                for name in inspect.signature(param_type).parameters
            }
        )
    return getattr(args, param.name)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="stewardry",
        description="Governance jobs for a survey platform's data. Times are UTC.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in load_jobs().items():
        subparser = subparsers.add_parser(
            name,
            help=get_job_description(job),
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "location", metavar=list(inspect.signature(job).parameters)[1]
        )
        for param in _settings(job):
            _add_option(subparser, param)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the whole result as Parquet"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    job = args.job
    settings = {param.name: _get_option_value(args, param) for param in _settings(job)}
    if "output_dir" in settings and not (
        settings["output_dir"] or settings.get("preview")
    ):
        parser.error(f"{job.__name__} writes, so it needs --output-dir")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stewardry").setLevel(logging.INFO)
    try:
        _run(job, args, settings)
    except StewardryError as error:
        print(f"{job.__name__}: {error}", file=sys.stderr)
        return 1
    except KeyboardInterrupt:
        return 130
    return 0


def _run(job: Job, args: argparse.Namespace, settings: Mapping[str, Any]) -> None:
    spark = build_session(f"stewardry {job.__name__}")
    if args.save and storage.exists(spark, args.save):
        raise InvalidSetting(f"--save needs a new folder, but {args.save} exists")
    with storage.scratch_scope(spark):
        result = job(spark, args.location, **settings)
        if args.save:
            result = storage.write_and_read(result, args.save)
        if args.show:
            result.show(args.show, truncate=80)
