"""Command-line interface generated from the signatures in `commands`: keyword-only parameters become options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from pickwise.commands import COMMANDS
from pickwise.plans.index import get_named_queries
from pickwise.session import build_session
from pickwise.settings import Settings


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = vars(_build_parser().parse_args(argv))
    if command := args.pop("command"):
        logging.basicConfig()
        logging.getLogger("pickwise").setLevel(logging.INFO)
        command(SparkSession.getActiveSession() or build_session(), **args)
    else:
        for name, query_fn in get_named_queries().items():
            print(f"{name:30}{query_fn.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "pickwise", description="Match analytics and champion recommendations."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        doc = command.__doc__
        _add_arguments(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc),
            command,
        )
    return parser


def _add_arguments(
    parser: argparse.ArgumentParser, command: Callable[..., None]
) -> None:
    converters = {Settings: _settings_file, datetime: _utc_time}
    parser.set_defaults(command=command)
    for parameter in list(inspect.signature(command).parameters.values())[1:]:
        flag = f"--{parameter.name.replace('_', '-')}"
        arg_type = parameter.annotation
        if parameter.kind is not parameter.KEYWORD_ONLY:
            parser.add_argument(parameter.name)
        elif arg_type is bool:
            parser.add_argument(flag, action="store_true")
        else:
            parser.add_argument(
                flag, type=converters.get(arg_type, arg_type), default=parameter.default
            )


def _settings_file(path: str) -> Settings:
    try:
        return Settings.load(path)
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _utc_time(text: str) -> datetime:
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not an ISO date or time"
        ) from error
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
