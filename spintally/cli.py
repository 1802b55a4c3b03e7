"""Command-line interface with one subcommand per public function in `commands`."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from spintally import commands
from spintally.plans.inputs import Reading
from spintally.registry import STREAMS, named_queries, public_functions
from spintally.session import build_session
from spintally.sources.csv_folder import InvalidInput
from spintally.stores import STORES

logger = logging.getLogger("spintally")

INVALID_INPUT_STATUS = 3

_CHOICES = {
    "file_format": ["csv", "parquet"],
    "job": list(STREAMS),
    "name": sorted(named_queries()),
    "store": list(STORES),
}

_READ_OPTION_FLAGS = {
    "tolerant": "log and skip records that are too wide, and read values that do not fit as null",
    "keep_empty_text": "read a quoted empty field as empty text instead of null",
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser that returns the `command` to call and its arguments."""
    parser = argparse.ArgumentParser(
        prog="spintally", description="Listening KPIs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in public_functions(commands).values():
        name = command.__name__.replace("_", "-")
        description = command.__doc__
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(command=command)
        for param in inspect.signature(command).parameters.values():
            if param.name == "reading":
                for flag, help_text in _READ_OPTION_FLAGS.items():
                    subparser.add_argument(
                        _to_cli_flag(flag), action="store_true", help=help_text
                    )
            elif param.name != "spark":
                subparser.add_argument(
                    _to_cli_flag(param.name),
                    required=param.default is param.empty,
                    default=param.default,
                    choices=_CHOICES.get(param.name),
                )
    return parser


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code, `INVALID_INPUT_STATUS` for invalid input."""
    kwargs = vars(build_parser().parse_args(argv))
    command = kwargs.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    params = inspect.signature(command).parameters
    if "reading" in params:
        kwargs["reading"] = Reading(
            **{name: kwargs.pop(name) for name in _READ_OPTION_FLAGS}
        )
    if "spark" in params:
        kwargs["spark"] = build_session(f"spintally {command.__name__}")
    try:
        command(**kwargs)
    except (InvalidInput, FileNotFoundError) as error:
        logger.error("stopped: %s", error)
        return INVALID_INPUT_STATUS
    return 0
