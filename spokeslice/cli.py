"""Command-line interface. Each public function in ``commands`` becomes a subcommand, with its parameters as options."""

import argparse
import inspect
import logging
import tempfile
from collections.abc import Sequence
from datetime import date
from types import ModuleType

from spokeslice import commands
from spokeslice.catalogue import get_public_functions
from spokeslice.runtime.folders import set_local_default
from spokeslice.runtime.session import build_session

_ARG_PARSERS = {int: int, float: float, date: date.fromisoformat}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    arg_type = _ARG_PARSERS.get(parameter.annotation, str)
    if parameter.annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, type=arg_type, required=True)
    else:
        parser.add_argument(
            flag, type=arg_type, default=parameter.default, help="default: %(default)s"
        )


def build_parser(jobs: ModuleType) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=jobs.__package__, description=jobs.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in get_public_functions(jobs).items():
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, jobs: ModuleType = commands) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("spokeslice").setLevel(logging.INFO)
    set_local_default(tempfile.mkdtemp(prefix="spokeslice-"))
    options.pop("command")(build_session(), **options)
