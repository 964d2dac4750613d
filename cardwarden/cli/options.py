"""Subcommand registration and shared CLI options."""

import inspect
import json
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from dataclasses import fields

from cardwarden.cli.addresses import Addresses
from cardwarden.config import BY_ARRIVAL, Thresholds

Command = Callable[[Addresses, Namespace], None]

_THRESHOLD_NAMES = [field.name for field in fields(Thresholds)]


class CommandSet:
    """Registers subcommands on an argument parser."""

    def __init__(self, parser: ArgumentParser) -> None:
        self.add_parser = parser.add_subparsers(
            dest="command", required=True, metavar="COMMAND"
        ).add_parser

    def add(
        self, command: Command, *parent_parsers: ArgumentParser, **required_options: str
    ) -> ArgumentParser:
        """Register a subcommand using the function's name and docstring. ``required_options`` maps options to metavars."""
        help_text = inspect.getdoc(command)
        parser = self.add_parser(
            command.__name__,
            parents=parent_parsers,
            help=help_text,
            description=help_text,
        )
        parser.set_defaults(run=command)
        for option, metavar in required_options.items():
            parser.add_argument(
                f"--{option.replace('_', '-')}", required=True, metavar=metavar
            )
        return parser


def threshold_options() -> ArgumentParser:
    """Build a parent parser for the ``--threshold`` option read by ``thresholds_from_args``."""
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--threshold",
        type=_threshold,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=", ".join(_THRESHOLD_NAMES),
    )
    return parser


def window_options() -> ArgumentParser:
    """Build a parent parser for the per-card window length option."""
    parser = ArgumentParser(add_help=False)
    parser.add_argument("--window-seconds", type=int, default=BY_ARRIVAL.seconds)
    return parser


def thresholds_from_args(args: Namespace) -> Thresholds:
    """Return the default thresholds with command-line overrides applied."""
    return Thresholds(**dict(args.threshold))


def _threshold(text: str) -> tuple[str, float | bool]:
    name, _, value = text.partition("=")
    if name not in _THRESHOLD_NAMES:
        raise ArgumentTypeError(f"choose from {', '.join(_THRESHOLD_NAMES)}")
    return name, json.loads(value)
