"""The command line: run the detector, its companion jobs, or any query.

A FEED is a folder or kafka://SERVERS/TOPIC. A TABLE is a folder or JDBC_URL#TABLE_NAME.
"""

import inspect
import json
from argparse import ArgumentParser
from collections.abc import Sequence
from pathlib import Path

from cardwarden.cli import batch, streams
from cardwarden.cli.addresses import Addresses
from cardwarden.cli.options import CommandSet
from cardwarden.queries.catalog import all_queries
from cardwarden.session import build_session
from cardwarden.sources.merging import MERGE_EVERY_SETTING


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command line and run the command."""
    args = _build_parser().parse_args(arguments)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:26}{inspect.getdoc(query).splitlines()[0]}")
    else:
        settings = (
            {}
            if args.merge_every is None
            else {MERGE_EVERY_SETTING: str(args.merge_every)}
        )
        args.run(
            Addresses(build_session(args.local, settings), **args.connections), args
        )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cardwarden", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, with so many cores",
    )
    parser.add_argument(
        "--connections",
        type=lambda path: json.loads(Path(path).read_text()),
        default={},
        metavar="FILE",
        help='JSON file of options for the connectors, such as {"jdbc": {"user": ...}, "kafka": {...}}',
    )
    parser.add_argument(
        "--merge-every",
        type=int,
        metavar="BATCHES",
        help="merge so many small batches of a stream's output tables; not for tables that are followed as feeds",
    )
    commands = CommandSet(parser)
    commands.add_parser("list", help="List the queries.")
    batch.add_commands(commands)
    streams.add_commands(commands)
    return parser
