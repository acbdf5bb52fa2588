"""Runs one corpus operator over a data folder: ``python -m tillhouse.llm --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tillhouse.llm import queries
from tillhouse.session import get_spark


def main(argv: Sequence[str] | None = None) -> None:
    """Run a built-in corpus query and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="tillhouse.llm")
    subparsers = parser.add_subparsers(required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "--data", required=True, help="folder of the corpus tables"
            )
            subparser.add_argument(
                "--output", required=True, help="new folder for the result"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(get_spark(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
