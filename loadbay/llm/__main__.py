"""Run a predefined corpus query over a folder of tables and write the result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from loadbay.llm import queries
from loadbay.session import build_session
from loadbay.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named on the command line, then release its scratch space."""
    options = _build_parser().parse_args(argv)
    spark = build_session("loadbay-llm")
    with scratch_scope(spark):
        options.query(spark, options.tables).write.parquet(options.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m loadbay.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            summary = query.__doc__.partition("\n")[0]
            subparser = subparsers.add_parser(
                name, help=summary, description=query.__doc__
            )
            subparser.add_argument(
                "tables", help="the folder of tables, which is only read"
            )
            subparser.add_argument("output", help="a folder that does not exist yet")
            subparser.set_defaults(query=query)
    return parser


if __name__ == "__main__":
    main()
