"""Run a corpus query on a data folder and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from tallyhaul.llm import queries
from tallyhaul.named_queries import discover_queries
from tallyhaul.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, locally or on the cluster configured by spark-submit."""
    parser = ArgumentParser("python -m tallyhaul.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in discover_queries(queries).items():
        command = commands.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        command.add_argument(
            "--data", required=True, help="folder that holds <table>.parquet"
        )
        command.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
