"""Apply one corpus operator to the tables in a folder, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from payledger.llm import queries
from payledger.options import get_doc_summary
from payledger.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="payledger.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(name, help=get_doc_summary(query))
            subparser.set_defaults(query=query)
            subparser.add_argument(
                "--data", required=True, help="folder of the corpus tables"
            )
            subparser.add_argument("--to", required=True, help="new folder to write to")
    args = parser.parse_args(argv)
    args.query(build_session(), args.data).write.parquet(args.to)


if __name__ == "__main__":
    main()
