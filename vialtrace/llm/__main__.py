"""Run one corpus query: ``python -m vialtrace.llm QUERY --corpus FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from vialtrace.llm import queries
from vialtrace.runtime import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query on a corpus directory and write the result as Parquet."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    jobs = {
        name: func for name, func in functions if func.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(
        prog="python -m vialtrace.llm", description="Apply an operator to a corpus."
    )
    parser.add_argument("query", choices=jobs)
    parser.add_argument(
        "--corpus",
        required=True,
        help="folder with the Parquet tables that the query reads",
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the result"
    )
    args = parser.parse_args(argv)
    jobs[args.query](build_session(args.query), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
