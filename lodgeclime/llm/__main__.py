"""Run a corpus query on a directory of tables from the command line."""

import argparse
import inspect
from collections.abc import Sequence

from lodgeclime.llm import queries
from lodgeclime.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {
        name: query
        for name, query in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(query).parameters) == ["spark", "sf_dir"]
    }
    parser = argparse.ArgumentParser(prog="lodgeclime.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--tables", required=True, help="folder that holds <table>.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    result = queries_by_name[args.query](build_session(args.query), args.tables)
    result.write.parquet(args.output)


if __name__ == "__main__":
    main()
