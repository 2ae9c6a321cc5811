"""Run a corpus operator with its standard settings over a folder of tables, and store the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from shelfwatch.llm import queries
from shelfwatch.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if "sf_dir" in inspect.signature(function).parameters
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected operator."""
    parser = argparse.ArgumentParser(prog="shelfwatch.llm", description=__doc__)
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument(
        "--input", required=True, help="folder with the input tables as <name>.parquet"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="new folder for the table 'result' and any 'store' built",
    )
    args = parser.parse_args(argv)
    query = QUERIES[args.name]
    query_kwargs = (
        {"output": f"{args.output}/store"}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    query(build_session(), args.input, **query_kwargs).write.parquet(
        f"{args.output}/result"
    )


if __name__ == "__main__":
    main()
