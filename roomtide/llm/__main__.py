"""Apply one text operator to a folder of tables: `python -m roomtide.llm QUERY --data DIR --output DIR`."""

import argparse
import inspect

from roomtide.llm import queries
from roomtide.llm.frames import with_write_settings
from roomtide.session import session_builder


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roomtide.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query).parameters) == ["spark", "data_dir"]:
            subparser = subparsers.add_parser(
                name, help=query.__doc__.replace("%", "%%")
            )
            subparser.set_defaults(query=query)
            subparser.add_argument(
                "--data",
                required=True,
                help="the folder of documents, pages and embeddings",
            )
            subparser.add_argument(
                "--output", required=True, help="a new folder for the result as Parquet"
            )
    args = parser.parse_args(argv)
    spark = session_builder(f"roomtide {args.query.__name__}").getOrCreate()
    with with_write_settings(spark):
        args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
