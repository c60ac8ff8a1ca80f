"""``python -m logwarden.llm QUERY TABLES OUTPUT``: run one corpus operator and write its result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from logwarden.llm.queries import QUERIES


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the query."""
    parser = argparse.ArgumentParser(
        prog="python -m logwarden.llm",
        epilog="\n".join(f"{name}: {query.__doc__}" for name, query in QUERIES.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=QUERIES, metavar="QUERY")
    parser.add_argument(
        "tables", metavar="TABLES", help="the folder of the corpus tables"
    )
    parser.add_argument(
        "output", metavar="OUTPUT", help="a new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    QUERIES[args.query](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
