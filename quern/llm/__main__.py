"""The command line: ``python -m quern.llm <report> --data-dir <tables> --output-dir <new folder>``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quern.llm import queries
from quern.session import build_session

REPORTS = {
    name: report
    for name, report in inspect.getmembers(queries, inspect.isfunction)
    if report.__module__ == queries.__name__ and not name.startswith("_")
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one corpus operator over a data folder and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="quern.llm", description=main.__doc__)
    subparsers = parser.add_subparsers(dest="report", required=True, metavar="report")
    for name, report in REPORTS.items():
        subparser = subparsers.add_parser(name, help=report.__doc__)
        subparser.add_argument(
            "--data-dir", required=True, help="folder with the input tables"
        )
        subparser.add_argument(
            "--output-dir", required=True, help="new folder for the result"
        )
    args = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session(f"quern {args.report}")
    REPORTS[args.report](spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
