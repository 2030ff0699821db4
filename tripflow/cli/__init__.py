"""Entry point for the ``tripflow`` CLI. See ``arguments`` for options, ``commands`` for handlers."""

import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tripflow.cli.arguments import build_parser
from tripflow.errors import TripflowError
from tripflow.runtime import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command, display or write its result, and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tripflow").setLevel(logging.INFO)
    try:
        result = args.action(spark or build_session(f"tripflow {args.command}"), args)
        if result is not None and args.output:
            result.write.parquet(args.output)
        elif result is not None:
            result.show(args.rows, truncate=False, vertical=args.vertical)
    # Spark raises AnalysisException when an input is missing or an output already exists.
    except (TripflowError, AnalysisException) as error:
        print(f"tripflow: {error}", file=sys.stderr)
        return 1
    return 0
