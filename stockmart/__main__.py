"""Command line: the daily refresh, a fresh reload, or one job.

    python -m stockmart refresh  --extracts DIR --warehouse DIR [--run-time ISO]
    python -m stockmart ingest   --extracts DIR --warehouse DIR [--fresh] [--csv-day DAY]
    python -m stockmart job NAME --extracts DIR --out DIR

On a cluster, ship the package and submit this file:
``spark-submit --py-files stockmart.zip stockmart/__main__.py refresh ...``.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from stockmart.plans import jobs
from stockmart.plans.mart import Mart
from stockmart.session import RECOMMENDED_CONF
from stockmart.sources.csv_extract import CsvExtracts


def _session() -> SparkSession:
    builder = SparkSession.builder.appName("stockmart")
    for key, value in RECOMMENDED_CONF.items():
        if key != "spark.driver.memory":
            builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stockmart")
    sub = parser.add_subparsers(dest="command", required=True)

    refresh = sub.add_parser("refresh", help="reload, history, models and quality report")
    refresh.add_argument("--extracts", required=True)
    refresh.add_argument("--warehouse", required=True)
    refresh.add_argument("--run-time", type=dt.datetime.fromisoformat,
                         default=dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))

    ingest = sub.add_parser("ingest", help="create and load the base tables")
    ingest.add_argument("--extracts", required=True)
    ingest.add_argument("--warehouse", required=True)
    ingest.add_argument("--fresh", action="store_true")
    ingest.add_argument("--csv-day", type=dt.date.fromisoformat,
                        help="the extracts are CSV exports, with the price list of this day")

    job = sub.add_parser("job", help="run one job and write its result as Parquet")
    job.add_argument("name")
    job.add_argument("--extracts", required=True)
    job.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = _session()
    if args.command == "refresh":
        Mart(spark, args.extracts, args.warehouse).refresh(args.run_time).show(50, False)
    elif args.command == "ingest":
        extracts = CsvExtracts(spark, args.extracts, args.csv_day) if args.csv_day else args.extracts
        Mart(spark, extracts, args.warehouse).ingest(fresh=args.fresh).show(10, False)
    else:
        getattr(jobs, args.name)(spark, args.extracts).write.parquet(args.out)


if __name__ == "__main__":
    main()
