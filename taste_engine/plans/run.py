"""Run one job over a folder of tables and write its result.

    spark-submit --py-files taste_engine.zip taste_engine/plans/run.py movie_stats /data/tables /data/out/movie_stats

Jobs are those of ``plans.named``.  ``--cluster`` applies ``plans.settings`` to the session.
"""

import argparse

from pyspark.sql import SparkSession

from taste_engine.plans import settings
from taste_engine.plans.named import available


def main(argv=None) -> None:
    registry = available()
    parser = argparse.ArgumentParser(description="Run one taste_engine job and write its result.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables", help="folder holding movies, ratings, links and tags Parquet tables")
    parser.add_argument("output", help="folder to write the result to (must not exist)")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--cluster", action="store_true", help="apply the cluster session settings")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"taste-engine {args.job}").config("spark.ui.enabled", "false")
    if args.cluster:
        builder = settings.apply(builder)
    spark = builder.getOrCreate()
    result = registry[args.job](spark, args.tables)
    result.write.mode("errorifexists").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
