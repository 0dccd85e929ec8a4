"""Command line of the streaming job: ``python -m plantpulse job`` or ``python -m plantpulse tail``.

``PipelineConfig.from_env`` lists the environment variables that hold the settings.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from plantpulse.config import PipelineConfig
from plantpulse.streaming import jobs


def main(args: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="plantpulse", description="Plant telemetry on a Kafka topic.")
    parser.add_argument("command", choices=["job", "tail"],
                        help="job: alerts, KPIs and data quality; tail: print new records of the source topic")
    parser.add_argument("--available-now", action="store_true", help="end once all present records are read")
    parser.add_argument("--rows", type=int, default=5, help="rows that tail prints of each micro-batch")
    options = parser.parse_args(args)
    cfg = PipelineConfig.from_env()
    spark = SparkSession.builder.appName(f"plantpulse-{options.command}").getOrCreate()
    if options.command == "job":
        jobs.run_pipeline(spark, cfg, options.available_now)
    else:
        jobs.await_queries([jobs.tail(spark, cfg, options.rows, options.available_now)], options.available_now)


if __name__ == "__main__":
    main()
