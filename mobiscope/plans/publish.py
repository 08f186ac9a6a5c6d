"""Publish a whole week: typed pings, the mobility tables and the coverage tables.

The three jobs are independent of each other's output (each reads the input
tables), run one after another, and each replaces its own tables, so running
this again after a failure at any point ends with the tables of one clean run.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from mobiscope.plans import coverage, ingest, mobility


def publish_week(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Run ingest, the mobility job and the coverage job into sub-folders of ``out_dir``.

    Returns the folder of each published table.
    """
    ingest.run_ping_ingest(spark, tables_dir, f"{out_dir}/ingest")
    mobility.run_mobility_job(spark, tables_dir, f"{out_dir}/mobility")
    coverage.run_coverage_job(spark, tables_dir, f"{out_dir}/coverage")
    return {
        "typed_pings": f"{out_dir}/ingest/typed_pings",
        "quarantine": f"{out_dir}/ingest/quarantine",
        "subscriber_location": f"{out_dir}/mobility/subscriber_location",
        "attractiveness_index": f"{out_dir}/mobility/attractiveness_index",
        "stage_counts": f"{out_dir}/mobility/stage_counts.json",
        "signal_coverage": f"{out_dir}/coverage/signal_coverage",
        "blank_spot_status": f"{out_dir}/coverage/blank_spot_status",
    }
