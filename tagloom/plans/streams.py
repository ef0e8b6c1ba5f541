"""Streaming jobs over the behaviour log and the orders, run to completion of what is available."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.plans.common import AS_OF, Tables
from tagloom.session import new_run_dir
from tagloom.sources.tables import read_stream
from tagloom.streaming import ingest, item_counts, item_interest, rfm_state


def action_stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate, de-duplicate and append the behaviour log to the event-date partitioned fact table."""
    out_dir = out_dir or new_run_dir(spark, "action_ingest")
    return ingest.ingest_table(spark, data_dir, Tables(spark, data_dir).action_dim, out_dir)


def streaming_item_action_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly action counts per item, with a 1-day lateness allowance."""
    out_dir = out_dir or new_run_dir(spark, "item_counts")
    return item_counts.count_table(spark, data_dir, Tables(spark, data_dir).action_dim, out_dir)


def streaming_rfm_refresh(spark: SparkSession, data_dir: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Per-buyer r, f and m kept up to date from the order stream."""
    out_dir = out_dir or new_run_dir(spark, "rfm_refresh")
    return rfm_state.rfm_table(spark, data_dir, out_dir, as_of)


def streaming_top_items(spark: SparkSession, data_dir: str, size: int = 10, out_dir: str | None = None) -> DataFrame:
    """Each user's ``size`` favourite items, with interest fading as new actions stream in."""
    out_dir = out_dir or new_run_dir(spark, "item_interest")
    stream = read_stream(spark, data_dir, "user_actions")
    item_interest.run_item_interest(stream, Tables(spark, data_dir).action_dim, f"{out_dir}/favourites", f"{out_dir}/_checkpoint", size)
    return item_interest.read_favourites(spark, f"{out_dir}/favourites")
