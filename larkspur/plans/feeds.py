"""Ingestion jobs: raw feed lines and web logs into typed tables.

``ingest_*`` keeps the good lines of one feed as typed rows; the quarantine
job keeps every rejected line, so for each topic good plus quarantined rows
equal its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larkspur.session import use_utc
from larkspur.sources import lines as L
from larkspur.sources.tables import read_table


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "feed_lines")


def run_ingest_behavior_lines(spark, tables_dir, on_error="drop"):
    return L.ingest_lines(_feed(spark, tables_dir), L.BEHAVIOR, on_error)


def run_ingest_ad_click_lines(spark, tables_dir, on_error="drop"):
    return L.ingest_lines(_feed(spark, tables_dir), L.AD_CLICK, on_error)


def run_ingest_login_lines(spark, tables_dir, on_error="drop"):
    return L.ingest_lines(_feed(spark, tables_dir), L.LOGIN, on_error)


def run_ingest_order_lines(spark, tables_dir, on_error="drop"):
    return L.ingest_lines(_feed(spark, tables_dir), L.ORDER, on_error)


def run_quarantine_bad_feed_lines(spark, tables_dir):
    return L.bad_lines(_feed(spark, tables_dir))


def run_ingest_access_log(spark, tables_dir, on_error="drop"):
    use_utc(spark)
    return L.ingest_access_log(read_table(spark, tables_dir, "access_log"), on_error)
