"""Jobs over login attempts: repeated failures and failure rates.

Input columns: ``seq, user_id, ip, event_type, epoch_s``.  A failure is an
``event_type`` of exactly ``fail``; every other value, null included, is a
non-failure that still sits between two failures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.columns import hour_end, is_exactly
from larkspur.operators.bursts import failure_bursts
from larkspur.operators.dedup import one_per_seq
from larkspur.operators.sequences import adjacent_pairs
from larkspur.session import use_utc
from larkspur.sources.tables import read_table

FAIL_MESSAGE = "fail!!"


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "login_events")


def _is_fail(col: str = "event_type"):
    return is_exactly(col, "fail")


def login_fail_pairs(events: DataFrame, within_s: int = 2) -> DataFrame:
    """Two adjacent failures of one user less than ``within_s`` apart.

    The user's very next event must itself be a failure, whatever its
    address.  Columns: ``user_id, first_seq, first_fail_ts, last_seq,
    last_fail_ts, msg``.
    """
    rows = events.select("seq", "user_id", "epoch_s", "event_type").where(F.col("user_id").isNotNull())
    pairs = adjacent_pairs(rows, "user_id", _is_fail(), _is_fail(), within_s)
    return pairs.select("user_id", F.col("seq").alias("first_seq"),
                        F.timestamp_seconds("epoch_s").alias("first_fail_ts"),
                        F.col("next.seq").alias("last_seq"),
                        F.timestamp_seconds("next.time").alias("last_fail_ts"),
                        F.lit(FAIL_MESSAGE).alias("msg"))


def login_fail_pairs_by_address_hourly(events: DataFrame, within_s: int = 2) -> DataFrame:
    """Per client address and tumbling UTC hour: the users' adjacent-failure
    pairs (as in :func:`login_fail_pairs`) whose first failure came from the
    address, and how many distinct users they belong to.

    An address with pairs for many users is trying many accounts.  Pairs
    whose first failure has no address are left out.
    """
    rows = events.select("seq", "user_id", "ip", "epoch_s", "event_type").where(F.col("user_id").isNotNull())
    pairs = adjacent_pairs(rows, "user_id", _is_fail(), _is_fail(), within_s)
    return pairs.where(F.col("ip").isNotNull()).groupBy(hour_end().alias("window_end"), "ip").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_distinct("user_id").alias("users"))


def ip_fail_pairs(events: DataFrame, within_s: int = 2) -> DataFrame:
    """Two adjacent failures from one client address, across any users."""
    rows = events.select("seq", "user_id", "ip", "epoch_s", "event_type").where(F.col("ip").isNotNull())
    pairs = adjacent_pairs(rows, "ip", _is_fail(), _is_fail(), within_s, ["user_id"])
    return pairs.select("ip", F.col("seq").alias("first_seq"),
                        F.col("user_id").alias("first_user_id"),
                        F.col("next.seq").alias("last_seq"),
                        F.col("next.user_id").alias("last_user_id"),
                        F.timestamp_seconds("epoch_s").alias("first_fail_ts"),
                        F.timestamp_seconds("next.time").alias("last_fail_ts"))


def login_fail_bursts(events: DataFrame, within_s: int = 2, min_fails: int = 2) -> DataFrame:
    """Failure bursts that no other event of the user interrupts in time.

    Columns: ``user_id, first_seq, first_fail_ts, fails``.
    """
    rows = events.where(F.col("user_id").isNotNull())
    bursts = failure_bursts(rows, "user_id", _is_fail(), within_s, min_fails)
    return bursts.select("user_id", "first_seq",
                         F.timestamp_seconds("first_time").alias("first_fail_ts"), "fails")


def login_fail_rate_hourly(events: DataFrame) -> DataFrame:
    """Attempts, failures and failing accounts per tumbling UTC hour."""
    rows = one_per_seq(events.select("seq", "user_id", "epoch_s", "event_type"))
    fail = _is_fail()
    return rows.groupBy(hour_end().alias("window_end")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count(F.when(fail, 1)).alias("fails"),
        F.count_distinct(F.when(fail, F.col("user_id"))).alias("failing_users"))


def run_login_fail_pairs(spark, tables_dir):
    return login_fail_pairs(_events(spark, tables_dir))


def run_login_fail_pairs_by_address_hourly(spark, tables_dir):
    return login_fail_pairs_by_address_hourly(_events(spark, tables_dir))


def run_ip_fail_pairs(spark, tables_dir):
    return ip_fail_pairs(_events(spark, tables_dir))


def run_login_fail_bursts(spark, tables_dir):
    return login_fail_bursts(_events(spark, tables_dir))


def run_login_fail_rate_hourly(spark, tables_dir):
    return login_fail_rate_hourly(_events(spark, tables_dir))
