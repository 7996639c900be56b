"""Jobs that look for abused accounts in login attempts: takeovers after
guessed passwords, and farms of accounts run from the same addresses.

Input columns: ``seq, user_id, ip, event_type, epoch_s``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.functions.columns import is_exactly, utc_day
from larkspur.operators.components import connected_components
from larkspur.operators.sequences import drop_copies, time_slices
from larkspur.session import use_utc
from larkspur.sources.tables import read_table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "login_events").where(F.col("user_id").isNotNull())


def account_takeover_alerts(events: DataFrame, within_s: int = 60, min_fails: int = 2,
                            bucket: int = 3600) -> DataFrame:
    """Successful logins from an address new to the account, right after at
    least ``min_fails`` failures in the last ``within_s`` seconds.

    Failures are counted by running sums within overlapping time slices, so no
    account is sorted whole.  Only an account's first success from each address
    is ranked, to tell how many addresses were known before.
    """
    success, fail = is_exactly("event_type", "success"), is_exactly("event_type", "fail").cast("long")
    slices = time_slices(events.where(F.col("event_type").isin("success", "fail"))
                         .select("seq", "user_id", "ip", "event_type", "epoch_s"), "epoch_s", within_s, 0, bucket)
    by_time = Window.partitionBy("user_id", "_bucket").orderBy("epoch_s")
    in_order = Window.partitionBy("user_id", "_bucket").orderBy("epoch_s", "seq")
    so_far = F.sum(fail).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    too_old = F.sum(fail).over(by_time.rangeBetween(Window.unboundedPreceding, -within_s - 1))
    suspects = (drop_copies(slices, in_order).withColumn("fails", so_far - F.coalesce(too_old, F.lit(0)))
                .where(F.col("_whole") & success & F.col("ip").isNotNull() & (F.col("fails") >= min_fails)))
    first = (events.where(success & F.col("ip").isNotNull()).groupBy("user_id", "ip")
             .agg(F.min(F.struct("epoch_s", "seq")).alias("_first")))
    known = F.row_number().over(Window.partitionBy("user_id").orderBy("_first")) - 1
    first = first.select("user_id", "ip", F.col("_first.seq").alias("seq"), known.cast("long").alias("known_addresses"))
    return suspects.join(first, ["user_id", "ip", "seq"]).select(
        "seq", "user_id", "ip", F.timestamp_seconds("epoch_s").alias("success_ts"), "fails", "known_addresses")


def linked_account_groups(events: DataFrame, min_days: int = 2) -> DataFrame:
    """Groups of accounts tied together by addresses they regularly log in from.

    An address is regular for an account with successes from it on ``min_days``
    days.  Each account is linked to the smallest one of its address, which
    connects all of them with one link an account instead of one a pair.
    """
    regular = (events.where(is_exactly("event_type", "success") & F.col("ip").isNotNull())
               .select("user_id", "ip", utc_day().alias("day")).distinct()
               .groupBy("user_id", "ip").agg(F.count("*").alias("days")).where(F.col("days") >= min_days))
    shared = (regular.groupBy("ip").agg(F.min("user_id").alias("low"), F.max("user_id").alias("high"))
              .where("low < high"))
    groups = connected_components(regular.join(shared, "ip").select(F.col("user_id").alias("a"), F.col("low").alias("b")))
    sizes = groups.groupBy("component").agg(F.count("*").alias("members"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("user_id"), F.col("component").alias("group_id"), "members")


def run_account_takeover_alerts(spark, tables_dir):
    return account_takeover_alerts(_events(spark, tables_dir))


def run_linked_account_groups(spark, tables_dir):
    return linked_account_groups(_events(spark, tables_dir))
