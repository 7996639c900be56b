"""The nightly report: one row per UTC day over all event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.columns import is_exactly, is_view, utc_day
from larkspur.operators.cap import PASS
from larkspur.operators.dedup import one_per_seq
from larkspur.plans.ads import ad_click_cap_tags
from larkspur.plans.logins import login_fail_pairs
from larkspur.plans.marketing import DAY_MS, UNINSTALL
from larkspur.plans.orders import order_outcomes
from larkspur.session import keep, run_dir, use_utc
from larkspur.sources.sinks import write_apart
from larkspur.sources.tables import read_table

FIGURES = ["pv", "uv", "buyers", "ad_clicks", "ad_rejected", "login_warnings", "orders", "orders_paid",
           "orders_timed_out", "marketing_events"]


def nightly_shop_report(behavior: DataFrame, clicks: DataFrame, logins: DataFrame, orders: DataFrame,
                        marketing: DataFrame, folder: str) -> DataFrame:
    """``day`` and :data:`FIGURES` for every day on which any table has an event.

    Writes to ``folder``: ``clicks`` and ``orders``, whose passed and rejected
    clicks, and paid and timed-out orders, lie in folders of their own, and the
    ``report``, which is returned.  Each table is reduced to a row a day before
    the parts are put together.
    """
    tagged = write_apart(ad_click_cap_tags(clicks), "status", f"{folder}/clicks")
    outcomes = write_apart(order_outcomes(orders), "status", f"{folder}/orders")
    day, one = utc_day().alias("day"), F.lit(1)
    bought = is_exactly(F.trim("behavior"), "buy")
    parts = [
        one_per_seq(behavior.select("seq", "user_id", "behavior", "epoch_s")).groupBy(day).agg(
            F.count(F.when(is_view(), one)).alias("pv"),
            F.count_distinct(F.when(is_view(), F.col("user_id"))).alias("uv"),
            F.count_distinct(F.when(bought, F.col("user_id"))).alias("buyers")),
        tagged.groupBy("day").agg(F.count("*").alias("ad_clicks"),
                                  F.count(F.when(F.col("status") != PASS, one)).alias("ad_rejected")),
        logins.select(day).distinct(),
        login_fail_pairs(logins).groupBy(utc_day(F.unix_seconds("first_fail_ts")).alias("day")).agg(
            F.count("*").alias("login_warnings")),
        orders.select(day).distinct(),
        outcomes.groupBy(utc_day(F.unix_seconds("create_ts")).alias("day")).agg(
            F.count("*").alias("orders"), F.count(F.when(F.col("status") == "paid", one)).alias("orders_paid"),
            F.count(F.when(F.col("status") == "timeout", one)).alias("orders_timed_out")),
        one_per_seq(marketing.select("seq", "behavior", "epoch_ms")).groupBy(
            utc_day("epoch_ms", DAY_MS).alias("day")).agg(
            F.count(F.when(~is_exactly("behavior", UNINSTALL), one)).alias("marketing_events")),
    ]
    days = parts[0]
    for part in parts[1:]:
        days = days.unionByName(part, allowMissingColumns=True)
    report = days.groupBy("day").agg(*[F.coalesce(F.sum(f), F.lit(0)).alias(f) for f in FIGURES])
    return keep(report, f"{folder}/report")


def run_nightly_shop_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    tables = [read_table(spark, tables_dir, name) for name in
              ("user_behavior", "ad_clicks", "login_events", "order_events", "app_marketing")]
    return nightly_shop_report(*tables, run_dir(spark, "nightly-report"))
