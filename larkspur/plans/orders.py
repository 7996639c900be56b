"""Jobs over order events: paid and unpaid orders, payment anomalies.

Input columns: ``seq, order_id, event_type, tx_id, epoch_s``.  Types are
compared exactly: only ``create`` and ``pay`` count, ``PAY`` is neither.
Each creation is matched to the earliest later payment of its order (one
payment may close several creations); it is paid when that payment comes
less than ``within_s`` seconds after it, and timed out otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.functions.columns import hour_end, is_exactly, utc_day
from larkspur.operators.dedup import one_per_seq
from larkspur.operators.sequences import followed_by, nearest_match, time_slices
from larkspur.session import run_dir, use_utc
from larkspur.sources.sinks import write_apart
from larkspur.sources.tables import read_table

FIFTEEN_MINUTES = 900


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "order_events")


def _typed(events: DataFrame) -> DataFrame:
    """Creations and payments of an order, copies included."""
    return events.where(F.col("event_type").isin("create", "pay") & F.col("order_id").isNotNull())


def matched_creates(events: DataFrame) -> DataFrame:
    """Every creation with its earliest later payment (``next``, or null)."""
    rows = _typed(events).select("seq", "order_id", "event_type", "epoch_s")
    return followed_by(rows, "order_id", is_exactly("event_type", "create"),
                       is_exactly("event_type", "pay"))


def order_outcomes(events: DataFrame, within_s: int = FIFTEEN_MINUTES) -> DataFrame:
    """Every creation once, labelled ``paid`` or ``timeout``.

    Columns: ``order_id, create_seq, create_ts, pay_ts, latency_s, status``.
    """
    m = matched_creates(events)
    latency = F.col("next.time") - F.col("epoch_s")
    paid = F.coalesce(latency < within_s, F.lit(False))
    return m.select("order_id", F.col("seq").alias("create_seq"),
                    F.timestamp_seconds("epoch_s").alias("create_ts"),
                    F.timestamp_seconds("next.time").alias("pay_ts"),
                    latency.alias("latency_s"),
                    F.when(paid, "paid").otherwise("timeout").alias("status"),
                    F.col("next.seq").alias("pay_seq"))


def orders_paid(outcomes: DataFrame) -> DataFrame:
    """Creations paid in time, of the :func:`order_outcomes`: the main output of the matcher."""
    return outcomes.where(F.col("status") == "paid").select(
        "order_id", "create_seq", "create_ts", "pay_seq", "pay_ts", F.lit("pay").alias("event_type"), "status")


def orders_timed_out(outcomes: DataFrame) -> DataFrame:
    """Creations without a timely payment, late-paid ones included: the side output."""
    return outcomes.where(F.col("status") == "timeout").select(
        "order_id", "create_seq", "create_ts", "pay_ts", F.lit("create").alias("event_type"), "status")


def orphan_payments(events: DataFrame) -> DataFrame:
    """Payments with no creation of the same order before them."""
    rows = _typed(events).select("seq", "order_id", "event_type", "tx_id", "epoch_s")
    m = nearest_match(rows, "order_id", "epoch_s", "seq", is_exactly("event_type", "create"),
                      ["tx_id"], "_create", "before")
    return (m.where(is_exactly("event_type", "pay") & F.col("_create").isNull())
            .select("order_id", F.col("seq").alias("pay_seq"),
                    F.timestamp_seconds("epoch_s").alias("pay_ts"), "tx_id"))


def repeated_payments(events: DataFrame) -> DataFrame:
    """Payments of an order after its first payment.

    The first payment per order is an aggregate (``min`` of ``(time, seq)``),
    so a hot order combines before the shuffle; the join back is a
    sort-merge join that adaptive execution splits for skewed orders.
    """
    pays = one_per_seq(events.where(is_exactly("event_type", "pay")).select("seq", "order_id", "tx_id", "epoch_s"))
    first = pays.groupBy("order_id").agg(
        F.min(F.struct(F.col("epoch_s").alias("t"), F.col("seq").alias("s"))).alias("_first"))
    j = pays.join(first, "order_id")
    return (j.where(F.col("seq") != F.col("_first.s"))
            .select("order_id", F.col("seq").alias("pay_seq"),
                    F.timestamp_seconds("epoch_s").alias("pay_ts"), "tx_id",
                    F.col("_first.s").alias("first_pay_seq"),
                    (F.col("epoch_s") - F.col("_first.t")).alias("gap_s")))


def order_pay_latency_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile create-to-pay seconds per
    UTC day of creation, over every matched creation whatever its delay.

    ``percentile_approx`` keeps a mergeable quantile summary per day whose
    rank error is at most ``1 / accuracy`` of the day's matches.
    """
    m = matched_creates(events).where(F.col("next").isNotNull())
    latency = (F.col("next.time") - F.col("epoch_s")).alias("latency")
    m = m.select(utc_day().alias("day"), latency)
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], accuracy)
    return (m.groupBy("day").agg(F.count(F.lit(1)).alias("matched"), q.alias("_q"))
            .select("day", "matched", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90"),
                    F.col("_q")[2].cast("long").alias("p99")))


def order_timeout_rate_hourly(events: DataFrame, within_s: int = FIFTEEN_MINUTES) -> DataFrame:
    """Creations, paid and timed-out orders per tumbling UTC hour of creation."""
    o = order_outcomes(events, within_s)
    return o.groupBy(hour_end(F.unix_seconds("create_ts")).alias("window_end")).agg(
        F.count(F.lit(1)).alias("creates"),
        F.count(F.when(F.col("status") == "paid", 1)).alias("paid"),
        F.count(F.when(F.col("status") == "timeout", 1)).alias("timeouts"))


def order_payment_funnel_hourly(events: DataFrame,
                                within_s: int = FIFTEEN_MINUTES) -> DataFrame:
    """Per tumbling UTC hour of creation: orders created, paid in time,
    paid only after the limit, and never paid.

    It splits the timeouts of :func:`order_timeout_rate_hourly` into late
    payments, which may need a refund or a manual check, and abandoned
    orders.
    """
    o = order_outcomes(events, within_s)
    status = F.col("status")
    return o.groupBy(hour_end(F.unix_seconds("create_ts")).alias("window_end")).agg(
        F.count(F.lit(1)).alias("creates"),
        F.count(F.when(status == "paid", 1)).alias("paid"),
        F.count(F.when((status == "timeout") & F.col("pay_ts").isNotNull(), 1)).alias("paid_late"),
        F.count(F.when(F.col("pay_ts").isNull(), 1)).alias("never_paid"))


def reconcile_payments(payments: DataFrame, receipts: DataFrame, within_s: int = 5,
                       bucket: int = 3600) -> DataFrame:
    """Payments and the provider's receipts, each with whether the other side
    has its partner: the same ``tx_id`` at most ``within_s`` seconds apart.

    Both inputs have ``seq, tx_id, epoch_s``; rows equal in ``seq`` are one.
    Returns ``side, seq, tx_id, ts, status``: ``matched``, ``no_receipt`` (also
    for payments with a null or empty ``tx_id``) or ``no_payment``.  Partners
    are counted by running sums over time slices, so a transaction id that
    occurs very often makes no pairs.
    """
    columns = ["seq", "tx_id", "epoch_s"]
    is_payment = F.col("side") == "payment"
    both = (payments.select(F.lit("payment").alias("side"), *columns)
            .unionByName(receipts.select(F.lit("receipt").alias("side"), *columns))
            .dropDuplicates(["side", "seq"]))
    # Rows without an id match nothing; keeping their seq as key spreads them.
    has_id = F.coalesce(F.col("tx_id") != "", F.lit(False))
    both = both.withColumn("_no_id", F.when(~has_id, F.col("seq")))
    by_time = Window.partitionBy("tx_id", "_no_id", "_bucket").orderBy("epoch_s")

    def nearby(side):
        ones = F.when(side, 1).otherwise(0)
        until = F.sum(ones).over(by_time.rangeBetween(Window.unboundedPreceding, within_s))
        return until - F.coalesce(F.sum(ones).over(by_time.rangeBetween(Window.unboundedPreceding, -within_s - 1)), F.lit(0))

    partners = F.when(is_payment, nearby(~is_payment)).otherwise(nearby(is_payment))
    rows = (time_slices(both, "epoch_s", within_s, within_s, bucket)
            .withColumn("_matched", has_id & (partners > 0)).where("_whole"))
    return rows.select("side", "seq", "tx_id", F.timestamp_seconds("epoch_s").alias("ts"),
                       F.when(F.col("_matched"), "matched").when(is_payment, "no_receipt")
                       .otherwise("no_payment").alias("status"))


def _outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outcomes as a table, with paid and timed-out creations written apart."""
    return write_apart(order_outcomes(_events(spark, tables_dir)), "status", run_dir(spark, "order-outcomes"))


def run_orders_paid(spark, tables_dir):
    return orders_paid(_outcomes(spark, tables_dir))


def run_order_payment_funnel_hourly(spark, tables_dir):
    return order_payment_funnel_hourly(_events(spark, tables_dir))


def run_orders_timed_out(spark, tables_dir):
    return orders_timed_out(_outcomes(spark, tables_dir))


def run_order_outcomes(spark, tables_dir):
    return _outcomes(spark, tables_dir).drop("pay_seq")


def run_orphan_payments(spark, tables_dir):
    return orphan_payments(_events(spark, tables_dir))


def run_repeated_payments(spark, tables_dir):
    return repeated_payments(_events(spark, tables_dir))


def run_order_pay_latency_quantiles(spark, tables_dir):
    return order_pay_latency_quantiles(_events(spark, tables_dir))


def run_order_timeout_rate_hourly(spark, tables_dir):
    return order_timeout_rate_hourly(_events(spark, tables_dir))
