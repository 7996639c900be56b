"""Streaming pattern jobs: repeated login failures, order timeouts, click cap.

Each job is a step function over one key's events in ``(time, seq)`` order,
run by :func:`larkspur.streaming.ordered.walk_ordered`; the rules are the
same as in the batch jobs, so the stream's output for on-time rows equals
the batch result.  Outputs are appended per micro-batch into a folder named
after the batch id, overwritten when a batch is replayed after a failure,
so a restart from the checkpoint neither loses nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.columns import utc_day
from larkspur.operators.cap import DROP, PASS, WARN
from larkspur.plans.logins import FAIL_MESSAGE
from larkspur.plans.orders import FIFTEEN_MINUTES
from larkspur.session import run_dir, use_utc
from larkspur.sources.tables import read_table_stream
from larkspur.streaming.ordered import OrderedJob, walk_ordered
from larkspur.streaming.sinks import run_until_done, start, state_on_disk

SECONDS_PER_DAY = 86400


def _is_fail(ev) -> bool:
    return ev["event_type"] == "fail"


def fail_pairs_job(within_s: int = 2) -> OrderedJob:
    """Adjacent failures of a key less than ``within_s`` apart.

    Only the last event matters, and only when it is a failure; it is
    forgotten once no later event can be close enough to it.
    """
    def step(last, ev):
        if not _is_fail(ev):
            return [], []
        rows = [(seq, time, ev["seq"], ev["time"], FAIL_MESSAGE) for seq, time in last if ev["time"] - time < within_s]
        return [(ev["seq"], ev["time"])], rows

    return OrderedJob(("event_type",), "seq long, time long", step,
                      "first_seq bigint, first_epoch_s bigint, last_seq bigint, "
                      "last_epoch_s bigint, msg string",
                      deadline=lambda last: last[0][1] + within_s - 1)


def fail_bursts_job(within_s: int = 2, min_fails: int = 2) -> OrderedJob:
    """Bursts of failures that no other event interrupts by the deadline.

    A failure with no open burst opens one with deadline ``time +
    within_s``; an event by the deadline joins it (failure) or cancels it
    (anything else); once the deadline has passed the burst is closed, and
    reported with at least ``min_fails`` failures.
    """
    def step(burst, ev):
        if not _is_fail(ev):
            return [], []
        if not burst:
            return [(ev["seq"], ev["time"], 1)], []
        seq, time, fails = burst[0]
        return [(seq, time, fails + 1)], []

    return OrderedJob(("event_type",), "seq long, time long, fails long", step,
                      "first_seq bigint, first_epoch_s bigint, fails bigint",
                      deadline=lambda burst: burst[0][1] + within_s,
                      on_deadline=lambda burst: ([], [b for b in burst if b[2] >= min_fails]))


def order_timeouts_job(within_s: int = FIFTEEN_MINUTES) -> OrderedJob:
    """Paid orders at their payment and timed-out orders at their deadline.

    Open creations wait for the earliest later payment; a payment less than
    ``within_s`` seconds after a creation pays it.  Once the watermark
    passes ``create + within_s - 1`` no timely payment can still arrive,
    and the creation is emitted as timed out.
    """
    def step(created, ev):
        if ev["event_type"] == "create":
            return [*created, (ev["seq"], ev["time"])], []
        if ev["event_type"] != "pay":
            return created, []
        return [], [(seq, time, ev["seq"], ev["time"], "paid") for seq, time in created]

    def on_deadline(created):
        first = created[0][1]
        return ([c for c in created if c[1] > first],
                [(seq, time, None, None, "timeout") for seq, time in created if time == first])

    return OrderedJob(("event_type",), "seq long, time long", step,
                      "create_seq bigint, create_epoch_s bigint, pay_seq bigint, "
                      "pay_epoch_s bigint, status string",
                      deadline=lambda created: created[0][1] + within_s - 1, on_deadline=on_deadline)


def click_cap_job(threshold: int = 100) -> OrderedJob:
    """The daily click cap: clicks of a ``(user, ad, day)`` numbered in
    ``(time, seq)`` order; ``threshold + 1`` pass, the next warns, later
    ones drop.  The count is forgotten once the watermark passes the day's
    last second."""
    def step(count, ev):
        n = count[0][0] + 1 if count else 1
        last_second = (ev["time"] // SECONDS_PER_DAY + 1) * SECONDS_PER_DAY - 1
        status = PASS if n <= threshold + 1 else WARN if n == threshold + 2 else DROP
        return [(n, last_second)], [(ev["seq"], ev["time"], ev["province"], ev["city"], n, status)]

    return OrderedJob(("province", "city"), "clicks long, last_second long", step,
                      "seq bigint, epoch_s bigint, province string, city string, "
                      "click_no bigint, status string",
                      deadline=lambda count: count[0][1])


def login_fail_pairs_stream(events: DataFrame, delay: str = "3 seconds") -> DataFrame:
    rows = events.where(F.col("user_id").isNotNull())
    return walk_ordered(rows, "user_id", fail_pairs_job(), delay)


def login_fail_bursts_stream(events: DataFrame, delay: str = "1 second") -> DataFrame:
    rows = events.where(F.col("user_id").isNotNull())
    return walk_ordered(rows, "user_id", fail_bursts_job(), delay)


def order_timeouts_stream(events: DataFrame, delay: str = "1 second") -> DataFrame:
    rows = events.where(F.col("order_id").isNotNull() &
                        F.col("event_type").isin("create", "pay"))
    return walk_ordered(rows, "order_id", order_timeouts_job(), delay)


def ad_click_cap_stream(clicks: DataFrame, threshold: int = 100,
                        delay: str = "1 second") -> DataFrame:
    """Every click of the stream tagged under the daily cap.

    The UTC day is part of the key, so a key's state ends with its day.
    Columns: ``user_id, ad_id, day, seq, epoch_s, province, city,
    click_no, status``.
    """
    rows = clicks.withColumn("day", utc_day("epoch_s"))
    return walk_ordered(rows, ["user_id", "ad_id", "day"], click_cap_job(threshold), delay)


def _batches(spark: SparkSession, df: DataFrame, job: str, outputs,
             folder: str | None = None) -> dict[str, DataFrame]:
    """Run ``df`` to the end of its input, writing each output of
    ``outputs`` (name -> function of the micro-batch) per batch id.

    Progress, state and outputs lie in ``folder``, where the next run goes on.
    """
    base = folder or run_dir(spark, job)

    def sink(batch, batch_id):
        batch.persist()
        for name, pick in outputs.items():
            pick(batch).write.mode("overwrite").parquet(f"{base}/{name}/{batch_id:012d}")
        batch.unpersist()

    with state_on_disk(spark):
        run_until_done(start(df, f"{base}/checkpoint", "append", sink=sink))
    return {name: _read(spark, f"{base}/{name}", df.schema) for name in outputs}


def _read(spark, path: str, schema) -> DataFrame:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return (spark.read.schema(schema).option("recursiveFileLookup", "true")
                .parquet(path))
    return spark.createDataFrame([], schema)


def _with_ts(df: DataFrame, *cols: str) -> DataFrame:
    for c in cols:
        df = df.withColumn(c.replace("epoch_s", "ts"), F.timestamp_seconds(c)).drop(c)
    return df


def run_login_fail_pairs_stream(spark, tables_dir, folder: str | None = None):
    use_utc(spark)
    df = login_fail_pairs_stream(read_table_stream(spark, tables_dir, "login_events"))
    out = _batches(spark, df, "login_fail_pairs_stream", {"warnings": lambda b: b}, folder)["warnings"]
    return _with_ts(out, "first_epoch_s", "last_epoch_s").select(
        "user_id", "first_seq", F.col("first_ts").alias("first_fail_ts"), "last_seq",
        F.col("last_ts").alias("last_fail_ts"), "msg")


def run_login_fail_bursts_stream(spark, tables_dir, folder: str | None = None):
    use_utc(spark)
    df = login_fail_bursts_stream(read_table_stream(spark, tables_dir, "login_events"))
    out = _batches(spark, df, "login_fail_bursts_stream", {"bursts": lambda b: b}, folder)["bursts"]
    return _with_ts(out, "first_epoch_s").select(
        "user_id", "first_seq", F.col("first_ts").alias("first_fail_ts"), "fails")


def run_order_timeouts_stream(spark, tables_dir, folder: str | None = None):
    """Both outputs of the order matcher as one table with ``status``."""
    use_utc(spark)
    df = order_timeouts_stream(read_table_stream(spark, tables_dir, "order_events"))
    outs = _batches(spark, df, "order_timeouts_stream", {
        "paid": lambda b: b.where(F.col("status") == "paid"),
        "timeout": lambda b: b.where(F.col("status") == "timeout")}, folder)
    both = outs["paid"].unionByName(outs["timeout"])
    return _with_ts(both, "create_epoch_s", "pay_epoch_s")


def run_ad_click_cap_stream(spark, tables_dir, folder: str | None = None):
    """Passed clicks and warnings written by the live cap, as one table."""
    use_utc(spark)
    df = ad_click_cap_stream(read_table_stream(spark, tables_dir, "ad_clicks"))
    outs = _batches(spark, df, "ad_click_cap_stream", {
        "passed": lambda b: b.where(F.col("status") == PASS),
        "warnings": lambda b: b.where(F.col("status") == WARN)}, folder)
    return outs["passed"].unionByName(outs["warnings"])
