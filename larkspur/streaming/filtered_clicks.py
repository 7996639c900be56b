"""Regional click counts without capped clicks, by two streams linked by a table.

The first stream lets the first clicks of a user on an ad and day pass, in order
of arrival, and writes passed clicks and warnings to a table, each in a folder
of its own.  The second one reads the passed clicks from there and counts them
per province.  Both keep their progress, so either can stop and go on alone.

A click takes its place in the cap even if it comes late.  The state holds the
clicks that have taken a place: of a user, an ad and a day at most one more than
may pass.  New ones are appended without rewriting the others.  Most users click
an ad once or twice a day, so many users and ads share the state of a day.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from larkspur.functions.columns import utc_day
from larkspur.operators.cap import PASS, WARN
from larkspur.plans.ads import THRESHOLD
from larkspur.session import run_dir, use_utc
from larkspur.sources.tables import read_table_stream
from larkspur.streaming.ordered import key_group, key_text, pack, unpack
from larkspur.streaming.sinks import run_until_done, start, state_on_disk
from larkspur.streaming.windows import keep_province_windows, province_panes_stream

PASSED = "user_id long, ad_id long, day date, seq long, province string, epoch_s long, status string"


class DailyCap(StatefulProcessor):
    """Passes the first ``threshold + 1`` clicks of each key (a user and an ad) on a day, and warns at the next."""

    def __init__(self, threshold: int) -> None:
        self.most = threshold + 2

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.taken = handle.getListState("taken", "clicks binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        taken = unpack(self.taken.get()).to_pandas() if self.taken.exists() else pd.DataFrame({"key": [], "seq": []})
        places, known, new = taken.groupby("key").size(), pd.MultiIndex.from_frame(taken), None
        for part in rows:
            part = part[["key", "seq", "province", "epoch_s"]]
            part = part[~pd.MultiIndex.from_frame(part[["key", "seq"]]).isin(known)]
            # Only the earliest can pass, so however many clicks of a key come at once, few are held.
            new = pd.concat([new, part]).drop_duplicates(["key", "seq"]).sort_values("seq")
            new["place"] = new.groupby("key").cumcount() + new["key"].map(places).fillna(0).astype(int)
            new = new[new["place"] < self.most]
        if new is None or new.empty:
            return
        if taken.empty:
            self.handle.registerTimer(int((pd.Timestamp(key[0]) + pd.Timedelta(days=1)).timestamp() * 1000))
        self.taken.appendValue(pack(pa.Table.from_pandas(new[["key", "seq"]], preserve_index=False)))
        status = (new["place"] < self.most - 1).map({True: PASS, False: WARN})
        yield new.assign(day=key[0], status=status)[["key", "day", "seq", "province", "epoch_s", "status"]]

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.taken.clear()
        return iter([])

    def close(self) -> None:
        pass


def capped_clicks_stream(clicks: DataFrame, threshold: int = THRESHOLD, latest: str = "1 day", groups: int = 128) -> DataFrame:
    """Passed clicks and the first rejected one of each user, ad and UTC day, by arrival.

    Clicks equal in ``seq`` are one.  A day is forgotten once it lies further
    back than ``latest``; clicks later than that are dropped.
    """
    key = key_text(["user_id", "ad_id"])
    rows = (clicks.select(key.alias("key"), utc_day("epoch_s").alias("day"), key_group(key, groups).alias("group"), "seq", "province", "epoch_s")
            .withColumn("ts", F.timestamp_seconds("epoch_s")).withWatermark("ts", latest))
    capped = rows.groupBy("day", "group").transformWithStateInPandas(
        DailyCap(threshold), "key string, day date, seq long, province string, epoch_s long, status string", "append", "EventTime")
    return (capped.withColumn("key", F.from_json("key", clicks.select("user_id", "ad_id").schema))
            .select("key.*", "day", "seq", "province", "epoch_s", "status"))


def run_ad_clicks_filtered_stream(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Process the clicks that have arrived; returns ``window_end, province, cnt`` of all windows so far."""
    use_utc(spark)
    base = folder or run_dir(spark, "ad-clicks-filtered")
    with state_on_disk(spark):
        capped = capped_clicks_stream(read_table_stream(spark, tables_dir, "ad_clicks"))
        run_until_done(start(capped, f"{base}/cap", "append", path=f"{base}/clicks", partition_by="status"))
    passed = spark.readStream.schema(PASSED).parquet(f"{base}/clicks").where(F.col("status") == PASS)
    return keep_province_windows(spark, province_panes_stream(passed), f"{base}/regions")
