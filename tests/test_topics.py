"""Topic records parse like feed lines, and publishing keeps every line.

No broker is used: the records are built the way the Kafka source shapes
them (bytes ``value``, ``partition``, ``offset``).
"""

from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from larkspur.plans import feeds
from larkspur.sources import topics
from larkspur.sources.tables import read_table


def _as_records(lines, partitions=3):
    """Spread lines over ``partitions`` topic partitions with dense offsets."""
    part = (F.col("seq") % partitions).cast("int")
    offset = F.row_number().over(Window.partitionBy(part).orderBy("seq")) - 1
    return lines.select(F.col("line").cast("binary").alias("value"),
                        part.alias("partition"), offset.cast("long").alias("offset"))


def test_behavior_records_parse_like_feed_lines(spark, odd):
    feed = read_table(spark, odd, "feed_lines").where(F.col("topic") == "behavior")
    got = topics.parse_behavior_records(_as_records(feed)).drop("seq")
    want = feeds.run_ingest_behavior_lines(spark, odd).drop("seq")
    assert Counter(got.collect()) == Counter(want.collect())


def test_record_numbers_are_unique(spark, odd):
    feed = read_table(spark, odd, "feed_lines")
    lines = topics.records_as_lines(_as_records(feed), "behavior")
    assert lines.select("seq").distinct().count() == feed.count()


def test_publishing_keeps_every_line(spark, sf0001):
    log = read_table(spark, sf0001, "access_log")
    records = topics.lines_as_records(log)
    assert records.columns == ["value"]
    back = topics.records_as_lines(
        _as_records(records.withColumn("seq", F.monotonically_increasing_id())
                    .withColumnRenamed("value", "line")), "access")
    assert Counter(r.line for r in back.collect()) == Counter(r.line for r in log.collect())
