"""Message topics: reading feed lines from Kafka and publishing log lines.

Reading needs the Spark Kafka connector (``spark-sql-kafka``) on the
session's class path and a reachable broker.  The parts that do not talk to
the broker -- turning topic records into feed lines and turning a table of
lines into keyless records -- are plain DataFrame functions, so they run and
are tested without one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.sources import lines as L

# Offsets of one topic partition stay below 2^40; the partition number goes in
# the bits above, so (partition, offset) gives one arrival number per record.
PARTITION_SHIFT = 40


def records_as_lines(records: DataFrame, feed: str) -> DataFrame:
    """Feed lines ``seq, topic, line`` from topic records (``value`` as
    bytes or text, ``partition``, ``offset``), all tagged with ``feed``.

    ``seq`` is unique per record and grows with the offset inside a
    partition, so a record re-read after a restart keeps its number and the
    deduplicating jobs count it once.
    """
    seq = F.shiftleft(F.col("partition").cast("long"), PARTITION_SHIFT) + F.col("offset")
    return records.select(seq.alias("seq"), F.lit(feed).alias("topic"),
                          F.col("value").cast("string").alias("line"))


def read_topic(spark: SparkSession, servers: str, topic: str,
               starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None
               ) -> DataFrame:
    """The raw records of a Kafka topic as a stream, from ``starting_offsets``
    (``latest`` by default, so a new query sees only new messages)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def parse_behavior_records(records: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed behavior events from topic records, bad lines dropped."""
    return L.ingest_lines(records_as_lines(records, L.BEHAVIOR.topic), L.BEHAVIOR, on_error)


def read_behavior_topic(spark: SparkSession, servers: str, topic: str,
                        starting_offsets: str = "latest") -> DataFrame:
    """Behavior events parsed from a topic as a stream, from the latest
    offset; the result feeds the streaming behavior jobs."""
    return parse_behavior_records(read_topic(spark, servers, topic, starting_offsets))


def lines_as_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Keyless records, one per line: a single ``value`` column, so Kafka
    spreads them over the topic's partitions."""
    return lines.select(F.col(line_col).cast("string").alias("value"))


def publish_lines(lines: DataFrame, servers: str, topic: str, line_col: str = "line") -> None:
    """Write each line as one keyless record to ``topic``.

    Every task writes its own partition of the lines, so publishing scales
    with the cluster; a retried task may publish its lines again, which the
    readers' deduplication by arrival number does not see, so downstream
    jobs that need exactly-once input should key on a line id.
    """
    (lines_as_records(lines, line_col).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
