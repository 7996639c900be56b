"""Erasing users from stored tables and raw logs.

Tables are stored with the rows of users who asked to be erased in a partition
of their own, so erasing them deletes whole files and rewrites none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.session import keep, run_dir

TABLES = ("user_behavior", "ad_clicks", "login_events", "access_log", "feed_lines")
USER_TOPICS = ("behavior", "adclick", "login")


def id_in_text(field: Column) -> Column:
    """A user id written in digits only, spaces around them aside; null for other text."""
    text = F.trim(field)
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))


def user_of(table: str) -> Column:
    """The user that a row of ``table`` belongs to, or null.

    Raw lines name their user in a field, whether or not the line is valid.
    """
    if table == "access_log":
        return id_in_text(F.get(F.split("line", " ", -1), 2))
    if table == "feed_lines":
        return F.when(F.col("topic").isin(*USER_TOPICS), id_in_text(F.get(F.split("line", ",", -1), 0)))
    return F.col("user_id")


def store_apart(tables: dict[str, DataFrame], requests: DataFrame, folder: str) -> None:
    """Store each table under ``folder``, with rows of the users in ``requests(user_id)`` in ``asked=true``."""
    asked = requests.select(F.col("user_id").alias("_user")).distinct().withColumn("_asked", F.lit(True))
    for name, rows in tables.items():
        (rows.withColumn("_user", user_of(name)).join(asked, "_user", "left")
         .withColumn("asked", F.coalesce("_asked", F.lit(False))).select(*rows.columns, "asked")
         .write.partitionBy("asked").parquet(f"{folder}/{name}"))


def stored(spark: SparkSession, folder: str, name: str, like: DataFrame) -> DataFrame:
    """A stored table with the columns of ``like``, and ``asked``."""
    return spark.read.schema(like.schema.add("asked", "boolean")).parquet(f"{folder}/{name}")


def erase_users(tables: dict[str, DataFrame], requests: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Store ``tables`` without the users who ask to be erased.

    Returns the report ``table, user_id, erased`` (rows removed of each user,
    repeated ones included) and the stored tables.  The report is written before
    anything is deleted.  Raises an error if any row of these users is left.
    """
    spark = requests.sparkSession
    folder = run_dir(spark, "erased-users")
    store_apart(tables, requests, f"{folder}/tables")
    copies = {name: stored(spark, f"{folder}/tables", name, rows) for name, rows in tables.items()}
    removed = [copy.where("asked").groupBy(user_of(name).alias("user_id")).agg(F.count("*").alias("erased"))
               .select(F.lit(name).alias("table"), "user_id", "erased") for name, copy in copies.items()]
    report = keep(reduce(DataFrame.unionByName, removed), f"{folder}/report")

    for name in tables:
        gone = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/tables/{name}/asked=true")
        gone.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(gone, True)
    rest = {name: stored(spark, f"{folder}/tables", name, rows).drop("asked") for name, rows in tables.items()}
    users = reduce(DataFrame.unionByName, [rows.select(user_of(name).alias("user_id")) for name, rows in rest.items()])
    if not users.join(requests, "user_id", "left_semi").isEmpty():
        raise RuntimeError(f"rows of erased users are left under {folder}/tables")
    return report, rest
