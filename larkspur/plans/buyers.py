"""How likely each visitor is to buy something the next day.

Input columns: ``seq, user_id, behavior, epoch_s``.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.columns import SECONDS_PER_DAY, floor_div, is_view
from larkspur.session import keep, run_dir, use_utc
from larkspur.sources.tables import read_table

FEATURES = ("activity", "activity_squared", "buying", "wishes", "active_days", "rest")


def visitor_days(events: DataFrame) -> DataFrame:
    """``user_id, day, events, buys, wishes``: what each visitor did on each day.

    Events without a visitor or on 1970-01-01 (a reset clock) are left out.
    """
    day = floor_div("epoch_s", SECONDS_PER_DAY)
    wish = F.trim("behavior").isin("cart", "fav")
    return (events.where(F.col("user_id").isNotNull() & (day != 0)).select("seq", "user_id", "behavior", "epoch_s")
            .dropDuplicates(["seq"]).groupBy("user_id", day.alias("day"))
            .agg(F.count("*").alias("events"), F.count_if(is_view("behavior", "buy")).alias("buys"),
                 F.count_if(wish).alias("wishes")))


def habits(days: DataFrame, first_day: int, until: int) -> DataFrame:
    """The features of each visitor seen before day ``until``, as rates a day, so
    that histories of different lengths compare."""
    span = F.lit(float(until - first_day))
    activity = F.log(F.sum("events") / span)
    return days.where(F.col("day") < until).groupBy("user_id").agg(
        activity.alias("activity"), (activity * activity).alias("activity_squared"),
        F.log(F.sum("buys") / span + 0.1).alias("buying"), F.log(F.sum("wishes") / span + 0.1).alias("wishes"),
        (F.count("*") / span).alias("active_days"), F.log(F.lit(until) - F.max("day")).alias("rest"))


def predict_next_day_buyers(events: DataFrame) -> DataFrame:
    """``user_id, probability`` that they buy on the latest day, for every visitor seen before it.

    The latest day itself only tells which day to predict.  The model learns how
    habits up to the day before last led to purchases on the last day known.
    Without two earlier days, everyone gets the known days' share of buyers.
    """
    spark = events.sparkSession
    days = keep(visitor_days(events), run_dir(spark, "visitor-days"))
    first, last = days.agg(F.min("day"), F.max("day")).first()
    if last is None:
        return spark.createDataFrame([], "user_id bigint, probability double")
    known = days.where(F.col("day") < last)
    latest_known = known.agg(F.max("day")).first()[0]
    if latest_known is None or latest_known == first:
        share = known.agg(F.avg((F.col("buys") > 0).cast("double"))).first()[0]
        return known.select("user_id", F.lit(share).cast("double").alias("probability")).distinct()

    buyers = known.where((F.col("day") == latest_known) & (F.col("buys") > 0)).select("user_id", F.lit(1.0).alias("bought"))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    examples = vectors.transform(habits(known, first, latest_known).join(buyers, "user_id", "left").fillna(0.0, ["bought"]))
    model = LogisticRegression(labelCol="bought", regParam=1e-4, maxIter=50).fit(examples)
    return model.transform(vectors.transform(habits(known, first, last))).select(
        "user_id", vector_to_array("probability")[1].alias("probability"))


def run_predict_next_day_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return predict_next_day_buyers(read_table(spark, tables_dir, "user_behavior"))
