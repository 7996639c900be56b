"""How fast ads are being clicked: figures for every click from the clicks before it.

Input columns: ``seq, user_id, ad_id, epoch_s``.

Clicks are first added up by second, so the table that is sorted by user or by
ad has at most one row a second, however many clicks a bot makes.  Only the
clicks of a single second are sorted one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.functions.columns import SECONDS_PER_DAY, SECONDS_PER_HOUR
from larkspur.operators.dedup import one_per_seq
from larkspur.session import keep, run_dir, use_utc
from larkspur.sources.tables import read_table


def _sum(column: str, window) -> Column:
    return F.coalesce(F.sum(column).over(window), F.lit(0))


def _recent(key: str, seconds: int) -> Column:
    """Clicks of ``key`` in earlier seconds, at most ``seconds`` before the row's own."""
    by_time = Window.partitionBy(key).orderBy("epoch_s")
    return (_sum("clicks", by_time.rangeBetween(Window.unboundedPreceding, -1))
            - _sum("clicks", by_time.rangeBetween(Window.unboundedPreceding, -seconds - 1)))


def _changes_of_ads(clicks: DataFrame, seconds: int) -> DataFrame:
    """Where the number of ads that a user clicked in the last ``seconds`` changes.

    It rises after the first click on an ad for that long, and falls in the
    second in which the last click on it is too old.
    """
    by_time = Window.partitionBy("user_id", "ad_id").orderBy("epoch_s")
    times = clicks.groupBy("user_id", "ad_id", "epoch_s").agg(F.min("seq").alias("seq"))
    times = (times.withColumn("since", F.col("epoch_s") - F.lag("epoch_s").over(by_time))
             .withColumn("until", F.lead("epoch_s").over(by_time) - F.col("epoch_s")))
    rise = F.when(F.coalesce(F.col("since") > seconds, F.lit(True)),
                  F.struct("epoch_s", "seq", F.lit(1).alias("ads")))
    fall = F.when(F.coalesce(F.col("until") > seconds, F.lit(True)),
                  F.struct((F.col("epoch_s") + seconds + 1).alias("epoch_s"), F.lit(None).cast("long").alias("seq"),
                           F.lit(-1).alias("ads")))
    return (times.select("user_id", F.explode(F.array(rise, fall)).alias("change")).where("change is not null")
            .select("user_id", "change.*", F.lit(0).alias("click")))


def ad_click_velocity(clicks: DataFrame) -> DataFrame:
    """For every click, the clicks before it in ``(epoch_s, seq)`` order:

    * ``user_clicks_60s, user_clicks_1h, user_clicks_24h``: by the same user;
    * ``user_ads_1h``: different ads among those of the last hour;
    * ``user_gap_s``: seconds since the user's latest one, null for the first;
    * ``ad_clicks_60s``: on the same ad, by any user.
    """
    clicks = keep(one_per_seq(clicks.select("seq", "user_id", "ad_id", "epoch_s")),
                  run_dir(clicks.sparkSession, "click-velocity"))
    marks = (clicks.withColumns({"ads": F.lit(0), "click": F.lit(1)})
             .unionByName(_changes_of_ads(clicks, SECONDS_PER_HOUR), allowMissingColumns=True))

    # A click comes before the change that it causes, and expired ads before all clicks of the second.
    in_second = (Window.partitionBy("user_id", "epoch_s").orderBy("seq", F.desc("click"))
                 .rowsBetween(Window.unboundedPreceding, -1))
    by_time = Window.partitionBy("user_id").orderBy("epoch_s").rowsBetween(Window.unboundedPreceding, -1)
    seconds = (marks.groupBy("user_id", "epoch_s").agg(F.sum("click").alias("clicks"), F.sum("ads").alias("ads"))
               .select("user_id", "epoch_s", _recent("user_id", 60).alias("last_60s"),
                       _recent("user_id", SECONDS_PER_HOUR).alias("last_1h"),
                       _recent("user_id", SECONDS_PER_DAY).alias("last_24h"), _sum("ads", by_time).alias("ads_before"),
                       F.max(F.when(F.col("clicks") > 0, F.col("epoch_s"))).over(by_time).alias("latest")))
    by_user = (marks.withColumns({"before": _sum("click", in_second), "new_ads": _sum("ads", in_second)})
               .where("click = 1").join(seconds, ["user_id", "epoch_s"]))

    ad_seconds = (clicks.groupBy("ad_id", "epoch_s").agg(F.count("*").alias("clicks"))
                  .select("ad_id", "epoch_s", _recent("ad_id", 60).alias("ad_last_60s")))
    same_second = F.row_number().over(Window.partitionBy("ad_id", "epoch_s").orderBy("seq")) - 1
    return by_user.withColumn("ad_before", same_second).join(ad_seconds, ["ad_id", "epoch_s"]).select(
        "seq", "user_id", "ad_id",
        *[(F.col(f"last_{span}") + F.col("before")).alias(f"user_clicks_{span}") for span in ("60s", "1h", "24h")],
        (F.col("ads_before") + F.col("new_ads")).alias("user_ads_1h"),
        F.when(F.col("before") > 0, F.lit(0).cast("long")).otherwise(F.col("epoch_s") - F.col("latest")).alias("user_gap_s"),
        (F.col("ad_last_60s") + F.col("ad_before")).alias("ad_clicks_60s"))


def run_ad_click_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return ad_click_velocity(read_table(spark, tables_dir, "ad_clicks"))
