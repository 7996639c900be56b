"""What each marketing channel is worth, from whole click paths.

Input columns: ``seq, user_id, behavior, channel, epoch_ms``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.columns import is_exactly
from larkspur.operators.sequences import nearest_match
from larkspur.session import use_utc
from larkspur.sources.tables import read_table

HOUR_MS = 3_600_000


def channel_moves(events: DataFrame) -> DataFrame:
    """``channel, to_channel, sold, moves``: what follows the clicks from each channel.

    ``to_channel`` is null where the path ends, in a purchase if ``sold``.
    """
    click = is_exactly("behavior", "CLICK") & F.col("channel").isNotNull()
    events = events.where(click | is_exactly("behavior", "PURCHASE")).select(
        "seq", "user_id", "epoch_ms", F.when(click, F.col("channel")).alias("channel"))
    following = nearest_match(events, "user_id", "epoch_ms", "seq", F.lit(True), ["channel"], bucket=HOUR_MS)
    to_channel = F.col("next.channel")
    return (following.where("channel is not null")
            .groupBy("channel", to_channel.alias("to_channel"),
                     (F.col("next").isNotNull() & to_channel.isNull()).alias("sold"))
            .agg(F.count("*").alias("moves")))


def removal_effects(moves) -> list[tuple]:
    """``(channel, touches, effect, credit)`` from the rows of :func:`channel_moves`.

    Paths form a Markov chain.  Without channel ``c`` it loses the paths that
    reach ``c`` at all, times the chance of a sale from there; both follow from
    the expected visits, so one matrix inverse serves all channels.
    """
    channels = sorted({m.channel for m in moves})
    at = {c: i for i, c in enumerate(channels)}
    inner, sold, touches = np.zeros((len(at), len(at))), np.zeros(len(at)), np.zeros(len(at))
    for m in moves:
        touches[at[m.channel]] += m.moves
        if m.to_channel is not None:
            inner[at[m.channel], at[m.to_channel]] += m.moves
        elif m.sold:
            sold[at[m.channel]] += m.moves
    if not sold.any():
        return [(c, int(n), None, None) for c, n in zip(channels, touches)]
    starts = touches - inner.sum(axis=0)
    visits = np.linalg.inv(np.eye(len(at)) - inner / touches[:, None])
    sale_from = visits @ (sold / touches)
    start = starts / starts.sum()
    effect = (start @ visits) / visits.diagonal() * sale_from / (start @ sale_from)
    credit = sold.sum() * effect / effect.sum()
    return [(c, int(n), float(e), float(s)) for c, n, e, s in zip(channels, touches, effect, credit)]


def channel_removal_effects(events: DataFrame) -> DataFrame:
    """``channel, touches, effect, credit``: the share of purchases lost without
    each channel, and the purchases credited to it.

    Both are null if no path ends in a purchase.  Only the counts of moves
    between channels leave the cluster: their number depends on the number of
    channels, not on that of events.
    """
    return events.sparkSession.createDataFrame(
        removal_effects(channel_moves(events).collect()),
        "channel string, touches bigint, effect double, credit double")


def run_channel_removal_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return channel_removal_effects(read_table(spark, tables_dir, "app_marketing"))
