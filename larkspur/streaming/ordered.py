"""Per-key ordered event processing on a stream, with event-time deadlines.

Pattern jobs (adjacent failures, failure bursts, order timeouts, the daily
click cap) need each key's events in ``(time, seq)`` order.  On a stream
rows arrive with some disorder, so new rows are appended to a list in the
state, and a timer wakes them once the watermark has passed them.  By
then no earlier row can still arrive, because Spark drops rows at or behind the
watermark.  The rows are handed in order to a *step* function that carries a few
typed values per key (the last failure, the open burst, the open creations, the
click count) and returns output rows.

What is carried may also have a deadline -- a time after which it must act
even without a new event (close a burst, time out an order).  It is a timer
too, so it fires in micro-batches without new rows as well.

A stream can have millions of keys with a handful of events each, and every
visit to the state costs far more than an event.  So keys are dealt into groups
that share one state: waiting events lie there in blocks of columns, one a
visit, and carried values in one more.  The state is bounded by the rows of one
watermark delay plus the carried values; new rows rewrite no waiting ones.  The
micro-batch size (``maxFilesPerTrigger`` or ``maxOffsetsPerTrigger`` on the
source) bounds what one hot key costs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle


@dataclass(frozen=True)
class OrderedJob:
    """What a pattern job does with one key's ordered events.

    ``step(carried, event)`` gets the carried values, a list of tuples of the
    schema ``carried`` (empty at first), and an event dict with ``time``, ``seq``
    and the job's ``fields``; it returns the new carried list and a list of
    output tuples (without the key).  ``deadline(carried)`` gives the last second
    in which an event can still matter to a carried list that is not empty; after
    it ``on_deadline(carried)`` runs, which returns the same two lists.
    """

    fields: tuple[str, ...]
    carried: str
    step: Callable
    output_schema: str
    deadline: Callable
    on_deadline: Callable = lambda carried: ([], [])


def pack(columns: pa.Table) -> tuple[bytes]:
    """A table as one value of the state."""
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, columns.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(columns)
    return out.getvalue().to_pybytes(),


def unpack(blocks: Iterator[tuple[bytes]]) -> pa.Table:
    """The rows of all tables that :func:`pack` made."""
    return pa.concat_tables([pa.ipc.open_stream(bytes(block)).read_all() for block, in blocks], promote_options="permissive")


class OrderedWalk(StatefulProcessor):
    """Runs an :class:`OrderedJob` over the events of a group of keys."""

    def __init__(self, job: OrderedJob, columns: list[str]) -> None:
        self.job, self.columns = job, columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", "events binary")
        self.carried = handle.getValueState("carried", "values binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        first = None
        for part in rows:
            self.waiting.appendValue(pack(pa.Table.from_pandas(part[["key", "time", "seq", *self.job.fields]], preserve_index=False)))
            first = int(part["time"].min()) if first is None else min(first, int(part["time"].min()))
        if first is not None:
            self.handle.registerTimer(first * 1000)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        passed = timerValues.getCurrentWatermarkInMs() // 1000
        carried, out, times = self._read_carried(), [], []
        if self.waiting.exists():
            events = unpack(self.waiting.get())
            is_ready = pc.less_equal(events["time"], passed)
            ready, rest = events.filter(is_ready), events.filter(pc.invert(is_ready))
            self._walk(ready, carried, out)
            if len(ready):
                self.waiting.put([pack(rest)]) if len(rest) else self.waiting.clear()
            if len(rest):
                times.append(pc.min(rest["time"]).as_py())
        for one in list(carried):
            self._keep(carried, one, self._expire(one, carried[one], passed + 1, out))
        self._write_carried(carried)
        times += map(self.job.deadline, carried.values())
        if times:
            self.handle.registerTimer(min(times) * 1000)
        if out:
            yield pd.DataFrame(out, columns=self.columns, dtype=object)

    def _walk(self, ready: pa.Table, carried: dict, out: list) -> None:
        ready = ready.sort_by([("time", "ascending"), ("seq", "ascending")])
        names, last = ready.column_names[1:], {}
        for one, *event in zip(*(column.to_pylist() for column in ready.columns)):
            if event[:2] == last.get(one):
                continue
            last[one] = event[:2]
            values = self._expire(one, carried.get(one, []), event[0], out)
            values, new = self.job.step(values, dict(zip(names, event)))
            out += [(one, *row) for row in new]
            self._keep(carried, one, values)

    def _expire(self, one: str, values: list, now: int, out: list) -> list:
        """Run the deadlines before ``now``: each event meets the state that it
        would meet however the input is cut into micro-batches."""
        while values and self.job.deadline(values) < now:
            values, new = self.job.on_deadline(values)
            out += [(one, *row) for row in new]
        return values

    @staticmethod
    def _keep(carried: dict, one: str, values: list) -> None:
        if values:
            carried[one] = values
        else:
            carried.pop(one, None)

    def _read_carried(self) -> dict[str, list[tuple]]:
        carried = {}
        if self.carried.exists():
            for one, *values in zip(*(column.to_pylist() for column in unpack([self.carried.get()]).columns)):
                carried.setdefault(one, []).append(tuple(values))
        return carried

    def _write_carried(self, carried: dict[str, list[tuple]]) -> None:
        if carried:
            columns = zip(*((one, *values) for one, several in carried.items() for values in several))
            self.carried.update(pack(pa.table({str(k): pa.array(column) for k, column in enumerate(columns)})))
        elif self.carried.exists():
            self.carried.clear()

    def close(self) -> None:
        pass


def key_text(keys: list[str]) -> Column:
    """The key columns as one text, which ``from_json`` turns back into them; nulls are values like others."""
    return F.to_json(F.struct(*keys))


def key_group(key: Column, groups: int) -> Column:
    """The group, from 0, that a key shares its state with."""
    return F.pmod(F.xxhash64(key), F.lit(groups)).cast("int")


def walk_ordered(events: DataFrame, keys, job: OrderedJob, delay: str = "1 second",
                 time_col: str = "epoch_s", seq_col: str = "seq", groups: int = 1024) -> DataFrame:
    """Run ``job`` over each key's events of a stream in ``(time, seq)``
    order; returns the keys followed by the job's output columns.

    ``time_col`` holds epoch seconds; the watermark is set ``delay`` behind
    the greatest event time.  Copies of an event count once.  A task holds the
    events of one of the ``groups`` of keys at a time.  Start the stream
    within :func:`larkspur.streaming.sinks.state_on_disk`.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    columns = ["key"] + [c.split()[0] for c in job.output_schema.split(",")]
    rows = (events.withColumn("key", key_text(keys))
            .select("key", F.col(time_col).alias("time"), F.col(seq_col).alias("seq"), *job.fields)
            .withColumn("group", key_group(F.col("key"), groups))
            .withColumn("_ts", F.timestamp_seconds("time")).withWatermark("_ts", delay))
    walked = rows.groupBy("group").transformWithStateInPandas(
        OrderedWalk(job, columns), f"key string, {job.output_schema}", "append", "EventTime")
    return (walked.withColumn("key", F.from_json("key", events.select(*keys).schema))
            .select("key.*", *columns[1:]))
