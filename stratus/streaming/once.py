"""Streams that deliver every record once, however often it was captured.

What has been seen is kept either record by record, which starts quickly and suits a
backlog, or as merged intervals of offsets.  Intervals grow with the gaps in what arrived
and not with the number of records, for streams that run on for years; they cost a few
seconds at each start.  A stream keeps its choice for its whole life.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ..schema import RECORD_ID
from ..sources.topic import delivers_each_offset_once

INTERVALS = "intervals"
#: Offsets that share one state entry: 2 to this power.  It spreads a busy partition over the tasks.
RANGE_BITS = 13


class SeenOffsets(StatefulProcessor):
    """Passes on the records of one offset range that no earlier batch held, each once."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._spans = handle.getValueState("spans", "bounds array<int>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        seen, before = np.zeros(1 << RANGE_BITS, bool), self._spans.get()
        bounds = list(before[0]) if before else []
        for first, end in zip(bounds[::2], bounds[1::2], strict=True):
            seen[first:end] = True
        for batch in rows:
            # Records without an offset have a range to themselves and count as one.
            place = batch["offset"].fillna(0).to_numpy(np.int64) & ((1 << RANGE_BITS) - 1)
            fresh = ~seen[place] & ~pd.Series(place).duplicated().to_numpy()
            seen[place] = True
            if fresh.any():
                yield batch[fresh]
        merged = np.flatnonzero(np.diff(seen, prepend=False, append=False)).tolist()
        if merged != bounds:
            self._spans.update((merged,))

    def close(self) -> None:
        pass


def each_record_once(records: DataFrame, dedupe: bool | str | None = None) -> DataFrame:
    """``records`` without copies of a topic, partition and offset seen before.

    ``dedupe`` is True (remember each record), ``INTERVALS`` or False; it defaults to True
    unless the source is Kafka, which never repeats an offset.
    """
    if dedupe is None:
        dedupe = not delivers_each_offset_once(records)
    if not dedupe:
        return records
    if dedupe != INTERVALS:
        return records.dropDuplicates(list(RECORD_ID))
    # Times travel as numbers, since pandas holds no years beyond 2262.
    times = [name for name, kind in records.dtypes if kind == "timestamp"]
    topic, partition, offset = RECORD_ID
    packed = records.withColumns({name: F.unix_micros(name) for name in times})
    # A text, as state isn't found again by a key that holds null.
    place = F.to_json(F.struct(topic, partition, F.shiftright(offset, RANGE_BITS).alias("range")))
    once = packed.withColumn("_place", place).groupBy("_place").transformWithStateInPandas(SeenOffsets(), packed.schema, "Append", "None")
    return once.withColumns({name: F.timestamp_micros(name) for name in times})
