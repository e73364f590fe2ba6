"""Streams deliver every captured record once and remember offsets as intervals."""

import datetime as dt
import json

from stratus.schema import TOPIC_SCHEMA
from stratus.sources.topic import topic_stream
from stratus.streaming.landing import start_landing
from stratus.streaming.once import INTERVALS


def _record(offset, partition=0, topic="t", at=dt.datetime(2024, 1, 1)):
    return (None, f"made up {topic} {partition} {offset}".encode(), topic, partition, offset, at, None if offset == 3 else 0)


def _land(spark, rows, folder, checkpoint, out):
    spark.createDataFrame(rows, TOPIC_SCHEMA).repartition(2).write.mode("append").parquet(folder)
    start_landing(topic_stream(spark, folder), out, checkpoint, dedupe=INTERVALS).awaitTermination()
    got = spark.read.parquet(out)
    assert got.schema == TOPIC_SCHEMA
    return sorted(map(repr, got.collect()))


def test_repeated_and_disordered_records_arrive_once(spark, tmp_path):
    folder, checkpoint, out = (str(tmp_path / x) for x in ("topic", "checkpoint", "out"))
    offsets = [*range(9000, 8000, -1), 3, 1, 2, 3, (1 << 60) + 1, None, None]
    first = [_record(i) for i in offsets] + [_record(3, 1), _record(3, None), _record(3, 0, "u"), _record(3, 0, None)]
    later = [_record(i) for i in range(7000, 9500)] + [_record(5, at=None), _record(6, at=dt.datetime(9999, 1, 1)), _record(None)]
    want = {repr(r[2:5]): r for r in first}
    assert _land(spark, first, folder, checkpoint, out) == sorted(map(repr, spark.createDataFrame(list(want.values()), TOPIC_SCHEMA).collect()))
    for r in later:
        want.setdefault(repr(r[2:5]), r)
    everything = sorted(map(repr, spark.createDataFrame(list(want.values()), TOPIC_SCHEMA).collect()))
    assert _land(spark, later, folder, checkpoint, out) == everything
    assert _land(spark, first + later, folder, checkpoint, out) == everything


def test_state_grows_with_gaps_and_not_with_records(spark, tmp_path):
    folder, checkpoint, out = (str(tmp_path / x) for x in ("topic", "checkpoint", "out"))
    _land(spark, [_record(i) for i in range(0, 20000, 2)], folder, checkpoint, out)
    _land(spark, [_record(i) for i in range(1, 20000, 2) if i != 77], folder, checkpoint, out)
    state = spark.read.format("statestore").option("stateVarName", "spans").load(checkpoint)
    bounds = {json.loads(r.key["_place"])["range"]: list(r.value.bounds) for r in state.collect()}
    assert bounds == {0: [0, 77, 78, 8192], 1: [0, 8192], 2: [0, 20000 - 2 * 8192]}
