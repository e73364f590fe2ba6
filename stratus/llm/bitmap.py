"""A bitmap that says which hashes a table may hold.

It goes to every task to sort out most rows before a join.  It grows with the table
up to eight megabytes; hits still have to be joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.tables import shuffles_dropped

_LEAST_BITS, _MOST_BITS = 1 << 20, 1 << 26
#: Where the second bit's place begins in a hash.
_SECOND = 32
#: Words of 64 bits that travel together when the tasks' bitmaps are united.
_PIECE = 1 << 10


def _bits(rows: int) -> int:
    return min(max(1 << (16 * rows).bit_length(), _LEAST_BITS), _MOST_BITS)


def bitmap(table: DataFrame, hashes: Column) -> np.ndarray:
    """Two bits set for each of ``hashes`` (long); at most 16 MB reach the driver."""
    with shuffles_dropped(table.sparkSession):
        bits = _bits(table.count())
        both = table.select(F.explode(F.array(hashes, F.shiftright(hashes, _SECOND))).alias("hash"))
        bit = both.select(F.col("hash").bitwiseAND(bits - 1).alias("bit"))
        cells = bit.select(F.shiftright("bit", 6).alias("cell"), F.expr("shiftleft(1L, CAST(bit & 63 AS INT))").alias("bits"))
        found = cells.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(bits >> 6, np.int64)
    out[found["cell"].to_numpy()] = found["bits"].to_numpy()
    return out


def large_bitmap(table: DataFrame, hashes: Column) -> np.ndarray:
    """The same for a large table: each task fills a bitmap of its own, so no row is made per hash."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros(bits >> 6, np.int64)
        for batch in batches:
            found = batch.column(0).drop_null().to_numpy()
            for place in (found, found >> _SECOND):
                bit = place & (bits - 1)
                np.bitwise_or.at(out, bit >> 6, np.int64(1) << (bit & 63))
        pieces = out.reshape(-1, min(_PIECE, len(out)))
        used = np.flatnonzero(pieces.any(axis=1))
        yield pa.record_batch({"piece": used, "bits": pa.array([pieces[i].tobytes() for i in used], pa.binary())})

    def unite(pieces: pa.Table) -> pa.Table:
        bits = np.bitwise_or.reduce([np.frombuffer(x, np.int64) for x in pieces["bits"].to_pylist()])
        return pa.table({"piece": pieces["piece"][:1], "bits": pa.array([bits.tobytes()], pa.binary())})

    with shuffles_dropped(table.sparkSession):
        bits = _bits(table.count())
        schema = "piece long, bits binary"
        found = table.select(hashes.alias("hash")).mapInArrow(fill, schema).groupBy("piece").applyInArrow(unite, schema).toArrow()
    out = np.zeros(bits >> 6, np.int64)
    pieces = out.reshape(-1, min(_PIECE, len(out)))
    for piece, united in zip(found["piece"].to_pylist(), found["bits"].to_pylist(), strict=True):
        pieces[piece] = np.frombuffer(united, np.int64)
    return out


def may_hold(filled: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each of ``hashes`` may be in the table."""
    hashes = np.asarray(hashes).view(np.int64)
    out = _is_set(filled, hashes)
    out[out] = _is_set(filled, hashes[out] >> _SECOND)
    return out


def _is_set(filled: np.ndarray, place: np.ndarray) -> np.ndarray:
    bit = place & ((len(filled) << 6) - 1)
    return (filled[bit >> 6] >> (bit & 63)) & 1 == 1
