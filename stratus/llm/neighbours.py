"""Nearest vectors by cosine, found through multi-index hashing of learned binary codes.

A rotation learnt on a sample turns each vector into 64 bits.  The code is split
into eight substrings, each with an index of its own.  A code within Hamming
distance r of the query's differs in at most r // 8 bits in some substring, so
probing each index that far finds every such code.  Those within r are ranked by
their true cosine.  The sample also tells the r that holds nearly all true
neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.sources.tables import read_table

#: Vectors to learn the rotation from, at most.
SAMPLE_ROWS = 4000
#: Rows of one index, and queries put to it in one task.
INDEX_ROWS, QUERY_ROWS = 8192, 4096
_PARTS = 8
_APART = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


class Code(NamedTuple):
    """How vectors become codes, and the radius to search."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def of(self, x: np.ndarray) -> np.ndarray:
        """Eight bytes per row."""
        bits = (unit(x) - self.mean) @ self.rotation > 0
        return np.packbits(np.pad(bits, ((0, 0), (0, 8 * _PARTS - bits.shape[1]))), axis=1)


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def learn_code(x: np.ndarray, k: int, within: float = 0.985, rounds: int = 30) -> Code:
    """Alternate between the bits that suit a rotation and the rotation that suits the bits."""
    x, rng = unit(x), np.random.default_rng(0)
    mean = x.mean(0)
    _, _, axes = np.linalg.svd(x - mean, full_matrices=False)
    axes = axes[: 8 * _PARTS].T
    flat = (x - mean) @ axes
    turn = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
        turn = (u @ v).T
    code = Code(mean, axes @ turn, 8 * _PARTS)
    bits, probe = code.of(x), np.arange(min(200, len(x)))
    near = x[probe] @ x.T
    near[probe, probe] = -2
    best = np.argsort(-near, axis=1)[:, : min(k, len(x) - 1)]
    apart = np.bitwise_count(bits[probe][:, None] ^ bits[best]).sum(2)
    return code._replace(radius=int(np.quantile(apart, within, method="higher")) if apart.size else 8 * _PARTS)


class Index:
    """Codes of a block of vectors, indexed by each of their bytes."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, code: Code) -> None:
        self.ids, self.x, self.code = ids, x, code
        self.size = np.sqrt((x * x).sum(1))
        self.codes = code.of(x)
        self.order = np.argsort(self.codes, axis=0, kind="stable")
        self.starts = np.array([np.searchsorted(c[o], np.arange(257)) for c, o in zip(self.codes.T, self.order.T, strict=True)])
        self.probed: dict[tuple[int, int], np.ndarray] = {}

    def probe(self, part: int, value: int) -> np.ndarray:
        """Rows whose byte ``part`` is near enough to ``value`` for a code within the radius."""
        if (part, value) not in self.probed:
            buckets = np.flatnonzero(_APART[value] <= self.code.radius // _PARTS)
            rows = [self.order[self.starts[part, b] : self.starts[part, b + 1], part] for b in buckets]
            self.probed[part, value] = np.concatenate(rows)
        return self.probed[part, value]

    def search(self, query_id: int, query: np.ndarray, bits: np.ndarray, k: int) -> list[tuple[int, float]]:
        """The ``k`` nearest rows within the radius; of all rows if there are fewer."""
        found = np.zeros(len(self.ids), bool)
        for part in range(_PARTS):
            found[self.probe(part, int(bits[part]))] = True
        rows = np.flatnonzero(found)
        rows = rows[np.bitwise_count(self.codes[rows] ^ bits).sum(1) <= self.code.radius]
        rows = rows[self.ids[rows] != query_id]
        if len(rows) < k:
            rows = np.flatnonzero(self.ids != query_id)
        score = (self.x[rows] * query).sum(1) / (self.size[rows] * np.sqrt((query * query).sum()))
        best = np.lexsort((self.ids[rows], -score))[:k]
        return list(zip(self.ids[rows[best]].tolist(), score[best].tolist(), strict=True))


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.array(vectors.to_pylist(), np.float64)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The ``k`` nearest other rows of ``vectors`` (vec_id, embedding) for each row where ``is_query``.

    Returns query_id, rank, vec_id and score, the cosine; equal scores go by vec_id.
    Vectors that are null, zero or hold a null or non-finite component take no part,
    nor do those of another length than the most common one.
    """
    schema = "query_id long, vec_id long, score double"
    value = F.col("embedding")
    sound = F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(value, lambda v: v != 0)
    sound = vectors.where(sound & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), value, is_query.alias("asks"))
    lengths = sound.groupBy(F.size(value).alias("n")).agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries"))
    common = lengths.orderBy(F.desc("rows"), "n").first()
    if common is None or not common["queries"]:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sound = sound.where(F.size(value) == common["n"])
    sample = sound.select("vec_id", value).orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toArrow()
    code = learn_code(_matrix(sample["embedding"]), k)
    indexes, groups = -(-common["rows"] // INDEX_ROWS), -(-common["queries"] // QUERY_ROWS)

    def search(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids, x = table["vec_id"].to_numpy(), _matrix(table["embedding"])
        out: list[tuple[int, int, float]] = []
        if not asks.all():
            index = Index(ids[~asks], x[~asks], code)
            for i, query, bits in zip(ids[asks].tolist(), x[asks], code.of(x[asks]), strict=True):
                out += [(i, *hit) for hit in index.search(i, query, bits, k)]
        columns = list(zip(*out, strict=True)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    own = F.pmod(F.xxhash64("vec_id"), F.lit(indexes)).cast("int")
    rows = sound.select(own.alias("i"), numbers(groups).alias("j"), "vec_id", value, F.lit(False).alias("asks"))
    part = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups)).cast("int")
    queries = sound.where("asks").select(numbers(indexes).alias("i"), part.alias("j"), "vec_id", value, "asks")
    hits = rows.union(queries).groupBy("i", "j").applyInArrow(search, schema).distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
