"""Exact self-join of documents on the Jaccard similarity of their word n-grams.

The result is grouping, not pairs: each document's group of texts connected by
links.  Every link counts, however it arises, yet no list of all pairs is made.

1. Each text becomes a sorted array of distinct shingle hashes.  Texts with equal
   sets are one node from here on, so exact copies cost nothing further.
2. Hash ranges cut each set into parts, more of them than two linked sets of its size can
   have differences.  So linked sets agree in a whole part, and parts sign for a set.  Those
   with the most rare shingles come first, so sets that merely share a passage seldom
   meet, however many there are.  Sets whose shingles fill too few parts also sign by single shingles.
   Sets that share a signature are candidates.  Where few do, hashed bitmaps
   of a few bits per shingle rule out most pairs.  What is left is compared as a group
   with all that are connected to them.  Where that would be many, only signatures that
   many sets share connect; others make single pairs.
3. Candidate groups are cut into tiles by size band, and tiles of bounded size.  In a
   tile, hashed bitmaps bound each pair's overlap from above; only pairs that may still
   reach the threshold, and aren't connected already, get an exact array intersection.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.bitmap import bitmap, may_hold
from stratus.llm.components import components
from stratus.llm.tables import least_count, written
from stratus.llm.words import mix, shingle_sets, slices, words
from stratus.sources.tables import read_table

_SIGNATURES_AT_ONCE = 1 << 19
#: Sets up to which those that share a signature are paired; more of them form a group.
_FEW = 32
#: A shingle in so many of the sets that a task looks at together may be frequent.
_OFTEN, _LOOKED_AT = 2, 3 << 20
#: Most frequent shingles that are sent to every task.
_FREQUENT = 1 << 20
#: Connected candidates up to which all are compared together.
_TOGETHER = 1000
_TILE_NODES, _TILE_SHINGLES = 4000, 1 << 20
_LARGE = np.int64(-1 << 63)
#: Least size of the sets in each band, half as large again as in the one before.
_BANDS = np.array(list(accumulate(range(60), lambda size, _: size * 3 // 2 + 1, initial=1)))


def set_hash(found: np.ndarray) -> int:
    """Names a shingle set; positive, so that it fits a signed long."""
    return int(mix(np.add.reduce(mix(found ^ np.uint64(len(found))), dtype=np.uint64)[None])[0] >> np.uint64(1))


def frequent_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """Shingles that many different sets hold, the most frequent last; at most ``_FREQUENT``.

    They only decide on the order of shingles, so an estimate will do: each task reports
    those that recur among a few thousand sets.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        total = 0

        def recurring() -> pa.RecordBatch:
            every = np.concatenate(list(seen.values()))
            seen.clear()
            every.sort()
            again = every[_OFTEN - 1 :][every[_OFTEN - 1 :] == every[: 1 - _OFTEN]]
            found, n = np.unique(again, return_counts=True)
            return pa.record_batch({"shingle": found.view(np.int64), "n": n + _OFTEN - 1})

        for batch in slices(batches, "text"):
            for found in shingle_sets(words(batch.column("text")), size):
                if len(found) and (name := set_hash(found)) not in seen:
                    seen[name] = found
                    total += len(found)
            if total > _LOOKED_AT:
                yield recurring()
                total = 0
        if seen:
            yield recurring()

    counted = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    counted = written(counted, "frequent-shingles")
    return counted.where(F.col("n") >= least_count(counted, _FREQUENT)).toArrow().sort_by([("n", "ascending"), ("shingle", "ascending")])["shingle"].to_numpy().view(np.uint64)


def signatures(sets: list[np.ndarray], percent: int, frequent: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes that sign for each set, and the index of the set each belongs to.

    Any two sets that link share one.  ``frequent`` is sorted; ``rank`` has the place of
    each in the order of frequency.
    """
    if not sum(map(len, sets)):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    size, every = np.array([len(x) for x in sets]), np.concatenate(sets)
    place = np.minimum(np.searchsorted(frequent, every), max(len(frequent) - 1, 0))
    often = frequent[place] == every if len(frequent) else np.zeros(len(every), bool)
    # The smaller of two sets decides on their band, so a set is also in those of its smaller partners.
    last = np.searchsorted(_BANDS, size, "right") - 1
    bands = np.where(size > 0, last - np.searchsorted(_BANDS, -(-percent * size // 100), "right") + 2, 0)
    owner = np.repeat(np.arange(len(sets)), bands)
    band = last[owner] - np.arange(len(owner)) + np.repeat(np.cumsum(bands) - bands, bands)
    n, top = size[owner], _BANDS[band + 1] - 1
    partner = np.where(n <= top, 100 * n // percent, top)
    differences = (100 - percent) * (n + partner) // (100 + percent)
    parts = ((100 - percent) * top // percent + 1) * 3 // 2

    row = np.repeat(np.arange(len(owner)), n)
    at = np.arange(len(row)) + np.repeat((np.cumsum(size) - size)[owner] - np.cumsum(n) + n, n)
    part = (every[at] >> np.uint64(32)) * parts[row].astype(np.uint64) >> np.uint64(32)
    first = np.flatnonzero((np.diff(row, prepend=-1) != 0) | np.append(True, part[1:] != part[:-1]))
    row = row[first]
    signature = mix(np.add.reduceat(mix(every)[at], first) + mix(band[row] + 1))
    order = np.lexsort((signature, -np.add.reduceat((~often[at]).astype(np.int64), first), row))
    filled = np.bincount(row, minlength=len(owner))
    use = order[np.arange(len(row)) - np.repeat(np.cumsum(filled) - filled, filled) <= differences[row]]

    single, of = [signature[use]], [owner[row[use]]]
    starts = np.cumsum(size) - size
    for i in np.unique(owner[filled <= differences]):
        # Of n shingles, linked sets share at least percent * n / 100, so one of the others or the next.
        here = slice(starts[i], starts[i] + size[i])
        order = np.argsort(np.where(often[here], rank[place[here]] + 1 if len(rank) else 0, 0), kind="stable")
        single.append(sets[i][order[: size[i] - -(-percent * size[i] // 100) + 1]])
        of.append(np.full(len(single[-1]), i))
    return np.concatenate(single), np.concatenate(of)


def candidates(signature: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Signatures and nodes of small groups; then, for groups of more than ``_FEW`` nodes or
    with a marked one, signature and smallest node, and edges from it to the others.

    A node is marked by its top bit, where it stands for a group that was large already.
    """
    order = np.lexsort((node & ~_LARGE, signature))
    signature, node = signature[order], node[order]
    plain = node & ~_LARGE
    new = np.ones(len(node), bool)
    new[1:] = (signature[1:] != signature[:-1]) | (plain[1:] != plain[:-1])
    starts = np.flatnonzero(np.append(True, signature[1:] != signature[:-1])) if len(node) else np.empty(0, np.int64)
    sizes = np.diff(np.append(starts, len(node)))
    if len(node):
        large = (np.add.reduceat(new.astype(np.int64), starts) > _FEW) | np.logical_or.reduceat(node < 0, starts)
    else:
        large = np.empty(0, bool)
    hub, of_large = np.repeat(plain[starts], sizes), np.repeat(large, sizes)
    few, edge = new & ~of_large, new & of_large & (plain != hub)
    return signature[few], plain[few], signature[starts[large]], plain[starts[large]], hub[edge], plain[edge]


def _packed(signature: np.ndarray, node: np.ndarray, buckets: int) -> pa.RecordBatch:
    bucket = ((mix(signature) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    present, starts = np.unique(bucket[order], return_index=True)
    signature, node, ends = signature[order], node[order], np.append(starts, len(order))[1:]
    return pa.record_batch(
        {
            "bucket": pa.array(present, pa.int64()),
            "signature": pa.array([signature[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
            "node": pa.array([node[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
        }
    )


def _pairs(signature: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of different nodes with the same signature; rows are in order of both."""
    a, b = [], []
    for k in range(1, _FEW):
        same = np.flatnonzero(signature[k:] == signature[:-k])
        a.append(node[same])
        b.append(node[same + k])
    return np.concatenate(a), np.concatenate(b)


def _candidate_edges(docs: DataFrame, size: int, percent: int, buckets: int) -> DataFrame:
    """Distinct edges (a, b, large) between nodes that share a signature.

    Rows are packed by hash bucket.  Where many nodes of a task share a signature, they
    are joined to the smallest of them there, so a signature leaves a task few times,
    however many documents hold it; those edges travel as a signature of two marked nodes.
    """
    often = frequent_shingles(docs, size)
    order = np.argsort(often)
    known = docs.sparkSession.sparkContext.broadcast((often[order], order))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            few, node, large, hub, a, b = candidates(*(np.concatenate(x) for x in zip(*held, strict=True)))
            held.clear()
            pair = mix(mix(a.astype(np.uint64)) + b.astype(np.uint64))
            return _packed(np.concatenate([few, large, pair, pair]), np.concatenate([node, hub | _LARGE, a | _LARGE, b | _LARGE]), buckets)

        for batch in slices(batches, "text"):
            sets = shingle_sets(words(batch.column("text")), size)
            unique = {set_hash(s): s for s in sets if len(s)}
            signature, of = signatures(list(unique.values()), percent, *known.value)
            if len(of):
                held.append((signature, np.array(list(unique), np.int64)[of]))
            if sum(len(x[0]) for x in held) >= _SIGNATURES_AT_ONCE:
                yield flush()
        if held:
            yield flush()

    def meet(table: pa.Table) -> pa.Table:
        whole = [np.frombuffer(b"".join(x.as_py() for x in table.column(c)), kind) for c, kind in (("signature", np.uint64), ("node", np.int64))]
        few, node, _, _, a, b = candidates(*whole)
        pairs = np.unique(np.stack(_pairs(few, node)), axis=1) if len(few) else np.empty((2, 0), np.int64)
        large = np.repeat([True, False], [len(a), pairs.shape[1]])
        return pa.table({"a": np.concatenate([a, pairs[0]]), "b": np.concatenate([b, pairs[1]]), "large": large})

    packed = docs.select("text").mapInArrow(sign, "bucket long, signature binary, node binary")
    return packed.groupBy("bucket").applyInArrow(meet, "a long, b long, large boolean").distinct()


def links(sets: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Enough linked pairs of ``sets`` to connect all that are linked.

    With ``side`` (booleans), only pairs of different sides are looked at.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    width = min(1 << max(8, int(4 * sizes[-1]).bit_length()), 1 << 16)
    bits = np.empty((len(sets), width >> 6), np.uint64)
    for row, i in enumerate(order):
        line = np.zeros(width, bool)
        line[(sets[i] % np.uint64(width)).astype(np.int64)] = True
        bits[row] = np.packbits(line).view(np.uint64)
    root, out = np.arange(len(sets)), []
    top = np.searchsorted(sizes, sizes * 100 // percent, "right")
    for i in range(len(sets)):
        there = np.arange(i + 1, top[i])
        there = there[root[there] != root[i]]
        if side is not None:
            there = there[side[order[there]] != side[order[i]]]
        for part in np.array_split(there, len(there) * width // (1 << 26) + 1):
            if not len(part):
                continue
            mine, theirs = bits[i], bits[part]
            most = np.minimum(
                sizes[i] - np.bitwise_count(mine & ~theirs).sum(1, dtype=np.int64),
                sizes[part] - np.bitwise_count(theirs & ~mine).sum(1, dtype=np.int64),
            )
            for j in part[(100 + percent) * most >= percent * (sizes[i] + sizes[part])]:
                if root[j] != root[i] and _linked(sets[order[i]], sets[order[j]], percent):
                    out.append((int(order[i]), int(order[j])))
                    root[root == root[j]] = root[i]
    return out


def _linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def sketch(found: np.ndarray) -> np.ndarray:
    """A hashed bitmap of a set with two to four bits per shingle."""
    line = np.zeros(1 << max(6, int(2 * len(found) - 1).bit_length()), bool)
    line[(found & np.uint64(len(line) - 1)).astype(np.int64)] = True
    return np.packbits(line).view(np.uint64)


def may_link(a: np.ndarray, n_a: int, b: np.ndarray, n_b: int, percent: int) -> bool:
    """Whether sets of so many shingles, known by their sketches, may link."""
    width = min(len(a), len(b))
    # A wider bitmap folds to the narrower one, as places are the hashes' low bits.
    a, b = (np.bitwise_or.reduce(x.reshape(-1, width)) for x in (a, b))
    most = min(n_a - int(np.bitwise_count(a & ~b).sum()), n_b - int(np.bitwise_count(b & ~a).sum()))
    return (100 + percent) * most >= percent * (n_a + n_b)


def _possible(edges: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """``edges`` without the pairs whose sketches rule out a link.  ``sketches``: node, n_shingles, sketch."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("sketch_a", "n_a", "sketch_b", "n_b")), strict=True)
            use = [may_link(np.frombuffer(a, np.uint64), n_a, np.frombuffer(b, np.uint64), n_b, percent) for a, n_a, b, n_b in rows]
            yield batch.select(["a", "b", "large"]).filter(pa.array(use, pa.bool_()))

    pairs = edges.where("NOT large")
    for end in ("a", "b"):
        pairs = pairs.join(sketches.select(F.col("node").alias(end), F.col("n_shingles").alias(f"n_{end}"), F.col("sketch").alias(f"sketch_{end}")), end)
    near = (100 * F.least("n_a", "n_b")) >= percent * F.greatest("n_a", "n_b")
    return edges.where("large").unionByName(pairs.where(near).mapInArrow(check, "a long, b long, large boolean"))


def size_bands(nodes: DataFrame, percent: int) -> DataFrame:
    """``nodes`` (n_shingles and others) with a ``band``: a row for their own, and one for the next if a larger partner may lie there."""
    width = math.log(1.5)
    own = F.floor(F.log("n_shingles") / width)
    reached = F.floor(F.log(F.col("n_shingles") * 100 / percent) / width + 1e-9)
    return nodes.withColumn("band", F.explode(F.sequence(own, reached)))


def _comparisons(edges: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """(node, n_shingles, component): which nodes are to be compared with each other."""
    near = written(components(edges.select("a", "b")), "jaccard-near")
    many = written(near.groupBy("component").count().where(F.col("count") > _TOGETHER).select("component"), "jaccard-many")
    together = near.join(many, "component", "left_anti").select("node", "component")
    if many.isEmpty():
        return together.join(nodes, "node").select("node", "n_shingles", "component")
    edges = edges.join(near.join(many, "component").select(F.col("node").alias("a")), "a")
    groups = written(components(edges.where("large")), "jaccard-groups")
    of = lambda end: groups.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}"))
    apart = edges.where("NOT large").join(of("a"), "a", "left").join(of("b"), "b", "left").where("of_a IS NULL OR of_b IS NULL OR of_a <> of_b")
    pairs = apart.select(F.explode(F.array("a", "b")).alias("node"), F.xxhash64("a", "b").alias("component"))
    banded = size_bands(groups.join(nodes, "node"), percent).select("node", "n_shingles", F.xxhash64("component", "band").alias("component"))
    return together.unionByName(pairs).join(nodes, "node").select("node", "n_shingles", "component").unionByName(banded)


def _true_links(docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links within candidate groups; ``members``: node, n_shingles, component."""
    spread = members.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / _TILE_NODES), F.ceil(F.sum("n_shingles") / _TILE_SHINGLES)).alias("blocks")
    )
    members = written(members.join(spread, "component"), "jaccard-members")
    shared_tiles = (members.agg(F.sum("n_shingles")).first()[0] or 0) // _TILE_SHINGLES + 1
    wanted = docs.sparkSession.sparkContext.broadcast(bitmap(members, F.col("node")))

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches, "text"):
            sets = {set_hash(s): s for s in shingle_sets(words(batch.column("text")), size) if len(s)}
            nodes = np.array(list(sets), np.int64)
            nodes = [n for n in nodes[may_hold(wanted.value, nodes)].tolist() if n not in seen]
            seen.update(nodes)
            yield pa.record_batch({"node": pa.array(nodes, pa.int64()), "shingles": pa.array([sets[n].tobytes() for n in nodes], pa.binary())})

    def compare(table: pa.Table) -> pa.Table:
        rows = table.sort_by([("component", "ascending"), ("node", "ascending")]).to_pydict()
        group, node, side = rows["component"], rows["node"], rows["side"]
        sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
        edges, start = [], 0
        for stop in range(1, len(group) + 1):
            if stop == len(group) or group[stop] != group[start]:
                if stop - start == 2 and (side[start] is None or side[start] != side[start + 1]):
                    if _linked(*sets[start:stop], percent):
                        edges.append((node[start], node[start + 1]))
                elif stop - start > 2:
                    sides = None if side[start] is None else np.array(side[start:stop])
                    edges += [(node[start + i], node[start + j]) for i, j in links(sets[start:stop], percent, sides)]
                start = stop
        return pa.table({"a": pa.array([a for a, _ in edges], pa.int64()), "b": pa.array([b for _, b in edges], pa.int64())})

    # Copies read by different tasks send the same set; a tile takes a copy as one more linked row.
    sets = docs.select("text").mapInArrow(read_sets, "node long, shingles binary").join(members, "node")
    block, whole = F.pmod(F.xxhash64("node"), F.col("blocks")), F.col("blocks") == 1
    tiles = sets.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        F.when(whole, F.pmod(F.xxhash64("component"), F.lit(shared_tiles))).otherwise(F.col("component")).alias("tile"),
        F.when(~whole, F.least(block, "other")).alias("x"),
        F.when(~whole, F.greatest(block, "other")).alias("y"),
        F.when(block != F.col("other"), block < F.col("other")).alias("side"),
        "component", "node", "shingles",
    )
    # A block's own tile has no sides; in a tile of two blocks only pairs across them remain to be seen.
    return tiles.groupBy("tile", "x", "y").applyInArrow(compare, "a long, b long")


def similar_groups(docs: DataFrame, *, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (doc_id, text; other columns are ignored) by similar text.

    Returns a row per input row: doc_id, n_shingles (size of its set) and
    component_id, the smallest doc_id reachable by links, itself included.  Two
    texts link when 100 * shared shingles >= ``percent`` * shingles of either.  A
    text with fewer words than a shingle is one shingle of them all.  Null and
    blank texts have no shingle and stay alone.  Rows without a doc_id link only
    with copies of their own set.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(words(batch.column("text")), words_per_shingle)
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "node": pa.array([set_hash(s) if len(s) else None for s in sets], pa.int64()),
                    "sketch": pa.array([sketch(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                }
            )

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sized = written(docs.mapInArrow(measure, "doc_id long, n_shingles long, node long, sketch binary"), "jaccard-sizes")
    nodes = sized.where("node IS NOT NULL").groupBy("node", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
    total = sized.agg(F.sum("n_shingles")).first()[0] or 0
    signing = 2 * total * (100 - percent) // 100
    edges = written(_candidate_edges(docs, words_per_shingle, percent, signing // _SIGNATURES_AT_ONCE + 1), "jaccard-candidates")
    paired = written(edges.where("NOT large").select(F.explode(F.array("a", "b")).alias("node")).distinct(), "jaccard-paired")
    sketches = sized.join(paired, "node", "left_semi").groupBy("node", "n_shingles").agg(F.any_value("sketch").alias("sketch"))
    edges = written(_possible(edges, sketches, percent), "jaccard-possible")
    members = _comparisons(edges, nodes.select("node", "n_shingles"), percent)
    linked = components(_true_links(docs, members, words_per_shingle, percent))
    named = linked.join(nodes.select("node", "doc_id"), "node")
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    grouped = named.join(least, "component").select("node", "component_id")
    labels = nodes.select("node", "doc_id").join(grouped, "node", "left").select("node", F.coalesce("component_id", "doc_id").alias("component_id"))
    return sized.join(labels, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, *, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without those that resemble one with a smaller doc_id, directly or by links.

    Rows that repeat a doc_id keep one of them; rows without a doc_id all stay.
    """
    groups = similar_groups(docs, words_per_shingle=words_per_shingle, percent=percent)
    extra = written(groups.where("doc_id <> component_id").select("doc_id").distinct(), "jaccard-extra")
    kept = docs.join(extra, "doc_id", "left_anti").select(docs.columns)
    repeated = written(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return similar_groups(read_table(spark, root, "documents"), words_per_shingle=4, percent=85)
