"""Aligns the tokens that two tokenizers make of the same texts.

Tokenizer A is a byte-level BPE, tokenizer B a sentence-piece model.  Both cut the same
bytes, a space and the text.  Where a token of A and one of B end together, the
text is cut into groups; tokens of a group are linked.

All documents of a batch are merged in lockstep.  A state vector holds, for each of
them, how far A and B have come; each step moves the pointer that is behind, or
both where they meet, which ends a group.  Finished documents are compacted away.
Long documents are dealt to several places of the vector, each from a cut to a cut,
so that one of them doesn't keep the vector short.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.bpe import Codec
from stratus.llm.tables import least_count, written
from stratus.llm.words import raw_bytes, slices
from stratus.sources.tables import read_table

_SLICE_BYTES = 1 << 19
#: Tokens of A after which another place of the state vector takes over.
_LANE = 512
#: Most id pairs whose counts are sent to every task; rarer ones are joined.
COMMON_PAIRS = 1 << 20
_ID_BITS = 21


class Pieces:
    """The bytes of each token of a vocabulary, and their lengths."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.sizes = np.array([len(x) for x in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def text(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of ``ids``, one after the other."""
        sizes = self.sizes[ids]
        return self.bytes[np.repeat(self.starts[ids] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


def byte_level_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Token ids of a byte-level BPE in the JSON form of the tokenizers library.

    Its ids must follow the order of its merges, so that they serve as ranks.
    Special tokens are left out: their strings are ordinary text.
    """
    content = json.loads(vocabulary)
    model, special = content["model"], {x["content"] for x in content["added_tokens"]}
    merged = [model["vocab"]["".join(x if isinstance(x, list) else x.split(" "))] for x in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the vocabulary's ids don't follow its merges")
    # Bytes that print stand for themselves, the others for the characters from 256 on.
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    of = {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(prints)))}
    return {bytes(of[c] for c in token): rank for token, rank in model["vocab"].items() if token not in special}


def _piece(model: sentencepiece.SentencePieceProcessor, i: int) -> bytes:
    piece = model.id_to_piece(i)
    return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()


@lru_cache(maxsize=2)
def _tokenizers(a: bytes, b: bytes) -> tuple[Codec, Pieces, sentencepiece.SentencePieceProcessor, Pieces]:
    """Both tokenizers, once per task process."""
    ranks = byte_level_ranks(a)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    model = sentencepiece.SentencePieceProcessor(model_proto=b)
    return Codec(ranks), Pieces(tokens), model, Pieces([_piece(model, i) for i in range(model.get_piece_size())])


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All values, and where each list starts, with the total last."""
    values, bounds = array("i"), np.zeros(len(lists) + 1, np.int64)
    for x in lists:
        values.extend(x)
    np.cumsum([len(x) for x in lists], out=bounds[1:])
    return np.frombuffer(values, np.int32), bounds


def lockstep_groups(a_ends: np.ndarray, b_ends: np.ndarray, a_bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and next token of A, and of B, for every group, in order.

    ``a_ends`` and ``b_ends`` are the byte ends of all tokens of the batch, both
    rising; ``a_bounds`` has the first token of A of each document.
    """
    if not len(a_ends):
        return (np.empty(0, np.int64),) * 4
    # Lanes start with each document and at about every _LANE-th token, where B has an end too.
    begin = a_bounds[:-1][np.diff(a_bounds) > 0]
    near = (np.arange(_LANE, len(a_ends), _LANE)[:, None] + np.arange(min(8, _LANE))).ravel()
    near = near[near < len(a_ends)]
    meets = b_ends[np.searchsorted(b_ends, a_ends[near - 1])] == a_ends[near - 1]
    near = near[meets]
    lanes = np.union1d(begin, near[np.diff(near // _LANE, prepend=0) > 0])
    a, stop = lanes.copy(), np.append(lanes[1:], len(a_ends))
    b = np.where(a > 0, np.searchsorted(b_ends, a_ends[a - 1], "right"), 0)
    a_from, b_from, out = a.copy(), b.copy(), []
    while len(a):
        ahead = a_ends[a] - b_ends[b]
        cut = ahead == 0
        a += ahead <= 0
        b += ahead >= 0
        if cut.any():
            out.append((a_from[cut], a[cut], b_from[cut], b[cut]))
            a_from, b_from = np.where(cut, a, a_from), np.where(cut, b, b_from)
            if not (going := a < stop).all():
                a, b, a_from, b_from, stop = a[going], b[going], a_from[going], b_from[going], stop[going]
    groups = [np.concatenate(x) for x in zip(*out, strict=True)]
    order = np.argsort(groups[0])
    return tuple(x[order] for x in groups)


def _lists(values: np.ndarray, bounds: np.ndarray, kind: type = np.int32) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.astype(kind)))


def _aligner(docs: DataFrame, a_path: str, b_path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    files = docs.sparkSession.sparkContext.broadcast((Path(a_path).read_bytes(), Path(b_path).read_bytes()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, a_pieces, model, b_pieces = _tokenizers(*files.value)
        for batch in slices(batches, "text", _SLICE_BYTES):
            texts = [x or "" for x in batch.column("text").to_pylist()]
            a_lists = [codec.encode(" " + x) if x else [] for x in texts]
            b_lists = model.encode(texts, num_threads=1)
            raw, starts = raw_bytes(pa.array([" " + x if x else "" for x in texts], pa.large_string()))
            (a_ids, a_bounds), (b_ids, b_bounds) = _flat(a_lists), _flat(b_lists)
            if changed := _changed(a_ids, a_bounds, a_pieces, raw, starts) | _changed(b_ids, b_bounds, b_pieces, raw, starts):
                (a_ids, a_bounds), (b_ids, b_bounds) = (_flat([[] if i in changed else x for i, x in enumerate(lists)]) for lists in (a_lists, b_lists))
            a_from, a_to, b_from, b_to = lockstep_groups(np.cumsum(a_pieces.sizes[a_ids]), np.cumsum(b_pieces.sizes[b_ids]), a_bounds)
            groups = np.searchsorted(a_from, a_bounds)
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "a_ids": _lists(a_ids, a_bounds), "b_ids": _lists(b_ids, b_bounds),
                    "a_sizes": _lists(a_to - a_from, groups), "b_sizes": _lists(b_to - b_from, groups),
                }
            )

    return align


def align_tokens(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """The tokens of ``docs`` (doc_id, text; other columns are ignored) by both tokenizers, and their groups.

    Returns a row per input row: doc_id, a_ids, b_ids, and a_sizes and b_sizes, the
    number of tokens of each in every group.  Both tokenizers start with a space
    before the text.  Texts that are null or empty, or that don't survive one of
    the tokenizers byte for byte, have no tokens.

    ``a_path`` names a byte-level BPE in JSON form, ``b_path`` a sentence-piece
    model; both are read on the driver and broadcast, at the size of a vocabulary.
    """
    schema = "doc_id long, a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_aligner(docs, a_path, b_path), schema)


def _changed(ids: np.ndarray, bounds: np.ndarray, pieces: Pieces, raw: np.ndarray, starts: np.ndarray) -> set[int]:
    """The texts whose tokens' bytes, joined, aren't those of the text."""
    made, ends = pieces.text(ids), np.concatenate([[0], np.cumsum(pieces.sizes[ids])])[bounds]
    if np.array_equal(ends, starts) and np.array_equal(made, raw):
        return set()
    return {i for i in range(len(starts) - 1) if not np.array_equal(made[ends[i] : ends[i + 1]], raw[starts[i] : starts[i + 1]])}


def _column(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and where each row starts, with the total last."""
    lists = batch.column(name)
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.values.to_numpy()[offsets[0] : offsets[-1]], offsets - offsets[0]


def _linked_pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, id pair and number of links for each pair of ids that a row links."""
    (a_ids, _), (b_ids, _), (a_sizes, bounds), (b_sizes, _) = (_column(batch, c) for c in ("a_ids", "b_ids", "a_sizes", "b_sizes"))
    row = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
    a_from, b_from = np.cumsum(a_sizes, dtype=np.int64) - a_sizes, np.cumsum(b_sizes, dtype=np.int64) - b_sizes
    links = a_sizes.astype(np.int64) * b_sizes
    small = links <= 64
    n, first = links[small], np.flatnonzero(small)
    group = np.repeat(first, n)
    place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    a, b = a_ids[a_from[group] + place // b_sizes[group]], b_ids[b_from[group] + place % b_sizes[group]]
    code, times = np.unique(row[group] << 2 * _ID_BITS | a.astype(np.int64) << _ID_BITS | b, return_counts=True)
    if not small.all():  # long groups repeat a few ids
        codes, counts = [code], [times]
        for g in np.flatnonzero(~small):
            a, n_a = np.unique(a_ids[a_from[g] : a_from[g] + a_sizes[g]], return_counts=True)
            b, n_b = np.unique(b_ids[b_from[g] : b_from[g] + b_sizes[g]], return_counts=True)
            codes.append((row[g] << 2 * _ID_BITS | a.astype(np.int64)[:, None] << _ID_BITS | b).ravel())
            counts.append(np.outer(n_a, n_b).ravel())
        code, of = np.unique(np.concatenate(codes), return_inverse=True)
        times = np.bincount(of, np.concatenate(counts), len(code)).astype(np.int64)
    return code >> 2 * _ID_BITS, code & (1 << 2 * _ID_BITS) - 1, times


@lru_cache(maxsize=1)
def _digits(bits: int) -> np.ndarray:
    """The decimal digits of all ids of so many bits, padded with zero bytes."""
    return np.array([str(i) for i in range(1 << bits)], "S7").view(np.uint8).reshape(-1, 7)


def _written_groups(batch: pa.RecordBatch) -> list[str]:
    """SHA-256 of each row's groups, written like ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
    (a_ids, a_rows), (b_ids, b_rows), (a_sizes, _), (b_sizes, _) = (_column(batch, c) for c in ("a_ids", "b_ids", "a_sizes", "b_sizes"))
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    place_a = np.arange(len(a_ids)) + np.repeat(b_ends - b_sizes, a_sizes)
    place_b = np.arange(len(b_ids)) + np.repeat(a_ends, b_sizes)
    out = np.zeros((len(a_ids) + len(b_ids), 8), np.uint8)
    digits = _digits(max(16, int(max(a_ids.max(initial=0), b_ids.max(initial=0))).bit_length()))
    for ids, place, ends, mark in ((a_ids, place_a, a_ends, "|"), (b_ids, place_b, b_ends, ";")):
        out[place, :7] = digits[ids]
        out[place, 7] = ord(",")
        out[place[ends - 1], 7] = ord(mark)
    rows = a_rows + b_rows
    out[rows[1:][np.diff(rows) > 0] - 1, 7] = 0
    return [hashlib.sha256(x[x > 0].tobytes()).hexdigest() if len(x) else "" for x in (out[a:b] for a, b in zip(rows[:-1], rows[1:], strict=True))]


_NUMBERS = ("n_a", "n_b", "n_groups", "n_links")


def link_statistics(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """How well the links within each of ``docs`` agree with those of all of them.

    Takes what :func:`align_tokens` takes.  An id pair's count is the number of rows
    that link it.  Returns doc_id, n_a and n_b (tokens), n_groups, n_links, n_best
    (links whose pair has the highest count of its A id), count_sum (over links) and
    groups_sha256.  Rows without tokens have zeros and an empty string.
    """
    spark, align = docs.sparkSession, _aligner(docs, a_path, b_path)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align(batches):
            row, pair, times = _linked_pairs(batch)
            bounds = np.searchsorted(row, np.arange(batch.num_rows + 1))
            numbers = [np.diff(_column(batch, c)[1]) for c in ("a_ids", "b_ids", "a_sizes")] + [_sums(times, bounds)]
            yield pa.record_batch(
                {"doc_id": batch.column("doc_id"), **dict(zip(_NUMBERS, numbers, strict=True)), "groups_sha256": pa.array(_written_groups(batch))}
                | {"pairs": _lists(pair, bounds, np.int64), "times": _lists(times, bounds)}
            )

    numbers = ", ".join(f"{c} long" for c in _NUMBERS)
    schema = f"doc_id long, {numbers}, groups_sha256 string, pairs array<long>, times array<int>"
    linked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(link, schema)
    linked = written(linked.withColumn("row", F.monotonically_increasing_id()), "linked-tokens")

    counts = linked.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    counts = written(counts.withColumn("a", F.shiftright("pair", _ID_BITS)), "pair-counts")
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    counts = written(counts.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "pair-best")
    least = least_count(counts, COMMON_PAIRS)
    common = counts.where(F.col("n") >= least).toArrow().sort_by("pair")
    model = spark.sparkContext.broadcast(tuple(common[c].to_numpy() for c in ("pair", "n", "best")))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, best = model.value
        for batch in batches:
            (pair, bounds), (times, _) = _column(batch, "pairs"), _column(batch, "times")
            place = np.minimum(np.searchsorted(known, pair), max(len(known) - 1, 0))
            held = known[place] == pair if len(known) else np.zeros(len(pair), bool)
            n = np.where(held, times, 0).astype(np.int64)
            sums = [_sums(n * x[place] if len(x) else n, bounds) for x in (best, counts)]
            rare = np.concatenate([[0], np.cumsum(~held)])[bounds]
            yield pa.record_batch(
                {"row": batch.column("row"), "n_best": sums[0], "count_sum": sums[1]}
                | {"pairs": _lists(pair[~held], rare, np.int64), "times": _lists(times[~held], rare)}
            )

    sums = linked.select("row", "pairs", "times").mapInArrow(look_up, "row long, n_best long, count_sum long, pairs array<long>, times array<int>")
    sums = written(sums, "common-links")
    links = sums.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    links = links.join(counts.where(F.col("n") < least), "pair")
    rare = links.select("row", F.when(F.col("best"), F.col("times")).otherwise(0).cast("long").alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum"))
    every = sums.select("row", "n_best", "count_sum").unionByName(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return linked.select("row", "doc_id", *_NUMBERS, "groups_sha256").join(every, "row").select("doc_id", *_NUMBERS, "n_best", "count_sum", "groups_sha256")


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values of each row."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def document_alignments(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How each document's tokens by two tokenizers line up, and how common its links are."""
    folder = Path(tokenizers or os.environ["TOKENIZER_DIR"])
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return link_statistics(docs, str(folder / "byte_bpe_50k.json"), str(folder / "piece_bpe_32k.model"))
