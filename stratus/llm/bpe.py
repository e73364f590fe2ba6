"""Byte-level BPE encoding and decoding by tree reduction.

An encoded stretch of text is an element of a monoid: two neighbours join into
the encoding of both.  A text is halved until its parts are short, the parts are
encoded, and neighbours are joined up the tree.  Only a window around the
boundary is encoded again.  It grows until it begins and ends where a letter is
followed by something else: no match of the split pattern crosses such a place,
nor looks across it, so the tokens outside provably stay as they are.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.sources.tables import read_table

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 4096
_DECODE_AT_ONCE = 1 << 16
#: Texts whose results a task holds before it passes them on.
_ROWS_AT_ONCE = 256
# A letter before something else: a match ends here in any text.  A window's last
# character shows nothing of what follows it, so it doesn't count.
_SURE = regex.compile(r"\p{L}(?=[^\p{L}])")


def read_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Token ranks of a vocabulary file's content: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


class Codec:
    """Encodes and decodes single texts with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN, leaf_chars: int = LEAF_CHARS) -> None:
        self.leaf = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.leaf_chars = leaf_chars
        sizes = np.zeros(max(ranks.values()) + 2, np.int64)
        for token, rank in ranks.items():
            sizes[rank + 1] = len(token)
        self.starts = np.cumsum(sizes)
        self.bytes = np.frombuffer(b"".join(sorted(ranks, key=ranks.__getitem__)), np.uint8)

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf_chars:
            return self.leaf(text)
        half = len(text) // 2
        return self.join(text[:half], self.encode(text[:half]), text[half:], self.encode(text[half:]))

    def join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        """The encoding of two neighbouring stretches, given that of each."""
        begin, end, reach = 0, len(right), 32
        while reach < len(left):
            if places := list(_SURE.finditer(left, len(left) - reach)):
                begin = places[-1].end()
                break
            reach *= 2
        reach = 32
        while reach < len(right):
            if place := _SURE.search(right, 0, reach):
                end = place.end()
                break
            reach *= 2
        stay = len(left_ids) - len(self.leaf(left[begin:]))
        return left_ids[:stay] + self.leaf(left[begin:] + right[:end]) + right_ids[len(self.leaf(right[:end])) :]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of a sequence of tokens: those of its halves, one after the other."""
        if len(ids) > _DECODE_AT_ONCE:
            half = len(ids) // 2
            return np.concatenate([self.decode(ids[:half]), self.decode(ids[half:])])
        sizes = self.sizes(ids)
        ends = np.cumsum(sizes)
        return self.bytes[np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(sizes.sum())]

    def sizes(self, ids: np.ndarray) -> np.ndarray:
        """Bytes of each token."""
        return self.starts[ids + 1] - self.starts[ids]


@lru_cache(maxsize=2)
def _codec(vocabulary: bytes) -> Codec:
    """One codec per task process and vocabulary."""
    return Codec(read_ranks(vocabulary))


def _broadcast(docs: DataFrame, ranks_path: str) -> Broadcast:
    return docs.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())


def _parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_AT_ONCE):
            yield batch.slice(start, _ROWS_AT_ONCE)


def encoded(texts: Iterator[pa.Array], codec: Codec) -> Iterator[pa.Array]:
    """The tokens of each text, few texts at a time whatever the size of a batch."""
    for part in _parts(texts):
        ids, ends = array("i"), [0]
        for text in part:
            ids.extend(codec.encode(text.as_py() or ""))
            ends.append(len(ids))
        yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))


def decoded(ids: Iterator[pa.Array], codec: Codec) -> Iterator[pa.Array]:
    """The bytes of each text's tokens, few texts at a time."""
    for part in _parts(ids):
        yield pa.array([codec.decode(x.values.to_numpy()).tobytes() if x.is_valid else None for x in part], pa.binary())


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` (any columns; text) with ``token_ids`` array<int>; a null text is empty.

    ``ranks_path`` names a vocabulary file on the driver, whose size is that of
    its vocabulary; it is broadcast.  An existing token_ids is replaced.
    """
    vocabulary = _broadcast(docs, ranks_path)

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encoded(texts, _codec(vocabulary.value))

    return docs.withColumn("token_ids", F.arrow_udf(run, "array<int>")("text"))


def decode_tokens(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` (any columns; token_ids) with ``decoded`` binary; null where token_ids is null."""
    vocabulary = _broadcast(docs, ranks_path)

    def run(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return decoded(ids, _codec(vocabulary.value))

    return docs.withColumn("decoded", F.arrow_udf(run, "binary")("token_ids"))


def document_tokens(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of every document's tokens and of the text they decode to."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), path).drop("text")
    return decode_tokens(encoded, path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
