"""Removal of lines whose template recurs across documents.

Lines are parsed like log messages, by a tree of fixed depth: first by their
number of words, then by their leading words.  Words that hold a digit are
variable fields.  Within a leaf, one more field may vary: a line is cut into up to
ten segments, and its templates are the line without each of them in turn.  Two
lines of a leaf thus share a template when they agree in all but one segment, at
least four words of five.  Lines of fewer than five words have a single template, the
line as it is.

Templates are only ever grouped by hash, so a template that a third of all lines
follow costs no more than any other, and no two lines are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.bitmap import bitmap, may_hold
from stratus.llm.tables import written
from stratus.llm.words import LOWER, mix, raw_bytes, slices, words_of
from stratus.sources.tables import read_table

#: Words from which a line may vary in a segment.
_VARYING_WORDS = 5
_SEGMENTS = 10
_VARIABLE = np.uint64(0x5851F42D4C957F2D)
_DIGIT = np.zeros(256, bool)
_DIGIT[ord("0") : ord("9") + 1] = True


def line_templates(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each line with any word: its text, line number and leaf; then the template
    hashes of all these lines, and each line's first template."""
    data, bounds = raw_bytes(texts)
    found = words_of(LOWER[data], bounds)
    breaks = np.flatnonzero(data == ord("\n"))
    line = np.searchsorted(breaks, found.start) + found.owner()
    digits = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_DIGIT[data], out=digits[1:])
    first = np.flatnonzero(np.diff(line, prepend=-1))
    count = np.diff(np.append(first, len(line)))
    varies = count >= _VARYING_WORDS
    field = (digits[found.end] > digits[found.start]) & np.repeat(varies, count)
    token, owner = np.where(field, _VARIABLE, found.hashes), found.owner()[first]
    number = np.searchsorted(breaks, found.start[first]) - np.searchsorted(breaks, bounds[owner])
    start = np.cumsum(count) - count
    place = np.arange(len(token)) - np.repeat(start, count)
    placed = mix(token + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    leaf = count.astype(np.uint64)
    for k in range(depth):
        leaf = mix(leaf + np.where(k < count, placed[np.minimum(start + k, len(placed) - 1)], np.uint64(0))) if len(start) else leaf
    segments = np.where(varies, np.minimum(count, _SEGMENTS), 1)
    segment = place * np.repeat(segments, count) // np.repeat(count, count)
    cut = np.flatnonzero((np.diff(segment, prepend=-1) != 0) | (place == 0))
    sums = np.add.reduceat(placed, cut) if len(cut) else placed
    begin = np.cumsum(segments) - segments
    whole = np.add.reduceat(sums, begin) if len(begin) else sums
    left_out = np.where(np.repeat(varies, segments), sums, np.uint64(0))
    templates = mix(np.repeat(mix(leaf) + whole, segments) - left_out + mix(segment[cut].astype(np.uint64) + np.uint64(1)))
    return owner, number, leaf, templates, begin


def recurring_lines(docs: DataFrame, depth: int = 3) -> DataFrame:
    """(row, lines, n): the lines that an earlier document of ``docs`` holds, and their number.

    ``lines`` maps the number of each 64 lines to a bit for each of them.

    ``docs`` has row (a key of the text), doc_id and text.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            owner, number, leaf, templates, begin = line_templates(batch.column("text"), depth)
            ends = np.append(begin, len(templates)).astype(np.int32)
            yield pa.record_batch(
                {
                    "row": batch.column("row").take(pa.array(owner)),
                    "doc_id": batch.column("doc_id").take(pa.array(owner)),
                    "line": pa.array(number, pa.int32()),
                    "leaf": pa.array(leaf.view(np.int64)),
                    "templates": pa.ListArray.from_arrays(pa.array(ends), pa.array(templates.view(np.int64))),
                }
            )

    lines = written(docs.mapInArrow(parse, "row long, doc_id long, line int, leaf long, templates array<long>"), "line-templates")
    shared = lines.groupBy("leaf").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("leaf")
    rows = lines.join(shared, "leaf", "left_semi").select("row", "doc_id", "line", F.explode("templates").alias("template"))
    first = rows.groupBy("template").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    again = rows.join(first, "template").where("doc_id > first")
    bit = F.expr("shiftleft(1L, line % 64)")
    cells = again.groupBy("row", F.floor(F.col("line") / 64).alias("cell")).agg(F.bit_or(bit).alias("bits"))
    lines = F.map_from_entries(F.collect_list(F.struct("cell", "bits"))).alias("lines")
    return written(cells.groupBy("row").agg(lines, F.sum(F.bit_count("bits")).alias("n")), "recurring-lines")


def drop_recurring_lines(docs: DataFrame, depth: int = 3) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``, and their number as ``dropped_lines``.

    Of the documents that hold a template, the one with the smallest doc_id keeps
    its lines; null ids come last.  Blank lines stay.  Null texts stay null, other
    columns as they are, but for an existing dropped_lines, which is replaced.  Rows that repeat a doc_id are one
    document here: none of them loses a line to another.
    """
    key = F.xxhash64("doc_id", "text")
    texts = docs.select(key.alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc_id"), "text")
    found = recurring_lines(texts, depth).withColumnsRenamed({"row": "_row", "lines": "_lines", "n": "_dropped"})
    bits = lambda i: F.coalesce(F.try_element_at("_lines", F.floor(i / 64)), F.lit(0))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: F.getbit(bits(i), i % 64) == 0), "\n")
    filled = docs.sparkSession.sparkContext.broadcast(bitmap(found, F.col("_row")))

    def look(rows: pa.Array) -> pa.Array:
        return pa.array(may_hold(filled.value, rows.to_numpy()))

    # Most texts without a recurring line needn't move for the join.
    keyed = docs.withColumn("_row", key).withColumn("_may", F.arrow_udf(look, "boolean")("_row"))
    joined = keyed.where("_may").join(found, "_row", "left").unionByName(keyed.where("NOT _may"), allowMissingColumns=True)
    changed = F.when(F.col("_lines").isNull(), F.col("text")).otherwise(kept)
    columns = [changed.alias("text") if c == "text" else F.col(c) for c in docs.columns if c != "dropped_lines"]
    return joined.select(*columns, F.coalesce("_dropped", F.lit(0)).cast("int").alias("dropped_lines"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that recur from earlier documents."""
    return drop_recurring_lines(read_table(spark, root, "documents").select("doc_id", "text"))
