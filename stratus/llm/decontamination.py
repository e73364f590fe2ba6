"""Documents that hold benchmark questions, also with other numbers, names or units.

Words are put into canonical form: numbers, names and units become typed
placeholders, so that a question and its copy with new parameters read the same.
Windows of five canonical words are joined by hash.  A capitalised word that begins
a sentence may be a name or not, so its windows are read both ways.

A document holds a question if it has four fifths of its windows, and if the
question's parameters are replaced consistently: the same value by the same value.
Both are asked of each place where the question may begin, so that other questions
of the same form around it don't hide it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.bitmap import bitmap, may_hold
from stratus.llm.tables import written
from stratus.llm.words import LOWER, hash_spans, mix, raw_bytes, slices, words, words_of
from stratus.sources.tables import read_table

WINDOW = 5
#: Words of a window that must be literal; placeholders alone tell nothing.
LITERAL_WORDS = 2
LEAST_SHARE = 0.8

# Units of measurement and currency, as they follow a number.
UNITS = """
mm cm m km inch inches foot feet ft yard yards mile miles
mg g kg gram grams kilogram kilograms ton tons tonne tonnes ounce ounces oz pound pounds lb lbs
ml l liter liters litre litres gallon gallons cup cups
ms s sec second seconds min minute minutes h hour hours day days week weeks month months year years
meter meters metre metres kilometer kilometers kilometre kilometres centimeter centimeters
mph kmh km/h m/s percent % degree degrees celsius fahrenheit °c °f
dollar dollars cent cents euro euros usd eur gbp € $ £
watt watts w kw kwh volt volts v joule joules j newton newtons n hz khz mhz
""".split()
_UNIT_HASHES = np.sort(words(pa.array([" ".join(UNITS)])).hashes)
_PLACEHOLDER = mix(np.array([11, 12, 13, 14], np.uint64))
_NUMBER, _NAME, _UNIT = 1, 2, 3


def _table(characters: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters)] = True
    return out


_DIGIT, _STOP = _table(b"0123456789"), _table(b".!?:")
_PUNCTUATION = _table(b"""!"#&'()*+,-./:;<=>?@[\\]^_`{|}~""")


def _lower(data: np.ndarray) -> np.ndarray:
    """Lower case for A-Z and for Latin capitals with accents, 0xC3 and a byte from 0x80 to 0x9E."""
    out = LOWER[data]
    out[1:][(data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)] += 0x20
    return out


class Reading(NamedTuple):
    """Canonical words: code, own hash if a placeholder (else 0), text, number in the text, and whether it is a name only in this reading."""

    code: np.ndarray
    slot: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    doubtful: np.ndarray


def canonical_words(texts: pa.Array) -> list[Reading]:
    """The canonical words of ``texts`` in two readings.

    Punctuation around words is left out.  A capital letter marks a name unless more
    capitals follow; at the beginning of a sentence or line it does so only in the
    second reading.  A name of several words is one placeholder, known by the first.
    """
    data, bounds = raw_bytes(texts)
    found = words_of(data, bounds)
    start, end, owner = found.start.copy(), found.end.copy(), found.owner()
    if not len(start):
        return []
    for _ in range(4):
        end -= (end - start > 1) & _PUNCTUATION[data[end - 1]]
        start += (end - start > 1) & _PUNCTUATION[data[start]]
    low = _lower(data)
    own = hash_spans(low, start, end)
    second = np.minimum(start + 1, end - 1)
    number = _DIGIT[data[start]] | _DIGIT[data[second]]
    unit = _UNIT_HASHES[np.minimum(np.searchsorted(_UNIT_HASHES, own), len(_UNIT_HASHES) - 1)] == own
    unit[1:] &= number[:-1] & (owner[1:] == owner[:-1])
    unit[0] = False
    breaks = np.searchsorted(np.flatnonzero(data == ord("\n")), found.start)
    begins = np.ones(len(start), bool)
    begins[1:] = (owner[1:] != owner[:-1]) | (breaks[1:] != breaks[:-1]) | _STOP[data[found.end[:-1] - 1]]
    upper = low != data
    wide = (data[start] == 0xC3).astype(np.int64)
    after = np.minimum(start + wide + 1, end - 1)
    after += (data[after] == 0xC3) & (after + 1 < end)
    capital = upper[np.minimum(start + wide, end - 1)] & ~upper[after]
    place = np.arange(len(start)) - found.bounds[owner]
    out = []
    for names in (capital & ~begins, capital):
        kind = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(names, _NAME, 0)))
        keep = np.ones(len(start), bool)
        keep[1:] = (kind[1:] != _NAME) | (kind[:-1] != _NAME) | (owner[1:] != owner[:-1])
        code, slot = np.where(kind > 0, _PLACEHOLDER[kind], own), np.where(kind > 0, own, np.uint64(0))
        out.append(Reading(code[keep], slot[keep], owner[keep], place[keep], ((kind == _NAME) & begins)[keep]))
    return out


def _windows(source: DataFrame, allowed: np.ndarray | None = None) -> DataFrame:
    """(key, window, place, slots) of ``source`` (key, text) in both readings; only windows that pass the filter."""
    spark = source.sparkSession
    shared = spark.sparkContext.broadcast(allowed) if allowed is not None else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            for second, (code, slot, owner, place, doubtful) in enumerate(canonical_words(batch.column("text"))):
                n = max(0, len(code) - WINDOW + 1)
                literal, differs = np.zeros(n, np.int64), np.full(n, not second)
                for k in range(WINDOW):
                    literal += slot[k : n + k] == 0
                    differs |= doubtful[k : n + k]
                at = np.flatnonzero(differs & (literal >= LITERAL_WORDS) & (owner[:n] == owner[WINDOW - 1 : n + WINDOW - 1]))
                window = np.zeros(len(at), np.uint64)
                for k in range(WINDOW):
                    window = mix(window) + code[at + k]
                window = mix(window).view(np.int64)
                if shared is not None:
                    use = may_hold(shared.value, window)
                    at, window = at[use], window[use]
                slots = np.stack([slot[at + k] for k in range(WINDOW)], axis=1).reshape(-1).view(np.int64)
                yield pa.record_batch(
                    {
                        "key": batch.column("key").take(pa.array(owner[at])),
                        "window": pa.array(window),
                        "place": pa.array(place[at], pa.int64()),
                        "slots": pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * WINDOW), pa.array(slots)),
                    }
                )

    return source.mapInArrow(run, "key long, window long, place long, slots array<long>")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Questions of ``benchmark`` (item_id, text) that ``docs`` (doc_id, text) hold.

    Returns doc_id, item_id, share (of the question's windows), consistency (of its
    parameters) and reparameterised (whether any differs), of the best match in each
    document.  Questions shorter than a window, null and blank texts match nothing;
    repeated rows match once.
    """
    items = written(
        _windows(benchmark.select(F.col("item_id").cast("long").alias("key"), "text"))
        .groupBy(F.col("key").alias("item_id"), "window")
        .agg(F.min_by("slots", "place").alias("item_slots"), F.min("place").alias("item_place")),
        "benchmark-windows",
    )
    sizes = items.groupBy("item_id").agg(F.count_distinct("item_place").alias("windows"), (F.max("item_place") + WINDOW).alias("length"))
    hits = _windows(docs.select(F.col("doc_id").cast("long").alias("key"), "text"), bitmap(items, F.col("window")))
    # Where the question would begin, exactly and in overlapping bins of up to its length, for
    # copies with words put in or left out; and the whole document, for scattered ones.
    begin, half = F.col("place") - F.col("item_place"), F.greatest(F.floor(F.col("length") / 2), F.lit(1))
    bins = [F.struct(F.lit(0).alias("width"), F.lit(0).cast("long").alias("bin")), F.struct(F.lit(1).alias("width"), begin.alias("bin"))]
    for width, step in ((2, F.least(F.lit(4), half)), (3, half)):
        bins += [F.struct(F.lit(width).alias("width"), (F.floor(begin / step) + k).alias("bin")) for k in (0, 1)]
    placed = hits.join(items.join(sizes, "item_id"), "window").withColumn("at", F.explode(F.array(*bins)))
    once = placed.groupBy(F.col("key").alias("doc_id"), "item_id", "at", "item_place").agg(
        F.min_by(F.struct("item_slots", "slots"), "place").alias("s"), F.first("windows").alias("windows")
    )
    pairs = F.filter(F.arrays_zip("s.item_slots", "s.slots"), lambda x: x["item_slots"] != 0)
    # A question's windows are few, so its parameters fit one row.
    found = once.groupBy("doc_id", "item_id", "at").agg(
        (F.count("*") / F.first("windows")).alias("share"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs")
    )
    values = F.size(F.array_distinct(F.transform("pairs", lambda x: x["item_slots"])))
    best = F.max(F.struct("share", "consistency", (~F.col("reparameterised")).alias("exact")))
    return (
        found.select(
            "doc_id",
            "item_id",
            "share",
            F.when(F.size("pairs") == 0, 1.0).otherwise(values / F.size("pairs")).alias("consistency"),
            F.exists("pairs", lambda x: x["item_slots"] != x["slots"]).alias("reparameterised"),
        )
        .where((F.col("share") >= LEAST_SHARE) & (F.col("consistency") >= LEAST_SHARE))
        .groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "item_id", "best.share", "best.consistency", (~F.col("best.exact")).alias("reparameterised"))
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a question of ``benchmark``."""
    leaks = written(find_leaks(docs, benchmark).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark questions found in the documents."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
