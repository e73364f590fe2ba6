"""Mixes the sources of a corpus to target weights.

Each source gets words in proportion to its weight, up to a number of epochs over
its documents.  What a source can't take is shared among the others, again by
weight, until none is above its limit.  A source's target is then met by whole
repetitions of all its documents and one more of some, drawn by a seeded hash.

Everything is DataFrame work.  Documents are drawn by comparing their hash with one
limit per source, which is found from sums over hash ranges, so a source that holds
most rows is neither sorted nor gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.tables import written
from stratus.operators.numbering import numbered
from stratus.sources.tables import read_table

_WORD = r"[^\x20\x09-\x0D]+"
#: High bits of a document's draw that name its range.
_RANGE_BITS = 16
_ADDED = ("size", "source_size", "target", "taken")


def word_count(text: Column) -> Column:
    """Number of words of ``text``; 0 for null."""
    marks = F.regexp_replace(text, _WORD, "w")
    return F.coalesce(F.length(F.translate(marks, " \t\n\x0b\x0c\r", "")), F.lit(0)).cast("long")


def water_filling(sources: DataFrame, amount: float, epochs: float) -> DataFrame:
    """``sources`` (source, source_size, weight) with the words that each should give, as ``target``.

    Together they give ``amount`` times all sizes, or all they can.  A null,
    negative or zero weight gives nothing.  Each round shares what the full
    sources leave and finds more full ones; one row of sums reaches the driver.
    """
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    most = F.when(weight > 0, F.col("source_size") * float(epochs)).otherwise(0.0)
    level, n_full = 0.0, -1
    while True:
        full = most <= weight * level
        total, held, free, now = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, most)), F.sum(F.when(~full, weight)), F.count_if(full)
        ).first()
        if not free:
            return sources.withColumn("target", most)
        if now == n_full:
            return sources.withColumn("target", F.least(most, weight * level))
        level, n_full = (amount * total - (held or 0.0)) / free, now


def mix_sources(docs: DataFrame, weights: DataFrame, *, amount: float = 1.5, epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """``docs`` (doc_id, source, text and any others) with what a mix takes of each.

    ``weights`` has a weight per source, null being a source too; sources without
    one give nothing.  Added columns, which replace existing ones of the same name:
    size (words), source_size (words of the source), target (words it should give)
    and taken (words of this document in the mix, repeats counted).  The taken
    words of a source add up to its rounded target: one document of it may be
    taken in part.  Null and blank texts have no words and aren't taken.  The
    draw depends on the seed, doc_id and text alone, so reruns agree; equal rows
    share one draw, and a source's sum may miss its target by a word for each of them.
    """
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = written(docs.select("source", draw.alias("draw"), word_count(F.col("text")).alias("size")), "mix-sizes")
    reach = F.shiftright("draw", 64 - _RANGE_BITS)
    ranges = written(sized.groupBy("source", reach.alias("range")).agg(F.sum("size").alias("words")), "mix-ranges")
    sizes = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    weights = weights.select(F.col("source").alias("named"), "weight")
    sources = written(sizes.join(weights, F.col("source").eqNullSafe(F.col("named")), "left").drop("named"), "mix-sources")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    shares = water_filling(sources, amount, epochs).withColumn("whole", whole)
    shares = shares.withColumn("rest", F.round("target").cast("long") - F.col("whole") * F.col("source_size"))

    # The range, and then the draw within it, at which a source has given what whole repetitions leave.
    rest = shares.select(F.col("source").alias("of"), "rest")
    before = F.sum("words").over(Window.partitionBy("source").orderBy("range")) - F.col("words")
    crossed = (F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("words"))
    last = ranges.withColumn("before", before).join(rest, F.col("source").eqNullSafe(F.col("of"))).where(crossed)
    last = written(last.select("of", F.col("range").alias("last"), (F.col("rest") - F.col("before")).alias("rest")), "mix-last")
    near = sized.join(last, F.col("source").eqNullSafe(F.col("of")) & (reach == F.col("last")))
    near = near.groupBy("source", "draw").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("draw")) - F.col("words")
    edge = near.withColumn("before", before).where(crossed)
    edge = edge.select(F.col("source").alias("of"), F.col("draw").alias("edge"), ((F.col("rest") - F.col("before")) / F.col("words")).alias("part"))
    plan = shares.join(edge, F.col("source").eqNullSafe(F.col("of")), "left").select(F.col("source").alias("of"), "source_size", "target", "whole", "edge", "part")
    plan = written(plan, "mix-plan")

    more = F.when(F.col("draw") < F.col("edge"), F.col("size")).when(F.col("draw") == F.col("edge"), F.round(F.col("size") * F.col("part"))).otherwise(0)
    rows = docs.select(F.struct(*docs.columns).alias("row"), draw.alias("draw"), word_count(F.col("text")).alias("size"))
    return rows.join(plan, F.col("row.source").eqNullSafe(F.col("of")), "left").select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c not in _ADDED],
        "size", "source_size", "target", (F.col("whole") * F.col("size") + more).cast("long").alias("taken"),
    )


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """The mix itself: rows of :func:`mix_sources` as often as they are taken.

    A text taken in part keeps its first words, with the white space before each.
    """
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.ceil(F.col("taken") / F.col("size")))).alias("copy")
    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + _WORD), F.lit(0))
    left = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    cut = F.array_join(F.slice(words, 1, left.cast("int")), "")
    text = F.when(left < F.col("size"), cut).otherwise(F.col("text"))
    return mixed.where("taken > 0").select("*", copies).withColumn("text", text).drop("copy")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all documents takes of each, when sources weigh 5, 2, 1 and so on in the order of their names."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    names = numbered(docs.select("source").distinct(), F.col("source").asc_nulls_last())
    weights = names.select("source", F.element_at(F.array(*map(F.lit, (5, 2, 1))), ((F.col("number") - 1) % 3 + 1).cast("int")).alias("weight"))
    return mix_sources(docs, weights).drop("source", "text")
