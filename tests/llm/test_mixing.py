"""Source mixing: targets against plain water-filling, and what is taken."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stratus.llm import mixing


def plain_targets(sizes, weights, amount, epochs):
    """Raise the level of all that aren't full, until the words are dealt out."""
    full, left = {}, amount * sum(sizes.values())
    while True:
        free = {s: w for s, w in weights.items() if s in sizes and s not in full and w > 0}
        shares = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = {s: epochs * sizes[s] for s in shares if shares[s] >= epochs * sizes[s]}
        if not over:
            return full | shares
        full |= over
        left -= sum(over.values())


def test_sources_meet_their_targets(spark):
    sources = ["big", "big", "big", "big", "small", "mid", None, "mid", "unnamed", "big"]
    rows = [(i, sources[i % 10], "w " * (i * 37 % 200) + "\n\x0bend" * (i % 3), "kept") for i in range(600)] + [(600, "blank", " \t", None), (601, "big", None, None), (602, "big", "word " * 50_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, target string")
    weights = {"big": 1.0, "small": 9.0, "mid": 2.0, None: 3.0, "blank": 4.0, "absent": 5.0}
    table = spark.createDataFrame(list(weights.items()), "source string, weight double")
    mixed = mixing.mix_sources(docs, table)
    out = mixed.collect()
    words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, _, text, _ in rows}
    sizes = Counter()
    for i, source, _, _ in rows:
        sizes[source] += words[i]
    targets, taken = plain_targets(sizes, weights, 1.5, 2.0), Counter()
    assert mixed.columns == ["doc_id", "source", "text", "size", "source_size", "target", "taken"] and len(out) == len(rows)
    for r in out:
        assert r["size"] == words[r.doc_id] and r.source_size == sizes[r.source] and r.taken <= 2 * r["size"]
        assert r.target == pytest.approx(targets.get(r.source, 0))
        taken[r.source] += r.taken
    assert all(abs(taken[s] - targets.get(s, 0)) <= 0.5001 for s in sizes)
    again = mixing.mix_sources(docs.repartition(7), table)
    assert sorted((r.doc_id, r.taken) for r in again.collect()) == sorted((r.doc_id, r.taken) for r in out)
    copies = mixing.mixed_texts(mixed).groupBy("doc_id").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()
    assert {r.doc_id: r.n for r in copies} == {r.doc_id: r.taken for r in out if r.taken}


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", "one two three")] * 40 + [(None, "b", "four")], "doc_id long, source string, text string")
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "source string, weight double")
    out = mixing.mix_sources(docs, weights).groupBy("source").agg(F.sum("taken").alias("n"), F.max("target").alias("t")).collect()
    assert {r.source: r.t for r in out} == {"a": 179.5, "b": 2.0} and all(abs(r.n - r.t) <= 40 for r in out)
    assert mixing.mix_sources(docs.limit(0), weights).count() == 0
    assert mixing.mix_sources(docs, weights.limit(0)).where("taken > 0").count() == 0
