"""The corpus pipeline over small tables that the test builds."""

import random

import corpus_pipeline
from pyspark.sql import functions as F


def test_each_stage_takes_effect_and_keeps_all_columns(spark, tmp_path):
    rng = random.Random(11)
    words = "river stone lamp winter garden letter music engine harbour silver window forest candle market".split()
    prose = lambda n: " ".join(rng.choices(words, k=n)) + "."
    question = "A ferry carries 14 lorries and 3 coaches over the strait each hour so how many wheels cross by noon in calm weather"
    rows = [(i, prose(60)) for i in range(60)]
    rows += [(100, rows[3][1] + " end"), (101, prose(30) + "\n" + question.replace("14", "20")), (102, rows[5][1].split(".")[0] + ".")]
    rows += [(200 + i, "shared line of the page footer here\n" + prose(50)) for i in range(3)] + [(300, None), (301, "")]
    docs = spark.createDataFrame([(i, t, "en", "site", len(t or ""), 7, 8, False) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long, dropped_lines int, quality int, accepted boolean")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    last = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        last = stage(spark, last, str(tmp_path))
        assert last.columns == docs.columns, name
    kept = {r.doc_id: r for r in last.collect()}
    assert not set(kept) & {100, 101, 102} and set(range(60)) <= set(kept)
    assert "footer" in kept[200].text and "footer" not in kept[201].text and kept[201].dropped_lines == 7 and kept[201].quality == 8
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens.where("round_trip").count() == len(kept) and tokens.where(F.col("n_tokens") > 0).count() >= 60


def test_a_task_encodes_or_decodes_but_not_both(spark):
    docs = spark.createDataFrame([(1, "one text"), (2, None), (3, "")], "doc_id long, text string")
    tokens = corpus_pipeline.tokens(spark, docs, "")
    assert tokens._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert {r.doc_id: (r.n_tokens > 0, r.round_trip) for r in tokens.collect()} == {1: (True, True), 2: (False, True), 3: (False, True)}
