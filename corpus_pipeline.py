"""From raw documents to training tokens, in five stages.

Each stage reads what the one before it wrote.  All but the last return the
columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import bpe, decontamination, jaccard_join, line_templates, quality
from stratus.llm.tables import written
from stratus.sources.tables import read_table


def _apart(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with all but the ``used`` columns in one, so that those an operator adds can't clash with them."""
    return docs.select(*used, F.struct(F.lit(0), *[c for c in docs.columns if c not in used]).alias("others"))


def _together(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` of what :func:`_apart` took apart."""
    others = docs.schema["others"].dataType.names
    return docs.select(*[F.col("others")[c].alias(c) if c in others else F.col(c) for c in columns])


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    rows = _apart(docs, "doc_id", "text", "source", "lang")
    return _together(quality.score_quality(rows, read_table(spark, sf_dir, "labels")).where("accepted"), docs.columns)


def without_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines seen in earlier ones; those with nothing of their own go."""
    cut = line_templates.drop_recurring_lines(_apart(docs, "doc_id", "text")).where("dropped_lines = 0 OR text RLIKE '[^ \\t-\\r]'")
    return _together(cut, docs.columns).withColumns({"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {})


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return jaccard_join.keep_one_of_each_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no question of the benchmark."""
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's tokens, and whether they decode to its text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    digest = lambda of: F.unhex(F.sha2(of, 256))
    encoded = bpe.encode_texts(docs.select("doc_id", "text"), path)
    text = F.coalesce("text", F.lit("")).cast("binary")
    # In one job, each task would need a Python process for encoding and another for decoding.
    encoded = written(encoded.select("doc_id", "token_ids", digest(text).alias("digest")), "corpus-token-ids")
    decoded = bpe.decode_tokens(encoded, path)
    return decoded.select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), (digest("decoded") == F.col("digest")).alias("round_trip"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_recurring_lines),
    ("n-gram Jaccard join", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-").lower())
    return docs
