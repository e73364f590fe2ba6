"""Language identification by the nearest of several centroids per language.

Texts become normalised TF-IDF vectors of hashed byte n-grams.  The sample of each
language is clustered, as one language may be written in several ways.  A text gets
the language of the centroid nearest by cosine, and counts as rejected when it lies
farther from it than nearly all texts the centroid was made of.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.grams import gram_counts, unit_rows
from stratus.llm.words import LOWER, raw_bytes, slices
from stratus.sources.tables import read_table

#: Texts to make the centroids from, at most, over all languages.
SAMPLE_ROWS = 2000
UNKNOWN = "und"
_BITS, _SIZES = 11, (1, 2, 3)
# Only letters tell languages apart; other ASCII characters read as a blank.
_LETTERS = LOWER.copy()
_LETTERS[[i for i in range(128) if not chr(i).isalpha()]] = 32


def _counts(texts: pa.Array) -> np.ndarray:
    data, bounds = raw_bytes(texts)
    return gram_counts(_LETTERS[data], bounds, _SIZES, _BITS)


class Centroids(NamedTuple):
    """Centres as rows, with each one's language and the cosine below which it rejects."""

    weight: np.ndarray
    centre: np.ndarray
    language: list[str]
    least: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        near = unit_rows(np.log1p(_counts(texts)) * self.weight) @ self.centre.T
        best = near.argmax(1)
        score = np.clip(near[np.arange(len(best)), best], 0, 1)
        return [self.language[i] for i in best], score, score < self.least[best]


def cluster(x: np.ndarray, k: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Centres of unit rows by spherical k-means, begun far apart, and each row's cosine to its own."""
    centre = x[:1]
    while len(centre) < min(k, len(x)):
        centre = np.vstack([centre, x[(x @ centre.T).max(1).argmin()]])
    for _ in range(rounds):
        of = (x @ centre.T).argmax(1)
        centre = unit_rows(np.array([x[of == i].sum(0) if (of == i).any() else c for i, c in enumerate(centre)]))
    return centre, x @ centre.T


def learn(docs: DataFrame, centroids: int = 3, sample_rows: int = SAMPLE_ROWS) -> Centroids | None:
    """Centroids from ``docs`` (doc_id, text, lang); None without any labelled text.

    The n-grams' document frequencies come from all of ``docs``.
    """
    docs = docs.where("text IS NOT NULL AND lang IS NOT NULL")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _BITS, np.int64)
        for batch in slices(batches, "text"):
            total += (_counts(batch.column("text")) > 0).sum(0)
        yield pa.record_batch({"cell": pa.array(np.arange(len(total), dtype=np.int32)), "texts": pa.array(total)})

    languages = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not languages:
        return None
    found = docs.select("text").mapInArrow(frequencies, "cell int, texts long").groupBy("cell").agg(F.sum("texts").alias("texts")).toArrow()
    seen = np.zeros(1 << _BITS)
    seen[found["cell"].to_numpy()] = found["texts"].to_numpy()
    weight = (np.log((1 + sum(languages.values())) / (1 + seen)) + 0.1).astype(np.float32)

    each = max(1, sample_rows // len(languages))
    share = F.create_map(*[F.lit(x) for lang, n in languages.items() for x in (lang, min(1.0, each / n))])
    pick = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            x = unit_rows(np.log1p(_counts(batch.column("text"))) * weight)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "lang": batch.column("lang"), "x": pa.array([r.tobytes() for r in x], pa.binary())})

    picked = docs.select(F.col("doc_id").cast("long"), "text", "lang").where(pick)
    rows = picked.mapInArrow(vectors, "doc_id long, lang string, x binary").toArrow().sort_by("doc_id")
    names = np.array(rows["lang"].to_pylist(), object)
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float32).reshape(len(names), -1)
    centre, language, least = [], [], []
    for name in sorted(set(names)):
        own, near = cluster(x[names == name], centroids)
        of = near.argmax(1)
        centre.append(own)
        language += [name] * len(own)
        least += [float(np.quantile(near[of == i, i], 0.01)) if (of == i).any() else 0.0 for i in range(len(own))]
    return Centroids(weight, np.vstack(centre), language, np.array(least)) if centre else None


def identify(docs: DataFrame, model: Centroids | None) -> DataFrame:
    """``docs`` (text and any others) with lang_pred, score (cosine, 0 to 1) and rejected.

    Texts that are null or have no letter, and all texts without a model, are
    ``und`` with score 0, and rejected.  Existing columns of these names are replaced.
    """
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "rejected": F.lit(True)})

    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = [model.predict(p.column("text")) for p in slices(iter([pa.record_batch({"text": batch})]), "text")]
            names = pa.array([n for p in parts for n in p[0]], pa.string())
            score, far = (np.concatenate([p[i] for p in parts]) if parts else np.empty(0) for i in (1, 2))
            yield pa.StructArray.from_arrays([names, pa.array(score, pa.float64()), pa.array(far.astype(bool))], ["lang", "score", "rejected"])

    answer = F.arrow_udf(predict, "lang string, score double, rejected boolean")("text")
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    with_answer = docs.withColumn("_answer", answer).withColumn("_readable", readable)
    return with_answer.select(
        *[c for c in docs.columns if c not in ("lang_pred", "score", "rejected")],
        F.when(F.col("_readable"), F.col("_answer.lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("_readable"), F.col("_answer.score")).otherwise(0.0).alias("score"),
        (F.col("_answer.rejected") | ~F.col("_readable")).alias("rejected"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learnt from two thirds of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = learn(docs.where(~held_out))
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")
