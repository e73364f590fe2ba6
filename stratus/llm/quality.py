"""A document quality classifier that learns from few labels by co-training.

Two classifiers see different views of a document: its text, and what is known of
its page without reading it (site, declared language, length and line lengths).
Each round, each view labels the unlabelled documents it is surest of for the
other.  At the end both views' scores are calibrated on labelled documents kept
aside, and combined.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.grams import gram_counts, unit_rows
from stratus.llm.words import raw_bytes, slices, words
from stratus.sources.tables import read_table

#: Rows to learn from, at most: as many labelled as unlabelled ones.
SAMPLE_ROWS = 4000
_BITS, _SITES, _LANGUAGES, _LENGTHS = 9, 32, 16, 12


def text_view(texts: pa.Array) -> np.ndarray:
    """Byte n-grams as parts of the whole, and the part of words that repeat the word before."""
    data, bounds = raw_bytes(texts)
    grams = unit_rows(np.sqrt(gram_counts(data, bounds, (1, 3), _BITS)))
    found = words(texts)
    again, owner = np.zeros(len(found.hashes) + 1, np.int64), found.owner()
    np.cumsum((found.hashes[1:] == found.hashes[:-1]) & (owner[1:] == owner[:-1]), out=again[2:])
    repeats = (again[found.bounds[1:]] - again[found.bounds[:-1]]) / np.maximum(found.counts(), 1)
    return np.column_stack([grams, repeats]).astype(np.float32)


def _one_of(values: pa.Array, cells: int) -> np.ndarray:
    out = np.zeros((len(values), cells), np.float32)
    for i, value in enumerate(values.to_pylist()):
        if value is not None:
            out[i, zlib.crc32(str(value).encode()) % cells] = 1
    return out


def page_view(batch: pa.RecordBatch) -> np.ndarray:
    """Site, declared language, length, number of lines and mean line length."""
    data, bounds = raw_bytes(batch.column("text"))
    breaks = np.searchsorted(np.flatnonzero(data == ord("\n")), bounds)
    length, lines = np.diff(bounds), np.diff(breaks) + 1
    scales = []
    for x in (length, lines, length / lines):
        cell = np.minimum(np.log2(1 + x).astype(np.int64), _LENGTHS * 2 - 1) // 2
        scales.append(np.eye(_LENGTHS, dtype=np.float32)[cell])
    return np.hstack([_one_of(batch.column("source"), _SITES), _one_of(batch.column("lang"), _LANGUAGES), *scales])


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights of a logistic regression, the constant last; both classes weigh the same."""
    x = np.column_stack([x, np.ones(len(x), x.dtype)])
    weight = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum())).astype(x.dtype)
    w = ahead = np.zeros(x.shape[1], x.dtype)
    rate = 4 / max(float((weight[:, None] * x * x).sum()), 1e-9)
    for step in range(steps):
        slope = x.T @ (weight * (_probability(x @ ahead) - y)) + penalty * ahead
        new = ahead - rate * slope
        ahead, w = new + step / (step + 3) * (new - w), new
    return w


def _probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


class Model(NamedTuple):
    """Weights of both views, each view's calibration, their combination and the least score kept."""

    text: np.ndarray
    page: np.ndarray
    calibration: np.ndarray
    combination: np.ndarray
    cut: float

    def score(self, text: np.ndarray, page: np.ndarray) -> np.ndarray:
        """The probability of good quality."""
        return _probability(self.views(text, page) @ self.combination[:-1] + self.combination[-1])

    def views(self, text: np.ndarray, page: np.ndarray) -> np.ndarray:
        """Each view's calibrated log-odds."""
        raw = np.column_stack([text @ self.text[:-1] + self.text[-1], page @ self.page[:-1] + self.page[-1]])
        return np.clip(raw * self.calibration[:, 0] + self.calibration[:, 1], -30, 30)


def co_train(
    views: tuple[np.ndarray, np.ndarray], label: np.ndarray, rounds: int = 3, sure: float = 0.97, keep: float = 0.995
) -> Model | None:
    """Learn from rows with ``label`` 0 or 1 and from unlabelled ones (-1).

    Every third labelled row is kept aside to calibrate.  A view passes on a
    pseudo-label only where its calibrated probability reaches ``sure``.  The cut
    keeps at least ``keep`` of the good rows set aside.  None without both classes.
    """
    known, free = np.flatnonzero(label >= 0), np.flatnonzero(label < 0)
    aside, train = known[::3], np.setdiff1d(known, known[::3])
    if any(len(np.unique(label[x])) < 2 for x in (aside, train)):
        return None
    given = [(train, label[train])] * 2
    for turn in range(rounds + 1):
        weights = [_logistic(x[rows], y) for x, (rows, y) in zip(views, given, strict=True)]
        scores = [x @ w[:-1] + w[-1] for x, w in zip(views, weights, strict=True)]
        calibration = np.array([_logistic(s[aside, None], label[aside]) for s in scores])
        if turn == rounds:
            break
        pseudo = []
        for s, (a, b) in zip(scores, calibration, strict=True):
            p = _probability(s[free] * a + b)
            pick = np.maximum(p, 1 - p) >= sure
            pseudo.append((np.concatenate([train, free[pick]]), np.concatenate([label[train], (p[pick] > 0.5).astype(int)])))
        given = pseudo[::-1]
    model = Model(*weights, calibration, np.zeros(3), 0.0)
    joint = model.views(views[0][aside], views[1][aside])
    model = model._replace(combination=_logistic(joint, label[aside]))
    good = model.score(views[0][aside], views[1][aside])[label[aside] == 1]
    return model._replace(cut=float(min(0.5, np.quantile(good, 1 - keep))))


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model | None:
    """Learn from at most ``sample_rows`` labelled and as many unlabelled documents.

    A document with contradicting labels counts as bad.
    """
    marks = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("label"))
    ids = docs.select("doc_id").where("doc_id IS NOT NULL").join(marks, "doc_id", "left").select("doc_id", F.coalesce("label", F.lit(-1)).alias("label"))
    pick = F.xxhash64("doc_id", F.lit(7))
    sample = ids.where("label >= 0").orderBy(pick).limit(sample_rows).union(ids.where("label < 0").orderBy(pick).limit(sample_rows))

    def see(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            views = [text_view(batch.column("text")), page_view(batch)]
            yield pa.record_batch(
                {"doc_id": batch.column("doc_id"), "label": batch.column("label")}
                | {name: pa.array([row.tobytes() for row in x], pa.binary()) for name, x in zip(("text", "page"), views, strict=True)}
            )

    chosen = docs.select(F.col("doc_id").cast("long"), "text", "source", "lang").join(F.broadcast(sample.distinct().withColumn("label", F.col("label").cast("int"))), "doc_id")
    rows = chosen.mapInArrow(see, "doc_id long, label int, text binary, page binary").toArrow().sort_by("doc_id")
    if not rows.num_rows:
        return None
    views = tuple(np.frombuffer(b"".join(rows[c].to_pylist()), np.float32).reshape(rows.num_rows, -1) for c in ("text", "page"))
    order = np.random.default_rng(0).permutation(rows.num_rows)
    return co_train((views[0][order], views[1][order]), rows["label"].to_numpy()[order])


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` (doc_id, text, source, lang and any others) with quality (0 to 1) and accepted.

    Existing columns of these two names are replaced.  ``labels`` has doc_id and
    quality (1 good, 0 bad).  Null texts count as empty.
    Without labels of both kinds nothing can be learnt: quality is null and every
    document is accepted.
    """
    model = fit(docs, labels, sample_rows)
    if model is None:
        return docs.withColumns({"quality": F.lit(None).cast("double"), "accepted": F.lit(True)})

    def judge(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for text, source, lang in columns:
            whole = pa.record_batch({"text": text, "source": source, "lang": lang})
            scores = [model.score(text_view(part.column("text")), page_view(part)) for part in slices(iter([whole]), "text")]
            yield pa.array(np.concatenate(scores) if scores else [], pa.float64())

    quality = F.arrow_udf(judge, "double")("text", "source", "lang")
    return docs.withColumn("quality", quality).withColumn("accepted", F.col("quality") >= model.cut)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and verdict for every document."""
    docs = read_table(spark, root, "documents")
    return score_quality(docs, read_table(spark, root, "labels")).select("doc_id", "quality", "accepted")
