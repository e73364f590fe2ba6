"""Vector search and web archives, on small rows that the tests build."""

import io
import zipfile

import numpy as np
from pyspark.sql import functions as F

from stratus.llm import neighbours, web_archive


def test_search_finds_most_true_neighbours(spark):
    x = np.random.default_rng(3).normal(size=(3000, 32))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(3000, None), (3001, [0.0] * 32), (3002, [float("nan")] * 32), (3003, [1.0]), (3050, x[0].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, F.col("vec_id") % 50 == 0).collect()
    assert not {r.vec_id for r in found} & {3000, 3001, 3002, 3003}
    x, hits = np.vstack([x, x[:1]]), 0
    ids = np.append(np.arange(3000), 3050)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    for q in np.flatnonzero(ids % 50 == 0):
        score = unit @ unit[q]
        score[q] = -2
        hits += len(set(ids[np.argsort(-score)[:5]].tolist()) & {r.vec_id for r in found if r.query_id == ids[q]})
    assert hits >= 0.9 * 5 * 61
    assert next(r.vec_id for r in found if r.query_id == 0 and r.rank == 1) == 3050


def test_search_with_few_rows(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (3, [1.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert [(r.rank, r.vec_id) for r in neighbours.nearest(rows, F.col("vec_id") == 0).orderBy("rank").collect()] == [(1, 2), (2, 3)]
    assert neighbours.nearest(rows.limit(0), F.lit(True)).count() == 0


def test_pages_survive_the_archive(spark, tmp_path):
    large = "<p>né</p>" * 200
    rows = [(1, "http://a.example/1", large), (2, None, large), (9, "http://a.example/9", large), (3, "http://a b", "small"), (4, "u", "small"), (5, "u", None), (6, "u", "a\r\n\r\nb")]
    path = str(tmp_path / "packages")
    web_archive.write_packages(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    out = {r.page_id: r for r in web_archive.read_packages(spark, path).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in out.items() if r.record_type == "revisit"} == {1: ("revisit", 9), 2: ("revisit", 9)}
    for i, _, html in rows:
        payload = (html or "").encode()
        assert out[i].payload_bytes == len(payload)
        assert bytes(out[i].payload) == (payload if i > 2 else b"")
    assert out[1].payload_digest == out[9].payload_digest


def test_zip64_directory():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        for i in range(66000):
            package.writestr(f"m{i}", b"")
        with package.open("last", "w", force_zip64=True) as member:
            member.write(b"content")
    data = out.getvalue()
    read = lambda at, n: data[at : at + n]
    assert read(*web_archive.members(read, len(data))["last"]) == b"content"
