"""Licence notices found in texts of any length.

Texts are cut into overlapping windows, twice as long as the notice sought and more,
so that every notice lies whole in some window.  A window and a notice with an equal
minimum of one of 32 hash functions over their shingles meet.  A notice in full makes up
a fifth of its window's shingles at least, so all 32 minima differ with a chance of
less than one in a thousand.  An exact count of the notice's shingles decides.

Notices of sister licences share most of their words.  Each shingle found counts for the
notice that is contained best, and a notice without any shingle of its own is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.bitmap import bitmap, may_hold
from stratus.llm.words import LOWER, Words, hash_spans, mix, raw_bytes, slices, words_of
from stratus.sources.tables import read_table

SHINGLE_WORDS = 5
LEAST_CONTAINED = 0.8
BANDS = 32
_SEEDS = mix(np.arange(500, 500 + BANDS, dtype=np.uint64)) | np.uint64(1)
_EDGE = np.zeros(256, bool)
_EDGE[list(b"""!"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~""")] = True

# Usual notices of public licences, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "You may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0-or-later", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("GPL-2.0-or-later", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version"),
    ("LGPL-3.0-or-later", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("LGPL-2.1-or-later", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version"),
    ("AGPL-3.0-or-later", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]


def _trimmed_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Words without the punctuation around them, and their shingles (one for each word; the last few are void)."""
    data, bounds = raw_bytes(texts)
    data = LOWER[data]
    found = words_of(data, bounds)
    start, end = found.start.copy(), found.end.copy()
    for _ in range(4):
        end -= (end - start > 1) & _EDGE[data[np.maximum(end - 1, 0)]]
        start += (end - start > 1) & _EDGE[data[start]]
    hashes = hash_spans(data, start, end)
    shingle = np.zeros(len(hashes), np.uint64)
    n = max(0, len(hashes) - SHINGLE_WORDS + 1)
    for k in range(SHINGLE_WORDS):
        shingle[:n] = mix(shingle[:n]) + hashes[k : n + k]
    owner = found.owner()
    whole = np.zeros(len(hashes), bool)
    whole[:n] = owner[:n] == owner[len(owner) - n :]
    return found, np.where(whole, mix(shingle), np.uint64((1 << 64) - 1))


def _minima(shingle: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """For each hash function, the least value in each stretch."""
    void = shingle == np.uint64((1 << 64) - 1)
    for seed in _SEEDS:
        value = shingle * seed
        value ^= value >> np.uint64(29)
        value[void] = np.uint64((1 << 64) - 1)
        yield np.minimum.reduceat(value, starts)


def _level(n_words: int) -> int:
    """Half the window length in which to look for a notice of ``n_words``.

    A run of one word more than half a window lies whole in some window.  The shortest
    notices get the least windows, so that their few shingles aren't lost among others.
    """
    return n_words - 1 if n_words <= SHINGLE_WORDS + 1 else 1 << (n_words - 2).bit_length()


def _band(least: np.ndarray, number: int, half: int) -> np.ndarray:
    return mix(least + np.uint64(number * 1009 + half)).view(np.int64)


def _notice_bands(notices: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "notice"):
            found, shingle = _trimmed_words(batch.column("notice"))
            for i, (a, b) in enumerate(zip(found.bounds[:-1], found.bounds[1:], strict=True)):
                if b - a < SHINGLE_WORDS:
                    continue
                half = _level(int(b - a))
                own = shingle[a : b - SHINGLE_WORDS + 1]
                bands = [int(_band(m, k, half)[0]) for k, m in enumerate(_minima(own, np.zeros(1, np.int64)))]
                yield pa.record_batch(
                    {
                        "licence": pa.array([batch.column("licence")[i].as_py()] * BANDS, pa.string()),
                        "half": pa.array([half] * BANDS, pa.int32()),
                        "band": pa.array(bands, pa.int64()),
                        "wanted": pa.array([np.unique(own).view(np.int64).tolist()] * BANDS, pa.list_(pa.int64())),
                    }
                )

    return notices.select("licence", "notice").mapInArrow(run, "licence string, half int, band long, wanted array<long>")


def scan_licences(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """Notices of ``notices`` (licence, notice) that ``docs`` (doc_id, text) hold.

    Returns doc_id, licence, first_word and last_word (of the window with the best
    match) and contained, the part of the notice's five-word shingles found there, at
    least 0.8.  Of notices that share words, those that others explain better are left
    out.  Notices of fewer than five words and null or blank texts match nothing.
    """
    bands = _notice_bands(notices).cache()
    halves = sorted(r["half"] for r in bands.select("half").distinct().collect())
    wanted = docs.sparkSession.sparkContext.broadcast(bitmap(bands, F.col("band")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, shingle = _trimmed_words(batch.column("text"))
            counts = found.counts()
            for half in halves:
                blocks = -(-counts // half)
                owner = np.repeat(np.arange(len(counts)), blocks)
                first = found.bounds[owner] + half * (np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
                if not len(first):
                    continue
                next_too = np.append(owner[1:] == owner[:-1], False)
                hits = []
                for k, least in enumerate(_minima(shingle, first)):
                    both = np.where(next_too, np.minimum(least, np.append(least[1:], least[-1])), least)
                    band = _band(both, k, half)
                    at = np.flatnonzero(may_hold(wanted.value, band))
                    hits.append((at, band[at]))
                at, band = (np.concatenate(x) for x in zip(*hits, strict=True))
                last = np.minimum(first[at] + 2 * half, found.bounds[owner[at] + 1])
                yield pa.record_batch(
                    {
                        "doc_id": pc.take(batch.column("doc_id"), pa.array(owner[at])),
                        "first_word": pa.array(first[at] - found.bounds[owner[at]]),
                        "last_word": pa.array(last - 1 - found.bounds[owner[at]]),
                        "band": pa.array(band),
                        "shingles": pa.array([shingle[a:b].view(np.int64) for a, b in zip(first[at], last, strict=True)], pa.list_(pa.int64())),
                    }
                )

    schema = "doc_id long, first_word long, last_word long, band long, shingles array<long>"
    windows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
    met = windows.join(bands, "band").select("doc_id", "licence", "first_word", "last_word", F.size("wanted").alias("size"), F.array_intersect("wanted", "shingles").alias("common"))
    met = met.withColumn("contained", F.size("common") / F.col("size")).where(F.col("contained") >= LEAST_CONTAINED)
    match = F.struct("first_word", "last_word", "contained", "size", "common")
    best = met.groupBy("doc_id", "licence").agg(F.max_by(match, F.struct("contained", "size", -F.col("first_word"), -F.col("last_word"))).alias("best"))
    fit = F.struct("best.contained", "best.size")
    each = best.select("doc_id", "licence", "best", fit.alias("fit"), F.explode("best.common").alias("shingle"))
    own = F.col("fit") == F.max("fit").over(Window.partitionBy("doc_id", "shingle"))
    kept = each.withColumn("own", own).where("own").groupBy("doc_id", "licence").agg(F.first("best").alias("best"))
    return kept.select("doc_id", "licence", "best.first_word", "best.last_word", "best.contained")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in the documents."""
    return scan_licences(read_table(spark, root, "documents"), spark.createDataFrame(NOTICES, "licence string, notice string"))
