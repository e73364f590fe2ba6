"""Token alignment, against plain sets of token ends."""

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
from tokenizers import Tokenizer

from stratus.llm import alignment


@pytest.fixture(scope="module")
def files():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return str(folder / "byte_bpe_50k.json"), str(folder / "piece_bpe_32k.model")


def plain_groups(text, a, b, a_bytes, b_bytes):
    """Groups of (A ids, B ids), or none where the text has no tokens."""
    if not text:
        return []
    a, b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    parts = [a_bytes[i] for i in a], [b_bytes(i) for i in b]
    if any(b"".join(x) != (" " + text).encode() for x in parts):
        return []
    ends = [[sum(map(len, x[: i + 1])) for i in range(len(x))] for x in parts]
    groups, last = [], 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        groups.append(tuple([i for i, end in zip(ids, at, strict=True) if last < end <= cut] for ids, at in zip((a, b), ends, strict=True)))
        last = cut
    return groups


@pytest.mark.parametrize("common", [1 << 20, 4])
def test_links_equal_a_plain_version(spark, files, monkeypatch, common):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common)
    monkeypatch.setattr(alignment, "_LANE", 16)
    rng = random.Random(6)
    parts = ["the river ", "unbelievable", "né", "日本", "  ", "\n", "12345", "!?", "<|endoftext|>", "🙂", "ing", "x" * 30, "<s>", " "]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(60)] + [None, "", " ", "a▁b", "\x00", "same text", "same text", "y" * 3000]
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    a_bytes = {i: token for token, i in alignment.byte_level_ranks(Path(files[0]).read_bytes()).items()}
    groups = [plain_groups(t, a, b, a_bytes, lambda i: alignment._piece(b, i)) for t in texts]
    links = [[(x, y) for xs, ys in g for x in xs for y in ys] for g in groups]
    counts, best = Counter(pair for x in links for pair in set(x)), Counter()
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, pairs int")
    got = {r.doc_id: r.asDict() for r in alignment.link_statistics(docs, *files).collect()}
    assert len(got) == len(texts) and not groups[63] and groups[0]
    for i, (g, linked) in enumerate(zip(groups, links, strict=True)):
        written = ";".join("|".join(",".join(map(str, ids)) for ids in pair) for pair in g)
        assert got[i] == {
            "doc_id": i, "n_a": sum(len(x) for x, _ in g), "n_b": sum(len(y) for _, y in g), "n_groups": len(g), "n_links": len(linked),
            "n_best": sum(counts[p] == best[p[0]] for p in linked), "count_sum": sum(counts[p] for p in linked),
            "groups_sha256": hashlib.sha256(written.encode()).hexdigest() if g else "",
        }, texts[i]


def test_odd_rows(odd_docs, files):
    aligned = alignment.align_tokens(odd_docs, *files)
    assert aligned.count() == odd_docs.count() == alignment.link_statistics(odd_docs, *files).count()
    assert alignment.link_statistics(odd_docs.limit(0), *files).count() == 0
    for r in aligned.collect():
        assert (len(r.a_ids), len(r.b_ids)) == (sum(r.a_sizes), sum(r.b_sizes))
