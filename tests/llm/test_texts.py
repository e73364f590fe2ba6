"""Operators on texts, against plain versions over small rows that the tests build."""

import random
import re
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from stratus.llm import bpe, decontamination, jaccard_join, language, licences, line_templates, quality, suffix_tree, tables
from stratus.llm.bitmap import bitmap, large_bitmap, may_hold
from stratus.llm.components import components
from stratus.llm.words import words
from stratus.session import shared_dir


def plain_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_word_hashes_tell_words_apart():
    texts = ["A b  a", "", None, "  x\ty z ", "a B A é É", "abc" * 100_000 + " q", "\x00 \x00\x00"]
    found, named = words(pa.array(texts)), {}
    assert found.counts().tolist() == [len(plain_words(t)) for t in texts]
    for word, value in zip((w for t in texts for w in plain_words(t)), found.hashes.tolist(), strict=True):
        assert named.setdefault(word, value) == value
    assert len(set(named.values())) == len(named)


@pytest.mark.parametrize("leaf", [1, 7, 4096])
def test_encoding_equals_the_library_and_decodes(ranks_path, leaf):
    ranks = bpe.read_ranks(Path(ranks_path).read_bytes())
    codec = bpe.Codec(ranks, leaf_chars=leaf)
    plain = tiktoken.Encoding("plain", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    parts = ["a", "the", " ", "  ", "\n", "'", "'re", "s", "é", "日本", "12", "!!", "x" * 40, "\r\n", "🙂", " ab"]
    rng = random.Random(leaf)
    for _ in range(500):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        ids = codec.encode(text)
        assert ids == plain.encode_ordinary(text), text
        assert codec.decode(np.array(ids, np.int32)).tobytes().decode() == text


def test_tokens_of_odd_rows(odd_docs, ranks_path):
    rows = bpe.decode_tokens(bpe.encode_texts(odd_docs, ranks_path), ranks_path).collect()
    assert len(rows) == odd_docs.count()
    assert all(bytes(r.decoded).decode() == (r.text or "") for r in rows)


def test_tokens_leave_a_task_in_small_parts(ranks_path):
    codec = bpe.Codec(bpe.read_ranks(Path(ranks_path).read_bytes()))
    texts = pa.array([None, "", *(f"river {i}" for i in range(1000))])
    ids = list(bpe.encoded(iter([texts, texts[:0]]), codec))
    back = list(bpe.decoded(iter([pa.concat_arrays(ids)]), codec))
    assert max(map(len, ids + back)) <= 256
    assert [x.decode() for part in back for x in part.to_pylist()] == [t or "" for t in texts.to_pylist()]


def shingles(text, size):
    w = plain_words(text)
    return frozenset(tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))) if w else frozenset()


@pytest.mark.parametrize(("size", "percent", "together", "few"), [(4, 85, 1000, 8), (5, 80, 1000, 8), (5, 80, 2, 3)])
def test_similar_groups_equal_brute_force(spark, monkeypatch, size, percent, together, few):
    monkeypatch.setattr(jaccard_join, "_TOGETHER", together)
    monkeypatch.setattr(jaccard_join, "_FEW", few)
    rng, texts = random.Random(4), []
    for _ in range(30):
        base = [f"w{rng.randrange(300)}" for _ in range(rng.choice([3, 4, 6, 9, 20, 60, 200]))]
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(300)}"
            texts.append(" ".join(copy))
    texts += [None, "", "one", "ONE"]
    sets = [shingles(t, size) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(docs, words_per_shingle=size, percent=percent).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_large_groups_are_compared_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_TILE_NODES", 8)
    base = [f"w{i}" for i in range(120)]
    texts = [" ".join(base[:i] + [f"new{i}"] + base[i + 1 :]) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in jaccard_join.similar_groups(docs).collect()} == {0}


def test_sets_that_share_a_passage_seldom_sign_alike():
    rng, none = np.random.default_rng(5), np.empty(0, np.int64)
    draw = lambda n: rng.integers(0, (1 << 64) - 1, n, dtype=np.uint64)
    passage = draw(12)
    sets = [np.unique(np.concatenate([passage, draw(200 + i)])) for i in range(100)]
    near = [np.unique(np.concatenate([s[:-9], draw(9)])) for s in sets]
    signature, of = jaccard_join.signatures(sets + near, 85, none.view(np.uint64), none)
    signs = [set(signature[of == i].tolist()) for i in range(200)]
    assert all(signs[i] & signs[i + 100] for i in range(100))
    assert sum(bool(signs[i] & signs[k]) for i in range(100) for k in range(i)) < 50


def test_one_of_each_group_stays(odd_docs):
    kept = jaccard_join.keep_one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids[5] == 1 and ids[3] == 1 and ids[24] == 0 and ids[20] == ids[21] == ids[None] == 1
    assert jaccard_join.keep_one_of_each_group(odd_docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 100), (201, 200), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in components(edges).collect()}
    assert got == dict.fromkeys(range(41), 0) | {100: 100, 200: 200, 201: 200}


def test_recurring_lines_go_from_later_documents(spark):
    shared = "this page was printed 17 times on our old machine"
    again = "this page was printed 4 times on our new machine"
    rows = [(1, f"{shared}\nfirst own line of the text here", 1), (2, f"something else that only this text says\n{again}", 2), (3, "a b\nc 1", 3), (4, "a b\nc 2\n\nA B", 4), (5, None, 5), (6, "", 6)]
    out = {r.doc_id: r for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string, leaf int")).collect()}
    assert out[1].text == rows[0][1] and out[2].text == "something else that only this text says" and out[2].dropped_lines == 1
    assert out[3].text == "a b\nc 1" and out[4].text == "c 2\n" and out[4].dropped_lines == 2 and out[5].text is None and out[6].text == ""


def plain_templates(text, depth=3):
    """For each line: its templates, as the words with one segment left out."""
    out = []
    for line in (text or "").split("\n"):
        words = plain_words(line)
        if len(words) < 5:
            out.append({tuple(words)} if words else set())
            continue
        words = ["<digits>" if re.search("[0-9]", w) else w for w in words]
        n, segments = len(words), min(len(words), 10)
        of = [i * segments // n for i in range(n)]
        out.append({(n, *words[:depth], k, *(w for w, s in zip(words, of, strict=True) if s != k)) for k in range(segments)})
    return out


def test_dropped_lines_equal_a_plain_version(spark):
    rng, rows = random.Random(9), []
    forms = ["the mill closed {} times in {} before the {} flood came", "all rights reserved", "page {}", "a {} b", "", "read more about {} and its long river trade with {}"]
    for i in range(80):
        rows.append((i, "\n".join(rng.choice(forms).format(*(rng.choice(["7", "12", "red", "blue", "wet"]) for _ in range(3))) for _ in range(rng.randint(1, 6)))))
    first = {}
    for i, text in rows:
        for templates in plain_templates(text):
            for t in templates:
                first.setdefault(t, i)
    expected = {i: "\n".join(line for line, t in zip(text.split("\n"), plain_templates(text), strict=True) if all(first[x] == i for x in t)) for i, text in rows}
    docs = spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, dropped_lines int")
    assert {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs.repartition(5)).collect()} == expected


def test_many_recurring_lines_in_one_document(spark):
    lines = "\n".join(f"entry x{i} of the long list" for i in range(100_000))
    out = line_templates.drop_recurring_lines(spark.createDataFrame([(1, lines), (2, lines + "\nown")], "doc_id long, text string"))
    assert {r.doc_id: r.text for r in out.where("doc_id = 2").collect()} == {2: "own"}


def test_neighbours_in_a_batch_change_nothing():
    texts = ["stop", "costs 5", "minutes pass while we wait for it", "stop stop", ""]
    views = [quality.text_view(pa.array(x)) for x in (texts, *([t] for t in texts))]
    assert np.array_equal(views[0], np.vstack(views[1:]))
    alone = decontamination.canonical_words(pa.array(texts[2:3]))[0].code
    together = decontamination.canonical_words(pa.array(texts))[0]
    assert np.array_equal(together.code[together.owner == 2], alone)


def test_lines_of_odd_rows(odd_docs):
    out = line_templates.drop_recurring_lines(odd_docs)
    assert out.columns == [*odd_docs.columns, "dropped_lines"] and out.count() == odd_docs.count()
    assert line_templates.drop_recurring_lines(odd_docs.limit(0)).count() == 0


def test_leaks_with_new_parameters_are_found(spark, odd_docs):
    question = "A train leaves Berlin at 9 and drives 120 km before it meets Anna who walks 5 km further along the same road toward Berlin at noon"
    copy = question.replace("Berlin", "Madrid").replace("120", "340").replace("Anna", "Peter")
    docs = spark.createDataFrame([(1, f"intro words. {question} closing words"), (2, copy), (3, question.upper()), (4, "A train leaves"), (5, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, question), (8, None), (9, "too short")], "item_id long, text string")
    got = {r.doc_id: r.reparameterised for r in decontamination.find_leaks(docs, items).collect()}
    assert got[1] is False and got[2] is True and set(got) <= {1, 2, 3}
    assert decontamination.drop_leaks(odd_docs, items).count() == odd_docs.count()
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_licence_notices_in_long_texts(spark, odd_docs):
    notices = spark.createDataFrame(licences.NOTICES, "licence string, notice string")
    filler = " ".join(f"f{i}" for i in range(3000))
    rows = [(i, f"{filler[: 50 * i]} {notice}. {filler}") for i, (_, notice) in enumerate(licences.NOTICES)]
    found = {(r.doc_id, r.licence) for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string"), notices).collect()}
    assert found == {(i, name) for i, (name, _) in enumerate(licences.NOTICES)}
    assert licences.scan_licences(odd_docs, notices).count() == licences.scan_licences(odd_docs.limit(0), notices).count() == 0


def test_short_and_sister_notices(spark):
    notices = spark.createDataFrame(licences.NOTICES, "licence string, notice string")
    sisters = [notice for name, notice in licences.NOTICES if name in ("GPL-2.0-or-later", "GPL-3.0-or-later")]
    texts = [" ".join(f"w{i}x{k}" for k in range(i % 40)) + " Licensed under CC BY 4.0 " + f"after{i} " * 60 for i in range(400)] + [" and ".join(sisters)]
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), notices).collect()
    assert {(r.doc_id, r.licence) for r in found} == {(i, "CC-BY-4.0") for i in range(400)} | {(400, "GPL-2.0-or-later"), (400, "GPL-3.0-or-later")}


def test_languages(spark, odd_docs):
    letters = {"aa": "abcde", "bb": "vwxyz"}
    rng = random.Random(0)
    rows = [(i, " ".join("".join(rng.choices(letters[k], k=5)) for _ in range(20)), k) for i in range(60) for k in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn(docs)
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in language.identify(docs, model).collect())
    odd = {r.text: r.lang_pred for r in language.identify(odd_docs, model).collect()}
    assert odd[None] == odd[""] == odd["42"] == "und"
    assert language.learn(docs.limit(0)) is None and language.identify(docs, None).where("lang_pred <> 'und'").count() == 0


def test_quality_is_learnt_from_few_labels(spark, odd_docs):
    rng = random.Random(1)
    text = lambda good: " ".join("".join(rng.choices("aeioulnrst", k=5)) + ("" if good else "##") for _ in range(30))
    rows = [(i, text(i % 3 > 0), "en", f"s{i % 4}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 120)], "doc_id long, quality int")
    out = quality.score_quality(docs, labels).collect()
    assert np.mean([r.accepted == (r.doc_id % 3 > 0) for r in out if r.doc_id >= 120]) > 0.97
    assert quality.score_quality(odd_docs, labels).count() == odd_docs.count()
    assert quality.score_quality(docs, labels.limit(0)).where("accepted").count() == 300


def test_token_statistics_and_scores(spark, odd_docs):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(["red", "Green", "blue", f"n{rng.randrange(50)}"], k=30))) for i in range(80)] + [(80, None), (81, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    counts = Counter(w for i, t in rows if i % 4 for w in [*plain_words(t), "\n"])
    total = sum(counts.values())
    for r in suffix_tree.score_texts(docs, docs["doc_id"] % 4 > 0).collect():
        tokens = [*plain_words(rows[r.doc_id][1]), "\n"]
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert r.base_score == pytest.approx(base) and np.isfinite(r.score) and r.score <= 1e-9
    assert suffix_tree.score_texts(odd_docs, odd_docs["doc_id"] < 10).count() == odd_docs.count()


def test_contexts_of_several_words_are_learnt_in_a_large_corpus(spark):
    # Rare beside everything else, but seen often enough: the first word decides the fourth.
    rng = random.Random(3)
    filler = [(i, " ".join(f"w{rng.randrange(40000)}" for _ in range(3000))) for i in range(120)]
    rows = [(1000 + i, f"{first} then they {last}") for i in range(30) for first, last in [("gulls", "dive"), ("moles", "dig")]]
    rows += [(1, "gulls then they dive"), (3, "gulls then they dig")]
    docs = spark.createDataFrame([(2 * i, t) for i, t in filler] + [(2 * i if i >= 1000 else i, t) for i, t in rows], "doc_id long, text string")
    got = {r.doc_id: r.score for r in suffix_tree.score_texts(docs, docs["doc_id"] % 2 == 0).where("doc_id IN (1, 3)").collect()}
    assert got[1] > got[3] + 1


def test_a_leak_is_found_beside_other_questions_of_its_form(spark):
    form = "a farmer sold {} eggs at the market and then baked a cake with {} more eggs for the whole village"
    docs = spark.createDataFrame([(1, "a farmer sold 12 eggs at the fair " + "and more " * 40 + form.format(40, 6)), (2, " ".join(form.format(i, i + 1) for i in range(10, 60, 10)))], "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(7, form.format(40, 6)), (8, form.format(40, 41))], "item_id long, text string"))
    got = {(r.doc_id, r.item_id): r.reparameterised for r in found.collect()}
    assert got[1, 7] is False and got[2, 8] is False and got[2, 7] is True


def test_names_that_begin_sentences_may_differ(spark):
    question = "Tom has 5 apples. Tom buys 3 more apples. How many apples does Tom have now?"
    docs = spark.createDataFrame([(1, question.replace("Tom", "Anna")), (2, question), (3, "Tom has 5 apples. He eats them all.")], "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(7, question)], "item_id long, text string"))
    assert {r.doc_id: r.reparameterised for r in found.collect()} == {1: True, 2: False}


def test_tables_and_bitmaps_leave_no_shuffle_files(spark):
    def shuffles():
        found = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(found.size()) if (name := found.apply(i).getName()).startswith("shuffle_")}

    before, setting = shuffles(), spark.conf.get(tables._DROP_SHUFFLES)
    assert len(tables.written(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts").collect()) == 7
    assert may_hold(bitmap(spark.range(100), F.col("id")), np.arange(100)).all()
    for _ in range(50):
        if not (left := shuffles() - before):
            break
        time.sleep(0.1)
    assert not left and spark.conf.get(tables._DROP_SHUFFLES) == setting


def test_places_of_keys_equal_a_binary_search():
    rng = np.random.default_rng(3)
    common = np.unique(np.append(rng.integers(-(1 << 63), (1 << 63) - 1, 5000), [-1, -2, -3]))
    keys = np.concatenate([common, common + 1, rng.integers(-(1 << 63), (1 << 63) - 1, 5000)])
    for some in (common, common[:1], common[:0]):
        place = suffix_tree.places(some, suffix_tree.first_places(some), keys)
        there = np.isin(keys, some)
        assert np.array_equal(place[there], np.searchsorted(some, keys)[there])
        assert not len(some) or np.array_equal(some[place] == keys, there)


def test_only_runs_after_states_are_looked_up(spark, monkeypatch):
    # So few bits that the table's bitmap holds nearly every run.
    monkeypatch.setattr("stratus.llm.bitmap._MOST_BITS", 1 << 12)
    monkeypatch.setattr(suffix_tree, "COMMON", 0)
    made, write = {}, suffix_tree.written
    monkeypatch.setattr(suffix_tree, "written", lambda df, job: made.setdefault(job, write(df, job)))
    rng = random.Random(3)
    docs = spark.createDataFrame([(i, " ".join(f"w{rng.randrange(3000)}" for _ in range(100))) for i in range(40)], "doc_id long, text string")
    assert suffix_tree.score_texts(docs, docs["doc_id"] >= 0).count() == 40
    assert all(len(r.rare) <= r.n_tokens + 5 for r in made["scored-texts"].collect())
    # Each part of them is joined by itself.
    assert sum(job.startswith("rare-runs") and not made[job].isEmpty() for job in made) > 1


def test_rare_runs_travel_packed_and_finished_levels_leave_the_disk(spark, monkeypatch):
    rng = random.Random(5)
    docs = spark.createDataFrame([(i, " ".join(f"w{rng.randrange(300)}" for _ in range(200))) for i in range(60)], "doc_id long, text string")
    scores = lambda: {r.doc_id: r[1:] for r in suffix_tree.score_texts(docs, docs["doc_id"] % 3 > 0).collect()}
    every_run_common = scores()
    plans, left, write = [], [], suffix_tree.written

    def watched(df, job):
        if job.startswith("rare-runs"):
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        if job == "suffix-tree":
            left.extend(set(Path(shared_dir(spark), "stratus").glob("suffix-moves-*")) - before)
        return write(df, job)

    monkeypatch.setattr(suffix_tree, "COMMON", 0)
    monkeypatch.setattr(suffix_tree, "written", watched)
    before = set(Path(shared_dir(spark), "stratus").glob("suffix-moves-*"))
    every_run_rare = scores()
    assert all(every_run_rare[i] == pytest.approx(every_run_common[i]) for i in range(60))
    assert plans and not any("explode" in plan for plan in plans) and not left


def plain_suffix_tree(training, text):
    """Score of ``text`` by a tree that dictionaries hold: each token by its longest context that is a state."""
    tokens = [[*plain_words(t), "\n"] for t in training]
    single = Counter(w for t in tokens for w in t)
    size, once, twice = sum(single.values()), *(sum(c == k for c in single.values()) for k in (1, 2))
    discount = once / (once + 2 * twice) if once and twice else 0.5
    level = {(w,): (n, (n - discount) / size) for w, n in single.items()}
    chances, free, length = {run: p for run, (_, p) in level.items()}, {}, 1
    while level:
        runs = Counter(tuple((["\n"] + t)[i : i + length + 1]) for t in tokens for i in range(len(t) + 1 - length))
        moves = {r: n for r, n in runs.items() if n >= suffix_tree.LEAST_MOVE and r[1:] in level and r[:-1] in level and level[r[:-1]][0] >= suffix_tree.LEAST_CONTEXT}
        longer = {}
        for context in {r[:-1] for r in moves}:
            here, seen = {r: n for r, n in moves.items() if r[:-1] == context}, level[context][0]
            rest, left = seen - sum(here.values()), max(1 - sum(level[r[1:]][1] for r in here), 1e-12)
            gain = sum(n * np.log(n / seen / level[r[1:]][1]) for r, n in here.items()) + (rest * np.log(rest / seen / left) if rest > 0 else 0)
            state = gain > 0.5 * len(here) * np.log(seen)
            if state:
                free[context] = (suffix_tree.SMOOTHING + rest) / (seen + suffix_tree.SMOOTHING)
            for r, n in here.items():
                before = level[r[1:]][1]
                longer[r] = n, n / (seen + suffix_tree.SMOOTHING) + free[context] * before if state else before
        if not any(r[:-1] in free for r in longer):
            break
        chances |= {r: p for r, (_, p) in longer.items()}
        level, length = longer, length + 1
    score, words = 0.0, ["\n", *plain_words(text), "\n"]
    for i in range(1, len(words)):
        chance = chances.get((words[i],), discount * len(single) / size)
        for k in range(1, length + 1):
            context = tuple(words[i - k : i]) if k <= i else None
            if context in free:
                chance = chances[*context, words[i]] if (*context, words[i]) in chances else free[context] * chance
        score += np.log10(chance)
    return score


def test_scores_equal_a_plain_tree(spark):
    rng = random.Random(8)
    phrases = ["gulls then they dive deep", "moles then they dig deep", "the cat sat", "a dog ran far away", "then they slept"]
    texts = [" ".join(rng.choices(phrases + ["odd", "word"], k=rng.randint(1, 12))) for _ in range(160)] + ["gulls then they vanish", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    training = [t for i, t in enumerate(texts) if i % 3]
    for r in suffix_tree.score_texts(docs, docs["doc_id"] % 3 > 0, least_growth=0).collect():
        assert r.score == pytest.approx(plain_suffix_tree(training, texts[r.doc_id])), texts[r.doc_id]
    assert suffix_tree.score_texts(docs.limit(0), docs["doc_id"] > 0).count() == 0


def test_a_large_table_has_the_same_bitmap(spark):
    for rows in (0, 1, 200_000):
        table = spark.range(rows).select(F.xxhash64("id").alias("hash"))
        assert np.array_equal(large_bitmap(table, F.col("hash")), bitmap(table, F.col("hash")))


def test_each_text_gets_one_sum_from_many_buckets(spark, monkeypatch):
    made, write = {}, suffix_tree.written

    def watched(df, job):
        if job.startswith("rare-runs"):
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        made[job] = write(df, job)
        return made[job]

    plans = []
    monkeypatch.setattr(suffix_tree, "COMMON", 0)
    monkeypatch.setattr(suffix_tree, "_LOOKED_UP", 20)
    monkeypatch.setattr(suffix_tree, "_HELD", 500)
    monkeypatch.setattr(suffix_tree, "written", watched)
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randrange(200)}" for _ in range(90)) for _ in range(50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in suffix_tree.score_texts(docs, docs["doc_id"] % 3 > 0, least_growth=0).collect():
        assert r.score == pytest.approx(plain_suffix_tree([t for i, t in enumerate(texts) if i % 3], texts[r.doc_id]))
    sums = [made[job] for job in made if job.startswith("rare-runs")]
    assert all(x.count() == x.select("row").distinct().count() <= 50 for x in sums)
    # Buckets answer whole pieces of texts; no row is made per text and bucket to be added up.
    assert plans and not any("Aggregate" in plan for plan in plans)
