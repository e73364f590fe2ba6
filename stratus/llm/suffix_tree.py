"""Scores texts with a probabilistic suffix tree over their words.

Tokens are the words of a text and one end.  The next token depends on the tokens
before it, as far as the corpus bears that out: the tree grows level by level from all
contexts seen often enough to tell, and keeps one if its next-token distribution
diverges from that of the shorter context by more than chance explains.  It ends with
the first level that adds hardly any, as only repeated passages go on.  Each token is scored by the longest suffix that is
a state, smoothed with the next shorter one.

The tree grows with the corpus, so it is a table.  Every run of tokens has one value
there: what it changes in the log probability of its last token, and in that of the
token after it by being a state.  The score of a text is the sum over its runs.
Values of frequent runs go to every task, the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.bitmap import large_bitmap, may_hold
from stratus.llm.tables import Steps, least_count, written
from stratus.llm.words import Words, mix, slices, words
from stratus.sources.tables import read_table

#: Times a context must be seen to be a state; fewer can't tell its distribution from chance.
LEAST_CONTEXT = 16
#: Times a token must follow a context to be listed; others follow the shorter context.
LEAST_MOVE = 2
#: Most runs whose values are sent to every task; those of the less frequent ones are joined.
COMMON = 1 << 21
#: Weight of the shorter context's distribution, in observations.
SMOOTHING = 4.0
#: Leading bits of a key that lead to its place among the common ones.
_LEADING = 21
#: Parts in which pairs of tokens are counted, one after the other; a power of two.  Longer runs are fewer.
_PAIR_PARTS = 2
#: Parts in which the texts' rarer runs are looked up, one after the other.
_RARE_PARTS = 4
#: About how many rarer runs of the tree are looked up at once.
_LOOKED_UP = 1 << 18
#: What a text's rarer runs add up to: their values, and the log counts and number of single tokens.
_SUMS = ("rare_score", "rare_sum", "n_rare")
_END = np.int64(-1)
_HELD = 1 << 20


def with_ends(found: Words, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words with ``end`` after each text, and each one's place in its text."""
    texts = len(found.bounds) - 1
    ends = found.bounds[1:] + np.arange(texts)
    out = np.full(len(found.hashes) + texts, end, np.int64)
    inside = np.ones(len(out), bool)
    inside[ends] = False
    out[inside] = found.hashes.view(np.int64)
    starts = ends - found.counts()
    return out, np.arange(len(out)) - np.repeat(starts, found.counts() + 1)


def runs(found: Words, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length up to ``longest`` tokens: the runs' keys, the keys without the last
    and without the first token, and the place of each run's last token in the batch.

    The end of a text also stands for the beginning of the next one.
    """
    tokens, place = with_ends(found, _END)
    yield tokens, tokens, tokens, np.arange(len(tokens))
    keys = np.append(_END, tokens).view(np.uint64)
    for before in range(1, longest):
        if len(keys) < 2:
            return
        context, shorter = keys[:-1], keys[1:]
        keys = mix(mix(context) + shorter)
        at = np.flatnonzero(place[before - 1 :] >= before - 1)
        yield keys[at].view(np.int64), context[at].view(np.int64), shorter[at].view(np.int64), at + before - 1


def _single_counts(docs: DataFrame) -> DataFrame:
    """(key, n) of all tokens.  Tasks add up first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in slices(batches, "text"):
            held.append(with_ends(words(batch.column("text")), _END)[0])
            if sum(map(len, held)) > 4 * _HELD:
                keys, n = np.unique(np.concatenate(held), return_counts=True)
                held.clear()
                yield pa.record_batch({"key": keys, "n": n})
        if held:
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            yield pa.record_batch({"key": keys, "n": n})

    return docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _key(context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    return mix(mix(context) + shorter.view(np.uint64)).view(np.int64)


def _repeated_runs(docs: DataFrame, length: int, shared: Broadcast, buckets: int, part: int, parts: int) -> DataFrame:
    """(key, context, shorter, n) of the runs of ``length`` tokens seen at least ``LEAST_MOVE`` times
    whose context and shorter run may be in the two ``shared`` bitmaps; only those of one of ``parts`` by key.

    Most runs are seen once and end in the shuffle, so they travel packed: by
    hash bucket, in the order of their contexts, without keys.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contexts, known = shared.value
        held: list[tuple[np.ndarray, ...]] = []

        def flush() -> pa.RecordBatch:
            keys, context, shorter = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            order = np.argsort(keys)
            starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
            n = np.diff(np.append(starts, len(keys))).astype(np.int32)
            first = order[starts]
            bucket = ((keys[first].view(np.uint64) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            order = np.lexsort((context[first], bucket))
            present, starts = np.unique(bucket[order], return_index=True)
            columns = {"context": context[first][order], "shorter": shorter[first][order], "n": n[order]}
            ends = np.append(starts, len(order))[1:]
            packed = {c: pa.array([x[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()) for c, x in columns.items()}
            return pa.record_batch({"bucket": pa.array(present), **packed})

        for batch in slices(batches, "text"):
            *_, (keys, context, shorter, _) = runs(words(batch.column("text")), length)
            use = np.flatnonzero((keys & (parts - 1)) == part)
            use = use[may_hold(contexts, context[use])]
            use = use[may_hold(known, shorter[use])]
            held.append((keys[use], context[use], shorter[use]))
            if sum(len(x[0]) for x in held) > _HELD:
                yield flush()
        if held and sum(len(x[0]) for x in held):
            yield flush()

    def add_up(table: pa.Table) -> pa.Table:
        context, shorter, n = (np.frombuffer(b"".join(table.column(c).to_pylist()), kind) for c, kind in (("context", np.int64), ("shorter", np.int64), ("n", np.int32)))
        keys = _key(context.view(np.uint64), shorter)
        order = np.argsort(keys)
        starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        n = np.add.reduceat(n[order].astype(np.int64), starts)
        first, n = order[starts][n >= LEAST_MOVE], n[n >= LEAST_MOVE]
        return pa.table({"key": keys[first], "context": context[first], "shorter": shorter[first], "n": n})

    packed = docs.select("text").mapInArrow(count, "bucket long, context binary, shorter binary, n binary")
    return packed.groupBy("bucket").applyInArrow(add_up, "key long, context long, shorter long, n long")


def _cell(keys: np.ndarray) -> np.ndarray:
    return (keys >> (64 - _LEADING)) + (1 << (_LEADING - 1))


def first_places(common: np.ndarray) -> np.ndarray:
    """Where the keys with the same leading bits begin in ``common``, which is sorted."""
    sizes = np.bincount(_cell(common), minlength=1 << _LEADING)
    return (np.cumsum(sizes) - sizes).astype(np.int32)


def places(common: np.ndarray, first: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The place in ``common`` of each of ``keys``, or that of another key if it isn't there.

    Keys are hashes, so few share their leading bits.  This takes a fraction of a binary search's time.
    """
    out = np.minimum(first[_cell(keys)], max(len(common) - 1, 0))
    left = np.arange(len(keys)) if len(common) else np.empty(0, np.int64)
    while len(left):
        left = left[(common[out[left]] < keys[left]) & (out[left] < len(common) - 1)]
        out[left] += 1
    return out


def grow(docs: DataFrame, tokens: DataFrame, size: int, least_growth: float, steps: Steps) -> tuple[list[DataFrame], int]:
    """The values (key, n, value) of all runs longer than one token, and of single ones as
    states, in several tables; and the length of the longest run.

    ``tokens`` has the key, count n and probability p of each single token; ``size`` is
    their number.  Growth ends with a level that adds no more than ``least_growth`` of all states.
    """
    values: list[DataFrame] = []
    shorter, length, n_states, added = tokens, 1, 0, 1
    while added > least_growth * n_states:
        contexts = shorter.where(F.col("n") >= LEAST_CONTEXT)
        known = shorter.where(F.col("n") >= LEAST_MOVE)
        shared = docs.sparkSession.sparkContext.broadcast((large_bitmap(contexts, F.col("key")), large_bitmap(known, F.col("key"))))
        passing = Steps()
        parts = _PAIR_PARTS if length == 1 else 1
        buckets = size // (_HELD * parts) + 1
        # Written before the join, whose shuffle would otherwise lie on disk beside that of all runs.
        counted = reduce(
            DataFrame.unionByName,
            [passing.written(_repeated_runs(docs, length + 1, shared, buckets, part, parts), "suffix-counts") for part in range(parts)],
        )
        shared.destroy()
        moves = passing.written(
            counted.join(known.select(F.col("key").alias("shorter"), F.col("p").alias("before")), "shorter").select("key", "context", "n", "before"),
            "suffix-moves",
        )
        # A context is followed as often as it is seen, since every text has an end.
        followed = moves.groupBy("context").agg(
            F.sum("n").alias("listed"),
            F.sum(F.col("n") * F.log(F.col("n") / F.col("before"))).alias("gain"),
            F.sum("before").alias("before"),
            F.count("*").alias("kinds"),
        )
        rest, left = F.col("seen") - F.col("listed"), F.greatest(1 - F.col("before"), F.lit(1e-12))
        gain = F.col("gain") - F.col("listed") * F.log("seen") + F.when(rest > 0, rest * F.log(rest / F.col("seen") / left)).otherwise(0.0)
        seen = steps.written(
            followed.join(contexts.select(F.col("key").alias("context"), F.col("n").alias("seen")), "context").select(
                "context", "seen", F.when(gain > 0.5 * F.col("kinds") * F.log("seen"), (SMOOTHING + rest) / (F.col("seen") + SMOOTHING)).alias("free")
            ),
            "suffix-contexts",
        )
        states = seen.where("free IS NOT NULL")
        added = states.count()
        n_states += added
        after = F.col("free") * F.col("before")
        chance = F.when(F.col("free").isNull(), F.col("before")).otherwise(F.col("n") / (F.col("seen") + SMOOTHING) + after)
        longer = steps.written(
            moves.join(seen, "context").select("key", "n", chance.alias("p"), F.coalesce(F.log10(chance / after), F.lit(0.0)).alias("value")),
            "suffix-runs",
        )
        passing.remove()
        values += [states.select(F.col("context").alias("key"), F.col("seen").alias("n"), F.log10("free").alias("value")), longer.where("value <> 0").select("key", "n", "value")]
        shorter, length = longer, length + 1
    return values, length


def _joined(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), kind)


def _packed(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    return pa.array([values[a:b].tobytes() for a, b in zip(starts, stops, strict=True)], pa.binary())


def _rare_sums(scored: DataFrame, rarer: DataFrame, part: int, buckets: int) -> DataFrame:
    """(row, rare_score, rare_sum, n_rare) of the texts with runs of this part of ``rarer`` (key, value, c).

    A text has many such runs, in most buckets of the tree, so nothing travels as a row each.  Pieces of
    texts ask each bucket for all their runs at once, and get back one sum for each text.
    """
    every = _RARE_PARTS * buckets

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys = batch.column("rare").value_lengths().to_numpy(), batch.column("rare").flatten().to_numpy()
            ends = np.cumsum(sizes, dtype=np.int64)
            # Pieces of about _HELD runs.
            cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, len(keys), _HELD), "right"), len(sizes)))
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                some = keys[ends[a] - sizes[a] : ends[b - 1]]
                bucket = some % every
                use = np.flatnonzero(bucket % _RARE_PARTS == part)
                if not len(use):
                    continue
                order = use[np.argsort(bucket[use], kind="stable")]
                bucket, owner = bucket[order], np.repeat(np.arange(a, b), sizes[a:b])[order]
                firsts = np.flatnonzero((np.diff(bucket, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
                rows, n = batch.column("row").to_numpy()[owner[firsts]], np.diff(np.append(firsts, len(order))).astype(np.int32)
                present, starts = np.unique(bucket, return_index=True)
                stops = np.append(starts, len(order))[1:]
                texts = np.searchsorted(firsts, starts), np.searchsorted(firsts, stops)
                piece = np.full(len(present), batch.column("row")[int(a)].as_py())
                yield pa.record_batch({"bucket": present, "piece": piece, "keys": _packed(some[order], starts, stops), "rows": _packed(rows, *texts), "n": _packed(n, *texts)})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def flush() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            held.clear()
            bucket = table["key"].to_numpy() % every
            order = np.argsort(bucket, kind="stable")
            present, starts = np.unique(bucket[order], return_index=True)
            stops = np.append(starts, len(order))[1:]
            return pa.record_batch({"bucket": present, **{c: _packed(table[c].to_numpy()[order], starts, stops) for c in ("key", "value", "c")}})

        for batch in batches:
            held.append(batch)
            if sum(x.num_rows for x in held) > _HELD:
                yield flush()
        if sum(x.num_rows for x in held):
            yield flush()

    def answer(asked: pa.Table, tree: pa.Table) -> pa.Table:
        keys, rows, n = _joined(asked, "keys", np.int64), _joined(asked, "rows", np.int64), _joined(asked, "n", np.int32)
        known, value, count = _joined(tree, "key", np.int64), _joined(tree, "value", np.float64), _joined(tree, "c", np.int64)
        if not len(keys) or not len(known):
            return pa.table({"piece": pa.array([], pa.int64()), **{c: pa.array([], pa.binary()) for c in ("rows", *_SUMS)}})
        order = np.argsort(known)
        known, value, count = known[order], value[order], count[order]
        place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        held = np.flatnonzero(known[place] == keys)
        place, of = place[held], np.repeat(np.arange(len(rows)), n)[held]
        single = count[place] > 0
        sums = (
            np.bincount(of, value[place], len(rows)),
            np.bincount(of[single], np.log10(count[place[single]] + 0.5), len(rows)),
            np.bincount(of[single], minlength=len(rows)).astype(np.float64),
        )
        found = np.unique(of)
        ends = np.cumsum([len(x) // 8 for x in asked["rows"].to_pylist()])
        stops = np.searchsorted(found, ends)
        starts = np.append(0, stops[:-1])
        return pa.table({"piece": asked["piece"], "rows": _packed(rows[found], starts, stops), **{c: _packed(x[found], starts, stops) for c, x in zip(_SUMS, sums, strict=True)}})

    def add_up(answers: pa.Table) -> pa.Table:
        rows, of = np.unique(_joined(answers, "rows", np.int64), return_inverse=True)
        return pa.table({"row": rows, **{c: np.bincount(of, _joined(answers, c, np.float64), len(rows)) for c in _SUMS}})

    asked = scored.select("row", "rare").mapInArrow(ask, "bucket long, piece long, keys binary, rows binary, n binary")
    mine = rarer.where(F.pmod("key", F.lit(every)) % _RARE_PARTS == part).select("key", "value", F.coalesce("c", F.lit(0)).alias("c"))
    tree = mine.mapInArrow(pack, "bucket long, key binary, value binary, c binary")
    packed = ", ".join(f"{c} binary" for c in ("rows", *_SUMS))
    found = asked.groupBy("bucket").cogroup(tree.groupBy("bucket")).applyInArrow(answer, f"piece long, {packed}")
    sums = found.groupBy("piece").applyInArrow(add_up, "row long, rare_score double, rare_sum double, n_rare double")
    return sums.withColumn("n_rare", F.col("n_rare").cast("long"))


def score_texts(docs: DataFrame, learns: Column, *, least_growth: float = 0.01) -> DataFrame:
    """Score ``docs`` (doc_id, text) by what the rows where ``learns`` teach.

    Returns doc_id, n_tokens (words and one end), n_known (those seen in training),
    train_tokens, base_score (log10 probability by smoothed single-token
    frequencies) and score (that of the tree).  Words not seen in training are one
    unknown token for both.  The tree ends with the first level that adds no more than
    ``least_growth`` of all its states; 0 grows it whole.  Null texts are empty.  Without any training row the
    tree finds every token certain, and score is 0.
    """
    spark, training = docs.sparkSession, docs.where(learns)
    steps = Steps()
    tokens = steps.written(_single_counts(training), "corpus-counts")
    size, kinds, once, twice = tokens.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    # Words never seen share what the discount frees.
    discount = once / (once + 2 * twice) if once and twice else 0.5
    unseen = float(np.log10(discount * kinds / size)) if size else 0.0
    single = tokens.withColumn("p", (F.col("n") - discount) / max(size, 1))
    values, longest = grow(training, single, size, least_growth, steps) if size else ([], 1)
    table = single.select("key", "n", F.log10("p").alias("value"), F.col("n").alias("c"))
    for more in values:
        table = table.unionByName(more.withColumn("c", F.lit(None).cast("long")))
    # A run longer than one token has a value only if it is a state or follows one.
    states = large_bitmap(reduce(DataFrame.unionByName, [x.select("key") for x in values[::2]], single.limit(0).select("key")), F.col("key"))
    table = written(table.groupBy("key").agg(F.max("n").alias("n"), F.sum("value").alias("value"), F.max("c").alias("c")), "suffix-tree")
    steps.remove()
    frequent = F.col("n") >= least_count(table, COMMON)
    common = table.where(frequent).select("key", "value", F.coalesce("c", F.lit(0)).alias("c")).toArrow().sort_by("key")
    rarer = table.where(~frequent)
    columns = [common[c].to_numpy() for c in ("key", "value", "c")]
    model = spark.sparkContext.broadcast((*columns, first_places(columns[0]), large_bitmap(table, F.col("key")), states))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, value, count, first, filled, states = model.value
        rng = np.random.default_rng()
        for batch in slices(batches, "text"):
            found, n = words(batch.column("text")), batch.num_rows
            text = np.repeat(np.arange(n), found.counts() + 1)
            known, base, total = np.zeros(n, np.int64), np.zeros(n), np.zeros(n)
            rare, owners = [], []
            # Whether the run before each token, one shorter than the present ones, may be a state.
            after = np.zeros(len(text) + 1, bool)
            for length, (keys, _, _, at) in enumerate(runs(found, longest), 1):
                state = may_hold(states, keys)
                there = np.arange(len(keys)) if length == 1 else np.flatnonzero(after[at] | state)
                after[:] = False
                after[at + 1] = state
                if length == 1:
                    after[0] = may_hold(states, np.array([_END]))[0]
                there = there[may_hold(filled, keys[there])]
                keys, owner = keys[there], text[at[there]]
                place = places(common, first, keys)
                held = common[place] == keys if len(common) else np.zeros(len(keys), bool)
                place, of = place[held], owner[held]
                total += np.bincount(of, value[place], n)
                if length == 1:
                    known += np.bincount(of, minlength=n)
                    base += np.bincount(of, np.log10(count[place] + 0.5), n)
                rare.append(keys[~held])
                owners.append(owner[~held])
            owner, keys = np.concatenate(owners), np.concatenate(rare)
            order = np.argsort(owner, kind="stable")
            yield pa.record_batch(
                {
                    "row": pa.array(rng.integers(1 << 62) + np.arange(n)),
                    "doc_id": batch.column("doc_id"),
                    "n_tokens": pa.array(found.counts() + 1),
                    "n_common": pa.array(known),
                    "common": pa.array(base),
                    "score": pa.array(total),
                    "rare": pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[order], np.arange(n + 1)).astype(np.int32)), pa.array(keys[order])),
                }
            )

    schema = "row long, doc_id long, n_tokens long, n_common long, common double, score double, rare array<long>"
    scored = written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, schema), "scored-texts")
    model.destroy()
    buckets = rarer.count() // (_RARE_PARTS * _LOOKED_UP) + 1
    # The parts of the rarer runs take turns, so that only one part's shuffle is on disk.
    sums = reduce(DataFrame.unionByName, [written(_rare_sums(scored, rarer, part, buckets), f"rare-runs-{part}") for part in range(_RARE_PARTS)])
    sums = sums.groupBy("row").agg(*[F.sum(c).alias(c) for c in _SUMS])
    every = float(np.log10(size + 0.5 * (kinds + 1)))
    known = F.col("n_common") + F.coalesce("n_rare", F.lit(0))
    new = F.col("n_tokens") - known
    base = F.col("common") + F.coalesce("rare_sum", F.lit(0.0)) + new * float(np.log10(0.5)) - F.col("n_tokens") * every
    return scored.drop("rare").join(sums, "row", "left").select(
        "doc_id",
        "n_tokens",
        known.alias("n_known"),
        F.lit(size).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0)) + new * unseen).alias("score"),
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score of every document, learnt from four fifths of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    scored = score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
