"""Repairs the structure of conversations at the least cost.

A repaired conversation is empty, or an optional system turn followed by pairs of a
user's and an assistant's turn.  Turns may be kept, given the user's or the
assistant's role, deleted, or inserted without text.

The repair is a weighted CYK parse.  The grammar is in Chomsky normal form: its
symbols [p, q] stand for turns that take the structure from state p to state q, its
binary rules are [p, q] -> [p, r] [r, q], and its terminals are the edits of one
turn.  A span's cell holds, for each symbol, the least (cost, audit), and is closed
under insertions.  Cells are combined bottom-up by span length.  As any [p, q] can
be split at any turn, one split of each span finds them all, and each span is twice
as long as those below it.

Turns are ordered, checked for repeats and joined with their edits over all tasks, so
the texts of one conversation needn't fit into one.  One task sees a conversation as
a character for each turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.tables import written
from stratus.operators.numbering import numbered

_SPACE = "\\x20\\x09-\\x0D"
#: Turns whose characters are gathered first, so that a long conversation is gathered in parts.
_PIECE = 4096

# States of the structure: nothing yet, after the system's, a user's, an assistant's turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_STATES = range(4)
_AFTER = {"s": {_START: _SYSTEM}, "u": {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}}
DELETE, INSERT, REROLE = 3, 2, 2

Cell = dict[tuple[int, int], tuple[int, str]]


def _combine(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    out: Cell = {}
    for (p, r), (cost, audit) in left.items():
        for q in _STATES:
            if (more := right.get((r, q))) and ((p, q) not in out or (cost + more[0], audit + more[1]) < out[p, q]):
                out[p, q] = cost + more[0], audit + more[1]
    return out


def _insertions() -> Cell:
    """The cell of no turns at all: what insertions alone can do."""
    cell: Cell = {(p, p): (0, "") for p in _STATES}
    step = cell | {(p, q): (INSERT, "I") for role in "ua" for p, q in _AFTER[role].items()}
    for _ in _STATES:
        cell = _combine(cell, step)
    return cell


_INSERTED = _insertions()


def _turn(sign: str) -> Cell:
    """The cell of one turn.  ``sign`` is its role's initial (else ``-``), in upper case
    where the text breaks off, or ``x`` where the turn must go."""
    cell: Cell = {(p, p): (DELETE, "D") for p in _STATES}
    if sign != "x":
        broken = int(sign.isupper() or sign == "_")
        for role in "ua":
            cell |= {(p, q): (REROLE + broken, "R") for p, q in _AFTER[role].items()}
        cell |= {(p, q): (broken, "K") for p, q in _AFTER.get(sign.lower(), {}).items()}
    return _combine(_combine(_INSERTED, cell), _INSERTED)


@lru_cache(maxsize=1 << 16)
def _short_span(signs: str) -> Cell:
    return _span(signs)


def _span(signs: str) -> Cell:
    if len(signs) < 2:
        return _turn(signs) if signs else _INSERTED
    half = 1 << (len(signs) - 1).bit_length() - 1
    parts = signs[:half], signs[half:]
    return _combine(*(_short_span(x) if len(x) <= 8 else _span(x) for x in parts))


def cheapest_edits(signs: str) -> tuple[int, str, str]:
    """Cost and audit of the cheapest repair, and the role's initial after each edit.

    ``signs`` has a character for each turn: ``s``, ``u`` or ``a`` for its role, ``-``
    for another; ``S``, ``U``, ``A`` or ``_`` if its text breaks off; ``x`` if it must
    go.  The audit has an initial for each edit: Keep, Rerole, Delete, Insert.  Of
    equally cheap ones it is the least in ASCII order.  Roles are ``-`` for a deleted turn.
    """
    cell = _short_span(signs) if len(signs) <= 16 else _span(signs)
    cost, audit = min(cell[_START, q] for q in (_START, _ASSISTANT) if (_START, q) in cell)
    roles, last, turns = [], "", iter(signs)
    for edit in audit:
        sign = next(turns) if edit != "I" else ""
        if edit == "D":
            roles.append("-")
            continue
        last = "s" if edit == "K" and sign in "sS" else "a" if last == "u" else "u"
        roles.append(last)
    return cost, audit, "".join(roles)


def _signs(turns: DataFrame) -> DataFrame:
    """``turns`` in order, each with its ``number`` among all, its first ``fault`` and its ``sign``."""
    text = F.coalesce("text", F.lit(""))
    order = [F.col("conv_id"), F.col("turn"), F.col("role"), F.substring("text", 1, 64), F.xxhash64("text")]
    rows = numbered(turns.select("conv_id", "turn", "role", "text"), *order, job="conversation-turns")
    said = F.sha2(F.concat_ws("\n", F.coalesce(F.length("role"), F.lit(-1)).cast("string"), F.coalesce("role", F.lit("")), text), 256)
    rows = rows.withColumn("_said", said)
    again = rows.groupBy("conv_id", "_said").agg(F.min("number").alias("_first"), F.count("*").alias("n")).where("n > 1")
    again = again.select(F.col("conv_id").alias("_conv"), F.col("_said").alias("_again"), "_first")
    rows = rows.join(again, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("_said") == F.col("_again")), "left")
    fault = (
        F.when(~text.rlike(f"[^{_SPACE}]"), "blank")
        .when(F.col("number") > F.col("_first"), "duplicate")
        .when(~text.rlike(f"[.!?][{_SPACE}]*\\z"), "truncated")
    )
    initial = F.substring(F.coalesce("role", F.lit("")), 1, 1)
    sign = F.when(initial.isin("s", "u", "a"), initial).otherwise("-")
    rows = rows.select("conv_id", "turn", "role", "text", "number", fault.alias("fault"), sign.alias("initial"))
    broken = F.translate("initial", "sua-", "SUA_")
    return rows.withColumn("sign", F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", broken).otherwise(F.col("initial")))


def _gathered(column: str) -> Column:
    """The group's values of ``column`` in the order of ``number``, as one string."""
    pairs = F.array_sort(F.collect_list(F.struct("number", column)))
    return F.array_join(F.transform(pairs, lambda x: x[column]), "")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = {"cost": [], "audit": [], "roles": [], "illegal": []}
        for signs, initials in zip(batch.column("signs").to_pylist(), batch.column("initials").to_pylist(), strict=True):
            cost, audit, roles = cheapest_edits(signs)
            legal = sum(initials.count(pair) for pair in ("su", "ua", "au"))
            for name, value in zip(out, (cost, audit, roles, max(len(initials) - 1, 0) - legal), strict=True):
                out[name].append(value)
        kept = {name: batch.column(name) for name in batch.schema.names if name not in ("signs", "initials")}
        yield pa.record_batch(kept | {k: pa.array(v, pa.string() if k in ("audit", "roles") else pa.int64()) for k, v in out.items()})


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each edit: its conversation, place, the turn's number (null if inserted) and the new role's initial."""
    for batch in batches:
        for row in batch.to_pylist():
            number = row["start"]
            for at in range(0, len(row["audit"]), _PIECE):
                edits, roles = row["audit"][at : at + _PIECE], row["roles"][at : at + _PIECE]
                numbers = []
                for edit in edits:
                    numbers.append(None if edit == "I" else number)
                    number += edit != "I"
                n = len(edits)
                yield pa.record_batch(
                    {
                        "conv_id": pa.array([row["conv_id"]] * n, batch.schema.field("conv_id").type),
                        "place": pa.array(range(at, at + n), pa.int64()),
                        "of": pa.array(numbers, pa.int64()),
                        "edit": pa.array(list(edits), pa.string()),
                        "initial": pa.array(list(roles), pa.string()),
                    }
                )


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find and repair faults in ``turns`` (conv_id, turn, role, text; other columns are ignored).

    A conversation's turns are taken by ``turn``, nulls first; those that share
    one by role, then text.  A turn's first fault counts: ``blank`` (only white
    space or null), ``duplicate`` (role and text seen earlier) or ``truncated`` (the text
    doesn't end in ``.``, ``!`` or ``?``).  Blank and duplicate turns are deleted.

    Returns a report and the repaired turns.  The report has a row per conv_id:
    gaps (turn numbers missing between the first and the last), blank, duplicate,
    truncated, illegal (neighbours whose roles don't follow each other), cost and
    audit (see :func:`cheapest_edits`).  The repaired turns have conv_id, place
    (their order), edit (K, R or I), role and text; inserted ones have an empty text.
    """
    rows = written(_signs(turns), "conversation-signs")
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    pieces = rows.groupBy("conv_id", F.floor(F.col("number") / _PIECE).alias("piece")).agg(
        F.min("number").alias("number"), _gathered("sign").alias("signs"), _gathered("initial").alias("initials"),
        *map(count, ("blank", "duplicate", "truncated")),
    )
    faults = [F.sum(x).alias(x) for x in ("blank", "duplicate", "truncated")]
    whole = pieces.groupBy("conv_id").agg(F.min("number").alias("start"), _gathered("signs").alias("signs"), _gathered("initials").alias("initials"), *faults)
    kind = rows.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, start long, blank long, duplicate long, truncated long, cost long, audit string, roles string, illegal long"
    repaired = written(whole.mapInArrow(_edited, schema), "conversation-edits")

    span = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    numbers = rows.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"))
    numbers = numbers.select(F.col("conv_id").alias("_conv"), "gaps")
    report = repaired.join(numbers, F.col("conv_id").eqNullSafe(F.col("_conv"))).select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    edits = repaired.select("conv_id", "start", "audit", "roles").mapInArrow(_edits, f"conv_id {kind}, place long, of long, edit string, initial string")
    given = F.when(F.col("edit") == "K", F.col("role")).when(F.col("initial") == "u", "user").otherwise("assistant")
    texts = rows.select(F.col("number").alias("of"), "role", F.coalesce("text", F.lit("")).alias("text"))
    after = edits.where("edit <> 'D'").join(texts, "of", "left")
    return report, after.select("conv_id", "place", "edit", given.alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's turns, written ``role:text`` and joined by line breaks, as ``repaired_sha256``.

    Turns stream through the hash in order, so none but the current batch is held.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, last, state = None, None, None
        for batch in batches:
            schema, done = batch.schema.field("conv_id").type, []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if state is None or conv != last:
                    if state is not None:
                        done.append((last, state.hexdigest()))
                    last, state = conv, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield pa.record_batch({"conv_id": pa.array([c for c, _ in done], schema), "repaired_sha256": pa.array([h for _, h in done], pa.string())})
        if state is not None:
            yield pa.record_batch({"conv_id": pa.array([last], schema), "repaired_sha256": pa.array([state.hexdigest()])})

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.select("conv_id", "role", "text").mapInArrow(run, f"conv_id {kind}, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """The report of :func:`repair_conversations` with the digest of each repaired conversation."""
    report, repaired = repair_conversations(turns)
    hashes = digests(repaired).select(F.col("conv_id").alias("_conv"), "repaired_sha256")
    empty = hashlib.sha256().hexdigest()
    return report.join(hashes, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv").fillna({"repaired_sha256": empty})
