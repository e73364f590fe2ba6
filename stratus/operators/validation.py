"""Validation and parsing of observation messages.

A topic record's ``value`` holds a UTF-8 JSON object.  Classification runs as
built-in expressions inside whole-stage codegen, with no Python per row:

* the text is parsed once into a VARIANT (``try_parse_json``), which rejects
  bare NaN, repeated keys and broken text;
* two wrapped parses prove the text is exactly one JSON value, since the
  parser itself ignores trailing text;
* ``schema_of_variant`` of each known key tells absent (SQL NULL), JSON null
  (``VOID``), string, boolean, number, array and object apart.

The first failing check names the record's status.  Parsing and
classification are row-local, so they run before any shuffle; jobs then
collapse records captured twice by their identity (topic, partition, offset),
shipping only the narrow typed columns through that shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import parse_timestamp
from ..functions.values import round_to_int, truncate_to_int
from ..schema import FIELDS, MEASURES, RECORD_ID, REQUIRED

ACCEPTED = "accepted"
# Reject reasons, in the order the checks run.
REASONS: tuple[str, ...] = (
    "null_payload",
    "bad_encoding",
    "malformed_json",
    "not_object",
    "missing_required",
    "wrong_type",
    "bad_timestamp",
)

_NUMBER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")

# A negative-zero number token such as -0.0 or -0e0 ending at a delimiter.  The
# variant keeps exact decimals but has no negative zero, so texts holding one
# take their measures from a typed parse instead, which keeps the sign.
_NEGATIVE_ZERO = r"-0(\.0*)?([eE][+-]?[0-9]+)?[ \t\r\n]*[,}\]]"
_FLOAT_MEASURES = tuple(f.name for f in FIELDS[1:] if f.table_type != "int")


def _signed_zero_parse(text: Column) -> Column:
    """Typed parse of the floating measures, only for texts with a negative zero."""
    ddl = ", ".join(f"{m} double" for m in _FLOAT_MEASURES)
    return F.when(text.contains("-0") & text.rlike(_NEGATIVE_ZERO), F.from_json(text, ddl))


def json_kind(v: Column, key: str) -> Column:
    """Variant type name of ``key`` in object ``v``; null when the key is absent."""
    return F.schema_of_variant(F.variant_get(v, f"$.{key}", "variant"))


def is_number_kind(kind: Column) -> Column:
    return kind.isin(*_NUMBER_KINDS) | kind.startswith("DECIMAL")


def _wrapped_parses(text: Column, v: Column) -> dict[str, Column]:
    """Two extra parses of a text that parsed, used by :func:`_one_json_value`.

    The parser stops after the first value.  Wrapped in an array, text after
    the value either breaks the parse or adds a second element, unless it
    starts by closing the array; wrapped as an object member, text that closes
    the array breaks the parse.  Both wrappers together leave no gap.
    """
    return {
        "_va": F.when(v.isNotNull(), F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))),
        "_vm": F.when(v.isNotNull(), F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))),
    }


def _one_json_value() -> Column:
    """True when the text holds exactly one JSON value and nothing after it."""
    as_array, as_member = F.col("_va"), F.col("_vm")
    return (
        as_array.isNotNull()
        & F.variant_get(as_array, "$[1]", "variant").isNull()
        & as_member.isNotNull()
    )


def _kind_col(name: str) -> str:
    return f"_k_{name}"


def with_payload(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_text`` (the payload as text), ``_v`` (its parsed variant) and the
    JSON kind of each known key, each computed once per row in its own step.

    Columns the status needs are computed in a projection of their own, so
    the status expression refers to them instead of repeating the parse."""
    text = F.col(value).cast("string")
    parsed = df.withColumn("_text", text).withColumn("_v", F.try_parse_json(F.col("_text")))
    extra = _wrapped_parses(F.col("_text"), F.col("_v"))
    extra.update({_kind_col(f.name): json_kind(F.col("_v"), f.name) for f in FIELDS})
    extra["_z"] = _signed_zero_parse(F.col("_text"))
    return parsed.withColumns(extra)


def status_of(value: str = "value") -> Column:
    """Status expression over a frame prepared by :func:`with_payload`."""
    raw, text, v = F.col(value), F.col("_text"), F.col("_v")
    kinds = {f.name: F.col(_kind_col(f.name)) for f in FIELDS}
    missing = None
    for name in REQUIRED:
        c = kinds[name].isNull()
        missing = c if missing is None else missing | c
    wrong = kinds["date"] != F.lit("STRING")
    for name in MEASURES:
        k = kinds[name]
        wrong = wrong | (k.isNotNull() & ~is_number_kind(k))
    date_text = F.variant_get(v, "$.date", "string")
    return (
        F.when(raw.isNull(), F.lit("null_payload"))
        .when(~F.is_valid_utf8(text), F.lit("bad_encoding"))
        .when(v.isNull() | ~_one_json_value(), F.lit("malformed_json"))
        .when(~text.rlike(r"^[ \t\r\n]*\{"), F.lit("not_object"))
        .when(missing, F.lit("missing_required"))
        .when(wrong, F.lit("wrong_type"))
        .when(parse_timestamp(date_text).isNull(), F.lit("bad_timestamp"))
        .otherwise(F.lit(ACCEPTED))
    )


def row_conforms(measures: tuple[str, ...] = MEASURES) -> Column:
    """True when a typed row can be sent as a message the schema accepts.

    The required fields must be present, and every present measure must be a
    finite number: JSON has no spelling for NaN or infinity.
    """
    ok = F.col("date").isNotNull()
    for name in REQUIRED[1:]:
        ok = ok & F.col(name).isNotNull()
    for name in measures:
        c = F.col(name).cast("double")
        ok = ok & (c.isNull() | (~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))))
    return ok


def encode_message(measures: tuple[str, ...] = MEASURES) -> Column:
    """JSON object text of a typed row: date as wire text and each present measure.

    ``to_json`` leaves out null fields, so absent measures are absent keys.
    """
    from ..functions.dates import format_timestamp

    return F.to_json(
        F.struct(format_timestamp(F.col("date")).alias("date"), *[F.col(m) for m in measures])
    )


def typed_fields(v: Column | None = None) -> list[Column]:
    """The thirteen observation columns of an accepted message.

    Numbers keep the value they were written with; ``weather_code`` rounds to
    the nearest integer; absent keys give null; extra keys are dropped.
    """
    v = F.col("_v") if v is None else v
    signed = F.col("_z")
    cols = [parse_timestamp(F.variant_get(v, "$.date", "string")).alias("date")]
    for f in FIELDS[1:]:
        num = F.try_variant_get(v, f"$.{f.name}", "double")
        if f.table_type == "int":
            cols.append(round_to_int(num).alias(f.name))
        else:
            cols.append(F.when(signed.isNotNull(), signed.getField(f.name)).otherwise(num).alias(f.name))
    return cols


def classify(df: DataFrame, value: str = "value") -> DataFrame:
    """Every input column plus ``status`` and ``_v``, still one row per record."""
    prepared = with_payload(spread(df), value)
    kinds = [_kind_col(f.name) for f in FIELDS]
    return prepared.withColumn("status", status_of(value)).drop(*kinds, "_va", "_vm")


_FIXED_WIDTH = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record identity; copies captured twice are identical.

    On a stream this is stateful deduplication by identity.  In batch, since
    copies agree in every column, variable-width columns join the grouping
    keys and fixed-width ones take ``first``, which keeps the aggregation
    hash-based (a ``first`` over strings would force a sort-based one) and
    leaves every value exactly as it was, -0.0 included.
    """
    if df.isStreaming:
        return df.dropDuplicates(list(RECORD_ID))
    fixed = [f.name for f in df.schema.fields
             if f.name not in RECORD_ID and isinstance(f.dataType, _FIXED_WIDTH)]
    if not fixed:
        return df.distinct()
    keys = [c for c in df.columns if c not in fixed]
    return df.groupBy(*keys).agg(*[F.first(c).alias(c) for c in fixed]).select(*df.columns)


# The jobs below collapse copies before they filter on status.  A filter on
# status placed under the collapse would be pushed into the parsing
# projection and repeat the parse once per reference.  The status therefore
# crosses the collapse as a small integer code aggregated with ``first``: it
# is not a grouping key, so a filter on it stays above the aggregate, and it
# is fixed-width, so the aggregate stays hash-based.  Columns a job does not
# keep are nulled first, so the shuffle carries only what survives.

_OUTCOMES = (ACCEPTED, *REASONS)


def status_code(status: Column) -> Column:
    """1 for accepted, 2.. for the reject reasons in check order."""
    return F.array_position(F.array(*[F.lit(o) for o in _OUTCOMES]), status).cast("tinyint")


def status_text(code: Column) -> Column:
    return F.element_at(F.array(*[F.lit(o) for o in _OUTCOMES]), code.cast("int"))


def parse_accepted(records: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Accepted distinct records as typed observations keyed by their record.

    Columns: topic, partition, offset, station_code, date, the twelve
    measures, then any ``carry`` columns of the record (such as its
    timestamp).  ``station_code`` is the message key decoded as UTF-8.
    """
    classified = classify(records)
    accepted = F.col("status") == ACCEPTED
    typed = classified.select(
        *RECORD_ID,
        status_code(F.col("status")).alias("_code"),
        F.when(accepted, F.col("key").cast("string")).alias("station_code"),
        *[F.when(accepted, c).alias(n) for c, n in zip(typed_fields(), [f.name for f in FIELDS])],
        *carry,
    )
    return (
        distinct_records(typed)
        .where(F.col("_code") == 1)
        .select(*RECORD_ID, "station_code", *[f.name for f in FIELDS], *carry)
    )


def record_status(records: DataFrame) -> DataFrame:
    """topic, partition, offset and status for each distinct record."""
    coded = classify(records).select(*RECORD_ID, status_code(F.col("status")).alias("_code"))
    return distinct_records(coded).select(*RECORD_ID, status_text(F.col("_code")).alias("status"))


def rejects(records: DataFrame) -> DataFrame:
    """Distinct rejected records: original bytes, reason and identity."""
    bad = F.col("status") != ACCEPTED
    marked = classify(records).select(
        F.when(bad, F.col("value")).alias("value"),
        status_code(F.col("status")).alias("_code"),
        *RECORD_ID,
    )
    return (
        distinct_records(marked)
        .where(F.col("_code") != 1)
        .select("value", status_text(F.col("_code")).alias("reason"), *RECORD_ID)
    )


def outcome_counts(records: DataFrame) -> DataFrame:
    """Distinct records per outcome (accepted or a reject reason)."""
    return (
        record_status(records)
        .groupBy(F.col("status").alias("outcome"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


# -- lenient parse of the CSV archive ---------------------------------------

def _archive_struct_ddl() -> str:
    return ", ".join(f"{f.name} variant" for f in FIELDS)


def with_archive_parse(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_a``, the lenient parse of the payload, and ``_ak_<field>``, each
    field's JSON kind, each in its own projection so neither is repeated."""
    text = F.make_valid_utf8(F.col(value).cast("string"))
    parsed = df.withColumn("_a", F.from_json(text, _archive_struct_ddl()))
    kinds = {f"_ak_{f.name}": F.schema_of_variant(F.col("_a").getField(f.name)) for f in FIELDS}
    kinds["_az"] = _signed_zero_parse(text)
    return parsed.withColumns(kinds)


def archive_fields() -> list[Column]:
    """The thirteen CSV-archive columns of any payload, valid or not.

    Over a frame prepared by :func:`with_archive_parse`.  The text (invalid
    bytes replaced) is parsed against the thirteen fields; a field of another
    JSON type than declared is null, ``date`` keeps its text (a numeric date
    its number's text), ``weather_code`` keeps the integer part of its number
    and a bare NaN parses as NaN.  A null, broken or non-object payload gives
    a row of nulls.  Keys match case-sensitively and the last of repeated
    keys wins.
    """
    cols = []
    for f in FIELDS:
        fv, kind = F.col("_a").getField(f.name), F.col(f"_ak_{f.name}")
        if f.name == "date":
            keep = (kind == F.lit("STRING")) | is_number_kind(kind)
            cols.append(F.when(keep, F.variant_get(fv, "$", "string")).alias("date"))
            continue
        num = F.when(is_number_kind(kind), F.variant_get(fv, "$", "double"))
        if f.table_type == "int":
            cols.append(truncate_to_int(num).alias(f.name))
            continue
        signed = F.col("_az")
        exact = F.when(signed.isNotNull() & is_number_kind(kind), signed.getField(f.name))
        cols.append(F.coalesce(exact, num).alias(f.name))
    return cols


def archive_rows(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns plus the thirteen CSV-archive columns of each record."""
    return with_archive_parse(records).select(*keep, *archive_fields())


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-bound per-row parsing at least one partition per core.

    A handful of input files yields fewer partitions than the cluster has
    cores; those are spread round-robin.  Inputs already split wider than
    the cluster pass through untouched, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
