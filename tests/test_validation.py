"""Message validation, parsing and rejects against the plain-Python rules."""

import datetime as dt
import json
import math

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import message_rules as ref
from compare import odd_root
from stratus.operators import validation as val
from stratus.plans import messages

# Made-up observation messages for the test, each a variation of one base message.
BASE = '{"date": "2021-03-04 05:00:00", "temperature_2m": 1.5, "relative_humidity_2m": 80.0}'
CORPUS = [
    (BASE.encode(), "accepted"),
    (BASE[:-1].encode() + b', "weather_code": 3.0}', "accepted"),
    (BASE[:-1].encode() + b', "x": 1}', "accepted"),
    (b'{"date": "2021-03-04 05:00:00", "relative_humidity_2m": 80.0}', "missing_required"),
    (BASE[:-1].encode() + b', "rain": null}', "wrong_type"),
    (b'{"date": "2021-03-04 05:00:00", "temperature_2m": null, "relative_humidity_2m": 80.0}', "wrong_type"),
    (b'{"date": "2021-03-04 05:00:00", "temperature_2m": "12.5", "relative_humidity_2m": 80.0}', "wrong_type"),
    (BASE[:-1].encode() + b', "rain": true}', "wrong_type"),
    (BASE[:-1].encode() + b', "rain": NaN}', "malformed_json"),
    (b'{"date": 5, "temperature_2m": 1.5, "relative_humidity_2m": 80.0}', "wrong_type"),
    (b'{"date": "2021-03-04T05:00:00Z", "temperature_2m": 1.5, "relative_humidity_2m": 80.0}', "bad_timestamp"),
    (b'{"date": "2021-02-30 05:00:00", "temperature_2m": 1.5, "relative_humidity_2m": 80.0}', "bad_timestamp"),
    (b'{"date": "2021-3-4 5:0:0", "temperature_2m": 1.5, "relative_humidity_2m": 80.0}', "accepted"),
    (BASE[:-1].encode(), "malformed_json"),
    (b"[" + BASE.encode() + b"]", "not_object"),
    (None, "null_payload"),
    (b"\xff\xfe" + BASE.encode(), "bad_encoding"),
    (BASE.encode(), "accepted"),
    # Beyond the corpus: repeated keys, trailing text, key case, spacing, arrays.
    (b'{"date": "2021-03-04 05:00:00", "temperature_2m": 1.5, "temperature_2m": 2.5, "relative_humidity_2m": 80.0}', "malformed_json"),
    (BASE.encode() + b" x", "malformed_json"),
    (BASE.encode() + b"]", "malformed_json"),
    (BASE.encode() + b"}", "malformed_json"),
    (BASE.encode() + b', {"a": 1}', "malformed_json"),
    (b'{"date": "2021-03-04 05:00:00", "Temperature_2m": 1.5, "relative_humidity_2m": 80.0}', "missing_required"),
    (b'  \n{\n  "date": "2021-03-04 05:00:00",\n  "temperature_2m": 1.5,\n  "relative_humidity_2m": 80.0\n}\n ', "accepted"),
    (BASE[:-1].encode() + b', "cloud_cover": [1, 2]}', "wrong_type"),
    (BASE[:-1].encode() + b', "cloud_cover": {"a": 1}}', "wrong_type"),
    (b'{"date": "2021-03-04 05:00:00 ", "temperature_2m": 1.5, "relative_humidity_2m": 80.0}', "bad_timestamp"),
    (b'"just text"', "not_object"),
    (b"", "malformed_json"),
]


def _records(spark, values):
    rows = [(b"WXTEST", v, "obs", i % 3, 100 + i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint")


def test_corpus_statuses(spark):
    got = {r.offset: r.status for r in val.record_status(_records(spark, [v for v, _ in CORPUS])).collect()}
    assert [got[100 + i] for i in range(len(CORPUS))] == [s for _, s in CORPUS]
    assert [ref.status(v) for v, _ in CORPUS] == [s for _, s in CORPUS]


def test_corpus_parse_of_accepted(spark):
    df = val.parse_accepted(_records(spark, [v for v, _ in CORPUS]))
    rows = {r.offset: r for r in df.collect()}
    assert sorted(rows) == [100 + i for i, (_, s) in enumerate(CORPUS) if s == "accepted"]
    assert rows[101].weather_code == 3 and rows[101].temperature_2m == 1.5
    assert rows[112].date == dt.datetime(2021, 3, 4, 5)
    assert rows[100].rain is None and rows[100].station_code == "WXTEST"


def test_rejects_and_accepted_partition_the_input(spark):
    records = _records(spark, [v for v, _ in CORPUS])
    accepted = {r.offset for r in val.parse_accepted(records).collect()}
    rejected = {r.offset: (r.reason, r.value) for r in val.rejects(records).collect()}
    assert not accepted & set(rejected)
    assert accepted | set(rejected) == {100 + i for i in range(len(CORPUS))}
    assert rejected[115] == ("null_payload", None)
    assert bytes(rejected[116][1]) == CORPUS[16][0]


def test_negative_zero_keeps_its_sign(spark):
    # Made-up messages with a negative zero, written as a float and as an integer.
    msgs = [BASE[:-1].encode() + b', "rain": -0.0, "snowfall": -0}',
            BASE[:-1].encode() + b', "notes": "-0.0,", "rain": 0.0}']
    rows = sorted(val.parse_accepted(_records(spark, msgs)).collect(), key=lambda r: r.offset)
    assert math.copysign(1.0, rows[0].rain) == -1.0 and math.copysign(1.0, rows[0].snowfall) == 1.0
    assert math.copysign(1.0, rows[1].rain) == 1.0
    arch = sorted(val.archive_rows(_records(spark, msgs), ("offset",)).collect(), key=lambda r: r.offset)
    assert math.copysign(1.0, arch[0].rain) == -1.0


def test_archive_fields_parse_leniently(spark):
    from stratus.schema import FIELDS

    df = val.archive_rows(_records(spark, [v for v, _ in CORPUS]), ("offset",))
    rows = {r.offset: r for r in df.collect()}
    assert rows[101].weather_code == 3
    assert rows[106].temperature_2m is None
    assert rows[107].rain is None
    assert math.isnan(rows[108].rain)
    assert rows[109].date == "5"
    assert rows[110].date == "2021-03-04T05:00:00Z"
    for off in (113, 114, 115, 116):
        assert all(rows[off][f.name] is None for f in FIELDS)
    assert rows[118].temperature_2m == 2.5
    assert rows[123].temperature_2m is None


def _check_tables(spark, root):
    rows = pq.read_table(f"{root}/topic_records.parquet").to_pylist()
    expected = {(r["topic"], r["partition"], r["offset"]): ref.status(r["value"]) for r in rows}
    got = {(r.topic, r.partition, r.offset): r.status
           for r in messages.message_validation(spark, root).collect()}
    assert got == expected
    values = {(r["topic"], r["partition"], r["offset"]): r["value"] for r in rows}
    parsed = messages.parse_accepted_messages(spark, root).collect()
    assert len(parsed) == sum(1 for s in expected.values() if s == "accepted")
    for r in parsed:
        want = ref.parsed(values[(r.topic, r.partition, r.offset)])
        for k, v in want.items():
            assert r[k] == v, (k, r[k], v)


def test_validation_matches_rules_on_tables(spark, sf001):
    _check_tables(spark, sf001)


def test_validation_matches_rules_on_odd_tables(spark):
    root = odd_root()
    if root is None:
        pytest.skip("no odd tables")
    _check_tables(spark, root)


def test_ingest_metrics_add_up(spark, sf001):
    got = {r.outcome: r.records for r in messages.ingest_metrics(spark, sf001).collect()}
    rows = pq.read_table(f"{sf001}/topic_records.parquet").to_pylist()
    distinct = {(r["topic"], r["partition"], r["offset"]) for r in rows}
    assert sum(got.values()) == len(distinct)


def test_daily_mean_from_messages_by_brute_force(spark, sf001):
    rows = pq.read_table(f"{sf001}/topic_records.parquet").to_pylist()
    seen, days = set(), {}
    for r in rows:
        rid = (r["topic"], r["partition"], r["offset"])
        if rid in seen or ref.status(r["value"]) != "accepted":
            continue
        seen.add(rid)
        p = ref.parsed(r["value"])
        d = days.setdefault(p["date"].date(), [])
        d.append(p["temperature_2m"])
    got = {r.day: (r.doc_count, r.avg_temperature)
           for r in messages.daily_mean_from_messages(spark, sf001).collect()}
    lo, hi = min(days), max(days)
    assert len(got) == (hi - lo).days + 1
    for day, (n, avg) in got.items():
        temps = days.get(day, [])
        assert n == len(temps)
        if temps:
            assert math.isclose(avg, sum(temps) / len(temps), rel_tol=1e-12)
        else:
            assert avg is None


def test_infer_schema_by_brute_force(spark, sf001):
    rows = pq.read_table(f"{sf001}/topic_records.parquet").to_pylist()
    seen, fields = set(), {}
    for r in rows:
        rid = (r["topic"], r["partition"], r["offset"])
        if rid in seen:
            continue
        seen.add(rid)
        early, obj = ref.load_object(r["value"])
        if obj is None:
            continue
        for k, v in obj.items():
            f = fields.setdefault(k, {"records": 0, "nulls": 0, "kinds": set()})
            f["records"] += 1
            if v is None:
                f["nulls"] += 1
                continue
            kind = ("boolean" if isinstance(v, bool) else "double" if ref.is_number(v)
                    else "array" if isinstance(v, list) else "struct" if isinstance(v, dict)
                    else "string")
            f["kinds"].add(kind)
    got = {r.field: (r.type, r.records, r.nulls) for r in messages.infer_schema(spark, sf001).collect()}
    want = {}
    for k, f in fields.items():
        t = "void" if not f["kinds"] else next(iter(f["kinds"])) if len(f["kinds"]) == 1 else "string"
        want[k] = (t, f["records"], f["nulls"])
    assert got == want


_number = st.one_of(st.integers(-10**6, 10**6), st.floats(allow_nan=False, allow_infinity=False, width=32))
_value = st.one_of(_number, st.none(), st.booleans(), st.text(max_size=5), st.lists(st.integers(), max_size=2))
_date = st.one_of(
    st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2030, 1, 1)).map(
        lambda d: d.strftime("%Y-%m-%d %H:%M:%S")),
    st.sampled_from(["2021-3-4 5:0:0", "2021-02-30 01:00:00", "2021-03-04T05:00:00Z", "x"]),
    _number,
)


@st.composite
def _message(draw):
    obj = {}
    if draw(st.booleans()) or draw(st.booleans()):
        obj["date"] = draw(_date)
    for k in ref.MEASURES:
        if draw(st.integers(0, 4)) > 0:
            obj[k] = draw(_number) if draw(st.integers(0, 9)) > 0 else draw(_value)
    text = json.dumps(obj)
    cut = draw(st.integers(0, 20))
    if cut == 0:
        text = text[:-1]
    elif cut == 1:
        text = "[" + text + "]"
    return text.encode()


@settings(max_examples=4, deadline=None,
          suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large,
                                 HealthCheck.filter_too_much])
@given(st.lists(_message(), min_size=20, max_size=60))
def test_status_matches_rules_on_generated_messages(spark, msgs):
    got = {r.offset: r.status for r in val.record_status(_records(spark, msgs)).collect()}
    assert [got[100 + i] for i in range(len(msgs))] == [ref.status(m) for m in msgs]


def test_arrival_lateness_by_brute_force(spark, sf001):
    from stratus.plans import reports

    rows = pq.read_table(f"{sf001}/topic_records.parquet").to_pylist()
    seen, days = set(), {}
    for r in rows:
        rid = (r["topic"], r["partition"], r["offset"])
        if rid in seen or ref.status(r["value"]) != "accepted":
            continue
        seen.add(rid)
        observed = ref.parsed(r["value"])["date"]
        sent = r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        late = int((sent.replace(microsecond=0) - observed).total_seconds())
        days.setdefault(observed.date(), []).append(late)
    got = {r.day: (r.records, r.late, r.very_late, r.max_lateness_hours)
           for r in reports.arrival_lateness(spark, sf001).collect()}
    want = {d: (len(v), sum(x > 3600 for x in v), sum(x > 30 * 86400 for x in v), max(v) / 3600)
            for d, v in days.items()}
    assert got == want


def _lenient(value):
    """Plain-Python lenient parse: any JSON object, last repeated key wins, NaN allowed."""
    names = ["date", *ref.MEASURES]
    if value is None:
        return tuple([None] * len(names))
    try:
        obj = json.loads(bytes(value).decode("utf-8", errors="replace"))
    except ValueError:
        return tuple([None] * len(names))
    if not isinstance(obj, dict):
        return tuple([None] * len(names))
    out = []
    d = obj.get("date")
    out.append(d if isinstance(d, str) else (json.dumps(d) if ref.is_number(d) else None))
    for m in ref.MEASURES:
        x = obj.get(m)
        if not ref.is_number(x):
            out.append(None)
        elif m == "weather_code":
            out.append(int(x) if math.isfinite(x) and abs(x) < 2**31 else None)
        else:
            out.append(float(x))
    return tuple(out)


def test_csv_archive_parse_matches_lenient_rules(spark, sf001):
    from stratus.plans import ingest

    rows = pq.read_table(f"{sf001}/topic_records.parquet").to_pylist()
    seen, want = set(), []
    for r in rows:
        rid = (r["topic"], r["partition"], r["offset"])
        if rid not in seen:
            seen.add(rid)
            want.append(_lenient(r["value"]))
    got = [tuple(r) for r in ingest.topic_to_csv_archive(spark, sf001).collect()]

    def key(t):
        return repr(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in t))

    assert sorted(map(key, got)) == sorted(map(key, want))
