"""Decoding, routing and encoding of reading messages."""

from __future__ import annotations

import json

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadpulse import functions as RF
from roadpulse.operators import routing as RT
from roadpulse.schema import MESSAGE_SCHEMA, READING_FIELDS

GOOD = {
    "sensor_id": "S1",
    "road_id": "R1",
    "road_type": "avenue",
    "zone": "Z1",
    "vehicle_count": 40,
    "average_speed": 20.5,
    "occupancy_rate": 60,
    "event_time": "2024-03-04T07:00:00",
}


def _with(**changes):
    msg = dict(GOOD)
    for k, v in changes.items():
        if v is _DROP:
            msg.pop(k)
        else:
            msg[k] = v
    return json.dumps(msg).encode()


_DROP = object()

# Each message is a valid reading with one change, made up for the tests.
BAD_INPUT = [
    (b'{"sensor_id": "S1", "road_id":', "not_json_object"),
    (b'{"zone": "Z1", "event_time": "2024-03-04T07:00:00", "x": "\xff\xfe"}', "not_json_object"),
    (b"[1]", "not_json_object"),
    (b"null", "not_json_object"),
    (b"42", "not_json_object"),
    (b'"reading"', "not_json_object"),
    (b"", "not_json_object"),
    (None, "not_json_object"),
    (_with(event_time=_DROP), "bad_event_time"),
    (_with(event_time=None), "bad_event_time"),
    (_with(event_time="nope"), "bad_event_time"),
    (_with(event_time="2024"), "bad_event_time"),
    (_with(event_time="2024-02-30T00:00:00"), "bad_event_time"),
    (_with(event_time=""), "bad_event_time"),
    (_with(event_time=20240304), "bad_event_time"),
    (_with(zone=_DROP), "missing_zone"),
    (_with(zone=None), None),
    (_with(zone="a/b"), None),
    (_with(event_time="2024-03-04T07:00:00Z"), None),
    (_with(event_time="2024-01-01T23:30:00-05:00"), None),
    (_with(firmware="1.2"), None),
    (_with(vehicle_count=12.5), None),
    (_with(vehicle_count="12"), None),
    (json.dumps(GOOD, indent=2).encode(), None),
    (_with(zone="Château Hill"), None),
]


def messages(spark, values):
    rows = [(i % 3, i, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_each_bad_message_gets_its_reason(spark):
    df = messages(spark, [v for v, _ in BAD_INPUT])
    got = {r.kafka_offset: r.reason for r in RT.split_routable(df).collect()}
    assert [got[i] for i in range(len(BAD_INPUT))] == [want for _, want in BAD_INPUT]


def test_accepted_plus_rejected_is_the_input(spark):
    accepted, rejected = RT.accepted_and_rejected(messages(spark, [v for v, _ in BAD_INPUT]))
    assert accepted.count() + rejected.count() == len(BAD_INPUT)


def test_routing_keys_come_from_the_message(spark):
    df = messages(spark, [_with(event_time="2024-01-01T23:30:00-05:00", zone="a/b"), _with(zone=None)])
    got = [(str(r.date), r.zone) for r in RT.with_routing_keys(df).orderBy("kafka_offset").collect()]
    assert got == [("2024-01-01", "a/b"), ("2024-03-04", None)]


def test_decode_marks_mistyped_fields_and_keeps_the_rest(spark):
    values = [_with(), _with(vehicle_count=12.5), _with(vehicle_count="12"), _with(average_speed=60),
              _with(extra=1), b"[1]", _with(vehicle_count=2**40)]
    got = RT.decode_readings(messages(spark, values)).orderBy("kafka_offset").collect()
    assert [r.corrupt for r in got] == [False, True, True, False, False, True, True]
    assert got[1].vehicle_count is None and got[1].occupancy_rate == 60
    assert got[3].average_speed == 60.0
    assert all(getattr(got[5], f) is None for f in READING_FIELDS)


def test_one_line_keeps_the_json_value(spark):
    routed = RT.route(messages(spark, [json.dumps(GOOD, indent=2).encode()])).first()
    assert "\n" not in routed.line
    assert json.loads(routed.line) == GOOD


_text = st.one_of(st.none(), st.text(max_size=12))
_reading = st.tuples(
    _text, _text, _text, _text,
    st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
    st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64)),
    st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
    _text,
)


def test_message_edges(spark):
    # Made-up messages: text after the object, surrounding white space, a
    # numeric zone, and a count beyond the int range.
    values = [
        b'{"zone": "Z1", "event_time": "2024-03-04T07:00:00"} trailing',
        b'  \n{"zone": "Z1", "event_time": "2024-03-04T07:00:00"}\r\n ',
        b'{"zone": 5, "event_time": "2024-03-04T07:00:00"}',
        b'{"zone": "Z1", "event_time": "2024-03-04T07:00:00", "vehicle_count": 3000000000}',
        b'{"zone": "Z1", "event_time": "2024-03-04T07:00:00"},"end of message"] x',
    ]
    df = messages(spark, values)
    reasons = [r.reason for r in RT.split_routable(df).orderBy("kafka_offset").collect()]
    assert reasons == ["not_json_object", None, None, None, "not_json_object"]
    keys = RT.with_routing_keys(df).orderBy("kafka_offset").collect()
    assert keys[2].zone == "5"
    decoded = RT.decode_readings(df).orderBy("kafka_offset").collect()
    assert decoded[2].zone is None and decoded[2].corrupt
    assert decoded[3].vehicle_count is None and decoded[3].corrupt
    assert decoded[1].zone == "Z1" and not decoded[1].corrupt


def test_fields_come_from_one_walk_over_the_message(spark):
    decoded = RT.decode_readings(messages(spark, [json.dumps(GOOD).encode()]))
    plan = decoded._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
    assert "$[0]" not in plan  # no field is looked up on its own


# JSON values of every kind, and lines that are not one object, made up for the tests.
ODD_VALUES = [
    '"a"', '""', '"12"', '"true"', '"[x"', '"NaN"', "5", "-1.50", "3.0", "1e3", "99999999999", "9" * 30,
    "true", "null", '{"a": 1}', "[1]", '{"a": 1, "a": 2}',
]
ODD_LINES = [
    "", "{}", "[]", "null", "5", '[{"zone": "a"}]', ' \t{"zone": "a"} ', '{"zone": "a"} x', '{"zone": "a"',
    '{"zone": "a"}{"zone": "b"}', '{"zone": "a"},{"zone": "b"}', '{"zone": "a", "zone": "b"}',
    "{'zone': 'a'}", '{"zone": NaN}', '{"Zone": "a"}',
]


def test_lines_are_read_like_messages(spark):
    lines = [json.dumps(GOOD), *ODD_LINES]
    lines += ["{" + ", ".join(f'"{f}": {v}' for f in READING_FIELDS) + "}" for v in ODD_VALUES]
    df = spark.createDataFrame([(line,) for line in lines], "value string")
    parsed = df.select("value", RF.parse_line("value").alias("line"), RF.parse_document("value").alias("doc"))
    rows = parsed.select(
        "value",
        F.struct(*[RF.line_member(F.col("line"), "value", f).alias(f) for f in READING_FIELDS]).alias("fast"),
        RF.decoded_fields(F.col("doc"))[0].alias("full"),
    ).collect()
    assert len(rows) == len(lines)
    assert [(r.value, r.fast) for r in rows] == [(r.value, r.full) for r in rows]
    assert rows[0].fast.asDict() == GOOD
