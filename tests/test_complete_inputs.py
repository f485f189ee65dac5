"""Whole inputs: nothing is cut, capped or accepted in part. The rows are made up for the tests."""

from __future__ import annotations

import json

import pytest

from clickweave.functions.columns import parse_whole_json, props_fields
from clickweave.sinks.exports import batch_messages
from clickweave.sources.csv import read_contract_csv
from clickweave.sources.kafka import kafka_to_raw

EVENT = json.dumps({"event_type": "view", "page_url": "/", "session_id": "s", "created_at": "2026-03-03T10:00:00Z",
                    "user_agent": "a", "ip": "10.0.0.1", "device_type": "desktop", "payload": {"x": 1}})


def test_stream_message_must_be_one_json_object(spark):
    values = ['{"type":"view"}', '{"type":"view"} junk', '{"type":"view"}{"type":"view"}', '[{"type":"view"}]', "junk"]
    rows = spark.createDataFrame([(v, "t", 0, i) for i, v in enumerate(values)], "value string, topic string, partition int, offset long")
    got = kafka_to_raw(rows.selectExpr("*", "timestamp'2026-03-03 10:00:00' AS timestamp"))
    assert [r.source_offset for r in got.collect()] == [0]


@pytest.mark.parametrize(("props", "x"), [
    ('{"x":5}', 5), ('{"x":"7.9"}', 7), ('{"x":5} junk', 0), ('{"x":5}{"x":6}', 0), ('{"x":"7d"}', 0), ('{"x":"7f"}', 0),
    ('{"x":5,"x":6}', 6), ('{"x":-2.5e0}', -2), ('[{"x":5}]', 0), ("", 0)])
def test_properties(spark, props, x):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    frame = spark.createDataFrame([(props,)], "props_json string")
    assert frame.select(props_fields()["props_x"]).first()[0] == x
    assert frame.where(parse_whole_json(frame["props_json"]).isNull()).count() == (props in ("", '{"x":5} junk', '{"x":5}{"x":6}'))


def test_csv_columns_by_name_long_fields_and_loose_commas(spark):
    long = "y" * 1_000_000
    content = f'event_type,event_id,payload_json\nview,one,"{long}"\nclick,two,a,b\nlogin\n'
    files = spark.createDataFrame([("f.csv", content)], "object_key string, content string")
    got = [(r.source_row_number, r.event_id, r.event_type, r.payload_json, r.user_id) for r in read_contract_csv(files).collect()]
    assert got == [(0, "one", "view", long, None), (1, "two", "click", "a,b", None), (2, None, "login", None, None)]


def test_message_arrays_hold_every_message_with_many_partitions(spark):
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    messages = spark.range(5000).selectExpr("lpad(id % 4000, 6, '0') AS event_id", "concat('{\"n\":', id, '}') AS message")
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        arrays = [json.loads(r.body) for r in batch_messages(messages, 70).orderBy("batch").collect()]
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert sorted(m["n"] for a in arrays for m in a) == list(range(5000))
    assert {len(a) for a in arrays[:-1]} == {70}
