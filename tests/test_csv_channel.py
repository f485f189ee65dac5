"""CSV channel: quoting, record numbers, the ledger and export round trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clickweave.schemas import CSV_COLUMNS
from clickweave.sinks import exports
from clickweave.sources import csv as csv_source

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 6, 1, tzinfo=UTC)

HEADER = ",".join(CSV_COLUMNS)
# Two made-up event files: one with LF and a quoted multi-line field, one with CRLF.
FILE_A = (HEADER + "\n"
          + '11111111-2222-4333-8444-555555555555,view,2026-05-13T19:36:15Z,,s-1,7,1.2.3.4,/a?x=1,,desktop,'
            'Mozilla,#b,div,"line one\nline ""two"", end","{""x"":3,""y"":4}"\n'
          + 'not-a-uuid,Click,13/05/2026 19:36:15,2026-05-13 19:36:16,s-2,8,1.2.3.5,/b,/a,mobile,UA,,,,\n')
FILE_B = HEADER + "\r\n" + ",login,junk,1778700976,s-3,9,ip,/c,,tablet,UA,,,,{}\r\n"


def listing(spark):
    rows = [("events_contract_v1_a.csv", '"e1"', FILE_A), ("events_contract_v1_b.csv", '"e2"', FILE_B),
            ("events_contract_v1_notes.txt", '"e3"', "ignore me"), ("archive/events_contract_v1_c.csv", '"e4"', FILE_B)]
    return spark.createDataFrame(rows, "object_key string, etag string, content string")


def ledger(spark, keys):
    return spark.createDataFrame([("s3", "events-landing", k, '"x"', AS_OF) for k in keys],
                                 "source string, bucket string, object_key string, etag string, ingested_at timestamp")


def test_discover_skips_loaded_and_non_csv(spark):
    led = ledger(spark, ["events_contract_v1_b.csv", "events_contract_v1_b.csv"]).unionByName(
        spark.createDataFrame([("s3", "other-bucket", "events_contract_v1_a.csv", '"x"', AS_OF)], ledger(spark, []).schema))
    new = csv_source.discover_new_files(listing(spark).select("object_key", "etag"), led)
    assert [r.object_key for r in new.collect()] == ["events_contract_v1_a.csv"]


def test_records_and_mapping(spark):
    records = csv_source.read_contract_csv(listing(spark).where(F.col("object_key").startswith("events")))
    raw = {(r.source_object, r.source_row_number): r for r in csv_source.csv_to_raw(records, "run-1", AS_OF).collect()}
    a0 = raw[("events_contract_v1_a.csv", 0)]
    assert a0.event_id == "11111111-2222-4333-8444-555555555555"
    assert a0.received_time == dt.datetime(2026, 6, 1, 0, 0)
    assert a0.props_json == '{"x":3,"y":4}'
    assert '"element_text":"line one\\nline \\"two\\", end"' in a0.raw_payload
    a1 = raw[("events_contract_v1_a.csv", 1)]
    assert a1.event_type == "Click" and a1.event_time == dt.datetime(2026, 5, 13, 19, 36, 15)
    assert a1.props_json == "{}" and a1.device_id == "mobile"
    assert a1.event_id != "not-a-uuid" and len(a1.event_id) == 36
    b0 = raw[("events_contract_v1_b.csv", 0)]
    assert b0.event_time == dt.datetime(2026, 6, 1) and b0.received_time == dt.datetime(2026, 5, 13, 19, 36, 16)
    assert b0.ingest_run_id == "run-1" and b0.source == "csv"


def test_export_round_trip(spark, tmp_path):
    raw = spark.createDataFrame(
        [("e1", dt.datetime(2026, 5, 1, 1, 2, 3, 456000), dt.datetime(2026, 5, 1, 1, 2, 4), "u,1", 's"1',
          "dev", " view", "/x\r\n/y", "", "UA", "ip", '{"element_id":"#b","x":1}')],
        "event_id string, event_time timestamp, received_time timestamp, user_id string, session_id string, "
        "device_id string, event_type string, page_url string, referrer string, user_agent string, ip string, "
        "props_json string")
    out = str(tmp_path / "export")
    exports.export_contract_csv(raw, out, rows_per_file=1)
    back = csv_source.read_contract_csv(csv_source.list_objects(spark, out).where(F.col("object_key").endswith(".csv")))
    r = back.collect()[0]
    assert (r.user_id, r.session_id, r.event_type, r.url, r.element_id) == ("u,1", 's"1', " view", "/x\r\n/y", "#b")
    assert r.created_at == "2026-05-01T01:02:03.456Z"
    assert r.referrer is None
