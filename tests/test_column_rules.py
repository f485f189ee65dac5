"""Column-level rules: time parsing, typed properties, rounding, device classes, durations."""

from __future__ import annotations

import datetime as dt

import pytest
from clickweave.functions import columns
from clickweave.operators import dashboards, marts, prepare, quality, validate
from clickweave.sources import kafka
from tests.sample import SAMPLE_AS_OF, raw_frame, raw_row

UTC = dt.timezone.utc


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


@pytest.mark.parametrize("text,expected", [
    ("2026-02-02T13:19:00.723Z", dt.datetime(2026, 2, 2, 13, 19, 0, 723000)),
    ("2026-02-10T00:55:06Z", dt.datetime(2026, 2, 10, 0, 55, 6)),
    ("2026-02-13 21:17:51", dt.datetime(2026, 2, 13, 21, 17, 51)),
    ("1770964607", dt.datetime(2026, 2, 13, 6, 36, 47)),
    ("04/02/2026 18:21:47", dt.datetime(2026, 2, 4, 18, 21, 47)),
    ("2026-02-02T15:19:00.723456+02:00", dt.datetime(2026, 2, 2, 13, 19, 0, 723000)),
    ("not-a-time", None), ("", None), ("2026", dt.datetime(1970, 1, 1, 0, 33, 46)),
])
def test_time_parsing(spark, text, expected):
    got = one_col(spark, [text]).select(columns.parse_event_time("v").alias("t")).first().t
    assert got == expected


@pytest.mark.parametrize("props,x", [
    ('{"x": 7}', 7), ('{"x": "7"}', 7), ('{"x": 1.9}', 1), ('{"x": -1.9}', -1), ('{"x": "1.9"}', 1),
    ('{"x": 99999999999}', 0), ('{"x": null}', 0), ('{"x": "abc"}', 0), ('{"x": true}', 0),
    ('[{"x": 5}]', 0), ('{"x": 5', 0), ('{}', 0), ('{"x": {"a": 1}}', 0),
])
def test_props_coordinates(spark, props, x):
    df = prepare.extract_props(one_col(spark, [props], "props_json string"))
    assert df.first().props_x == x


def test_props_text_fields_only_take_strings(spark):
    df = prepare.extract_props(one_col(spark, ['{"event_title": 7, "element_id": "#b"}', "not json"],
                                       "props_json string"))
    rows = df.collect()
    assert (rows[0].props_event_title, rows[0].props_element_id) == ("", "#b")
    assert (rows[1].props_event_title, rows[1].props_element_id, rows[1].props_y) == ("", "", 0)


def test_percent_rounds_half_to_even(spark):
    # 1 of 800 rows is 0.125 %: half to even gives 0.12 (half up would give 0.13).
    rows = [raw_row(i, dt.datetime(2026, 1, 15, 10, tzinfo=UTC), "u", "s", "view" if i else "click", "/", "")
            for i in range(800)]
    prep = prepare.prepare_events(validate.valid_events(raw_frame(spark, rows)), SAMPLE_AS_OF)
    shares = {r.event_type: r.percent for r in quality.event_type_share(prep).collect()}
    assert shares == {"view": 99.88, "click": 0.12}


def test_device_classes(spark):
    agents = ["Mozilla/5.0 (iPad; CPU OS 18_1) Mobile/15E148", "Mozilla/5.0 (Linux; Android 14; Tablet)",
              "Mozilla/5.0 (Linux; Android 14; Pixel)", "Mozilla/5.0 (iPad; CPU OS 18_1)", "", "Mobile"]
    got = [r.c for r in one_col(spark, agents, "user_agent string").select(columns.device_class().alias("c")).collect()]
    assert got == ["Mobile", "Tablet", "Mobile", "Tablet", "Desktop", "Mobile"]


def test_duration_counts_whole_second_boundaries(spark):
    t = dt.datetime(2026, 1, 15, 10, 0, 0, 900000, tzinfo=UTC)
    rows = [raw_row(1, t, "u", "s", "view", "/", ""), raw_row(2, t + dt.timedelta(milliseconds=200), "u", "s", "view", "/", "")]
    prep = prepare.prepare_events(validate.valid_events(raw_frame(spark, rows)), SAMPLE_AS_OF)
    assert marts.session_facts(prep).first().duration == 1


def test_days_with_only_invalid_rows_have_no_kpi_row(spark):
    rows = [raw_row(1, dt.datetime(2026, 1, 14, 9, tzinfo=UTC), "", "s", "view", "/", ""),
            raw_row(2, dt.datetime(2026, 1, 15, 9, tzinfo=UTC), "u", "s", "view", "/", ""),
            raw_row(3, dt.datetime(2026, 1, 15, 9, tzinfo=UTC), "u", "s", "hover", "/", "")]
    raw = raw_frame(spark, rows)
    prep = prepare.prepare_events(validate.valid_events(raw), SAMPLE_AS_OF)
    kpi = marts.kpi_daily(prep, validate.invalid_events(raw), dt.date(2026, 1, 1), dt.date(2026, 1, 31)).collect()
    assert [(r.day, r.events, r.invalid_events, r.invalid_share) for r in kpi] == [(dt.date(2026, 1, 15), 1, 1, 0.5)]


def test_error_messages_list_every_reason(spark):
    rows = [raw_row(1, dt.datetime(2026, 1, 15, tzinfo=UTC), "", "", "Click", "", "")]
    msg = validate.invalid_events(raw_frame(spark, rows)).first().error_message
    assert msg == "missing_user_id; missing_session_id; missing_page_url; bad_event_type; "


def test_stream_payload_fallback_flag(spark):
    msg = '{"type": "view", "url": "/", "payload": {"x": 1}}'
    frame = spark.createDataFrame([(msg, "t", 0, 1, dt.datetime(2026, 1, 15, tzinfo=UTC))],
                                  "value string, topic string, partition int, offset long, timestamp timestamp")
    assert kafka.kafka_to_raw(frame).first().props_json == '{"x":1}'
    assert kafka.kafka_to_raw(frame, payload_fallback=False).first().props_json == "{}"


def test_literal_weekly_users_equal_daily_users(spark):
    rows = [raw_row(i, dt.datetime(2026, 1, d, 12, tzinfo=UTC), u, "s", "view", "/", "")
            for i, (d, u) in enumerate([(10, "a"), (12, "b"), (14, "c")])]
    prep = prepare.prepare_events(validate.valid_events(raw_frame(spark, rows)), SAMPLE_AS_OF)
    literal = {r.day.day: r.wau for r in dashboards.wau(prep, dt.date(2026, 1, 16), rolling=False).collect()}
    rolling = {r.day.day: r.wau for r in dashboards.wau(prep, dt.date(2026, 1, 16)).collect()}
    assert literal == {10: 1, 12: 1, 14: 1}
    assert rolling == {10: 1, 12: 2, 14: 3}
