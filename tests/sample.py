"""Small event tables built by the tests.

The sample day is made up for the tests: four visitors of a cookery site, five sessions.
The expected figures were counted by hand.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from clickweave.schemas import RAW_COLUMNS, RAW_SCHEMA

UTC = dt.timezone.utc
DESKTOP = "Mozilla/5.0 (X11; Linux x86_64; rv:128.0) Gecko/20100101 Firefox/128.0"
TABLET = "Mozilla/5.0 (iPad; CPU OS 18_1 like Mac OS X) AppleWebKit/605.1.15 Version/18.1 Safari/605.1.15"
PHONE = "Mozilla/5.0 (Android 15; Mobile; rv:131.0) Gecko/131.0 Firefox/131.0"

SAMPLE_EVENTS = [
    ("08:12:00", "71", "ana-1", "login", "/account", "", 40, 60, TABLET),
    ("08:12:20", "71", "ana-1", "view", "/recipes", "", 0, 0, TABLET),
    ("08:13:05", "71", "ana-1", "view", "/recipes?diet=vegan", "/recipes", 0, 0, TABLET),
    ("08:14:10", "71", "ana-1", "click", "/recipes?diet=vegan", "/recipes", 310, 95, TABLET),
    ("08:16:40", "71", "ana-1", "view", "/recipes/lentil-soup", "/recipes?diet=vegan", 0, 0, TABLET),
    ("08:20:00", "71", "ana-1", "click", "/recipes/lentil-soup", "/recipes?diet=vegan", 75, 820, TABLET),
    ("19:45:30", "85", "ben-1", "view", "/offers", "https://mail.example/spring", 0, 0, DESKTOP),
    ("19:46:00", "85", "ben-1", "click", "/offers", "https://mail.example/spring", 75, 849, DESKTOP),
    ("19:50:30", "85", "ben-1", "purchase", "/basket/done", "/basket", 12, 700, DESKTOP),
    ("21:05:00", "71", "ana-2", "view", "/recipes", "", 0, 0, TABLET),
    ("22:00:00", "93", "cleo-1", "signup", "/join", "https://mail.example/spring", 5, 5, PHONE),
    ("22:01:00", "93", "cleo-1", "view", "/offers", "/join", 0, 0, PHONE),
    ("23:30:00", "104", "dan-1", "view", "/offers", "", 0, 0, DESKTOP),
]

SAMPLE_DAY = dt.date(2026, 3, 3)
SAMPLE_AS_OF = dt.datetime(2026, 3, 4, 0, 0, tzinfo=UTC)


def raw_row(n: int, t: dt.datetime, user: str, session: str, etype: str, url: str, ref: str,
            props: str = "{}", agent: str = DESKTOP, source: str = "http", received: dt.datetime | None = None,
            **overrides) -> dict:
    row = {
        "event_id": f"00000000-0000-4000-8000-{n:012d}", "event_time": t, "received_time": received or t,
        "user_id": user, "session_id": session, "device_id": "unknown", "event_type": etype, "page_url": url,
        "referrer": ref, "user_agent": agent, "ip": "10.0.0.1", "props_json": props, "source": source,
        "source_topic": "", "source_partition": -1, "source_offset": -1, "source_object": "",
        "source_row_number": 0, "raw_payload": "{}", "ingest_run_id": "",
    }
    row.update(overrides)
    return row


def sample_rows() -> list[dict]:
    rows = []
    for i, (clock, user, session, kind, url, referrer, x, y, agent) in enumerate(SAMPLE_EVENTS):
        time = dt.datetime.combine(SAMPLE_DAY, dt.time.fromisoformat(clock), UTC)
        props = json.dumps({"event_title": kind, "element_id": f"part-{i}", "x": x, "y": y})
        rows.append(raw_row(i + 1, time, user, session, kind, url, referrer, props, agent))
    return rows


def raw_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[c] for c in RAW_COLUMNS) for r in rows], RAW_SCHEMA)

