"""Widely copied texts, hubs and long lists: work on them is split, or grows with their length. All texts are made up."""

from __future__ import annotations

import hashlib
import time

import pytest

from clickweave.llm import components, exact_dedup, secret_scan

SMALL = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
         "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
         "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.adaptive.coalescePartitions.enabled": "false",
         "spark.sql.files.maxPartitionBytes": "32k", "spark.sql.files.openCostInBytes": "1k"}


@pytest.fixture
def small_partitions(spark):
    before = {name: spark.conf.get(name, None) for name in SMALL}
    for name, value in SMALL.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def final_plan(frame) -> str:
    frame.collect()
    return frame._jdf.queryExecution().executedPlan().toString()


def test_a_widely_copied_text_is_split(spark, small_partitions):
    rows = [(i, "copied everywhere" if i % 3 else hashlib.sha256(str(i).encode()).hexdigest()) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(16)
    found = exact_dedup.deduplicate(docs)
    assert "skew=true" in final_plan(found)
    assert found.where("kept").count() == 2001 and found.where("group_size = 4000").select("keep_id").distinct().collect() == [(5999,)]


def test_a_hub_is_labelled_whole(spark):
    edges = spark.createDataFrame([(5, i) for i in range(6, 3000)] + [(1, 2999), (3001, 3002)], "a long, b long")
    found = {r["node"]: r["component"] for r in components.connected_components(edges, "a", "b").collect()}
    assert found == {1: 1, 5: 1, 3001: 3001, 3002: 3001} | {i: 1 for i in range(6, 3000)}


def test_a_long_list_of_checksums_takes_little_time(spark):
    lines = [f"{hashlib.sha256(str(i).encode()).hexdigest()}  file-{i}" for i in range(60_000)]
    docs = spark.createDataFrame([(1, "\n".join(lines), "o")], "doc_id long, text string, source string")
    begin = time.time()
    row = secret_scan.scan_secrets(docs, "doc_id", "source").first()
    assert row["n_hex"] == 60_000 and time.time() - begin < 60
    ends = [len(lines[0]) + 1, len(lines[0]) + 65]
    assert row["spans"].startswith(f"hex:0:64,hex:{ends[0]}:{ends[1]},")
