"""How the two searches for benchmark items share the work, and what they leave out."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from clickweave.llm import decontaminate


def test_prints_within_the_radius_share_a_key():
    rnd = random.Random(5)
    flips = np.array([0] + [sum(1 << 16 * b + bit for b in range(4)) for bit in range(16)], dtype=np.uint64)
    for _ in range(300):
        own = rnd.getrandbits(64)
        other = own
        for bit in rnd.sample(range(64), decontaminate.RADIUS):
            other ^= 1 << bit
        known = decontaminate.block_keys(np.array([own], dtype=np.uint64) ^ flips, 30)
        keys = decontaminate.block_keys(np.array([other], dtype=np.uint64), 30)
        assert np.isin(keys, known).any()
        assert not np.isin(decontaminate.block_keys(np.array([other], dtype=np.uint64), 31), known).any()


def test_window_prints_equal_a_plain_majority():
    hashes = np.random.default_rng(3).integers(0, 2**64, 40, dtype=np.uint64)
    for width in (1, 2, 7, 40):
        want = [sum(1 << b for b in range(64) if 2 * sum(int(h) >> b & 1 for h in hashes[at:at + width]) > width)
                for at in range(41 - width)]
        assert decontaminate.window_prints(hashes, width).tolist() == want


def test_prints_alone_find_exact_copies(spark, monkeypatch):
    rnd = random.Random(6)
    line = lambda n: " ".join(f"t{rnd.randrange(900)}" for _ in range(n))
    items = [line(n) for n in (12, 25, 40, 60)]
    docs = spark.createDataFrame([(i, f"{line(30)} {t} {line(9)}") for i, t in enumerate(items)], "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    monkeypatch.setattr(decontaminate, "proposed_by_shingle", lambda parts, rare: parts.limit(0).select(
        "part", F.lit(0).cast("long").alias("item_id"), F.lit(0).cast("long").alias("item")))
    got = decontaminate.find_benchmark_items(docs, bench).collect()
    assert sorted((r["doc_id"], r["item_id"], r["similarity"], r["first_word"]) for r in got) == [(i, i, 1.0, 30) for i in range(4)]


def test_a_phrase_of_many_items_proposes_none_of_them(spark):
    phrase = "which of the following is true about the "
    items = [(i, phrase + " ".join(f"w{i}x{k}" for k in range(20))) for i in range(50)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    wanted = decontaminate.item_shingles(bench.withColumn("item", F.col("item_id")), 5, 24)
    rare = decontaminate.rare_shingles(wanted, 0.8)
    assert rare.groupBy("hash").count().agg(F.max("count")).first()[0] == 1
    docs = spark.createDataFrame([(1, phrase * 40), (2, "so " + items[7][1])], "doc_id long, text string")
    assert [(r["doc_id"], r["item_id"]) for r in decontaminate.find_benchmark_items(docs, bench).collect()] == [(2, 7)]


def test_long_quotes_are_cut_without_losing_items(spark):
    rnd = random.Random(8)
    items = [" ".join(f"t{rnd.randrange(5000)}" for _ in range(rnd.randrange(6, 40))) for _ in range(120)]
    docs = spark.createDataFrame([(1, " ".join(items)), (2, " ".join(reversed(items)))], "doc_id long, text string")
    got = decontaminate.find_benchmark_items(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got if r["similarity"] == 1} == {(d, i) for d in (1, 2) for i in range(120)}
    places = {r["item_id"]: r["first_word"] for r in got if r["doc_id"] == 1}
    assert all(places[i] == sum(len(t.split()) for t in items[:i]) for i in range(120))


def test_shortest_quotes_are_found_everywhere_if_wanted(spark):
    docs = spark.createDataFrame([(1, "he said yes to that"), (2, "yes")], "doc_id long, text string")
    bench = spark.createDataFrame([(5, "Yes!")], "item_id long, text string")
    assert [r["doc_id"] for r in decontaminate.find_benchmark_items(docs, bench).collect()] == [2]
    found = decontaminate.find_benchmark_items(docs, bench, shortest_quote=0).collect()
    assert sorted((r["doc_id"], r["first_word"]) for r in found) == [(1, 2), (2, 0)]
