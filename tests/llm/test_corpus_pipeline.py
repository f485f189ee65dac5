"""Stages of the corpus pipeline on documents whose ids are missing or repeated.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random

import corpus_pipeline


def line(seed: int, n: int = 60) -> str:
    rnd = random.Random(seed)
    return " ".join(f"w{rnd.randrange(500)}" for _ in range(n))


def texts(frame) -> list[str]:
    return sorted(r["text"] for r in frame.collect())


def test_near_copies_go_by_row_not_by_id(spark):
    first, second, third = line(1, 400), line(2, 400), line(3, 400)
    rows = [(1, first), (None, first + " "), (5, second), (5, third), (4, third + "\n"), (None, line(4)), (None, line(4) + " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.without_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert [t.strip() for t in texts(kept)] == sorted([first, second, third, line(4)])
    assert {(1, first), (5, second), (4, third + "\n")} <= {tuple(r) for r in kept.collect()}


def test_benchmark_passages_go_by_row_not_by_id(spark, tmp_path):
    item = line(9, 20)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, f"{line(1)} {item}"), (None, line(2)), (7, f"{item} {line(3)}"), (7, line(4)), (8, line(5))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and texts(kept) == sorted([line(2), line(4), line(5)])


def test_all_stages_keep_clashing_columns(spark, tmp_path):
    spark.createDataFrame([(1, line(9, 20))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    english = ["the cat sat on the mat and the dog lay by the door", "this is the house that the man built for the family"]
    rows = [(i, text, "en", f"src{i}", "here", "0.5", "abc") for i, text in enumerate(
        [*english, english[0], english[1] + " ", f"{english[0]} {line(9, 20)}", None, "12 34"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, place string, score string, digest string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    made = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["place"]) for r in made] == [(1, "here"), (2, "here")]
    assert all(r["restored"] and r["n_pieces"] > 5 for r in made)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
