"""The factorisation machine: its sums, what it learns, and odd inputs. All texts are made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from clickweave.llm import quality_model


def some_texts(n: int, seed: int) -> list[tuple[int, str, int]]:
    """Good texts, and bad ones that shout, list numbers or repeat themselves; their words are mostly new."""
    rnd, rows = random.Random(seed), []
    for i in range(n):
        words = ["".join(rnd.choice("abcdefghilmnoprst") for _ in range(rnd.randrange(2, 9))) for _ in range(rnd.randrange(20, 80))]
        fault = rnd.choice([None, None, str.upper, lambda w: f"{w}$%{rnd.randrange(99)}", lambda w: words[0]])
        rows.append((i, " ".join(map(fault, words) if fault else words), int(fault is None)))
    return rows


def test_scores_equal_the_sum_over_all_pairs():
    rnd = np.random.default_rng(1)
    model = quality_model.Model(0.3, rnd.normal(size=50), rnd.normal(size=(50, 4)))
    rows = [[3], [1, 4, 7, 20], list(range(0, 50, 5))]
    for row, margin in zip(rows, quality_model.margins(model, rows)[0]):
        share = len(row) ** -0.5
        pairs = sum(model.factors[a] @ model.factors[b] for a, b in combinations(row, 2)) * share ** 2
        assert margin == pytest.approx(0.3 + model.weights[row].sum() * share + pairs)


def test_texts_that_were_not_learned_from_are_told_apart(spark):
    rows = some_texts(900, 4)
    docs = spark.createDataFrame([(i, t, "n") for i, t, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, good) for i, _, good in rows if i < 600] + [(1, None), (None, 1), (2, 7)], "doc_id long, quality int")
    model = quality_model.learn_quality(docs, labels, "doc_id", "quality")
    scored = {r["doc_id"]: r for r in quality_model.score_quality(docs, model).collect()}
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in scored.values())
    assert np.mean([scored[i]["predicted"] == good for i, _, good in rows if i >= 600]) > 0.95


def test_odd_texts_and_missing_labels(spark):
    texts = [None, "", " \n ", "x" * 200_000, "日本語 😀", "a b", "a b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = quality_model.learn_quality(docs, none, "doc_id", "quality", metadata=["doc_id"])
    scored = quality_model.score_quality(docs, model, metadata=["doc_id"])
    assert [r["score"] for r in scored.collect()] == [0.5] * len(texts)
    assert quality_model.score_quality(docs.limit(0), model, metadata=["doc_id"]).count() == 0
    assert scored.columns == ["doc_id", "text", "score", "predicted"]
    learned = quality_model.learn_quality(docs, spark.createDataFrame([(5, 1), (6, 0), (6, 1)], "doc_id long, quality int"), "doc_id", "quality")
    again = [r["score"] for r in quality_model.score_quality(docs, learned).where("text = 'a b'").collect()]
    assert again[0] == again[1]
