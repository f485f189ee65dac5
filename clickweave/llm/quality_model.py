"""Text quality by a factorisation machine.

A text becomes a set of features: its words and their shapes, hashed; statistics of its
structure, such as the share of capitals or of repeated lines, in steps; and metadata, if
any. Each feature has a weight and a short vector, and each pair of features counts by the
product of their vectors. The sum over all pairs is half of the squared sum less the sum of
squares, so a score takes time in proportion to the number of features, not of pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.batches import map_chunks
from clickweave.llm.storage import stored
from clickweave.llm.word_windows import chunks

BITS = 16  # hashed features: 65,536
FACTORS = 8
STEPS = 24  # into which each statistic is divided
REMEMBERED = 500_000  # words whose features a task keeps at hand
SHAPES = [(re.compile("[A-ZÀ-ÖØ-Þ]+"), "A"), (re.compile(r"[^\W\d_A-ZÀ-ÖØ-Þ]+"), "a"), (re.compile(r"\d+"), "0")]
KINDS = "upper", "digit", "mark", "line", "odd"


class Model(NamedTuple):
    bias: float
    weights: np.ndarray  # one for each feature
    factors: np.ndarray  # a row for each feature


def _kinds() -> np.ndarray:
    """The kind of each character up to U+2FFF: letter 0, capital 1, digit 2, mark 3, line feed 4, control 5, blank 6."""
    kinds = np.zeros(0x3000, dtype=np.int64)
    for point in range(len(kinds)):
        c = chr(point)
        kinds[point] = (4 if c == "\n" else 6 if c.isspace() else 5 if not c.isprintable() else 1 if c.isupper()
                        else 0 if c.isalpha() else 2 if c.isdigit() else 3)
    return kinds


class Features:
    """Turns texts into lists of feature numbers."""

    def __init__(self) -> None:
        self.kinds = _kinds()
        self.words: dict[str, tuple[int, int]] = {}

    @staticmethod
    def number(name: str) -> int:
        return crc32(name.encode("utf-8", "replace")) >> (32 - BITS)

    def _word(self, word: str) -> tuple[int, int]:
        shape = word[:64]
        for pattern, sign in SHAPES:
            shape = pattern.sub(sign, shape)
        found = self.number("word " + word.lower()), self.number("shape " + shape)
        if len(self.words) >= REMEMBERED:
            self.words.clear()
        self.words[word] = found
        return found

    def structure(self, text: str, words: list[str], distinct: int) -> dict[str, float]:
        """Statistics from 0 to 1."""
        points = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
        kinds = np.bincount(self.kinds[np.minimum(points, len(self.kinds) - 1)], minlength=7)
        lines = [line for line in text.split("\n") if line]
        shares = dict(zip(KINDS, np.sqrt(kinds[1:6] / max(1, len(points))).tolist()))
        return shares | {
            "length": min(1.0, np.log2(len(text) + 1) / 24), "new words": distinct / max(1, len(words)),
            "word length": min(1.0, len(text) / max(1, len(words)) / 24), "new lines": len(set(lines)) / max(1, len(lines))}

    def of(self, text: str | None, metadata: Sequence[object] = ()) -> list[int]:
        """Distinct features of a text; a missing text counts as empty."""
        text = text or ""
        words = text.split()
        distinct = set(words)
        known = self.words
        found = {n for w in distinct for n in (known.get(w) or self._word(w))}
        for name, share in self.structure(text, words, len(distinct)).items():
            found.add(self.number(f"{name} {int(share * STEPS)}"))
        found.update(self.number(f"metadata {i} {value}") for i, value in enumerate(metadata))
        return sorted(found)


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts, axis=0)


def margins(model: Model, rows: list[np.ndarray] | list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of each row, and the summed factors that they rest on. Every row has features.

    A row's features share the weight 1 evenly, so that long texts don't count for more.
    """
    sizes = np.array([len(r) for r in rows])
    starts, at = np.concatenate([[0], np.cumsum(sizes)[:-1]]), np.concatenate(rows).astype(np.int64)
    share = np.repeat(1 / np.sqrt(sizes), sizes)[:, None]
    parts = model.factors[at] * share
    summed = _sums(parts, starts)
    pairs = (summed ** 2 - _sums(parts ** 2, starts)).sum(axis=1) / 2
    return model.bias + _sums(model.weights[at] * share[:, 0], starts) + pairs, summed


def train(rows: list[np.ndarray], labels: np.ndarray, steps: int = 2000, rate: float = 0.15, batch: int = 128,
          decay: float = 1e-5) -> Model:
    """Fit a model to rows of features by stochastic gradient descent with a step size for each weight."""
    epochs = -(-steps * batch // max(batch, len(rows)))
    rnd, size = np.random.default_rng(3), 1 << BITS
    table = np.zeros((size, 1 + FACTORS))  # weight, then factors
    if len(rows):
        table[:, 1:] = rnd.normal(0, 0.05, (size, FACTORS))
    seen, bias, bias_seen = np.full(table.shape, 1e-3), 0.0, 1e-3
    for _ in range(epochs if len(rows) else 0):
        order = rnd.permutation(len(rows))
        for begin in range(0, len(order), batch):
            chosen = order[begin: begin + batch]
            part = [rows[i] for i in chosen]
            score, summed = margins(Model(bias, table[:, 0], table[:, 1:]), part)
            error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[chosen]) / len(part)
            sizes = np.array([len(r) for r in part])
            at, row = np.concatenate(part), np.repeat(np.arange(len(part)), sizes)
            used, place = np.unique(at, return_inverse=True)
            share, slope = np.repeat(1 / np.sqrt(sizes), sizes), error[row]
            slopes = np.empty((len(used), 1 + FACTORS))
            slopes[:, 0] = np.bincount(place, slope * share)
            for f in range(FACTORS):
                pull = summed[row, f] - table[at, 1 + f] * share
                slopes[:, 1 + f] = np.bincount(place, slope * share * pull)
            slopes += decay * table[used]
            seen[used] += slopes ** 2
            table[used] -= rate * slopes / np.sqrt(seen[used])
            bias_seen += error.sum() ** 2
            bias -= rate * error.sum() / np.sqrt(bias_seen)
    return Model(bias, table[:, 0].astype(np.float32), table[:, 1:].astype(np.float32))


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str, label_col: str, text_col: str = "text",
                  metadata: Sequence[str] = (), sample: int = 20_000, entries: int = 20_000_000) -> Model:
    """Fit a model to labelled documents: 1 for good, 0 for bad; other labels are ignored.

    At most about `sample` labelled documents are learned from, chosen by a hash of their id, and
    fewer if they have more than `entries` features together. Labels of one id are averaged.
    Without any label, every score is 0.5.
    """
    judged = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("_id")).agg(
        F.avg(label_col).alias("_label"))
    judged = stored(judged, "quality-labels")
    share = min(1.0, sample / max(1, judged.count()))
    chance = F.pmod(F.xxhash64(F.col("_id").cast("string")), F.lit(1 << 30)) / float(1 << 30)
    chosen = docs.join(F.broadcast(judged.where(chance < share)), F.col(id_col) == F.col("_id")).select(
        F.col("_label").alias("label"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), _metadata(metadata).alias("metadata"))

    def prepare():
        features = Features()
        return lambda part: {"label": part["label"],
                             "features": [features.of(t, m) for t, m in zip(part["text"], part["metadata"])]}

    found = stored(map_chunks(chosen, prepare, "label double, features array<int>"), "quality-features")
    total, n = found.agg(F.sum(F.size("features")), F.count(F.lit(1))).first()
    kept = min(1.0, entries / max(1, total or 0), 2 * sample / max(1, n))
    rows = found.where(F.rand(5) < kept).toArrow() if kept < 1 else found.toArrow()
    features = rows.column("features").combine_chunks()
    if not len(rows):
        return train([], np.zeros(0))
    edges = features.offsets.to_numpy()
    values = features.values.to_numpy().astype(np.int64)
    labelled = rows.column("label").to_numpy()
    lists = [values[a:b] for a, b in zip(edges, edges[1:])]
    # The order of rows depends on how the table was read; sorting makes the model repeatable.
    order = sorted(range(len(lists)), key=lambda i: (lists[i].tobytes(), labelled[i]))
    return train([lists[i] for i in order], labelled[order])


def _metadata(columns: Sequence[str]) -> Column:
    return F.array(*(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns)).cast("array<string>")


def score_quality(docs: DataFrame, model: Model, text_col: str = "text", metadata: Sequence[str] = ()) -> DataFrame:
    """Add `score` (0 to 1, higher for better texts) and `predicted` (1 from 0.5 on) to every row.

    Missing and empty texts are scored by their structure and metadata. Columns of the two
    names are replaced; repeated rows all stay and score alike.
    """
    @F.pandas_udf("double")
    def odds(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        features = Features()
        for texts, values in batches:
            found = [np.zeros(0)]
            for part in chunks([len(t) for t in texts]):
                found.append(margins(model, [features.of(t, m) for t, m in zip(texts[part], values[part])])[0])
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.concatenate(found), -30, 30))))

    names = [docs[c] for c in docs.columns if c not in ("score", "predicted")]
    score = odds(F.coalesce(docs[text_col], F.lit("")), _metadata(metadata))
    return docs.select(*names, score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
