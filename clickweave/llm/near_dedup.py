"""Near-duplicate groups from SimHash fingerprints, compared tile by tile.

Two fingerprints within the radius differ by at most that many in the number of ones of
their lower half and of their upper half together. So fingerprints are laid out in tiles by
these two population counts, and only tiles whose counts are close enough are compared,
all against all, with an exclusive-or and a bit count. Equal fingerprints are merged before
that, and each comparison returns just enough links to hold its groups together.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.batches import text_function
from clickweave.llm.components import connected_components
from clickweave.llm.storage import stored

SEED = 42
TILE = 16_384
TASK_PAIRS = 1_000_000_000  # comparisons: a few seconds
STRIPE = 64  # rows of a tile compared at once, so that the work fits the processor's cache


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, as an unsigned number.

    A-Z count as a-z. A bit is 1 if it is set in more than half of the shingles' hashes,
    repeats included. Fewer words than a shingle count as one shingle; no words give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(blanks + 1).tolist()]
    ends = [*blanks.tolist(), len(joined)][min(shingle, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends)], dtype=">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """`id` and `print` (the fingerprint's 64 bits as a signed number) of every row."""
    def prepare():
        def work(texts):
            return {"print": np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64)}
        return work

    of_text = text_function(prepare, "print long")
    return docs.select(F.col(id_col).alias("id"), of_text(F.col(text_col))["print"].alias("print"))


def spanning_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A few links that connect the same values as the given ones: each to its group's least."""
    nodes, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = at[: len(left)], at[len(left):]
    label = np.arange(len(nodes))
    while True:
        least, new = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if np.array_equal(new, label):
            moved = label != np.arange(len(nodes))
            return nodes[label[moved]], nodes[moved]
        label = new


def tile_links(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the values of two tiles that differ in 1 to `radius` bits."""
    lefts, rights = [a[:0]], [a[:0]]
    for at in range(0, len(a), STRIPE):
        stripe = a[at: at + STRIPE]
        unlike = (stripe[:, None] ^ b[None, :]).view(np.uint64)  # bits of signed numbers are counted without the sign
        i, j = np.nonzero(np.bitwise_count(unlike) <= radius)
        if len(i):
            left, right = spanning_links(stripe[i], b[j])
            lefts.append(left)
            rights.append(right)
    return spanning_links(np.concatenate(lefts), np.concatenate(rights))


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links `a`, `b` that connect all distinct fingerprints within the radius of each other.

    `prints` has one row per distinct `print`.
    """
    halves = prints.select("print", F.bit_count(F.col("print").bitwiseAND(0xFFFFFFFF)).alias("low"),
                           F.bit_count(F.shiftrightunsigned("print", 32)).alias("high"))
    # At most 33 x 33 combinations of counts, however many documents there are.
    sizes = {(r["low"], r["high"]): r["n"] for r in halves.groupBy("low", "high").agg(F.count("*").alias("n")).collect()}
    near = [(x, y) for x in range(radius + 1) for y in range(-radius, radius + 1) if abs(x) + abs(y) <= radius and (x or y >= 0)]
    pairs = sum(n * sizes.get((low + x, high + y), 0) for (low, high), n in sizes.items() for x, y in near)
    tasks = math.ceil(pairs / TASK_PAIRS) + prints.sparkSession.sparkContext.defaultParallelism * 2
    slots = max(1, math.ceil(max(sizes.values(), default=0) / TILE))
    tiles = stored(halves.groupBy("low", "high", F.pmod(F.xxhash64("print"), F.lit(slots)).alias("slot"))
                   .agg(F.collect_list("print").alias("prints")), "fingerprint-tiles")
    steps = F.array(*(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in near))
    wanted = tiles.select("low", "high", "slot", F.col("prints").alias("a"), F.explode(steps).alias("step")).select(
        F.col("low") + F.col("step.x"), F.col("high") + F.col("step.y"), "a",
        F.when(F.expr("step.x = 0 AND step.y = 0"), F.col("slot")).otherwise(-1)).toDF("low", "high", "a", "after")
    compared = wanted.join(tiles, ["low", "high"]).where("slot >= after").select("a", F.col("prints").alias("b"))

    def compare(batches):
        for batch in batches:
            for a, b in zip(batch.column("a"), batch.column("b")):
                left, right = tile_links(a.values.to_numpy(), b.values.to_numpy(), radius)
                yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right)], names=["a", "b"])

    return compared.repartition(tasks).mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """`id_col`, `fingerprint` (16 hexadecimal digits) and `component_id` of every row.

    Documents are linked if their fingerprints differ in at most `radius` bits;
    `component_id` is the smallest id that links lead to, a document's own included. Ids may be
    of any type that has an order.
    Missing and empty texts have fingerprint zero and are linked like any other. Repeated
    rows are each returned; rows without an id count for no group's smallest id. Other
    columns of `docs` are ignored.
    """
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("id").alias("least"))
    groups = connected_components(near_links(distinct, radius), "a", "b")
    label = F.coalesce("component", "print")
    labelled = distinct.join(groups, distinct["print"] == groups["node"], "left").select("print", "least", label.alias("label"))
    least = labelled.groupBy("label").agg(F.min("least").alias("component_id"))
    known = labelled.join(least, "label").select("print", "component_id")
    return prints.join(known, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
