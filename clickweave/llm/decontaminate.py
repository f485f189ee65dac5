"""Find benchmark items inside training documents.

Each item is looked for in windows of its own number of words. A window can only be similar if
most of its word shingles occur in some item, which a bitmap of fixed size tells while the
documents are read; what remains are short quoted stretches. Two searches then propose items:

* SimHash fingerprints of all windows of the items' sizes. They are cut into four blocks, and any
  two fingerprints within the radius have a block in common but for one bit at most.
* The rarest shingles of each item: a window without any of them is not similar. This finds what
  the fingerprints miss, above all in texts with much repetition, and phrases that many items
  share propose none of them.

The similarity of the shingles, counted with repeats, decides on each proposal.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import count

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.llm.batches import map_chunks
from clickweave.llm.storage import stored
from clickweave.llm.word_windows import WindowHasher, mix, window_starts, word_table

PUNCTUATION = bytes(range(33, 48)) + bytes(range(58, 65)) + bytes(range(91, 97)) + bytes(range(123, 127))
BITMAP_BITS = 24
BLOCKS = 4  # of 16 bits each
RADIUS = 2 * BLOCKS - 1  # with more bits unlike, every block could differ in two
WINDOWS_AT_ONCE = 1 << 16

# Characters of scripts without blanks between words: Thai, Lao, Burmese, Khmer, kana and Chinese.
UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U000323af])")


def plain(text: str | None) -> str:
    """Lower case without ASCII punctuation, so that neither hides a copy.

    In scripts without blanks between words, each character becomes a word.
    """
    if text and not text.isascii():
        text = UNSPACED.sub(r" \1 ", text)
    return (text or "").lower().encode("utf-8", "replace").translate(None, PUNCTUATION).decode("utf-8")


def least_shared(width: int, threshold: float) -> int:
    """How many of an item's `width` shingles a similar window has at least."""
    return max(1, math.ceil(threshold * width - 1e-6))


# Fingerprints.

def window_prints(hashes: np.ndarray, width: int) -> np.ndarray:
    """SimHash of each run of `width` hashes: the bits that more than half of them have."""
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    ones = np.zeros((len(hashes) + 1, 64), dtype=np.int32)
    np.cumsum(bits, axis=0, out=ones[1:])
    most = (ones[width:] - ones[:-width]) * 2 > width
    return np.packbits(most, axis=1).view(">u8").ravel().astype(np.uint64)


def block_keys(prints: np.ndarray, width: int) -> np.ndarray:
    """One row per fingerprint with a key for each of its blocks, which also tells widths apart."""
    at = np.arange(BLOCKS, dtype=np.uint64)
    values = prints[:, None] >> at * np.uint64(16) & np.uint64(0xFFFF)
    return mix(np.uint64(width << 18) | at << np.uint64(16) | values)


def item_prints(items: DataFrame, shingle: int) -> DataFrame:
    """The fingerprint of each item, under the keys of its blocks and of all that differ from them in one bit."""
    flips = np.array([0] + [sum(1 << 16 * b + bit for b in range(BLOCKS)) for bit in range(16)], dtype=np.uint64)

    def prepare():
        def work(part):
            words = word_table(plain(t) for t in part["text"])
            hasher, out = WindowHasher(words), {k: [] for k in ("item_id", "item", "key", "item_print")}
            for k, (first, last) in enumerate(zip(words.first, words.first[1:])):
                width = int(last - first) - shingle + 1
                if width > 0:
                    own = window_prints(hasher.windows(shingle, np.arange(first, first + width)), width)
                    keys = block_keys(own ^ flips, width).ravel().view(np.int64)
                    for name, value in (("item_id", part["item_id"][k]), ("item", part["item"][k]), ("item_print", own.view(np.int64)[0])):
                        out[name] += [value] * len(keys)
                    out["key"] += keys.tolist()
            return out
        return work

    return map_chunks(items, prepare, "item_id long, item long, key long, item_print long")


# Shingles.

def item_shingles(items: DataFrame, shingle: int, shortest_quote: int) -> DataFrame:
    """One row per item and distinct shingle: its `hash` and how many `times` the item has it.

    `size` is the item's number of words and `length` that of its shingles: an item with fewer
    words than a shingle is one shingle by itself. `alone` marks items that are too short to
    be looked for inside longer texts.
    """
    def prepare():
        def work(part):
            words = word_table(plain(t) for t in part["text"])
            hasher, out = WindowHasher(words), {k: [] for k in ("item_id", "item", "hash", "times", "size", "length", "alone")}
            for k, (first, last) in enumerate(zip(words.first, words.first[1:])):
                size = int(last - first)
                if size:
                    length = min(shingle, size)
                    found, times = np.unique(hasher.windows(length, np.arange(first, last - length + 1)), return_counts=True)
                    alone = size < shingle and int(words.end[last - 1] - words.start[first]) < shortest_quote
                    for name, value in (("item_id", part["item_id"][k]), ("item", part["item"][k]), ("size", size),
                                        ("length", length), ("alone", alone)):
                        out[name] += [value] * len(found)
                    out["hash"] += found.view(np.int64).tolist()
                    out["times"] += times.tolist()
            return out
        return work

    return map_chunks(items, prepare, "item_id long, item long, hash long, times long, size long, length long, alone boolean")


def rare_shingles(wanted: DataFrame, threshold: float) -> DataFrame:
    """For each item, so many of its rarest shingles that every similar window has one of them."""
    common = wanted.groupBy("hash").agg(F.count("*").alias("items"))
    rarest = Window.partitionBy("item_id", "item").orderBy("items", "hash").rowsBetween(Window.unboundedPreceding, -1)
    width = F.col("size") - F.col("length") + 1
    spare = width - F.greatest(F.lit(1), F.ceil(threshold * width - 1e-6))
    before = F.coalesce(F.sum("times").over(rarest), F.lit(0))
    return wanted.join(common, "hash").withColumn("before", before).where(F.col("before") <= spare).select("hash", "item_id", "item")


def bitmap(hashes: DataFrame) -> np.ndarray:
    """Which values the upper bits of a column of hashes take, as 2 MB of bits however many hashes there are."""
    bits = hashes.toDF("hash").select(F.shiftrightunsigned("hash", 64 - BITMAP_BITS).alias("upper")).select(
        F.shiftright("upper", 6).alias("place"), F.expr("shiftleft(1L, cast(upper & 63 AS int))").alias("bit"))
    found = bits.groupBy("place").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(1 << BITMAP_BITS - 6, dtype=np.int64)
    out[found["place"].to_numpy()] = found["bits"].to_numpy()
    return out.view(np.uint64)


def known(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which hashes may be among those of a bitmap."""
    upper = hashes >> np.uint64(64 - BITMAP_BITS)
    return (bits[upper >> np.uint64(6)] >> (upper & np.uint64(63)) & np.uint64(1)).astype(bool)


# Documents.

def dense_places(hits: np.ndarray, text: np.ndarray, first: np.ndarray, last: np.ndarray, widths: list[int],
                 threshold: float) -> np.ndarray:
    """Words at which a shingle of a possibly similar window begins.

    `hits` are the words whose shingles may occur in an item, in order. `text`, `first` and
    `last` give for each of them the text, its first word and the end of its shingles.
    """
    covered = np.zeros(int(last.max(initial=0)) + 1, dtype=np.int64)
    for width in widths:
        need = least_shared(width, threshold)
        low = np.arange(max(0, len(hits) - need + 1))
        low = low[(hits[low + need - 1] - hits[low] < width) & (text[low] == text[low + need - 1])]
        np.add.at(covered, np.maximum(hits[low] - (width - need), first[low]), 1)
        np.add.at(covered, np.minimum(hits[low + need - 1] + width - need + 1, last[low]), -1)
    return np.flatnonzero(np.cumsum(covered))


def print_keys(hashes: np.ndarray, run: np.ndarray, widths: list[int], bits: np.ndarray):
    """Start, key and fingerprint of the windows within a run whose block keys the bitmap knows."""
    reach = max(widths)
    for begin in range(0, len(hashes), WINDOWS_AT_ONCE):
        piece, owner = (x[begin: begin + WINDOWS_AT_ONCE + reach - 1] for x in (hashes, run))
        for width in widths:
            if width <= len(piece):
                prints = window_prints(piece, width)[:WINDOWS_AT_ONCE]
                keys = block_keys(prints, width)
                whole = owner[: len(prints)] == owner[width - 1: width - 1 + len(prints)]
                at, block = np.nonzero(known(keys, bits) & whole[:, None])
                yield begin + at, keys[at, block], prints[at]


def quoted_parts(rows: DataFrame, widths: dict[int, list[int]], alone: set[int], shingle: int, threshold: float,
                 shingle_bits: np.ndarray, print_bits: np.ndarray) -> DataFrame:
    """The stretches of each text that may hold an item, cut into parts of at most two items' length.

    Parts overlap so that each window lies in one of them. `widths` has the numbers of shingles
    of the items by length of their shingles; those of a length in `alone` only match whole texts.
    `row` tells rows apart, also those without an id or with the same one; `words` is the
    text's number of words, `first` the word at which the part begins, `hashes` are its shingles.
    """
    def prepare():
        partition = TaskContext.get().partitionId() << 40
        rows_seen, parts_seen = count(partition), count(partition)

        def work(part):
            words = word_table(plain(t) for t in part["text"])
            hasher, text_of, row = WindowHasher(words), words.text_of_word(), [next(rows_seen) for _ in part["text"]]
            sizes = np.diff(words.first)
            out = {k: [] for k in ("part", "row", "id", "words", "length", "first", "hashes", "keys", "prints")}
            for length, own in widths.items():
                starts = window_starts(words, length)
                if length in alone:
                    starts = starts[sizes[text_of[starts]] == length]
                hits = starts[known(hasher.windows(length, starts), shingle_bits)]
                text = text_of[hits]
                places = dense_places(hits, text, words.first[text], words.first[text + 1] - length + 1, own, threshold)
                if not len(places):
                    continue
                hashes, text = hasher.windows(length, places), text_of[places]
                new = np.concatenate([[True], (np.diff(places) > 1) | (np.diff(text) > 0)])
                run, edges, step = np.cumsum(new) - 1, np.append(np.flatnonzero(new), len(places)), max(own)
                begins = [np.arange(a, max(b - step, a + 1), step) for a, b in zip(edges, edges[1:])]
                ends = np.concatenate([np.minimum(x + 2 * step, b) for x, b in zip(begins, edges[1:])])
                begins, offset = np.concatenate(begins), len(out["part"])
                for a, b in zip(begins, ends):
                    t = text[a]
                    for name, value in zip(out, (next(parts_seen), row[t], part["id"][t], sizes[t], length, places[a] - words.first[t],
                                                 hashes[a:b].view(np.int64), [], [])):
                        out[name].append(value)
                if length == shingle:
                    for at, keys, prints in print_keys(hashes, run, own, print_bits):
                        for k, key, value in zip(np.searchsorted(begins, at, "right") - 1, keys.view(np.int64), prints.view(np.int64)):
                            out["keys"][offset + k].append(key)
                            out["prints"][offset + k].append(value)
            return out
        return work

    kind = rows.schema["id"].dataType.simpleString()
    return map_chunks(rows, prepare, f"part long, row long, id {kind}, words long, length long, first long, hashes array<long>, "
                                     "keys array<long>, prints array<long>")


def proposed_by_print(parts: DataFrame, prints: DataFrame) -> DataFrame:
    """Parts and items with fingerprints within the radius."""
    windows = parts.select("part", F.explode(F.arrays_zip("keys", "prints")).alias("w")).select("part", "w.keys", "w.prints")
    return windows.join(prints, windows["keys"] == prints["key"]).where(
        F.bit_count(F.col("prints").bitwiseXOR(F.col("item_print"))) <= RADIUS).select("part", "item_id", "item")


def proposed_by_shingle(parts: DataFrame, rare: DataFrame) -> DataFrame:
    """Parts and items with one of the item's rarest shingles in common."""
    return parts.select("part", F.explode(F.array_distinct("hashes")).alias("hash")).join(rare, "hash").select("part", "item_id", "item")


def best_window(shingles: list[tuple[int, int, int]], width: int) -> tuple[int, int]:
    """Most shingles that a window of `width` shares with an item, and the first word of the first such window.

    `shingles` has the place, the hash and the times in the item of each shingle found in both.
    """
    shingles = sorted(shingles)
    seen, shared, low, best = Counter(), 0, 0, (0, 0)
    for at, value, times in shingles:
        seen[value] += 1
        shared += seen[value] <= times
        start = max(0, at - width + 1)
        while shingles[low][0] < start:
            _, gone, most = shingles[low]
            shared -= seen[gone] <= most
            seen[gone] -= 1
            low += 1
        if shared > best[0]:
            best = (shared, start)
    return best


def similar_parts(pairs: DataFrame, threshold: float) -> DataFrame:
    """Of the proposed pairs, those with a similar window: its `similarity` and `first_word`."""
    def prepare():
        def work(part):
            out = {k: [] for k in ("row", "id", "item_id", "item", "similarity", "first_word")}
            for row, id_, words, first, hashes, item_id, item, size, length, own, times in zip(*(part[c] for c in columns)):
                times, width = dict(zip(own, times)), size - length + 1
                shared, start = best_window([(at, h, times[h]) for at, h in enumerate(hashes) if h in times], width)
                alike = shared / (width + min(width, words - length + 1) - shared)
                if alike >= threshold:
                    for name, value in zip(out, (row, id_, item_id, item, alike, first + start)):
                        out[name].append(value)
            return out
        return work

    columns = ["row", "id", "words", "first", "hashes", "item_id", "item", "size", "length", "own", "times"]
    kind = pairs.schema["id"].dataType.simpleString()
    return map_chunks(pairs.select(*columns), prepare,
                      f"row long, id {kind}, item_id long, item long, similarity double, first_word long", size_of="hashes")


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, threshold: float = 0.8,
                         id_col: str = "doc_id", text_col: str = "text", shortest_quote: int = 24) -> DataFrame:
    """`id_col`, `item_id`, `similarity` and `first_word` for each item that a document contains.

    Case and ASCII punctuation are ignored. Items with fewer words than a shingle must occur
    word for word. Those of them under `shortest_quote` bytes, such as "yes" or "all of the
    above", also occur by chance and only match a text that has nothing else; with 0 they are
    found everywhere. Missing texts never match. Repeated rows of `docs` are each reported,
    repeated items once.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct().select(
        "item_id", F.xxhash64("text").alias("item"), "text")
    wanted = stored(item_shingles(items, shingle, shortest_quote), "benchmark-shingles")
    prints = stored(item_prints(items, shingle), "benchmark-prints")
    # At most one row for each number of words that an item has.
    sizes = wanted.groupBy("length", "size").agg(F.bool_and("alone").alias("alone")).orderBy("length", "size").collect()
    widths = {}
    for r in sizes:
        widths.setdefault(r["length"], []).append(r["size"] - r["length"] + 1)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    parts = stored(quoted_parts(rows, widths, {r["length"] for r in sizes if r["alone"]}, shingle, threshold,
                                bitmap(wanted.select("hash")), bitmap(prints.select("key"))), "quoted-parts")
    proposed = proposed_by_print(parts, prints).union(proposed_by_shingle(parts, rare_shingles(wanted, threshold))).distinct()
    whole = wanted.groupBy("item_id", "item").agg(
        F.first("size").alias("size"), F.first("length").alias("length"), F.first("alone").alias("alone"),
        F.collect_list(F.struct("hash", "times")).alias("own")).select(
        "item_id", "item", "size", "length", "alone", F.col("own.hash").alias("own"), F.col("own.times").alias("times"))
    pairs = proposed.join(parts.drop("keys", "prints", "length"), "part").join(whole, ["item_id", "item"]).where("NOT alone OR words = size")
    best = similar_parts(pairs, threshold).groupBy("row", "item_id", "item").agg(
        F.first("id").alias(id_col), F.min(F.struct(-F.col("similarity"), "first_word")).alias("best"))
    return best.select(id_col, "item_id", (-F.col("best.col1")).alias("similarity"), "best.first_word")
