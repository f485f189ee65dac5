"""Remove passages that already occur in an earlier document.

Repeated windows are found level by level. The first level looks at short windows; only
where they repeat are windows of twice the length looked at, and so on up to the wanted
length, or until nothing repeats. A short level need not see every window either: inside
each window of the wanted length it takes the one short window with the smallest hash. A
repeated passage picks the same short windows everywhere, so none is missed.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.batches import map_chunks
from clickweave.llm.word_windows import Words, WindowHasher, window_starts, word_table

SPREAD = 1 << 30


def level_lengths(length: int, first: int) -> list[int]:
    """Window lengths from `first` on, each twice the last, up to `length` itself."""
    lengths = [min(first, length)]
    while lengths[-1] < length:
        lengths.append(min(2 * lengths[-1], length))
    return lengths


def marks(hasher: WindowHasher, starts: np.ndarray, length: int, level: int) -> tuple[np.ndarray, np.ndarray]:
    """For the `length`-word windows at `starts`: hash and word index of their least `level`-word window."""
    hashes = hasher.windows(level)
    if level == length or not len(starts):
        return hashes[starts], starts
    least = sliding_window_view(hashes, length - level + 1)[starts].argmin(axis=1) + starts
    return hashes[least], least


def surviving(words: Words, hasher: WindowHasher, length: int, level: int, repeated: list) -> np.ndarray:
    """Starts of the windows whose least `level`-word window is among their text's repeated ones."""
    starts = window_starts(words, length)
    hashes, _ = marks(hasher, starts, length, level)
    text, keep = words.text_of_word()[starts], np.zeros(len(starts), dtype=bool)
    edges = np.searchsorted(text, np.arange(len(repeated) + 1))
    for at, known in enumerate(repeated):
        if known is not None:
            part = slice(edges[at], edges[at + 1])
            keep[part] = np.isin(hashes[part], np.asarray(known, dtype=np.int64).view(np.uint64))
    return starts[keep]


def _level_windows(rows: DataFrame, length: int, level: int, last: int | None) -> DataFrame:
    """Windows to compare at one level: `hash`, `id`, `turn`, `shared`.

    Within a few MB of texts, only the smallest document with a window needs to meet other
    documents' copies, so a window that is in a third of all documents costs one row per
    piece of input in one group. The other documents' rows already know that the window is
    repeated; a random `turn` spreads them.
    """
    def prepare():
        def work(part):
            repeated = part.get("repeated", part["id"])
            words = word_table(t if i is not None and r is not None else None
                               for i, t, r in zip(part["id"], part["text"], repeated))
            hasher = WindowHasher(words)
            starts = (window_starts(words, length) if last is None
                      else surviving(words, hasher, length, last, repeated))
            hashes, at = marks(hasher, starts, length, level)
            ids = np.array([i or 0 for i in part["id"]], dtype=np.int64)[words.text_of_word()[at]]
            order = np.lexsort((ids, hashes))
            hashes, ids = hashes[order], ids[order]
            fresh = np.ones(len(ids), dtype=bool)
            fresh[1:] = (hashes[1:] != hashes[:-1]) | (ids[1:] != ids[:-1])
            hashes, ids = hashes[fresh], ids[fresh]
            least = np.ones(len(ids), dtype=bool)
            least[1:] = hashes[1:] != hashes[:-1]
            shared = ~least
            shared[:-1] |= ~least[1:]
            turn = np.where(least, 0, 1 + (ids ^ hashes.view(np.int64)) % SPREAD)
            return {"hash": hashes.view(np.int64), "id": ids, "turn": turn.astype(np.int32), "shared": shared}
        return work

    return map_chunks(rows, prepare, "hash long, id long, turn int, shared boolean")


def repeated_windows(docs: DataFrame, length: int, first: int) -> DataFrame:
    """For each document `id` the hashes of its windows that start in a smaller document too."""
    found, last = None, None
    for level in level_lengths(length, first):
        # A left join each time: then all levels share one shuffle of the texts.
        rows = docs if found is None else docs.join(found, "id", "left")
        windows = _level_windows(rows, length, level, last)
        together = "(PARTITION BY hash, turn)"
        seen = windows.select("*", F.expr(f"min(id) OVER {together}").alias("least"), F.expr(f"max(id) OVER {together}").alias("most"))
        repeated = "turn > 0 OR id > least" if level == length else "shared OR least < most"
        found = seen.where(repeated).groupBy("id").agg(F.collect_list("hash").alias("repeated"))
        last = level
    return found


def remove_repeated_passages(docs: DataFrame, length: int = 13, first: int | None = None, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Each document's words without those inside a window that a smaller document has too.

    A window is `length` consecutive words. Windows are judged on the texts as given, not
    on what is left of them. The first level's windows have `first` words, half the length
    by default. Returns `id_col`, `n_words`, `n_removed` and `kept_text` (the kept words
    joined by one blank). Missing, empty and short texts have nothing to remove. Windows
    are told apart by 64-bit hashes. Rows with the same id count as one document when
    windows are compared and are each returned; rows without an id are returned whole.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = repeated_windows(rows, length, first or (length + 1) // 2)

    def prepare():
        def work(part):
            words = word_table(part["text"])
            starts = surviving(words, WindowHasher(words), length, length, part["repeated"])
            change = np.zeros(len(words.start) + length + 1, dtype=np.int64)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + length, -1)
            removed = np.cumsum(change)[: len(words.start)] > 0
            counts = np.concatenate([[0], np.cumsum(removed)])[words.first]
            out = {"id": part["id"], "n_words": np.diff(words.first), "n_removed": np.diff(counts), "kept_text": []}
            data, edges = words.data.tobytes(), np.append(words.start, len(words.data))
            for a, b, cut in zip(words.first[:-1], words.first[1:], out["n_removed"]):
                if cut:
                    kept = (np.flatnonzero(~removed[a:b]) + a).tolist()
                    text = b"".join([data[edges[k]: edges[k + 1]] for k in kept])
                else:
                    text = data[edges[a]: edges[b]]
                out["kept_text"].append(text[:-1].decode("utf-8", "replace"))
            return out
        return work

    kept = map_chunks(rows.join(found, "id", "left"), prepare, "id long, n_words long, n_removed long, kept_text string")
    return kept.withColumnRenamed("id", id_col)


