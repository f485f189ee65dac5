"""Alignment of two tokenizers' tokens over the same texts.

Wherever a token of each tokenizer ends at the same byte, the text can be cut: the tokens
between two such places form a group. No token of either tokenizer reaches over a word's end,
so words are aligned one by one, and a word seen before costs one lookup.

Very long texts are cut into ranges, which separate tasks align. What a range yields is a
fragment: an open head (its first word may have begun earlier), closed groups, and an open
tail. Two neighbouring fragments combine into one, and it doesn't matter in which order, so
fragments are combined in a tree until one is left for each text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import reduce
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from clickweave.llm.batches import BATCH_BYTES, map_chunks, text_function
from clickweave.llm.storage import stored, with_places

# White space as Unicode defines it; Python also counts four separators.
WHITE = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f")
# A cut lies between a character that is no white space and a blank or line feed.
CUT = re.compile(f"(?<=[^{WHITE}])[ \n]")
WORD = re.compile(f"[{WHITE}]*+[^{WHITE}]++(?:(?![ \n])[{WHITE}]++[^{WHITE}]++)*+(?:(?![ \n])[{WHITE}]++\\Z)?|[{WHITE}]++")
# How byte-level vocabularies split a text before merging.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED = 150_000  # words whose groups a task keeps at hand, some 400 bytes each
AT_ONCE = 20_000  # new words that are aligned together
BATCH = 4 << 20  # bytes of texts that a task takes in at once; their groups take several times as many
RANGE = 1 << 16  # characters of a long text that are aligned at once
FAN_IN = 16  # neighbouring fragments that one task combines
GROUPS = "n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<int>"


class Groups(NamedTuple):
    """Closed groups in text order. `links` has the last tokens of each, as 64-bit numbers."""
    n_a: int = 0
    n_b: int = 0
    text: str = ""
    links: bytes = b""
    same: bool = True  # both tokenizers give back the bytes of the text


class Fragment(NamedTuple):
    """A range of a text. Without any cut, all of it is the head and nothing is closed."""
    head: str
    closed: Groups | None = None
    tail: str = ""


def concatenated(parts: list[Groups]) -> Groups:
    n_a, n_b, texts, links, same = zip(*parts) if parts else ((),) * 5
    if not all(same):
        return Groups(same=False)
    return Groups(sum(n_a), sum(n_b), ";".join(filter(None, texts)), b"".join(links))


class Aligner:
    """Aligns a byte-level BPE vocabulary (a, a definition in JSON) with a SentencePiece model (b)."""

    def __init__(self, byte_level: str, pieces: bytes):
        model = json.loads(byte_level)["model"]
        made = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if made != sorted(made):
            raise ValueError("only vocabularies in the order of their merges are supported")
        letters = self._byte_letters()
        self.a_bytes = [b""] * (max(model["vocab"].values()) + 1)
        for token, i in model["vocab"].items():
            self.a_bytes[i] = bytes([letters.get(c, 0) for c in token])
        known = {self.a_bytes[i]: i for i in [*made, *(model["vocab"][c] for c in letters)]}
        self.a = tiktoken.Encoding("a", pat_str=PRE_TOKEN, mergeable_ranks=known, special_tokens={})
        proto = model_format.ModelProto.FromString(pieces)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b_bytes = [bytes([int(p.piece[3:-1], 16)]) if p.type == p.BYTE else p.piece.replace("▁", " ").encode()
                        for p in proto.pieces]
        if any(re.search("[^▁]▁|\n", p.piece) for p in proto.pieces if p.type == p.NORMAL):
            raise ValueError("pieces that reach over a word's end are not supported")
        self.a_sizes = np.array([len(self.a_bytes[i]) for i in range(len(self.a_bytes))])
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        self.names = np.array(list(map(str, range(max(len(self.a_bytes), len(self.b_bytes))))), dtype=object)
        # A line feed before a word keeps the blank away that the model puts before every text.
        self.lead = len(self.b.encode("\n"))
        self.words: dict[str, Groups] = {}

    @staticmethod
    def _byte_letters() -> dict[str, int]:
        """The byte for which each letter of a byte-level vocabulary stands.

        Printable Latin-1 characters stand for themselves, the other bytes in order for the
        characters from U+0100 on.
        """
        printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        others = [b for b in range(256) if b not in printable]
        return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}

    def _learn(self, words: list[str]) -> None:
        """Align words that are not known yet, encoding them as one text.

        Half of them at a time is tried if a tokenizer does not give that text back.
        """
        text = "".join(words)
        content = text.encode()
        a_ids = self.a.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
        b_ids = np.array(self.b.encode("\n" + text)[self.lead:])
        if all(b"".join(map(surface.__getitem__, ids.tolist())) == content
               for surface, ids in ((self.a_bytes, a_ids), (self.b_bytes, b_ids))):
            self.words.update(zip(words, self._groups(a_ids, b_ids, [len(w.encode()) for w in words])))
        elif len(words) > 1:
            self._learn(words[: len(words) // 2])
            self._learn(words[len(words) // 2:])
        else:
            self.words[text] = Groups(same=False)

    def _groups(self, a_ids: np.ndarray, b_ids: np.ndarray, sizes: list[int]) -> Iterator[Groups]:
        """Groups of each word of a text, given the tokens of the text and the sizes of its words."""
        a_ends, b_ends = np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids])
        at = np.searchsorted(b_ends, a_ends)
        a_last = np.flatnonzero(b_ends[at] == a_ends)  # the last tokens of each group
        b_last = at[a_last]
        last = np.searchsorted(a_ends[a_last], np.cumsum(sizes))  # the last group of each word
        # In the written form, b's tokens follow a's within each group.
        a_spots, b_spots = np.arange(len(a_ids)), np.arange(len(b_ids))
        a_spots += np.concatenate([[0], b_last + 1])[np.searchsorted(a_last, a_spots)]
        b_spots += a_last[np.searchsorted(b_last, b_spots)] + 1
        written = np.empty((len(a_ids) + len(b_ids), 2), dtype=object)
        written[a_spots, 0], written[b_spots, 0], written[:, 1] = self.names[a_ids], self.names[b_ids], ","
        written[a_spots[a_last], 1], written[b_spots[b_last], 1], written[b_spots[b_last[last]], 1] = "|", ";", "\n"
        texts = "".join(written.ravel().tolist()).split("\n")
        links, edges = (a_ids[a_last] << 32 | b_ids[b_last]).tobytes(), [0, *((last + 1) * 8).tolist()]
        n_a, n_b = (np.diff(spots[last] + 1, prepend=0).tolist() for spots in (a_last, b_last))
        return map(Groups, n_a, n_b, texts, [links[x:y] for x, y in zip(edges, edges[1:])])

    def align(self, texts: list[str]) -> list[Groups]:
        """Groups of texts that each begin and end at a cut, or where the whole text does."""
        split = [WORD.findall(t) for t in texts]
        if len(self.words) > REMEMBERED:
            self.words.clear()
        new = set().union(*split).difference(self.words)
        # Words that begin and end like those inside a text can stand next to each other in one.
        inner = [w for w in new if w[0] in " \n" and w[-1] not in WHITE and "▁" not in w]
        for at in range(0, len(inner), AT_ONCE):
            self._learn(inner[at: at + AT_ONCE])
        for word in new.difference(inner):
            self._learn([word])
        return [concatenated([self.words[w] for w in words]) for words in split]

    def fragment(self, text: str) -> Fragment:
        """What can be said of a range of a text without knowing what stands around it."""
        cuts = [cut.start() for cut in CUT.finditer(text)]
        if not cuts:
            return Fragment(text)
        return Fragment(text[: cuts[0]], self.align([text[cuts[0]: cuts[-1]]])[0], text[cuts[-1]:])

    def combine(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two neighbouring ranges taken together."""
        if left.closed is None:
            return right._replace(head=left.head + right.head)
        if right.closed is None:
            return left._replace(tail=left.tail + right.head)
        between = self.align([left.tail + right.head])[0]
        return Fragment(left.head, concatenated([left.closed, between, right.closed]), right.tail)

    def close(self, whole: Fragment) -> Groups:
        """The groups of a whole text: nothing stands before its head or after its tail."""
        head, tail = self.align([whole.head, whole.tail])
        return concatenated([head, whole.closed or Groups(), tail])


def _columns(found: list[Groups]) -> dict[str, list]:
    """Results by column; a text whose bytes a tokenizer does not give back has no tokens."""
    out: dict[str, list] = {"n_a": [], "n_b": [], "n_groups": [], "groups": [], "pairs": [], "times": []}
    for g in found:
        g = g if g.same else Groups()
        links = np.frombuffer(g.links, dtype=np.int64)
        pairs, times = np.unique(links, return_counts=True)
        for name, value in zip(out, (g.n_a, g.n_b, len(links), g.text, pairs, times.astype(np.int32))):
            out[name].append(value)
    return out


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, text_col: str = "text",
                 range_size: int = RANGE) -> DataFrame:
    """Add the aligned tokens of both tokenizers to every row.

    Both read the text with one blank before it. `n_a`, `n_b` and `n_groups` count tokens and
    groups; `groups` lists them as `a1,a2|b1;a3|b2,b3` by token id. `pairs` holds the distinct
    pairs of tokens that end together (a's id in the upper 32 bits), `times` how often each
    occurs. A missing or empty text, and one whose bytes a tokenizer does not give back, has
    no tokens. Columns of these names are replaced; repeated rows all stay.
    """
    byte_level, pieces = Path(byte_level_file).read_text(encoding="utf-8"), Path(piece_file).read_bytes()
    columns = [field.split()[0] for field in GROUPS.split(", ")]
    names = [c for c in docs.columns if c not in columns]
    text = F.coalesce(F.col(text_col), F.lit(""))

    def prepare():
        aligner = Aligner(byte_level, pieces)
        return lambda texts: _columns(aligner.align([" " + t if t else "" for t in texts]))

    def with_groups(frame: DataFrame, groups: Column) -> DataFrame:
        return frame.select(*names, groups.alias("_groups")).select(*names, "_groups.*")

    docs.sparkSession.conf.set(BATCH_BYTES, str(BATCH))
    longest = docs.agg(F.max(F.length(text))).first()[0] or 0
    if longest <= range_size:
        return with_groups(docs, text_function(prepare, GROUPS)(text))
    short = with_groups(docs.where(F.length(text) <= range_size), text_function(prepare, GROUPS)(text))
    placed = with_places(docs, "_place").where(F.length(text) > range_size)
    ranges = _cut_up(placed.select("_place.file", "_place.at", F.col(text_col).alias("text")), range_size)
    whole = _combined(ranges, lambda: Aligner(byte_level, pieces), -(-(longest + 1) // range_size))
    docs.sparkSession.conf.set(BATCH_BYTES, str(BATCH))
    same = (F.col("_place.file") == whole["file"]) & (F.col("_place.at") == whole["at"])
    return short.unionByName(with_groups(placed.join(whole, same), F.col("found")))


def _cut_up(texts: DataFrame, size: int) -> DataFrame:
    """Ranges of texts, numbered and spread over the tasks."""
    def work(part):
        out = {"file": [], "at": [], "number": [], "head": []}
        for file, at, text in zip(part["file"], part["at"], part["text"]):
            text = " " + text
            for number, start in enumerate(range(0, len(text), size)):
                for name, value in zip(out, (file, at, number, text[start: start + size])):
                    out[name].append(value)
        return out

    cut = map_chunks(texts, lambda: work, "file string, at long, number long, head string")
    return cut.repartition("file", "at", "number")


FRAGMENT = "head string, cut boolean, tail string, n_a long, n_b long, text string, links binary, same boolean"


def _combined(ranges: DataFrame, aligner: Callable[[], Aligner], most: int) -> DataFrame:
    """Align all ranges and combine neighbours, level by level, into the groups of whole texts.

    `most` is the largest number of ranges in a text. No task ever holds more than one text.
    """
    key = "file string, at long, number long, "

    def flat(f: Fragment) -> tuple:
        return (f.head, f.closed is not None, f.tail, *(f.closed or Groups()))

    def fragments():
        tool = aligner()

        def work(part):
            made = zip(*(flat(tool.fragment(t)) for t in part["head"]))
            columns = dict(zip([field.split()[0] for field in FRAGMENT.split(", ")], map(list, made)))
            return {"file": part["file"], "at": part["at"], "number": part["number"], **columns}
        return work

    kept: list[Aligner] = []

    def combine(rows: pd.DataFrame) -> Fragment:
        if not kept:
            kept.append(aligner())
        parts = [Fragment(r.head, Groups(r.n_a, r.n_b, r.text, r.links, r.same) if r.cut else None, r.tail)
                 for r in rows.sort_values("number").itertuples()]
        return reduce(kept[0].combine, parts)

    def level(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[0]
        return pd.DataFrame([(first.file, first["at"], first.number // FAN_IN, *flat(combine(rows)))])

    def last(rows: pd.DataFrame) -> pd.DataFrame:
        first, whole = rows.iloc[0], combine(rows)
        return pd.DataFrame([(first.file, first["at"], *(c[0] for c in _columns([kept[0].close(whole)]).values()))])

    found = map_chunks(ranges, fragments, key + FRAGMENT, size_of="head")
    while most > FAN_IN:
        found = found.groupBy("file", "at", F.floor(F.col("number") / FAN_IN)).applyInPandas(level, key + FRAGMENT)
        most = -(-most // FAN_IN)
    whole = found.groupBy("file", "at").applyInPandas(last, "file string, at long, " + GROUPS)
    return whole.select("file", "at", F.struct(*[field.split()[0] for field in GROUPS.split(", ")]).alias("found"))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Say how well the links of each text are supported by all texts together.

    Takes what `align_tokens` gives. Over the links of a row, `count_sum` adds up how often
    each pair of ids is linked in all rows, and `n_best` counts the pairs that are the most
    frequent for their second id, ties included. `pairs` and `times` are left out.
    """
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned-tokens")
    links = rows.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "_row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    counts = stored(links.groupBy("pair").agg(F.sum("times").alias("count")), "link-counts")
    b = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)).alias("b")
    most = counts.groupBy(b).agg(F.max("count").alias("most"))
    judged = stored(counts.select("pair", "count", b).join(most, "b").select(
        "pair", "count", (F.col("count") == F.col("most")).alias("best")), "link-counts")
    sums = links.join(judged, "pair").groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    names = [rows[c] for c in rows.columns if c not in ("_row", "pairs", "times", "n_best", "count_sum")]
    return rows.join(sums, "_row", "left").select(
        *names, *(F.coalesce(sums[c], F.lit(0)).alias(c) for c in ("n_best", "count_sum")))
