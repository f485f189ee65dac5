"""SentencePiece encoding and decoding with numpy, for BPE models with byte fallback.

A text's distinct words are encoded together: words of equal length advance one character
at a time. At each position, the substrings that end there are hashed and looked up among
the sorted hashes of the pieces. A path may take a piece only if the merges would keep it
apart from the piece before it; exactly one choice then remains at each position, the
encoding that the merges themselves give. The best choice of each position is stored as a
pointer back, and following the pointers from the last position gives the pieces. A very
long word is cut into parts that advance together in the same way.
"""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_format

from clickweave.llm.batches import BATCH_BYTES, text_function
from clickweave.llm.word_windows import STEP, mix

NORMAL, BYTE = 1, 6
BLANK = "▁"
REMEMBERED = 500_000  # words whose pieces a task keeps at hand, some 100 bytes each
PAIR_BITS = 21  # a table of two million neighbouring pieces whose fate is known
CELLS = 1 << 20  # characters of words that advance together
PART = 1 << 10  # characters of the parts into which longer words are cut
CLOSED = -2


class PieceCodec:
    """Encodes texts into the ids that the library gives, and decodes ids into texts."""

    def __init__(self, model: bytes):
        proto = model_format.ModelProto.FromString(model)
        if proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback or proto.normalizer_spec.precompiled_charsmap:
            raise ValueError("only BPE models with byte fallback and without text normalisation are supported")
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.count = len(proto.pieces)
        self.prefix = " " if proto.normalizer_spec.add_dummy_prefix else ""
        pieces = {i: p.piece.replace(BLANK, " ") for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        if any(re.search("[^ ] ", p) for p in pieces.values()):
            raise ValueError("pieces that reach over a word's end are not supported")
        self.bytes = np.zeros(256, dtype=np.int64)
        for i, p in enumerate(proto.pieces):
            if p.type == BYTE:
                self.bytes[int(p.piece[1:-1], 16)] = i
        # Characters outside the vocabulary never merge, so a word can end on either side of them.
        self.alphabet = {c for p in pieces.values() for c in p}
        loose = "".join(c for c in "\n\t\r" if c not in self.alphabet)
        self.splitter = re.compile(f"[{loose}]| +[^ {loose}]*|[^ {loose}]+" if loose else " +[^ ]*|[^ ]+")
        self.longest = max(map(len, pieces.values()))
        self.powers = np.cumprod(np.full(self.longest, STEP, dtype=np.uint64))
        hashes = np.array([self._hash(p) for p in pieces.values()], dtype=np.uint64)
        order = np.argsort(hashes)
        self.keys, self.ids = hashes[order], np.array(list(pieces))[order]
        if (self.keys[1:] == self.keys[:-1]).any():
            raise ValueError("two pieces share a hash")
        self.surface = [b""] * self.count
        for i, p in pieces.items():
            self.surface[i] = p.encode("utf-8")
        for value, i in enumerate(self.bytes):
            self.surface[i] = bytes([value])
        self.screen = np.zeros(1 << 20, dtype=bool)
        self.screen[self.keys >> np.uint64(44)] = True
        self.pairs, self.apart = np.full(1 << PAIR_BITS, -1, dtype=np.int64), np.zeros(1 << PAIR_BITS, dtype=bool)
        self.lead = len(self.library.encode("\n"))
        self.words: dict[str, bytes] = {}  # ids of each word, four bytes each

    def _hash(self, piece: str) -> np.uint64:
        points = np.frombuffer(piece.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
        return mix((mix(points + np.uint64(1)) * self.powers[: len(points)][::-1]).sum(keepdims=True))[0]

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the merges leave two neighbouring pieces as they are.

        The library is asked about pairs that are not in the table of known ones. A line
        feed before them keeps the blank that begins every text away from the pair.
        """
        pairs = left * self.count + right
        slots = (mix(pairs.astype(np.uint64)) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        apart = self.apart[slots]
        new = np.flatnonzero(self.pairs[slots] != pairs)
        if len(new):
            asked, at = np.unique(pairs[new], return_inverse=True)
            a, b = (asked // self.count).tolist(), (asked % self.count).tolist()
            texts = [b"\n" + self.surface[x] + self.surface[y] for x, y in zip(a, b)]
            told = [ids[self.lead:] == [x, y] for ids, x, y in zip(self.library.encode(texts, num_threads=1), a, b)]
            apart[new] = np.array(told, dtype=bool)[at]
            self.pairs[slots[new]] = pairs[new]
            # Of new pairs that share a slot, the last one written owns it.
            owner = self.pairs[slots[new]] == pairs[new]
            self.apart[slots[new][owner]] = apart[new][owner]
        return apart

    def _advance(self, words: list[str], length: int) -> list[bytes]:
        """Pieces of words that all have `length` characters."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).reshape(-1, length).astype(np.int64)
        last = np.full((len(words), length + 1), -1, dtype=np.int64)
        return self._follow(last, self._fill(points, last, 0))

    def _fill(self, points: np.ndarray, last: np.ndarray, known: int) -> np.ndarray:
        """Enter into `last` the piece that ends at each position after the first `known`; return where each begins.

        -1 in `last` marks a word's begin, and CLOSED a position at which no piece may begin.
        """
        values = mix(points.astype(np.uint64) + np.uint64(1))
        back = np.zeros(last.shape, dtype=np.int64)
        for end in range(known + 1, last.shape[1]):
            sizes = min(end, self.longest)
            keys = mix(np.cumsum(values[:, end - sizes: end][:, ::-1] * self.powers[:sizes], axis=1, dtype=np.uint64))
            rows, size = np.nonzero(self.screen[keys >> np.uint64(44)])
            keys = keys[rows, size]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            hit = self.keys[at] == keys
            rows, begin, piece = rows[hit], end - 1 - size[hit], self.ids[at[hit]]
            before = last[rows, begin]
            # Nothing merges with a word's begin or with an unknown character.
            free = (before == -1) | (before >= self.count)
            bound = np.flatnonzero((before >= 0) & ~free)
            free[bound] = self._stay_apart(before[bound], piece[bound])
            last[:, end], back[:, end] = self.count + points[:, end - 1], end - 1
            last[rows[free], end], back[rows[free], end] = piece[free], begin[free]
        return back

    def _long_word(self, word: str) -> bytes:
        """Pieces of one long word, whose parts advance together.

        What ends at a position depends only on the few positions before it. A part is first
        filled as if a word began there, then from the end of the part before it. The parts are
        then gone through in order: a part whose true predecessor ends otherwise than assumed is
        filled again, unless the same characters have already been met after the same end.
        """
        head = self.longest
        parts = -(-len(word) // PART)
        text = np.zeros(head + parts * PART, dtype=np.int32)
        text[head: head + len(word)] = np.frombuffer(word.encode("utf-32-le"), dtype=np.uint32)
        points = np.lib.stride_tricks.sliding_window_view(text, head + PART)[::PART]
        fresh = np.full(head + 1, CLOSED, dtype=np.int64)
        fresh[head] = -1
        ends = np.tile(fresh, (parts, 1))
        met: dict[tuple[bytes, bytes], tuple[np.ndarray, np.ndarray]] = {}

        def fill(rows: slice) -> np.ndarray:
            last = np.full((len(ends[rows]), head + PART + 1), CLOSED, dtype=np.int64)
            last[:, : head + 1] = ends[rows]
            sizes = np.arange(last.shape[1]) - self._fill(points[rows], last, head)
            for part, end, found, size in zip(points[rows], ends[rows], last, sizes):
                met[part.tobytes(), end.tobytes()] = found.astype(np.int32), size[head + 1:].astype(np.int32)
            return last[:, -head - 1:]

        ends[1:] = fill(slice(None))[:-1]
        fill(slice(1, None))
        end, pieces, sizes = fresh, [], []
        for k in range(parts):
            ends[k] = end
            if (points[k].tobytes(), end.tobytes()) not in met:
                fill(slice(k, k + 1))
            found, size = met[points[k].tobytes(), end.tobytes()]
            end = found[-head - 1:].astype(np.int64)
            pieces.append(found[head + 1:])
            sizes.append(size)
        pieces, sizes, at, path = np.concatenate(pieces), memoryview(np.concatenate(sizes)), len(word), []
        while at:
            path.append(at - 1)
            at -= sizes[at - 1]
        ids = pieces[path[::-1]]
        if (ids < self.count).all():
            return ids.tobytes()
        return np.concatenate([self._spell(piece) for piece in ids.tolist()]).astype(np.int32).tobytes()

    def _follow(self, last: np.ndarray, back: np.ndarray) -> list[bytes]:
        """Ids along the pointers back from the end of each word, all words together."""
        rows, end, found = np.arange(len(last)), np.full(len(last), last.shape[1] - 1), []
        while end.any():
            found.append(last[rows, end])
            end = back[rows, end]
        path = np.stack(found[::-1], axis=1)
        taken = path >= 0
        data, edges = path[taken].astype(np.int32).tobytes(), np.concatenate([[0], np.cumsum(taken.sum(axis=1)) * 4]).tolist()
        ids = [data[a:b] for a, b in zip(edges, edges[1:])]
        for row in np.flatnonzero((path >= self.count).any(axis=1)).tolist():
            ids[row] = np.concatenate([self._spell(piece) for piece in path[row][taken[row]].tolist()]).astype(np.int32).tobytes()
        return ids

    def _spell(self, piece: int) -> np.ndarray:
        """A piece's own id, or the ids of the bytes of a character that is no piece."""
        if piece < self.count:
            return np.array([piece])
        return self.bytes[list(chr(piece - self.count).encode("utf-8"))]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text, without begin and end marks; none for a missing or empty text."""
        split = [self.splitter.findall((self.prefix + t).replace(BLANK, " ")) if t else [] for t in texts]
        if len(self.words) > REMEMBERED:
            self.words.clear()
        by_length: dict[int, list[str]] = {}
        for word in set().union(*split).difference(self.words):
            by_length.setdefault(len(word), []).append(word)
        for length, words in by_length.items():
            if length > 2 * PART:
                self.words.update((word, self._long_word(word)) for word in words)
                continue
            step = max(1, CELLS // length)
            for at in range(0, len(words), step):
                self.words.update(zip(words[at: at + step], self._advance(words[at: at + step], length)))
        known = self.words.__getitem__
        ids = [np.frombuffer(b"".join(map(known, words)), dtype=np.int32) for words in split]
        for length, words in by_length.items():
            if length > 2 * PART:  # too large to keep, and hardly ever repeated
                for word in words:
                    del self.words[word]
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of the given ids. Bytes that are no valid text become replacement marks."""
        return b"".join(map(self.surface.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(self.prefix)


def encode_texts(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """Add `piece_ids`, `n_pieces` and `restored` (whether decoding gives the text back).

    `model_file` is read here and sent along with the tasks. A missing or empty text has no
    pieces and counts as restored. The one loss is the model's own: the character U+2581
    comes back as a blank. Columns of the three names are replaced; repeated rows all stay.
    """
    model = Path(model_file).read_bytes()
    # The ids take several times the room of the text, and a batch's ids go back together.
    docs.sparkSession.conf.set(BATCH_BYTES, str(8 << 20))

    def prepare():
        codec = PieceCodec(model)

        def work(texts):
            encoded = codec.encode(texts)
            return {"piece_ids": encoded, "n_pieces": [len(ids) for ids in encoded],
                    "restored": [codec.decode(ids) == (t or "") for ids, t in zip(encoded, texts)]}
        return work

    names = [docs[c] for c in docs.columns if c not in ("piece_ids", "n_pieces", "restored")]
    code = text_function(prepare, "piece_ids array<int>, n_pieces long, restored boolean")
    return docs.select(*names, code(docs[text_col]).alias("_code")).select(
        *names, "_code.piece_ids", "_code.n_pieces", "_code.restored")
