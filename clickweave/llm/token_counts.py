"""Token counts of texts without building their tokens.

Most words of a text are one token. Which vocabulary strings encode alone as one token is
worked out once from the tokenizer file; such words count at sight, and only the rest go
through the merges.
"""

from __future__ import annotations

import json
import re
from pathlib import Path

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickweave.llm.batches import text_function

WORD_END = "</w>"
LATIN_END = "\u0250"
REMEMBERED = 300_000  # words whose count a task keeps at hand


class TokenCounter:
    """Counts tokens as the tokenizer itself does, without added begin and end tokens."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        self.model, self.normalizer, self.splitter = tokenizer.model, tokenizer.normalizer, tokenizer.pre_tokenizer
        added = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, added))) if added else re.compile(r"(?!)")
        self.whole = self._whole_tokens(tokenizer.get_vocab(with_added_tokens=False))
        # Latin words are split here, by the tokenizer's own pattern; this is faster than
        # one library call for each word. `spelling` has the library's spelling of each letter.
        split = json.loads(definition)["pre_tokenizer"]["pretokenizers"][0]
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.spelling = {c: "".join(piece for piece, _ in self.splitter.pre_tokenize_str(chr(c))) for c in range(ord(LATIN_END))}
        self.words: dict[str, int] = {}

    def _whole_tokens(self, vocabulary: dict[str, int]) -> frozenset[str]:
        """Pre-tokens that the merges provably turn into the one token of that name."""
        names = (t.removesuffix(WORD_END) for t in vocabulary if t.endswith(WORD_END) and t != WORD_END)
        return frozenset(t for t in names if len(self.model.tokenize(t)) == 1)

    def _word(self, word: str) -> int:
        word = word.lower() if word.isascii() else self.normalizer.normalize_str(word)
        if max(word) < LATIN_END:
            pieces = [piece.translate(self.spelling) for piece in self.pattern.findall(word)]
        else:
            pieces = [piece for piece, _ in self.splitter.pre_tokenize_str(word)]
        return sum(1 if piece in self.whole else len(self.model.tokenize(piece)) for piece in pieces)

    def count(self, text: str | None) -> int:
        """Number of tokens. Added tokens written out in the text count as one each."""
        if not text:
            return 0
        specials = len(self.special.findall(text))
        total, known = specials, self.words
        for part in self.special.split(text) if specials else (text,):
            # No token spans a blank or a line feed, so equal words always count alike.
            for word in part.replace("\n", " ").split(" "):
                n = known.get(word)
                if n is None:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    n = self._word(word) if word else 0
                    if len(word) < 64:
                        known[word] = n
                total += n
        return total


def count_tokens(docs: DataFrame, tokenizer_file: str, text_col: str = "text", limit: int = 2048) -> DataFrame:
    """Add `n_bytes` (UTF-8), `n_tokens` and `over_limit` to every row.

    `tokenizer_file` is a word-end BPE vocabulary in the JSON format of the tokenizers
    library; it is read here and sent along with the tasks. Missing and empty texts have no
    bytes and no tokens. Columns of the three names are replaced; repeated rows all stay.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def prepare():
        counter = TokenCounter(definition)
        return lambda texts: {"n": [counter.count(t) for t in texts]}

    names = [docs[c] for c in docs.columns if c not in ("n_bytes", "n_tokens", "over_limit")]
    tokens = text_function(prepare, "n long")(docs[text_col])["n"]
    size = F.coalesce(F.octet_length(docs[text_col]), F.lit(0)).cast("long")
    return (docs.select(*names, size.alias("n_bytes"), tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
