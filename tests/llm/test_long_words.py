"""Very long words get the pieces that the library gives, in time proportional to their length."""

from __future__ import annotations

import base64
import os
import random

import pytest

from clickweave.llm.piece_codec import PART, PieceCodec

RANDOM = random.Random(1)
WORDS = {
    "encoded file": base64.b64encode(RANDOM.randbytes(60_000)).decode(),
    "one character": "=" * 50_001,
    "pairs, then another": "ab" * 9_000 + "x" * 7_000,
    "unknown characters": "".join(RANDOM.choice(["the", "ing", "Http", "über", "==", "0", "\U0001f600", "龘"]) for _ in range(9_000)),
    "just over the limit": "q" * (2 * PART),
    "whole parts": "zq" * (3 * PART // 2),
    "blanks": " " * 9_000 + "x",
}


@pytest.fixture(scope="module")
def codec():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as model:
        return PieceCodec(model.read())


@pytest.mark.parametrize("word", WORDS.values(), ids=WORDS.keys())
def test_long_words_equal_the_library(codec, word):
    texts = [word, f"before {word} after", word]
    found = codec.encode(texts)
    assert [ids.tolist() for ids in found] == codec.library.encode(texts)
    assert [codec.decode(ids) for ids in found] == texts
    assert word not in "".join(codec.words)
