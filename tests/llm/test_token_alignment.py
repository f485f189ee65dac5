"""Token alignment against a plain version that encodes whole texts. The texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from functools import reduce
from itertools import accumulate
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clickweave.llm import token_alignment

PARTS = ["a", "B", "'s", " ", "  ", "\n", "\r", "\t", "\x1c", "\x85", "\xa0", "　", "é", "日本", "1", "!)", "😀", "the", "▁",
         "\x00", "<|endoftext|>", ");\r"]


def files() -> list[str]:
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def aligner():
    return token_alignment.Aligner(Path(files()[0]).read_text(encoding="utf-8"), Path(files()[1]).read_bytes())


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(1)
    return ["".join(rnd.choice(PARTS) for _ in range(rnd.randrange(1, 50))) for _ in range(400)] + ["", None, " ", "one two\nthree"]


def plain(texts, aligner) -> list[list[tuple]]:
    """Groups of each text as pairs of id lists; none if the bytes differ."""
    a_library, b_library = Tokenizer.from_file(files()[0]), SentencePieceProcessor(model_file=files()[1])
    a_library.encode_special_tokens = True
    result = []
    for text in texts:
        groups, content = [], (" " + (text or "")).encode()
        a = a_library.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_library.encode(text) if text else []
        a_bytes, b_bytes = [aligner.a_bytes[i] for i in a], [aligner.b_bytes[i] for i in b]
        if b"".join(a_bytes) == b"".join(b_bytes) == content:
            a_ends, b_ends, i, j = list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes))), 0, 0
            for end in sorted(set(a_ends) & set(b_ends)):
                k, m = a_ends.index(end) + 1, b_ends.index(end) + 1
                groups.append((a[i:k], b[j:m]))
                i, j = k, m
        result.append(groups)
    return result


def spelled(groups) -> str:
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


def test_groups_and_link_counts_equal_the_plain_version(spark, texts, aligner):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, groups string, best int")
    aligned = token_alignment.align_tokens(docs, *files())
    expected = plain(texts, aligner)
    assert sum(map(bool, expected)) > 100 and sum(not e for e in expected) > 10
    counts = Counter((a[-1], b[-1]) for groups in expected for a, b in groups)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    rows = {r["doc_id"]: r for r in token_alignment.with_link_counts(aligned).collect()}
    for i, groups in enumerate(expected):
        links = [(a[-1], b[-1]) for a, b in groups]
        assert rows[i]["groups"] == spelled(groups), repr(texts[i])
        assert (rows[i]["n_a"], rows[i]["n_b"]) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert rows[i]["count_sum"] == sum(counts[x] for x in links)
        assert rows[i]["n_best"] == sum(counts[x] == most[x[1]] for x in links) and rows[i]["best"] == 1


def test_fragments_combine_in_any_order(texts, aligner):
    rnd = random.Random(2)
    for text in filter(None, texts):
        whole = " " + text
        cuts = sorted(rnd.randrange(len(whole) + 1) for _ in range(4))
        parts = [aligner.fragment(whole[a:b]) for a, b in zip([0, *cuts], [*cuts, len(whole)])]
        left = reduce(aligner.combine, parts)
        right = reduce(lambda after, before: aligner.combine(before, after), parts[::-1])
        assert aligner.close(left) == aligner.close(right) == aligner.align([whole])[0]


def test_long_texts_are_aligned_in_ranges(spark, texts):
    some = [t for t in texts[:60]] + ["word " * 300, "x" * 900, None]
    docs = spark.createDataFrame([(i % 7, t) for i, t in enumerate(some)], "doc_id long, text string")
    once, ranges = (token_alignment.align_tokens(docs, *files(), range_size=size) for size in (10_000, 20))
    assert sorted(map(str, once.collect())) == sorted(map(str, ranges.collect()))


def test_an_empty_table_has_no_links(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.with_link_counts(token_alignment.align_tokens(none, *files())).collect() == []
