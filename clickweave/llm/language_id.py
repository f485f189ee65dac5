"""Language identification by comparing ranked n-gram lists.

A language's profile lists its most frequent letter n-grams in order. A document's own list
is compared with each profile: every n-gram counts by how many places it is out of place,
and the language with the smallest sum wins.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.batches import map_chunks, text_function
from clickweave.llm.storage import stored

RANKS = 400
LETTER_BITS = 21
UNKNOWN = "und"
BROADCAST_ROWS = 100_000  # of a label and a number each
PROFILES_AT_ONCE = 1000  # sent along with one pass over the texts: 3 MB


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point: itself if it is a letter, else 0."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(0x110000)], dtype=np.int64)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of all one- to three-letter sequences of a text.

    Case is ignored, and every run of other characters counts as one gap between words,
    which is part of the longer sequences.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    letters = np.concatenate([[0], _letters()[points], [0]])
    keep = letters > 0
    keep[1:] |= letters[:-1] > 0
    keep[0] = True
    one = letters[keep]
    two = one[:-1] << LETTER_BITS | one[1:]
    three = two[:-1] << LETTER_BITS | one[2:]
    codes = np.concatenate([one[one > 0], two, three]) if len(one) > 1 else one[:0]
    return np.unique(codes, return_counts=True)


def ranked(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent codes, in order; the smaller code first among equals."""
    return codes[np.argsort(-counts, kind="stable")[:RANKS]]


def learn_profiles(labelled: DataFrame, lang_col: str, text_col: str, id_col: str,
                   sample: int = 2000) -> dict[str, np.ndarray]:
    """Ranked n-grams of each language, from about `sample` documents of each.

    The documents are chosen by a hash of their id. Every label is learned, however rare; its
    profile takes 3 KB.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    share = F.least(F.lit(1.0), F.lit(float(sample)) / F.count(F.lit(1)))
    shares = stored(rows.groupBy(F.col(lang_col).alias("lang")).agg(share.alias("share")), "language-shares")
    if shares.count() <= BROADCAST_ROWS:
        shares = F.broadcast(shares)  # else all texts would be shuffled by language
    chance = F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(1 << 30)) / float(1 << 30)
    chosen = (rows.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), chance.alias("chance"))
              .join(shares, "lang").where("chance < share"))

    def prepare():
        def work(part):
            out, texts = {"lang": [], "code": [], "n": []}, {}
            for lang, text in zip(part["lang"], part["text"]):
                texts.setdefault(lang, []).append(text)
            for lang in sorted(texts):
                codes, counts = ngram_counts("\n".join(texts[lang]))
                out["lang"] += [lang] * len(codes)
                out["code"] += codes.tolist()
                out["n"] += counts.tolist()
            return out
        return work

    counted = (map_chunks(chosen.select("lang", "text"), prepare, "lang string, code long, n long")
               .groupBy("lang", "code").agg(F.sum("n").alias("n")))
    place = F.expr("row_number() OVER (PARTITION BY lang ORDER BY n DESC, code)")
    best = counted.select("lang", "code", place.alias("place")).where(F.col("place") <= RANKS)
    lists = best.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "code")))["code"].alias("codes"))
    return {row["lang"]: np.array(row["codes"], dtype=np.int64) for row in lists.toLocalIterator()}


def predict(text: str | None, profiles: list[tuple[str, np.ndarray, np.ndarray]]) -> tuple[str, float]:
    """Best language of a text and a score from 0 (nothing in common) to 1 (same ranking).

    `profiles` holds names, sorted codes and their ranks. A text without any letter, or
    no profile at all, gives `und` and 0; of equally near languages the first wins.
    """
    own = ranked(*ngram_counts(text))
    if not len(own) or not profiles:
        return UNKNOWN, 0.0
    rank, best = np.arange(len(own)), (2.0, UNKNOWN)
    for name, codes, places in profiles:
        at = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
        apart = np.where(codes[at] == own, np.abs(places[at] - rank), RANKS)
        best = min(best, (float(apart.mean()) / RANKS, name))
    return best[1], 1.0 - best[0]


def _guess(profiles: list[tuple[str, np.ndarray]], text: Column) -> Column:
    """The nearest of some profiles: `lang_pred` and `score`."""
    def prepare():
        known = []
        for name, codes in profiles:
            order = np.argsort(codes)
            known.append((name, np.asarray(codes)[order], order))

        def work(texts):
            found = [predict(t, known) for t in texts]
            return {"lang_pred": [name for name, _ in found], "score": [score for _, score in found]}
        return work

    return text_function(prepare, "lang_pred string, score double")(text)


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """Add `lang_pred` and `score` to every row, replacing columns of these names.

    Texts are compared with 1,000 profiles at a time, and the nearest of all wins.
    """
    names = [docs[c] for c in docs.columns if c not in ("lang_pred", "score")]
    ordered = sorted(profiles.items())
    parts = [ordered[at: at + PROFILES_AT_ONCE] for at in range(0, len(ordered), PROFILES_AT_ONCE)] or [[]]
    guessed = docs.select(*names, *(_guess(part, docs[text_col]).alias(f"_guess{k}") for k, part in enumerate(parts)))
    # Of equally near languages the first wins, as within a part.
    ranked_guesses = [F.struct((-F.col(f"_guess{k}.score")).alias("below"), F.col(f"_guess{k}.lang_pred").alias("name"))
                      for k in range(len(parts))]
    best = F.least(*ranked_guesses) if len(parts) > 1 else ranked_guesses[0]
    return guessed.select(*names, best["name"].alias("lang_pred"), (-best["below"]).alias("score"))
