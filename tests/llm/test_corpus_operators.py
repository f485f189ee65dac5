"""Corpus operators against plain versions over small rows, odd ones included.

All texts, credentials and pages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clickweave.llm import (components, decontaminate, exact_dedup, html_text, language_id, near_dedup, piece_codec,
                            repeated_passages, secret_scan, token_counts, url_filter)

SPACES = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, place string, kept string"


def some_texts(seed: int = 5) -> list[str | None]:
    """Short random texts with shared passages, near and exact copies, and odd ones."""
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["The", "é", "x,", " ", "日本"]
    passages = [[rnd.choice(words) for _ in range(n)] for n in (13, 20, 40)]
    texts: list[str | None] = []
    for _ in range(60):
        body = [rnd.choice(words) for _ in range(rnd.randrange(0, 60))]
        if rnd.random() < 0.5:
            at = rnd.randrange(len(body) + 1)
            body[at:at] = rnd.choice(passages)
        texts.append(rnd.choice([" ", "\n", " \t "]).join(body))
    texts += [texts[3], texts[3], texts[7] + " end", "", None, " \n ", "one", "two words", "a " * 40, "z" * 5000]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "en", f"s{i % 4}", "extra", "clash") for i, t in enumerate(some_texts())]
    return spark.createDataFrame(rows, SCHEMA)


def test_token_counts_equal_the_tokenizer(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = ["<|endoftext|> a<|startoftext|>b", "It's'S aİ ẞ 12 3\x1c\x85 ½ don't!!'t", "ΌΣΟΣ ǅ ﬁ é", "a b", "\x00"]
    latin = [f"a{chr(c)}B{chr(c)}" for c in range(1, 0x250)]
    more = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(odd + latin)], "doc_id long, text string")
    got = token_counts.count_tokens(docs.select("doc_id", "text").union(more), path, limit=40).collect()
    library = Tokenizer.from_file(path)
    for row in got:
        assert row["n_tokens"] == len(library.encode(row["text"] or "", add_special_tokens=False).ids), repr(row["text"])
        assert row["n_bytes"] == len((row["text"] or "").encode())
        assert row["over_limit"] == (row["n_tokens"] > 40)


def test_pieces_equal_the_library_and_decode(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    odd = ["   ", " a", "x    y       zz" + " " * 30 + "q", "\n\n a\tb\r\n", "日本語 텍스트 😀", "==--aaaaaaaaaaa" * 9, "\x00\x01"]
    more = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    library = SentencePieceProcessor(model_file=path)
    for row in piece_codec.encode_texts(docs.select("doc_id", "text").union(more), path).collect():
        assert row["piece_ids"] == library.encode(row["text"] or "")
        assert row["restored"] and row["n_pieces"] == len(row["piece_ids"])


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><h2>Site</h2></header>
<nav><ul><li><a href=/a>Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>A &amp; B</h1><p>First  <b>bold</b>
text<br>after<p>Ok.<div class="ad">Buy this now</div><p>Last one of the words &eacute;.</p></article>
<aside>See also</aside><div id="comments"><p>Reader says a lot of words about this article here</p></div>
<form><label>Name</label></form><!-- x --><script>var t="</p>";</script><footer>&copy; us</footer></body></html>"""


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    rows = [(1, PAGE, "x"), (2, None, "x"), (3, "", "x"), (4, "<p>unclosed <b", "x"), (5, "<nav>Menu</nav>", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()}
    assert got[1] == "A & B\nFirst bold text after\nOk.\nLast one of the words é."
    assert got[2] == got[3] == got[5] == ""


@pytest.mark.parametrize(("page", "want"), [
    ('<nav>Menu</nav><div class="content has-sidebar"><h1>Title</h1><p>{}</p><div class="sidebar">More here</div></div>', "Title\n{}"),
    ('<form id="page"><div class="site-header">Site</div><div><h1>Title</h1><p>{}</p></div><form class="search">Find</form></form>', "Title\n{}"),
    ('<article><header class="entry-header"><h1>Title</h1></header><p>{}</p></article><footer>Us</footer>', "Title\n{}"),
    ('<div class="post"><header class="entry-header"><h1>Title</h1></header><p>{}</p></div>', "Title\n{}"),
    ('<div class="sidebar-right"><div><p>{}</p></div><div class="sidebar"><p>See also these</p></div></div>', "{}"),
    ('<article><p>{0}</p></article><div id="comments"><p>{0}</p><p>{0}</p></div>', "{}"),
    ('<article><p>{0}</p><div class="ad"><p>{0}</p></div><p>{0}</p></article>', "{0}\n{0}"),
])
def test_main_text_keeps_an_article_inside_marked_wrappers(page, want):
    text = "Some words of the article that go on for a while, so that it reads like a paragraph of a page. " * 3
    assert html_text.main_text(page.format(text)) == want.format(text.strip())


def test_minimum_cut_is_the_cheapest_labelling():
    rnd = random.Random(1)
    for _ in range(50):
        n = rnd.randrange(1, 9)
        prices = [rnd.uniform(-3, 3) for _ in range(n)]
        edges = [(i, j, rnd.uniform(0, 2)) for i in range(n) for j in range(i) if rnd.random() < 0.5]

        def cost(keep):
            lost = sum(abs(p) for p, k in zip(prices, keep) if (p > 0) != k)
            return lost + sum(c for a, b, c in edges if keep[a] != keep[b])

        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert cost(html_text.minimum_cut(prices, edges)) == pytest.approx(best)


@pytest.mark.parametrize(("length", "first"), [(13, None), (13, 13), (7, 2)])
def test_repeated_passages_equal_a_plain_search(docs, length, first):
    rows = sorted((r["doc_id"], SPACES.findall(r["text"] or "")) for r in docs.collect())
    smallest: dict[tuple, int] = {}
    for i, words in rows:
        for k in range(len(words) - length + 1):
            smallest.setdefault(tuple(words[k:k + length]), i)
    want = {}
    for i, words in rows:
        gone = {j for k in range(len(words) - length + 1) if smallest[tuple(words[k:k + length])] < i for j in range(k, k + length)}
        want[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    got = repeated_passages.remove_repeated_passages(docs, length, first).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in got} == want
    assert sum(w[1] for w in want.values()) > 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    found = [(m.start(), 0, m.end()) for m in re.finditer(secret_scan.ASSIGN, text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer(secret_scan.ACCESS, text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24])


def test_secret_spans_and_sharing(spark):
    key, copied = "AKIA" + "Z9" * 9, "Examp1eExamp1eExamp1e00"
    texts = [f"é😀 token = \"{'ab' * 20}\" and {key}", "secret=token: abcdefgh", 'PASSWORD: "hunter22" api_key=xy apikey = abc123def',
             f"see {copied} here", f"{copied}", f"or {copied}", "alone Own1yHereOwn1yHere99 ok", "", None, "password=" + "q" * 3000]
    docs = spark.createDataFrame([(i, t, f"o{i}") for i, t in enumerate(texts)] + [(0, texts[0], None)],
                                 "doc_id long, text string, source string")
    got = secret_scan.scan_secrets(docs, "doc_id", "source").collect()
    assert len(got) == len(texts) + 1
    for row in got:
        spans = base_spans(texts[row["doc_id"]] or "")
        listed = ",".join(f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in spans)
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [sum(s[1] == k for s in spans) for k in range(3)]
        if row["doc_id"] in (3, 4, 5):
            assert (row["spans"], row["n_copied"]) == ("", 1)
        elif row["doc_id"] == 6:
            assert (row["spans"], row["n_specific"]) == ("loose:6:26", 1)
        else:
            assert row["spans"] == listed


def test_language_profiles_predict_unseen_texts(spark):
    seeds = {"en": "the and of to in that with which for have this from they", "de": "der die und das nicht mit von sich auf für eine",
             "fr": "les des une que dans pour qui sur avec est pas être"}
    rnd = random.Random(2)
    make = lambda lang, n: " ".join(rnd.choice(seeds[lang].split()) for _ in range(n))
    learn = spark.createDataFrame([(i, make(x, 50), x) for x in seeds for i in range(20)] + [(99, None, "en"), (98, "abc", None)],
                                  "doc_id long, text string, lang string")
    profiles = language_id.learn_profiles(learn, "lang", "text", "doc_id")
    assert set(profiles) == set(seeds) and all(len(p) <= language_id.RANKS for p in profiles.values())
    odd = [("und", None), ("und", ""), ("und", "12 3.4 !!")]
    rows = [(x, make(x, 30), "old") for x in seeds for _ in range(10)] + [(x, t, "old") for x, t in odd]
    got = language_id.identify_languages(spark.createDataFrame(rows, "want string, text string, score string"), profiles).collect()
    assert all(r["want"] == r["lang_pred"] and 0 <= r["score"] <= 1 for r in got) and len(got) == len(rows)
    none = language_id.identify_languages(learn.select("text"), language_id.learn_profiles(learn.limit(0), "lang", "text", "doc_id"))
    assert {r["lang_pred"] for r in none.collect()} == {"und"}


def test_rare_languages_among_many_are_learned(spark, monkeypatch):
    rows = [(i, "".join(chr(0x4E00 + 9 * i + k) for k in range(9)), f"l{i // 2:04}") for i in range(2100)] + [(9999, "ωψχ φυτ ςρπ", "rare")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language_id.learn_profiles(docs, "lang", "text", "doc_id")
    assert len(profiles) == 1051
    some = docs.where("doc_id % 100 = 99")
    got = [tuple(r) for r in language_id.identify_languages(some, profiles).orderBy("doc_id").collect()]
    assert len(got) == 22 and all(lang == guess and score > 0 for _, _, lang, guess, score in got)
    monkeypatch.setattr(language_id, "PROFILES_AT_ONCE", 2000)
    assert got == [tuple(r) for r in language_id.identify_languages(some, profiles).orderBy("doc_id").collect()]


@pytest.mark.parametrize("weak", [False, True])
def test_exact_groups_over_several_batches(spark, docs, weak):
    digest = (lambda text: F.length(text) % 3) if weak else exact_dedup.sha256
    twice = docs.union(docs.where("doc_id = 9")).repartition(4)
    got = exact_dedup.deduplicate(twice, digest=digest, files_per_batch=1).collect()
    groups = defaultdict(list)
    for row in twice.collect():
        groups[row["text"] or ""].append(row["doc_id"])
    assert len(got) == twice.count() and sum(r["kept"] for r in got) == len(groups)
    for row in got:
        own = groups[row["text"] or ""]
        assert (row["keep_id"], row["group_size"]) == (max(own), len(own))
        assert not row["kept"] or row["doc_id"] == max(own)


def test_near_duplicate_groups_equal_all_pairs(docs):
    def plain_print(text):
        words = SPACES.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {r["doc_id"]: plain_print(r["text"]) for r in docs.collect()}
    for radius in (3, 22):
        label = {i: i for i in prints}
        for _ in prints:
            label = {i: min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= radius) for i in prints}
        got = near_dedup.near_duplicates(docs, 3, radius).collect()
        assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {i: (f"{p:016x}", label[i]) for i, p in prints.items()}


def test_benchmark_items_equal_a_plain_search(spark):
    rnd = random.Random(4)
    line = lambda n: [f"t{rnd.randrange(500)}" for _ in range(n)]
    items = [line(n) for n in (30, 30, 12, 5, 3)]
    near = items[0][2:] + ["other"]
    texts = [line(20) + items[0] + line(9), items[1], [w.upper() + "!" for w in items[2]], line(50), line(4) + near, items[3], items[4],
             line(8) + items[0][:15] + line(8), [], items[1] * 3]
    docs = spark.createDataFrame([(i, " ".join(t), "x") for i, t in enumerate(texts)] + [(90, None, "x")], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(7, None), (8, "")], "item_id long, text string")

    def shingles(words):
        return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))

    want = set()
    for d, text in enumerate(texts):
        words = re.sub("[^a-z0-9 ]", "", " ".join(text).lower()).split()
        for k, item in enumerate(items):
            for at in range(max(1, len(words) - len(item) + 1)):
                a, b = shingles(words[at:at + len(item)]), shingles(item)
                if b and sum((a & b).values()) >= 0.8 * sum((a | b).values()) or words == item:
                    want.add((d, k))
    got = decontaminate.find_benchmark_items(docs, bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == want and len(got) == len(want) >= 6
    assert decontaminate.find_benchmark_items(docs, bench.limit(0)).count() == 0


def test_short_benchmark_items_match_word_for_word(spark):
    items = ["Photosynthesis produces glucose?", "yes", "日本の首都はどこですか", "東京"]
    texts = ["Today: photosynthesis produces glucose, they say", "Yes!", "yes we can", "問題。日本の首都はどこですか。答えは東京です", "東京",
             "photosynthesis never produces glucose", "PHOTOSYNTHESIS PRODUCES GLUCOSE"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = decontaminate.find_benchmark_items(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"], r["similarity"]) for r in got) == [(0, 0, 1.0), (1, 1, 1.0), (3, 2, 1.0), (4, 3, 1.0), (6, 0, 1.0)]


def test_benchmark_texts_stay_on_the_executors(spark, monkeypatch):
    fetched = []
    for name in ("collect", "toLocalIterator", "toPandas", "toArrow"):
        plain = getattr(type(spark.range(0)), name)
        monkeypatch.setattr(type(spark.range(0)), name, lambda self, *a, f=plain, **b: (fetched.append(self.columns), f(self, *a, **b))[1])
    docs = spark.createDataFrame([(1, " ".join(f"t{i}" for i in range(30)))], "doc_id long, text string")
    found = decontaminate.find_benchmark_items(docs, docs.withColumnRenamed("doc_id", "item_id"))
    assert not [columns for columns in fetched if "text" in columns]
    assert found.count() == 1


def test_benchmark_items_of_two_repeated_shingles(spark):
    docs = spark.createDataFrame([(1, "la di " * 20 + "la"), (2, "di la " * 20 + "di"), (3, "la la " * 20)], "doc_id long, text string")
    got = decontaminate.find_benchmark_items(docs, docs.where("doc_id = 1").withColumnRenamed("doc_id", "item_id")).collect()
    assert {r["doc_id"]: r["similarity"] for r in got} == {1: 1.0, 2: pytest.approx(36 / 38)}


def test_components_of_a_chain_a_hub_and_a_pair(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(201, 200), (5, 5), (None, 3), (300, 300)]
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    want = {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)} | {200: 200, 201: 200}
    assert {r["node"]: r["component"] for r in got} == want and len(got) == len(want)


def test_url_rules_and_aliases(spark):
    link = '<link rel="canonical" href="{}">'
    rows = [(1, "http://Example.com/en/a?q", ""), (2, "https://www.example.com/en/a", link.format("http://example.com/en/a")),
            (3, "https://other.org/x", link.format("https://cdn.org/y?a=1&amp;b=2")), (4, "https://cdn.org/y?a=1&b=2",
             '<meta http-equiv="refresh" content="0; url=http://shop.net/fr/z">'), (5, "http://example.com", ""), (6, "no scheme", None),
            (7, None, None), (8, "http://shop.net/fr#x", ""), (9, "http://notexample.com/en/", ""), (3, "https://other.org/x", ""),
            (10, "http://far.org/d/e", link.format("/up")), (11, "http://a.net/es/?x", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("rule", F.lit("old"))
    rules = spark.createDataFrame([("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
                                   ("net", "/es/", "block"), ("net", "/fr/", "block")], "host string, path string, action string")
    links = url_filter.alias_links(pages)
    assert ("http://far.org/d/e", "http://far.org/up") in {tuple(r) for r in links.collect()}
    got = sorted((r["page_id"], r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.filter_urls(pages, rules, links).fillna("-", "rule").collect())
    assert got == sorted([(1, "example.com", "/en/a", "example.com/en/", "block"), (2, "www.example.com", "/en/a", "www.example.com/en/", "allow"),
                          (3, "other.org", "/x", "-", "block"), (3, "other.org", "/x", "-", "block"), (4, "cdn.org", "/y", "-", "block"),
                          (5, "example.com", "", "-", "allow"), (6, "", "", "-", "allow"), (7, "", "", "-", "allow"), (8, "shop.net", "/fr", "-", "allow"),
                          (9, "notexample.com", "/en/", "com/", "allow"), (10, "far.org", "/d/e", "-", "allow"), (11, "a.net", "/es/", "net/es/", "block")])


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path = os.environ["TOKENIZER_DIR"]
    results = [token_counts.count_tokens(none, f"{path}/word_bpe_49k.json"), piece_codec.encode_texts(none, f"{path}/piece_bpe_32k.model"),
               repeated_passages.remove_repeated_passages(none), secret_scan.scan_secrets(none, "doc_id", "source"),
               language_id.identify_languages(none, {}), exact_dedup.deduplicate(none), near_dedup.near_duplicates(none),
               html_text.extract_text(none.withColumnRenamed("text", "html"))]
    assert [r.count() for r in results] == [0] * len(results)
