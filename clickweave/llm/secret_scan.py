"""Find credentials in texts and tell live-looking ones from widely copied examples.

Documentation samples are copied from project to project, while a real key stays with the
one who leaked it. So every candidate is hashed, and the hash's distinct repositories and
owners are counted over the whole corpus. Everything here is built from Spark's own
functions; the found values themselves are never stored, only their hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.storage import stored

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
LOOSE = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "loose")
SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def find_spans(text: Column, pattern: str, kind: int, value_group: int = 0) -> Column:
    """Every match as (start, kind, end, value), in code points, end exclusive.

    Splitting at the matches gives the text between them; the running sum of the lengths
    of gaps and matches gives each position. The sum runs over blocks of matches, so that a
    list of very many is not copied once for each of them.
    """
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("value"))

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def add_block(done: Column, block: Column) -> Column:
        begin = F.struct(F.element_at(done, -1)["at"].alias("at"), F.array().cast(SPANS).alias("spans"))
        return F.concat(done, F.array(F.aggregate(block, begin, add)))

    begin = F.array(F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")))
    found = F.flatten(F.transform(F.aggregate(_blocks(pieces), begin, add_block), lambda block: block["spans"]))
    return F.when(text.rlike(pattern), F.filter(found, lambda s: s["value"].isNotNull())).otherwise(F.array().cast(SPANS))


def _blocks(items: Column) -> Column:
    """An array in blocks, of about as many items each as there are blocks."""
    def cut(whole: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(whole))).cast("int")
        numbers = F.sequence(F.lit(0), F.floor((F.size(whole) - 1) / size).cast("int"))
        return F.when(size > 0, F.transform(numbers, lambda n: F.slice(whole, n * size + 1, size)))

    # The one-element array gives the items a name, so that they are worked out once.
    return F.coalesce(F.element_at(F.transform(F.array(items), cut), 1), F.array())


def _touching_none(spans: Column, others: Column) -> Column:
    """Spans that overlap none of the others. Whole blocks of others are ruled out by their range."""
    ranges = F.transform(_blocks(others), lambda block: F.struct(
        F.array_min(F.transform(block, lambda o: o["start"])).alias("start"),
        F.array_max(F.transform(block, lambda o: o["end"])).alias("end"), block.alias("block")))
    overlap = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    # As above: the ranges are worked out once, not for each span.
    return F.flatten(F.transform(F.array(ranges), lambda known: F.filter(spans, lambda s: ~F.exists(
        known, lambda r: overlap(r, s) & F.exists(r["block"], lambda o: overlap(o, s))))))


def _listed(spans: Column) -> Column:
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, repository: str, owner: str, id_col: str = "doc_id", text_col: str = "text",
                 min_owners: int = 3, min_repositories: int = 3) -> DataFrame:
    """One row per document row with its credential spans and how its candidates are shared.

    Base spans are `assign` (a named credential with a value of 6 or more characters),
    `access` (access key ids of 20 or more) and `hex` (24 or more hexadecimal digits). On
    top come `loose` spans: other runs of 20 or more key characters with letters and digits
    that touch no base span and are not widely copied. A value is widely copied once it
    occurs under `min_owners` owners and in `min_repositories` repositories.

    Returns `id_col`, `n_assign`, `n_access`, `n_hex`, `base_sha256` and `spans` (each a list
    of kind:start:end by start), `n_specific` and `n_copied` (base and loose candidates by
    how they are shared). A missing text counts as empty; a missing owner or repository
    counts as none. Repeated rows are each returned; other columns of `docs` are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    assign = F.filter(find_spans(text, ASSIGN, 0, 2), lambda s: F.length(s["value"]) >= 6)
    access = F.filter(find_spans(text, ACCESS, 1), lambda s: F.length(s["value"]) >= 20)
    hashed = lambda spans: F.transform(spans, lambda s: s.withField("value", F.sha2(s["value"], 256)))
    scanned = (docs.select(F.col(id_col).alias("id"), F.col(repository).alias("repository"), F.col(owner).alias("owner"),
                           F.array_sort(F.concat(assign, access, find_spans(text, HEX, 2))).alias("base"),
                           F.filter(find_spans(text, LOOSE, 3), lambda s: s["value"].rlike("[0-9]")
                                    & s["value"].rlike("[A-Za-z]")).alias("loose"))
               .withColumn("loose", _touching_none(F.col("loose"), F.col("base")))
               .select(F.monotonically_increasing_id().alias("row"), "id", "repository", "owner",
                       hashed(F.col("base")).alias("base"), hashed(F.col("loose")).alias("loose")))
    scanned = stored(scanned, "secret-spans")
    candidates = scanned.select("row", "repository", "owner", F.explode(F.concat("base", "loose")).alias("span"))
    candidates = candidates.select("row", "repository", "owner", "span", F.col("span.value").alias("value"))
    judged = (candidates.join(widely_copied(candidates, min_owners, min_repositories), "value", "left")
              .groupBy("row").agg(F.count("copied").alias("n_copied"), F.count_if(F.col("copied").isNull()).alias("n_specific"),
                                  F.collect_list(F.when(F.expr("copied IS NULL AND span.kind = 3"), F.col("span"))).alias("added")))
    kinds = [F.size(F.expr(f"filter(base, s -> s.kind = {k})")).cast("long").alias(f"n_{KINDS[k]}") for k in range(3)]
    added = F.coalesce("added", F.array().cast(SPANS))
    return (scanned.join(judged, "row", "left")
            .select(F.col("id").alias(id_col), *kinds, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                    _listed(F.array_sort(F.concat("base", added))).alias("spans"),
                    F.coalesce("n_specific", F.lit(0)).alias("n_specific"), F.coalesce("n_copied", F.lit(0)).alias("n_copied")))


def widely_copied(candidates: DataFrame, min_owners: int, min_repositories: int) -> DataFrame:
    """Hashed values that occur under enough distinct owners and repositories.

    Copies inside one owner or repository are merged before the value is counted, so a
    value pasted into millions of files costs one row per task in the shuffle.
    """
    owners = candidates.select("value", "owner").distinct().groupBy("value").agg(F.count("owner").alias("owners"))
    repositories = (candidates.select("value", "repository").distinct().groupBy("value")
                    .agg(F.count("repository").alias("repositories")))
    return (owners.where(F.col("owners") >= min_owners)
            .join(repositories.where(F.col("repositories") >= min_repositories), "value")
            .select("value", F.lit(True).alias("copied")))
