"""URL filtering with rules that also reach the aliases of a blocked page.

A page is often known under several URLs, tied together by redirects and canonical
links. Blocking one of them should block them all, unless a rule allows an alias by name.
Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK_TAG = r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
REFRESH_TAG = r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty without `://`."""
    mark = F.instr(url, "://")
    rest = F.when(mark > 0, F.substring(url, mark + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def alias_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Edges `url`, `alias` from the canonical link and the refresh redirect of each page.

    Targets may be absolute, start with `//` or `/`, or be relative to the page's folder.
    """
    tagged = pages.where(F.col(html).rlike("(?i)canonical|http-equiv") & F.col(url).contains("://"))
    canonical = F.regexp_extract(F.regexp_extract(html, LINK_TAG, 0), r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    redirect = F.regexp_extract(F.regexp_extract(html, REFRESH_TAG, 0), r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    found = tagged.select(F.col(url).alias("url"), F.explode(F.array(canonical, redirect)).alias("to")).where("to != ''")
    to = F.replace("to", F.lit("&amp;"), F.lit("&"))
    site = F.regexp_extract("url", r"^[^/?#]*//[^/?#]*", 0)
    folder = F.regexp_extract("url", r"^[^/?#]*//[^/?#]*(/(?:[^?#]*/)?)?", 0)
    return found.select("url", F.when(to.contains("://"), to)
                        .when(to.startswith("//"), F.concat(F.substring_index("url", "//", 1), to))
                        .when(to.startswith("/"), F.concat(site, to))
                        .otherwise(F.concat(F.regexp_replace(folder, r"([^/])$", "$1/"), to)).alias("alias"))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each URL: `url`, `rule`, `action`; URLs without one are left out.

    `rules` has `host`, `path` and `action` (allow or block). A rule fits its host and
    all subdomains if the URL's path starts with the rule's path. Each URL is looked up
    under every parent domain of its host, so the join is on equal hosts however long the
    rule list is. Of equally long rules, allow wins, then the first in text order.
    """
    host, path = host_and_path(F.col("url"))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    wanted = (urls.select("url").where("url IS NOT NULL").distinct().select("url", host.alias("host"), path.alias("path"))
              .select("url", "path", F.explode(parents).alias("parent")))
    known = rules.select(F.col("host").alias("parent"), F.col("path").alias("start"), "action",
                         F.concat("host", "path").alias("rule"))
    fits = wanted.join(known, "parent").where(F.expr("startswith(path, start)"))
    best = F.min(F.struct(-F.length("rule"), "action", "rule")).alias("best")
    return fits.groupBy("url").agg(best).select("url", "best.rule", "best.action")


def filter_urls(pages: DataFrame, rules: DataFrame, links: DataFrame, url: str = "url") -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` (allow or block) to every page row.

    The longest fitting rule decides. A URL without a rule is blocked if any URL it is
    tied to by `links` (`url`, `alias`), however indirectly, is blocked by a rule; else it
    is allowed. Missing URLs have an empty host and path, no rule, and are allowed.
    Columns of `pages` with one of the four names are replaced; repeated rows all stay.
    """
    ends = links.select("url").union(links.select("alias"))
    ruled = match_rules(pages.select(F.col(url).alias("url")).union(ends), rules)
    groups = connected_components(links, "url", "alias").withColumnRenamed("node", "url")
    blocked = groups.join(ruled.where("action = 'block'"), "url").select("component").distinct()
    tainted = groups.join(blocked, "component", "left_semi").select("url", F.lit("block").alias("by_alias"))
    decided = ruled.join(tainted, "url", "full").select(
        F.col("url").alias("_url"), F.col("rule").alias("_rule"), F.coalesce("action", "by_alias").alias("_verdict"))
    host, path = host_and_path(F.col(url))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict") or c == url]
    return (pages.join(decided, pages[url] == decided["_url"], "left")
            .select(*(pages[c] for c in kept), host.alias("host"), path.alias("path"), F.col("_rule").alias("rule"),
                    F.coalesce("_verdict", F.lit("allow")).alias("verdict")))
