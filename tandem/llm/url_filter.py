"""Web pages allowed or blocked by rules for hosts and paths, and by the links between hosts.

Where no rule speaks, trust and distrust decide. Trust starts at hosts with allowed pages
and follows their links: whom a good host links to is likely good. Distrust starts at
hosts with blocked pages and follows links backwards: who links to a bad host is likely
bad. Both are personalised PageRanks over the graph of hosts. A host is blocked when its
distrust is above its trust.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tandem.storage import stored

#: A host is large when it has over one part in so many of all pages, so there are never more large hosts than this.
LARGE_HOSTS = 10_000
#: Links of one host that go to one task at most.
LINKS_PER_KEY = 1_000_000

#: The host that a link in a page's markup names; links within the site name none.
_LINKED_HOST = r"""(?i)<a\s[^<>]*?\bhref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]++)"""


def _lower(text: Column) -> Column:
    """A-Z in lower case; other letters stay, as host names compare by these alone."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end; empty without one."""
    return _lower(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest of ``(verdict, host, path)`` that fits, as a struct ``(rule, verdict)``; null if none does.

    A rule fits its host and all hosts below it when the path starts with the rule's.
    Of equally long rules the one listed first counts.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1]) + len(r[2])):
        fits = ((host == rule_host) | F.endswith(host, F.lit(f".{rule_host}"))) & F.startswith(path, F.lit(rule_path))
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(src, dst, weight)``: the pages of host ``src`` that link to another host ``dst``.

    Pages without a host and links within a host are left out.
    """
    linked = F.array_distinct(F.transform(F.regexp_extract_all(F.col(html_col), F.lit(_LINKED_HOST), F.lit(1)), _lower))
    return (
        pages.select(url_host(F.col(url_col)).alias("src"), F.explode(linked).alias("dst"))
        .where((F.col("src") != "") & (F.col("src") != F.col("dst")))
        .groupBy("src", "dst").agg(F.count("*").cast("double").alias("weight"))
    )


def propagate(seeds: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-4, most_rounds: int = 50) -> DataFrame:
    """``(host, trust, distrust)`` for every host that either reaches.

    ``seeds`` holds ``(host, trust, distrust)`` with values from 0 to 1. Each round passes
    on ``damping`` of what a host holds, shared by weight among the hosts it links to
    (trust) or that link to it (distrust). Rounds end when all hosts together change by
    less than ``tolerance`` for each unit at the start.
    """
    # Distrust is passed on along turned links, so one pass over both kinds of links serves both.
    turned = links.select(F.lit("distrust").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    both = links.select(F.lit("trust").alias("kind"), "src", "dst", "weight").unionByName(turned)
    out = both.groupBy("kind", "src").agg(F.sum("weight").alias("all"), F.ceil(F.count("*") / LINKS_PER_KEY).cast("int").alias("parts"))
    # A host with very many links has them dealt over several keys, each with a copy of what the host holds.
    start = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "start")).where("start > 0")
    start = stored(start, "host_seeds")
    total = start.agg(F.sum("start")).first()[0] or 0.0
    spread = stored(out, "host_links_out")
    edges = stored(
        both.join(spread, ["kind", "src"]).select("kind", "src", F.pmod(F.hash("dst"), "parts").alias("part"), "dst", (F.col("weight") / F.col("all")).alias("share")), "host_links"
    )
    held = change = start.withColumnRenamed("start", "held")
    for _ in range(most_rounds):
        # Ranks are sums over all paths from the seeds, so each round passes on only what the last one added.
        change = stored(
            change.join(spread.withColumnRenamed("src", "host"), ["kind", "host"])
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumnRenamed("host", "src")
            .join(edges, ["kind", "src", "part"])
            .groupBy("kind", F.col("dst").alias("host")).agg((F.sum(F.col("held") * F.col("share")) * damping).alias("held")),
            "host_ranks",
        )
        moved = change.agg(F.sum("held")).first()[0]
        if not moved:
            break
        held = held.unionByName(change)
        if moved < tolerance * total:
            break
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("held"))), F.lit(0.0)) * (1 - damping)
    return held.groupBy("host").agg(of("trust").alias("trust"), of("distrust").alias("distrust"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], threshold: float = 1.0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(page_id, host, path, rule, verdict, trust, distrust)`` for every row of ``pages``.

    ``rules`` are ``(verdict, host, path)``; see ``matching_rule``. A host starts with as
    much trust (distrust) as its share of pages that rules allow (block). Pages without a
    rule are blocked when distrust is above ``threshold`` times trust. So pages of hosts
    that neither reaches are allowed, and those without a host too. Repeated rows each get
    a row.
    """
    at = lambda df: df.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    judged = at(pages).withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    share = lambda verdict: F.avg(F.when(F.col("found.verdict") == verdict, 1.0).otherwise(0.0))
    hosts = stored(judged.where("host != ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"), F.count("*").alias("pages")), "hosts")
    total = hosts.agg(F.sum("pages")).first()[0] or 0
    ranks = propagate(hosts, host_links(pages, url_col, html_col)).join(hosts.select("host", "pages"), "host")
    facts = ranks.select("host", F.struct("trust", "distrust").alias("ranks"), (F.col("pages") * LARGE_HOSTS > total).alias("large"))
    few = F.broadcast(facts.where("large").select(F.col("host").alias("few_host"), F.col("ranks").alias("few")))
    many = facts.where("not large").select(F.col("host").alias("many_host"), F.col("ranks").alias("many"))
    # Pages of large hosts have their facts by then; a key of their own keeps them from meeting in one task.
    key = F.when(F.col("few").isNull() & (F.col("host") != ""), F.col("host")).otherwise(F.concat(F.lit("/"), F.xxhash64("page_id", "path").cast("string")))
    trust, distrust = (F.coalesce(F.col(f"few.{x}"), F.col(f"many.{x}"), F.lit(0.0)) for x in ("trust", "distrust"))
    by_links = F.when(distrust > threshold * trust, "block").otherwise("allow")
    return (
        judged.join(few, F.col("host") == F.col("few_host"), "left").withColumn("key", key)
        .join(many, F.col("key") == F.col("many_host"), "left")
        .select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", by_links).alias("verdict"), trust.alias("trust"), distrust.alias("distrust"))
    )
