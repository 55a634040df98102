"""URL rules by a plain version, and trust and distrust by solving the equations of the graph."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tandem.llm import url_filter

RULES = [("allow", "org", "/"), ("block", "bad.org", "/es/"), ("block", "bad.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]
URLS = [
    "http://x.org/", "https://BAD.org/es/1", "https://www.bad.org/en/12?q=/es/", "https://notbad.org/es/", "http://a.com/fr/1#top", "http://a.com/de/", "http://a.com", "a.com/de/",
    "http://com/de/x", "//x.org/de", "http://x.org?next=http://y.com/de/", "http://x.org:80/", "", None, "mailto:me", "file:///de/x", "http://É.ORG/ü", "http://x.org/a://b/de/",
]


def test_rules_against_a_plain_version(spark):
    pages = spark.createDataFrame([(i, u, None, "host") for i, u in enumerate(URLS)], "page_id long, url string, html string, pages string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages, RULES).collect()}
    assert len(found) == len(URLS)
    for i, url in enumerate(URLS):
        host = path = ""
        if url and "://" in url:
            host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
            host = "".join(c.lower() if c.isascii() else c for c in host)
        fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        row = found[i]
        assert (row["host"], row["path"], row["rule"]) == (host, path, max(fits)[1] if fits else None)
        assert row["verdict"] == max(fits)[2] if fits else row["verdict"] in ("allow", "block")


@pytest.mark.parametrize("per_key", [1_000_000, 1])
def test_propagation_solves_the_equations(spark, monkeypatch, per_key):
    monkeypatch.setattr(url_filter, "LINKS_PER_KEY", per_key)
    rng = np.random.default_rng(4)
    n = 12
    weights = rng.integers(0, 4, size=(n, n)) * (rng.random((n, n)) < 0.3)
    np.fill_diagonal(weights, 0)
    weights[:, 3] = 0
    trust, distrust = np.where(rng.random((2, n)) < 0.3, rng.random((2, n)), 0)
    trust[0] = distrust[5] = 1
    host = lambda i: f"h{i}"
    links = spark.createDataFrame([(host(i), host(j), float(weights[i, j])) for i in range(n) for j in range(n) if weights[i, j]], "src string, dst string, weight double")
    seeds = spark.createDataFrame([(host(i), float(trust[i]), float(distrust[i])) for i in range(n)], "host string, trust double, distrust double")
    found = {r["host"]: (r["trust"], r["distrust"]) for r in url_filter.propagate(seeds, links, tolerance=1e-3).collect()}
    for k, (start, graph) in enumerate([(trust, weights), (distrust, weights.T)]):
        shares = graph / np.maximum(graph.sum(axis=1, keepdims=True), 1)
        wanted = 0.15 * np.linalg.solve(np.eye(n) - 0.85 * shares.T, start)
        assert np.allclose([found.get(host(i), (0, 0))[k] for i in range(n)], wanted, atol=5e-3)


def test_links_carry_trust_and_distrust_to_hosts_without_rules(spark, monkeypatch):
    link = lambda *hosts: "".join(f'<p><A class="x" href="https://{h}/page">there</a> <a href="/own">here</a>' for h in hosts)
    rows = [
        (1, "http://good.org/", link("liked.net")), (2, "http://liked.net/", None), (3, "http://farm.net/", link("bad.com", "BAD.com", "farm.net")), (4, "http://bad.com/de/", ""),
        (5, "http://alone.net/", link()), (6, "http://farm.net/again", "<a href=//bad.com>"), (6, "http://farm.net/again", "<a href=//bad.com>"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    links = {(r["src"], r["dst"]): r["weight"] for r in url_filter.host_links(pages).collect()}
    assert links == {("good.org", "liked.net"): 1, ("farm.net", "bad.com"): 3}
    for large in (10_000, 1):  # hosts looked up in a broadcast table, or joined
        monkeypatch.setattr(url_filter, "LARGE_HOSTS", large)
        found = url_filter.judge_urls(pages, RULES).orderBy("page_id").collect()
        assert [(r["page_id"], r["verdict"]) for r in found] == [(1, "allow"), (2, "allow"), (3, "block"), (4, "block"), (5, "allow"), (6, "block"), (6, "block")]
        assert found[1]["trust"] > 0 == found[1]["distrust"]
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0
    assert url_filter.judge_urls(pages.withColumn("url", F.lit(None).cast("string")), []).where("verdict = 'allow'").count() == 7
