"""URL rules against plain Python; mined rules on made-up pages."""

from __future__ import annotations

import itertools
import os
import random
import re

from termspark.llm import urls

SCHEMA = "page_id long, url string, host string, tokens int"


def expected(url):
    rest = (url or "").partition("://")[2] if "://" in (url or "") else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [
        (len(h + p), h + p, v) for v, h, p in urls.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return host, path, max(fits)[1] if fits else None, max(fits)[2] if fits else None


URLS = [None, "", "no scheme/en/", "http://", "http://EXAMPLE.com/en/x", "https://a.Example.com/en/?q#f", "x://www.example.com/en/"]
URLS += ["x://a.www.example.com/en/1", "x://myexample.com/en/", "x://com", "x://com/", "x://a.net/es/1", "x://net/fr/", "x://a.net/esx"]
URLS += ["x://a.com?/en/", "x://a.com#/", "x://É.net/fr/é", "a\nb://www.example.com/en\n/", "x://y://example.com/en/", "x://h/" + "a/" * 9000]


def test_fixed_rules(spark):
    nothing = urls.mine_rules(spark.createDataFrame([], "url string, bad boolean"))
    rows = [(i, u, None, 1) for i, u in enumerate(URLS)] + [(None, "x://a.com/", "", 1)] * 2
    result = urls.judge(spark.createDataFrame(rows, SCHEMA), nothing).collect()
    assert len(result) == len(rows)
    for r in result:
        host, path, rule, verdict = expected(URLS[r.page_id] if r.page_id is not None else "x://a.com/")
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict or "allow")
    assert urls.judge(spark.createDataFrame([], SCHEMA), nothing).count() == 0


def test_mined_rules(spark):
    pages = [(f"x://shop{i % 9}.org/deals/{i}?ref=ad", True) for i in range(60)]
    pages += [(f"x://shop{i % 9}.org/deals/{i}", False) for i in range(60)]
    pages += [(f"x://blog{i % 9}.org/post/{i}?ref=ad", False) for i in range(90)]
    mined = urls.mine_rules(spark.createDataFrame([*pages, (None, True), ("x://a", None)], "url string, bad boolean"))
    rows = [(1, "x://new.org/deals/9?ref=ad", "", 1), (2, "x://new.org/deals/9", "", 1), (3, "x://new.org/post/?ref=ad", "", 1)]
    result = urls.judge(spark.createDataFrame(rows, SCHEMA), mined)
    assert {r.page_id: r.verdict for r in result.collect()} == {1: "block", 2: "allow", 3: "allow"}


def fitting(pages, url, support, confidence):
    """The highest confidence of all token combinations of a URL that mark bad pages."""
    best = None
    for size in range(1, len(url) + 1):
        for tokens in itertools.combinations(sorted(url), size):
            labels = [bad for page, bad in pages if set(tokens) <= page]
            if sum(labels) >= support * len(pages) and sum(labels) >= confidence * len(labels) > 0:
                best = max(best or 0, sum(labels) / len(labels))
    return best


def test_mined_rules_against_all_combinations(spark):
    rng = random.Random(3)
    sets = [frozenset(rng.sample("abcdef", rng.randrange(1, 5))) for _ in range(150)]
    # Where a is, x and y are too: made-up pages with tokens that only come together.
    sets = [s | {"x", "y"} if "a" in s else s for s in sets]
    pages = [(s, rng.random() < (0.9 if {"a", "c"} <= s or "f" in s else 0.3)) for s in sets]
    link = lambda s: "x:///?" + "&".join(sorted(s))
    labelled = spark.createDataFrame([(link(s), bad) for s, bad in pages], "url string, bad boolean")
    tried = [*set(sets), frozenset("xc"), frozenset("yb"), frozenset("zf"), frozenset("z")]
    rows = spark.createDataFrame([(i, link(s), "", 1) for i, s in enumerate(tried)], SCHEMA)
    result = urls.judge(rows, urls.mine_rules(labelled, 0.05, 0.6)).collect()
    assert {r.page_id: r.confidence for r in result} == {i: fitting(pages, s, 0.05, 0.6) for i, s in enumerate(tried)}


def test_shared_parameters_give_few_rules(spark):
    names = "&".join(f"p{chr(97 + k)}=1" for k in range(26)) + "&one=1&two=2&three=3&four=4"
    pages = [(f"x://shop.org/{i}?{names}", True) for i in range(20)] + [(f"x://blog.org/{i}", False) for i in range(20)]
    mined = urls.mine_rules(spark.createDataFrame(pages, "url string, bad boolean"))
    assert mined.select("tokens").distinct().count() <= 3
    rows = [(1, "x://new.org/?pc=7", "", 1), (2, "x://blog.org/7", "", 1)]
    assert [r.verdict for r in urls.judge(spark.createDataFrame(rows, SCHEMA), mined).orderBy("page_id").collect()] == ["block", "allow"]


def test_pages_of_a_table(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    result = urls.page_verdicts(spark, tables).collect()
    assert len(result) == len(pages)
    for r in result:
        host, path, rule, verdict = expected(pages[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict == (verdict or r.verdict)
