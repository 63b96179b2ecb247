"""Url rules by the filter cascade against a plain loop over the rules."""

import random

import pytest
from pyspark.sql import functions as F

from clickstar.llm import urls


def slow_verdict(url, rules, default="allow"):
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([i for c in "/?#" if (i := rest.find(c)) >= 0], default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
        path = rest[cut:]
        path = path[:min([i for c in "?#" if (i := path.find(c)) >= 0], default=len(path))]
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, None, default))
    return host, path, best[1], best[2]


@pytest.mark.parametrize("many, largest", [(0, urls.LARGEST_FILTER_BITS), (400, urls.LARGEST_FILTER_BITS), (400, 1500)])
def test_verdicts(spark, many, largest):
    rng = random.Random(many)
    names = ["a", "b", "org", "com", "example", "É", "x1"]
    host = lambda: ".".join(rng.choices(names, k=rng.randint(1, 4)))
    rules = {("org", "/"): "allow", ("example.org", "/es/"): "block", ("example.org", "/en/1"): "block", ("com", "/fr/"): "allow"}
    rules |= {(f"h{i}.{host()}", rng.choice(["", "/", "/p", "/p/q"])): rng.choice(["allow", "block"]) for i in range(many)}
    rules = [(h, p, v) for (h, p), v in rules.items()]
    pages = [None, "", "nothing", "http://", "://org/", "http://org", "HTTP://WWW.Example.ORG/en/12?q=/x#y", "a://b://c/d",
             "http://example.org?x=/es/", "http://notexample.org/es/1", "http://example.org/es/\nline", "http://" + "a." * 60 + "org/" + "p" * 5000]
    pages += [f"https://{rng.choice(rules)[0]}{rng.choice(['', '/', '/p/q/r', '/es/2', '/fr/3?z'])}" for _ in range(300)]
    pages += [f"https://{host()}/{rng.choice(['es/', 'en/1', 'fr/', ''])}" for _ in range(300)]
    frame = spark.createDataFrame([(i, u, "k") for i, u in enumerate(pages)], "page_id int, url string, verdict string")
    got = {r["page_id"]: tuple(r)[1:] for r in urls.judge_urls(spark, frame, spark.createDataFrame(rules, "host string, path string, verdict string"),
                                                                        largest=largest).collect()}
    assert got == {i: slow_verdict(u, rules) for i, u in enumerate(pages)}


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a/b")], "page_id int, url string")
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert tuple(urls.judge_urls(spark, pages, none).first()) == (1, "a", "/b", None, "allow")
    some = spark.createDataFrame([("a", "/", "block")], "host string, path string, verdict string")
    assert urls.judge_urls(spark, pages.limit(0), some).count() == 0


@pytest.mark.parametrize("largest, parts", [(urls.LARGEST_FILTER_BITS, 1), (5_000, 3)])
def test_cascades_are_exact_over_their_universe(spark, largest, parts):
    universe = spark.range(20_000).selectExpr("cast(id as string) AS key")
    listed = spark.range(0, 30_000, 7).selectExpr("cast(id as string) AS key")
    cascades = urls.build_cascades(spark, "t", listed, universe, wrong=0.2, largest=largest)
    assert len(cascades) == parts and max(len(c.shapes) for c in cascades) > 2
    found = urls.first_listed(spark, universe, F.array("key"), cascades, "hit").where("hit IS NOT NULL").collect()
    assert {int(r["key"]) for r in found} == set(range(0, 20_000, 7))


def test_long_list(spark):
    universe = spark.range(600_000).selectExpr("cast(id as string) AS key")
    cascades = urls.build_cascades(spark, "t", spark.range(0, 600_000, 2).selectExpr("cast(id as string) AS key"), universe)
    found = urls.first_listed(spark, universe, F.array("key"), cascades, "hit").where("hit IS NOT NULL")
    assert found.agg(F.count("hit"), F.sum(F.col("hit").cast("int") % 2)).first() == (300_000, 0)
