"""Judged urls against a plain version with sets of aliases, on invented urls."""

import random
import re

import pytest

from panelguard.llm import url_filters

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
PAGE = "page_id bigint, url string, html string, host string, verdict string"


def address(url):
    host, path, query = re.match(r"(?s).*?://([^/?#]*)([^?#]*)(\?[^#]*)?", url).groups()
    kept = [part for part in (query or "?")[1:].split("&") if part and not part.startswith("utm_")]
    return host.lower(), path, "&".join(kept)


def own_rule(host, path):
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    return max(fits)[1:] if fits else None


def plain_verdicts(urls, links):
    group = {}
    for a, b in links:
        a, b = address(a), address(b)
        joined = group.get(a, {a}) | group.get(b, {b})
        group |= dict.fromkeys(joined, joined)
    out = []
    for url in urls:
        if url is None or "://" not in url:
            out.append(("", "", None, "allow"))
            continue
        host, path, query = address(url)
        rule = own_rule(host, path)
        told = {r[1] for other in group.get((host, path, query), ()) if (r := own_rule(*other[:2]))}
        verdict = rule[1] if rule else "allow" if "allow" in told or not told else "block"
        out.append((host, path, rule and rule[0], verdict))
    return out


@pytest.fixture(scope="module")
def urls():
    draw = random.Random(3)
    hosts = ["a.example.net", "EXAMPLE.com", "b.org", "c.de", "net", "notexample.com", "x.test"]
    made = [f"{draw.choice(['http', 'https'])}://{draw.choice(hosts)}{draw.choice(['', '/', '/en/', '/de/', '/fr/'])}{draw.choice(['', '1', '2'])}"
            f"{draw.choice(['', '#top', '?utm_source=x', '?p=1&utm_source=x#a'])}" for _ in range(150)]
    return made + [None, "", "no scheme", "://", "http://", "http://c.de/\n/en/?x#y", "http://" + "a." * 2000 + "net/" + "p" * 50000] + made[:9]


def test_verdicts_follow_links(spark, urls):
    draw = random.Random(5)
    known = [u for u in urls if u and "://" in u]
    links = [(draw.choice(known), draw.choice(known)) for _ in range(25)]
    pages = spark.createDataFrame([(i, u, None, "clash", None) for i, u in enumerate(urls)], PAGE)
    frame = spark.createDataFrame(links + [(None, "http://b.org/fr/")], "source string, target string")
    got = {r.page_id: tuple(r)[1:] for r in url_filters.judged_urls(pages, spark.sql(url_filters.RULES_SQL), frame).collect()}
    want = plain_verdicts(urls, links)
    assert any(rule is None and verdict == "block" for _, _, rule, verdict in want)
    assert got == dict(enumerate(want))


def test_many_pages_with_one_canonical_address(spark):
    pages = spark.range(3000).selectExpr("id AS page_id", "concat('http://x.test/', id) AS url", "'<link rel=\"canonical\" href=\"//gone.net/a\">' AS html")
    judged = url_filters.judged_urls(pages, spark.sql(url_filters.RULES_SQL), url_filters.page_links(pages))
    assert judged.where("verdict = 'block' AND rule IS NULL").count() == 3000


def test_links_in_pages(spark):
    html = {
        '<link rel="canonical" href="/a?x=1&amp;y=2">': "http://h.de/a?x=1&y=2",
        "<LINK HREF=b.html REL='next canonical'>": "http://h.de/d/b.html",
        "<meta http-equiv=Refresh content=\"3; URL='https://o.org/'\">": "https://o.org/",
        '<!-- <link rel="canonical" href="/no"> --><link rel=canonical href=//p.org/q>': "http://p.org/q",
        "<script>'<link rel=canonical href=/no>'</script><link rel=stylesheet href=/s.css>": None,
        '<link rel="canonical" href="mailto:a@b.de"><link rel="canonical" href="#top">': None,
        "<link " * 20000: None, "": None, None: None}
    pages = spark.createDataFrame([(i, "http://h.de/d/e?f#g", h, None, None) for i, h in enumerate(html)], PAGE)
    assert sorted(r.target for r in url_filters.page_links(pages).collect()) == sorted(t for t in html.values() if t)


def test_no_pages(spark, odd):
    pages = spark.createDataFrame([], PAGE)
    assert url_filters.judged_urls(pages, spark.sql(url_filters.RULES_SQL), url_filters.page_links(pages)).count() == 0
    rows = url_filters.page_verdicts(spark, odd).collect()
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "url").collect()}
    assert len(rows) == spark.read.parquet(f"{odd}/pages.parquet").count()
    assert {r.page_id: tuple(r)[1:] for r in rows} == dict(zip(urls, plain_verdicts(urls.values(), [])))
