"""Block and allow lists for web pages, carried over to the other addresses of a page.

A rule names a host, which stands for its subdomains too, and the start of a path. Pages
that no rule fits follow their aliases: addresses joined by redirects and canonical links
form groups, and a blocked address blocks its group unless an allowed one lies in it.
Addresses that differ only in scheme, fragment or campaign parameters are one address.

Everything runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelguard.llm.components import connected_components
from panelguard.llm.tables import read, small_side, written

ALLOW, BLOCK = "allow", "block"

#: The rules of the registered job: verdict, host and start of the path.
RULES_SQL = """
SELECT * FROM VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
AS rules(verdict, host, path)"""

#: Tags that can name another address of their page. Comments and scripts are matched first, so that tags in them don't count.
_TAGS = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|<(?:link|meta)\b[^<>]*+>"
_QUOTED = r"""\s*=\s*(?:"\s*([^"]*)"|'\s*([^']*)'|([^\s"'>]+))"""
_CAMPAIGN = r"(?<=[?&])(?:utm_[a-z]+|gclid|fbclid)=[^&]*&?"


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, with A-Z lower-cased; else empty."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end; empty without a host's ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_address(url: Column) -> Column:
    """A url without its scheme, fragment and campaign parameters; null if it has no ``://``."""
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]*)", 1), _CAMPAIGN, "")
    return F.when(F.contains(url, F.lit("://")), F.concat(url_host(url), url_path(url), F.regexp_replace(query, "[?&]$", "")))


def _value(tag: Column, name: str) -> Column:
    """The value of a tag's attribute, empty if it has none."""
    pattern = rf"(?is)\s{name}{_QUOTED}"
    return F.concat(*(F.regexp_extract(tag, pattern, group) for group in (1, 2, 3)))


def page_links(pages: DataFrame) -> DataFrame:
    """The (source, target) urls of canonical links and refresh redirects in pages (url, html).

    Relative targets are resolved against the page. Pages without a url or html,
    and targets that are no web address, give no link.
    """
    tags = pages.select("url", F.explode(F.regexp_extract_all("html", F.lit(_TAGS), F.lit(0))).alias("tag")).where("lower(left(tag, 5)) IN ('<link', '<meta')")
    tag = F.col("tag")
    refresh = F.regexp_extract(_value(tag, "content"), r"""(?is)^[\d.\s]*[;,]\s*url\s*=\s*['"]?([^'"]*)""", 1)
    target = F.when(_value(tag, "rel").rlike(r"(?i)(^|\s)canonical(\s|$)"), _value(tag, "href")).when(F.lower(_value(tag, "http-equiv")) == "refresh", refresh)
    links = tags.select("url", F.trim(F.replace(target, F.lit("&amp;"), F.lit("&"))).alias("target")).where("url LIKE '%://%' AND target != ''")
    base = lambda pattern: F.regexp_extract("url", pattern, 1)
    whole = (
        F.when(F.col("target").rlike("(?i)^https?://"), F.col("target"))
        .when(F.col("target").startswith("//"), F.concat(base("(?s)^(.*?:)//"), "target"))
        .when(F.col("target").startswith("/"), F.concat(base("(?s)^(.*?://[^/?#]*)"), "target"))
        .when(~F.col("target").rlike("^([A-Za-z][A-Za-z0-9+.-]*:|[?#])"), F.concat(
            base("(?s)^(.*?://[^/?#]*)"), F.coalesce(F.nullif(F.regexp_extract(url_path(F.col("url")), "(?s)^(.*/)", 1), F.lit("")), F.lit("/")), "target")))
    return links.select(F.col("url").alias("source"), whole.alias("target")).where("target IS NOT NULL")


def fitting_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each place (host, path), for those that have one.

    Rules are (verdict, host, path). Of equally long ones that with the longer
    host wins, then an allowing one. Returns host, path, rule and verdict.
    """
    rules = rules.select("verdict", F.col("host").alias("rule_host"), F.col("path").alias("rule_path"))
    labels = rules.agg(F.max(F.size(F.split("rule_host", r"\.")))).first()[0] or 1
    above = F.array_distinct(F.array(*(F.substring_index("host", ".", -n) for n in range(1, labels + 1))))
    fits = places.select("host", "path").distinct().select("host", "path", F.explode(above).alias("rule_host")).join(small_side(rules), "rule_host").where(
        F.startswith("path", "rule_path"))
    rule = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(rule), F.length("rule_host"), F.col("verdict") == ALLOW, rule.alias("rule"), "verdict")).alias("best")
    return fits.groupBy("host", "path").agg(best).select("host", "path", "best.rule", "best.verdict")


def alias_verdicts(links: DataFrame, rules: DataFrame) -> DataFrame:
    """What the groups of addresses joined by ``links`` (source, target urls) make of their members.

    Returns (address, verdict) for the members of groups that hold an address
    with a rule: allow if one is allowed, else block.
    """
    ends = links.select(F.explode(F.array("source", "target")).alias("url"))
    ends = ends.select(url_address(F.col("url")).alias("address"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")).distinct()
    groups = connected_components(links.select(url_address(F.col("source")).alias("a"), url_address(F.col("target")).alias("b")))
    groups = written(groups.select(F.col("node").alias("address"), "root"), "aliases")
    ruled = ends.join(fitting_rules(ends, rules), ["host", "path"]).select("address", "verdict")
    # "allow" sorts before "block", so that the least verdict of a group gives allowed addresses precedence.
    decided = written(groups.join(ruled, "address").groupBy("root").agg(F.min("verdict").alias("verdict")), "alias-groups")
    return groups.join(small_side(decided), "root").select("address", "verdict")


def judged_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Judge the url of every page (page_id, url) by rules (verdict, host, path) and links (source, target).

    Returns page_id, host, path, the rule that fits (else null) and the verdict:
    the rule's, else that of the page's aliases, else allow. One row per page,
    repeated rows included; a url that is null or has no ``://`` has an empty host
    and path, and is allowed. Other columns are ignored.
    """
    url = F.col("url")
    places = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), url_address(url).alias("address"))
    ruled = written(fitting_rules(places, rules), "url-rules")
    aliases = written(alias_verdicts(written(links, "page-links"), rules), "alias-verdicts").withColumnRenamed("verdict", "alias_verdict")
    judged = places.join(small_side(ruled, F.length("host") + F.length("path")), ["host", "path"], "left").join(
        small_side(aliases, F.length("address")), "address", "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", "alias_verdict", F.lit(ALLOW)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all pages of a folder by the standing rules and the pages' own canonical links and redirects."""
    pages = read(spark, folder, "pages")
    return judged_urls(pages, spark.sql(RULES_SQL), page_links(pages))
