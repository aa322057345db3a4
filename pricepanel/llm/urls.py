"""Allow and block decisions for urls, carried over to their aliases.

Rules name a host (with its subdomains) and the start of a path; the longest
one that fits a url decides. Urls that redirect to each other, or name the same
canonical url, are one page under several addresses: connected components over
these links carry a block to all addresses that no rule covers, unless one of
the addresses is explicitly allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.components import connected_components
from pricepanel.llm.scratch import Scratch

ALLOW, BLOCK = "allow", "block"
_A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_CANONICAL = r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\bcontent\s*=\s*["']?\s*\d+\s*;\s*url\s*=\s*["']?([^"'\s>]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty for a null or one without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, _A_TO_Z, _A_TO_Z.lower()), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def canonical_form(url: Column) -> Column:
    """The address that a url's usual variants redirect to.

    Scheme, ``www.`` and ``m.``, the fragment, tracking parameters and a
    trailing slash don't tell pages apart.
    """
    host, path = host_and_path(url)
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    kept = F.regexp_replace(F.regexp_replace(query, r"(^|&)(utm_[a-z]+|ref|fbclid|gclid)=[^&]*", ""), "^&", "")
    form = F.concat(F.regexp_replace(host, r"^(www|m)\.", ""), F.regexp_replace(path, "/$", ""), F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))
    return F.when(host != "", form)


def _without_dots(address: Column) -> Column:
    """``address`` with the ``.`` and ``..`` steps of its path taken."""
    parts = r"^([^:/?#]+://[^/?#]*)([^?#]*)(.*)"
    steps = F.filter(F.split(F.regexp_extract(address, parts, 2), "/"), lambda s: s != ".")
    taken = F.aggregate(steps, F.array().cast("array<string>"), lambda done, s: F.when(
        s == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).otherwise(F.concat(done, F.array(s))))
    plain = F.concat(F.regexp_extract(address, parts, 1), F.array_join(taken, "/"), F.regexp_extract(address, parts, 3))
    return F.when(address.rlike(r"^[^?#]*/\.\.?([/?#]|$)"), plain).otherwise(address)


def _resolved(link: Column, url: Column) -> Column:
    """The address that a link on the page ``url`` leads to; null for an empty link, or a relative one on a page without ``://``."""
    origin = F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*", 0)
    folder = F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*(/(?:[^?#]*/)?)", 1)
    whole = (
        F.when(link.startswith("//"), F.concat(F.regexp_extract(url, "^[^:/?#]+:", 0), link))
        .when(link.startswith("/"), F.concat(origin, link))
        .when(link.rlike("^[?#]"), F.concat(F.regexp_extract(url, "^[^?#]*", 0), link))
        .otherwise(F.concat(origin, F.when(folder == "", "/").otherwise(folder), link))
    )
    return F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link).when((link != "") & (origin != ""), _without_dots(whole))


# Characters that structure an address, as HTML may spell them in an attribute; the ampersand comes last.
_ENTITIES = ((":", "#58|#x3a|colon"), ("/", "#47|#x2f|sol"), ("?", "#63|#x3f|quest"), ("#", "#35|#x23|num"), ("=", "#61|#x3d|equals"), ("&", "#38|#x26|amp"))


def _decoded(link: Column) -> Column:
    """An attribute's text with those of its character references replaced."""
    for char, names in _ENTITIES:
        link = F.regexp_replace(link, f"(?i)&({names});", char)
    return link


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(a, b, address)``: each url with its redirect target, its canonical link and its canonical form.

    ``address`` is the target as it was written, so that rules can judge it even if it was never crawled.
    """
    url = F.col("url")
    found = pages.where(F.col(url_col).isNotNull()).select(
        F.col(url_col).alias("url"), F.regexp_extract(html_col, _CANONICAL, 1).alias("canonical"), F.regexp_extract(html_col, _REFRESH, 1).alias("refresh")
    )
    targets = [F.struct(canonical_form(url).alias("b"), F.lit(None).cast("string").alias("address"))]
    for column in ("canonical", "refresh"):
        address = _resolved(_decoded(F.col(column)), url)
        targets.append(F.struct(canonical_form(address).alias("b"), address.alias("address")))
    return found.select(F.concat(F.lit("url:"), url).alias("a"), F.explode(F.array(*targets)).alias("t")).select("a", "t.*").where("b is not null")


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``(id_col, host, path, rule, verdict)`` for every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``);
    ``links`` comes from :func:`page_links`, with more redirects if there are
    any. The longest fitting rule decides; of equal ones, an allowing one. A
    url that none fits is blocked if an alias is blocked by a rule and none is
    allowed by one, and allowed otherwise; link targets count as aliases whether
    they are in ``pages`` or not. A null url has no aliases. Repeated
    rows are judged alike, and other columns are not read. An empty table gives
    no rows.
    """
    scratch = Scratch(pages.sparkSession, "urls")
    host, path = host_and_path(F.col("url"))
    known = pages.select(F.col(url_col).alias("url"))
    if "address" in links.columns:
        links = scratch.save(links, "links")
        linked = scratch.save(links.where("address is not null").select("b", F.col("address").alias("url")).distinct(), "linked")
        links = links.select("a", "b").unionByName(linked.select(F.concat(F.lit("url:"), "url").alias("a"), "b"))
        known = known.unionByName(linked.select("url"))
    urls = scratch.save(known.dropna().distinct().select("url", host.alias("host"), path.alias("path")), "urls")
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    listed = rules.select(F.col("host").alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), F.col("verdict").alias("ruled"))
    rank = F.struct(F.length("rule_host") + F.length("rule_path"), F.col("ruled") == ALLOW, F.concat("rule_host", "rule_path").alias("rule"), "ruled")
    ruled = scratch.save(
        urls.withColumn("suffix", F.explode(suffixes)).join(listed, F.col("suffix") == F.col("rule_host")).where(F.col("path").startswith(F.col("rule_path")))
        .groupBy("url").agg(F.max(rank).alias("best")).select("url", "best.rule", "best.ruled"), "ruled",
    )
    groups = scratch.save(connected_components(links, scratch), "aliases")
    named = groups.where(F.col("node").startswith("url:")).select(F.expr("substr(node, 5)").alias("url"), "component")
    decided = scratch.save(
        named.join(ruled, "url").groupBy("component").agg(F.bool_or(F.col("ruled") == ALLOW).alias("allowed")), "decided"
    )
    inherited = F.when(~F.col("allowed"), BLOCK).otherwise(ALLOW)
    verdicts = scratch.save(
        urls.join(ruled, "url", "left").join(named, "url", "left").join(decided, "component", "left")
        .select("url", "host", "path", "rule", F.coalesce("ruled", inherited).alias("verdict")), "verdicts",
    )
    return pages.select(F.col(id_col), F.col(url_col).alias("url")).join(verdicts, "url", "left").select(
        id_col, F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "rule", F.coalesce("verdict", F.lit(ALLOW)).alias("verdict")
    )
