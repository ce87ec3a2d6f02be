"""Allow and block rules for web addresses, carried over to their aliases.

A page can have several addresses: redirects and canonical links say which
ones are the same. Addresses joined by such links share a decision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweight.llm.components import connected_components
from termweight.session import cut_lineage

CANONICAL = r'(?i)<link\b(?=[^>]*\brel=["\']?canonical\b)[^>]*\bhref=["\']?([^"\'\s>]+)'
REDIRECT = r'(?i)<meta\b(?=[^>]*\bhttp-equiv=["\']?refresh\b)[^>]*\burl=["\']?([^"\'\s>]+)'
# Parameters that say where a visitor came from, not which page is shown.
TRACKING = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid|yclid|igshid|mc_cid|mc_eid)(=|$)"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, all other characters as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end (else empty)."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end (else empty)."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _address(url: Column, path: Column) -> Column:
    """The page's scheme and host, followed by a path."""
    return F.concat(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*", 0), path)


def plain_address(url: Column) -> Column:
    """The address a site's variants of a page share.

    Without scheme, fragment, tracking parameters, leading ``www.`` or ``m.``,
    closing slash, ``index.html`` or ``.html``. Other parameters stay, since
    they can name different pages. Null for what is no address.
    """
    host = F.regexp_replace(host_of(url), r"^(www|m)\.", "")
    path = F.regexp_replace(path_of(url), r"(/index)?(\.html?)?/*$", "")
    given = F.split(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&")
    query = F.array_join(F.filter(given, lambda p: (p != "") & ~p.rlike(TRACKING)), "&")
    return F.when(host != "", F.concat(F.lit("//"), host, path, F.when(query != "", F.concat(F.lit("?"), query))
                                       .otherwise("")))


def _without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` steps taken."""
    steps = F.split(path, "/")
    kept = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: (
        F.when(step == ".", done).when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .otherwise(F.concat(done, F.array(step)))))
    closing = F.when(F.element_at(steps, -1).isin(".", ".."), "/").otherwise("")
    return F.concat(F.array_join(kept, "/"), closing)


def full_address(page: Column, link: Column) -> Column:
    """Where a link of a page leads; null for what leads to no other web page."""
    link = F.replace(link, F.lit("&amp;"), F.lit("&"))
    target = F.regexp_extract(link, r"^[^?#]*", 0)
    rest = F.substr(link, F.length(target) + 1)
    folder = F.concat(F.regexp_extract(path_of(page), r"^(?s:.*)/", 0), target)
    return (F.when((host_of(page) == "") | (link == "") | link.startswith("#"),
                   F.when(link.rlike("(?i)^https?://"), link))
            .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.when(link.rlike("(?i)^https?://"), link))
            .when(link.startswith("//"), F.concat(F.regexp_extract(page, r"^(?s:(.*?:))//", 1), link))
            .when(link.startswith("?"), _address(page, F.concat(path_of(page), link)))
            .when(link.startswith("/"), _address(page, F.concat(_without_dots(target), rest)))
            .otherwise(_address(page, F.concat(_without_dots(
                F.when(folder.startswith("/"), folder).otherwise(F.concat(F.lit("/"), folder))), rest))))


def address_links(pages: DataFrame) -> DataFrame:
    """Links between addresses of the same page: ``a, b``.

    From each page's canonical links and redirects, and from each address to
    its plain form. Relative links start from the page's own address.
    """
    stated = F.concat(*[F.regexp_extract_all("html", F.lit(pattern), F.lit(1)) for pattern in (CANONICAL, REDIRECT)])
    links = (pages.select("url", F.explode(stated).alias("link"))
             .select("url", full_address(F.col("url"), F.col("link")).alias("b")).where("b is not null"))
    every = pages.select("url").unionByName(links.select(F.col("b").alias("url"))).distinct()
    return (links.select(F.col("url").alias("a"), "b")
            .unionByName(every.select(F.col("url").alias("a"), plain_address(F.col("url")).alias("b"))))


def judge_addresses(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Allow or block each page: ``page_id, host, path, rule, verdict``.

    ``rules(verdict, host, path)`` fit a host and its subdomains where the path
    starts with the rule's; the longest fitting rule decides and is named in
    ``rule``. Listed as both, a rule allows. A page without one follows the addresses linked to its own: it is
    allowed when any of them is allowed by a rule, blocked when any is
    blocked, and else allowed. Null urls and urls without ``://`` have an empty
    host and path, fit no rule and are allowed.
    """
    links = cut_lineage(address_links(pages))
    urls = cut_lineage(links.select(F.col("a").alias("url")).unionByName(pages.select("url"))
                       .where("url is not null").distinct()
                       .select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")))
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    wanted = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    length = F.length("rule_host") + F.length("rule_path")
    ruled = cut_lineage(
        urls.withColumn("ending", F.explode(endings)).join(wanted, F.col("ending") == F.col("rule_host"))
        .where(F.col("path").startswith(F.col("rule_path"))).groupBy("url")
        .agg(F.max(F.struct(length.alias("length"), F.length("rule_host").alias("host_length"),
                            F.concat("rule_host", "rule_path").alias("rule"),
                            (F.col("verdict") == "allow").alias("allowed"))).alias("best"))
        .select("url", "best.rule", F.when(F.col("best.allowed"), "allow").otherwise("block").alias("verdict")))
    groups = cut_lineage(connected_components(links))
    shared = (groups.join(ruled, groups["node"] == ruled["url"]).groupBy("component")
              .agg(F.min("verdict").alias("shared")))
    followed = groups.join(shared, "component").select(F.col("node").alias("url"), "shared")
    # "allow" sorts before "block", so the least verdict of a group is the one that counts.
    verdicts = urls.join(ruled, "url", "left").join(followed, "url", "left").select(
        "url", "rule", F.coalesce("verdict", "shared").alias("verdict"))
    return (pages.select("page_id", "url").join(verdicts, "url", "left")
            .select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                    "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict")))
