"""URL filters that see through redirects and canonical links.

Rules block or allow hosts and paths. A page that no rule fits takes over the decision of the
pages it is equivalent to: those joined to it by redirects or canonical links, over any number of
steps. All of it is DataFrame operations.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F

from bizlens.llm.components import connected_components
from bizlens.llm.storage import stored

ALLOW, BLOCK = "allow", "block"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """``url`` as links are matched: lower-case scheme and host, ``/`` for no path, no fragment."""
    scheme = F.translate(F.regexp_extract(url, r"(?s)^(.*?)://", 1), string.ascii_uppercase, string.ascii_lowercase)
    path = path_of(url)
    return F.when(url.contains("://"), F.concat(
        scheme, F.lit("://"), host_of(url), F.when(path == "", "/").otherwise(path),
        F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]*)", 1)))


def resolved(target: Column, url: Column) -> Column:
    """``target`` as an address, read from the page at ``url``; null if the page's own address lacks a scheme."""
    scheme = F.regexp_extract(url, r"(?s)^(.*?)://", 1)
    folder = F.coalesce(F.nullif(F.regexp_extract(path_of(url), r"(?s)^(.*/)", 1), F.lit("")), F.lit("/"))
    path = F.when(target.startswith("/"), target).when(target.rlike(r"^[?#]"), F.concat(path_of(url), target)) \
        .otherwise(F.concat(folder, target))
    # Steps up (..) and on the spot (.) apply to the path alone.
    steps = F.split(F.regexp_extract(path, r"(?s)^([^?#]*)", 1), "/")
    walked = F.aggregate(steps, F.slice(steps, 1, 0), lambda done, step: F.when(step == ".", done).when(
        step == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))).otherwise(F.concat(done, F.array(step))))
    whole = F.concat(F.array_join(walked, "/"), F.when(F.element_at(steps, -1).isin(".", ".."), "/").otherwise(""),
                     F.regexp_extract(path, r"(?s)^[^?#]*(.*)$", 1))
    return F.when(target.rlike(r"(?i)^[a-z][a-z0-9+.-]*://"), target).when(~url.contains("://"), None) \
        .when(target.startswith("//"), F.concat(scheme, F.lit(":"), target)) \
        .otherwise(F.concat(scheme, F.lit("://"), host_of(url), whole))


def declared_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Links ``a, b`` from pages to the canonical address or the redirect target that their HTML names.

    Targets can be relative to the page. Pages without an address give no link.
    """
    html, url = F.col(f"`{html_col}`"), F.col(f"`{url_col}`")
    canonical = F.regexp_extract(html, r"(?i)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract(html, r"(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)
    return pages.select(url.alias("url"), F.explode(F.array(canonical, refresh)).alias("to")).where("to <> ''").select(
        F.col("url").alias("a"), resolved(F.col("to"), F.col("url")).alias("b")).where("a is not null and b is not null")


def with_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``action`` to rows that have a ``url``.

    ``rules`` has ``host``, ``path`` (beginning with ``/``) and ``action``. A rule fits its host and the hosts below
    it where the path begins with the rule's. The longest that fits wins; of equally long ones, one that allows.
    """
    own = urls.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = own.select("host").distinct().select("host", F.explode(above).alias("ruled"))
    # The rules of each host, the winner first.
    text = F.concat(F.col("rules.host"), F.col("rules.path"))
    fitting = hosts.join(rules.alias("rules"), F.col("ruled") == F.col("rules.host")).groupBy(hosts["host"]).agg(
        F.sort_array(F.collect_set(F.struct((-F.length(text)).alias("rank"), (F.col("action") != ALLOW).alias("blocks"),
                                            text.alias("rule"), F.col("rules.path").alias("start"), "action")))
        .alias("fitting"))
    best = F.try_element_at(F.filter("fitting", lambda r: F.col("path").startswith(r["start"])), F.lit(1))
    return own.join(stored(fitting, "host-rules"), "host", "left").withColumn("best", best) \
        .select(*urls.columns, "host", "path", F.col("best.rule").alias("rule"), F.col("best.action").alias("action"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: DataFrame, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Allow or block every row of ``pages``.

    ``links`` are pairs of equivalent URLs: redirects and canonical links, in either direction. A URL that a rule
    fits gets that rule's verdict. Any other is allowed if a rule allows any URL equivalent to it, else blocked if
    a rule blocks one, else allowed. Returns the id, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.
    Null URLs and those without ``://`` have an empty host and path, fit no rule and are allowed.
    """
    a, b = (address(F.col(f"`{c}`")) for c in links.columns)
    groups = connected_components(links.select(a.alias("a"), b.alias("b")))
    groups = stored(with_rule(groups.select(F.col("node").alias("url"), "component").unionByName(
        groups.select(F.col("component").alias("url"), "component").distinct()), rules), "equivalent-urls")
    # False sorts before true: any allowing rule in the group decides, then any blocking one.
    decided = stored(groups.where("action is not null").groupBy("component")
                     .agg(F.min(F.col("action") != ALLOW).alias("blocks")), "group-verdicts")
    aliases = stored(groups.join(decided, "component").select(F.col("url").alias("address"), "blocks").distinct(),
                     "alias-verdicts")
    judged = with_rule(pages.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").alias("url")), rules) \
        .withColumn("address", address(F.col("url")))
    taken = F.when(F.col("blocks"), BLOCK).otherwise(ALLOW)
    return judged.join(aliases, "address", "left").select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("action", taken).alias("verdict"))
