"""Link targets as browsers read them."""

from urllib.parse import urljoin

from pyspark.sql import functions as F

from bizlens.llm.urls import declared_links, resolved

TARGETS = ["next.html", "?id=3", "/top", "../up/x?y=1", "./here", "//other.org/p", "https://a.b/c", "a/b/../c", "x?u=http://q/", "..", "a/./b"]
PAGES = ["http://h.org/dir/sub/page.html?q=1", "http://h.org/dir/"]


def test_targets_resolve_as_in_a_browser(spark):
    rows = spark.createDataFrame([(t, p) for t in TARGETS for p in PAGES], "t string, p string") \
        .select("t", "p", resolved(F.col("t"), F.col("p")).alias("found")).collect()
    assert {(r.t, r.p): r.found for r in rows} == {(t, p): urljoin(p, t) for t in TARGETS for p in PAGES}


def test_relative_canonical_links_are_followed(spark):
    pages = spark.createDataFrame([("http://h.org/a/b", '<link rel="canonical" href="c">'), (None, '<link rel="canonical" href="c">'),
                                   ("http://h.org/a/b", None)], "url string, html string")
    assert [tuple(r) for r in declared_links(pages).collect()] == [("http://h.org/a/b", "http://h.org/a/c")]
