"""URL filter: hosts, paths and rules by hand, and reputation that needs evidence."""

from pyspark.sql import functions as F

from tabquant.llm.url_filter import filter_urls, host_reputation

RULES = (("allow", "org/"), ("block", "example.org/ads/"), ("allow", "example.org/ads/fair"))
NO_OUTCOMES = "host string, good boolean"


def test_hosts_paths_and_rules(spark):
    cases = {
        "http://Example.ORG/ads/1?q=/x": ("example.org", "/ads/1", "example.org/ads/", "block"),
        "https://a.example.org/ads/fair#x": ("a.example.org", "/ads/fair", "example.org/ads/fair", "allow"),
        "http://notexample.org/ads/": ("notexample.org", "/ads/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "x://y.net?a=http://example.org/ads/": ("y.net", "", None, "allow"),
        "http://É.com/\nb": ("É.com", "/\nb", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string").withColumn("host", F.lit("clash"))
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict)
             for r in filter_urls(pages, spark.createDataFrame([], NO_OUTCOMES), RULES).collect()}
    assert found == dict(enumerate(cases.values()))
    assert filter_urls(pages.limit(0), spark.createDataFrame([], NO_OUTCOMES), RULES).count() == 0


def test_reputation_shrinks_to_the_domain(spark):
    # made-up outcomes: bad.com is poor throughout, good.com is good, with one unlucky host
    outcomes = ([(f"h{i}.bad.com", j % 10 == 0) for i in range(9) for j in range(30)]
                + [(f"h{i}.good.com", j % 10 != 0) for i in range(9) for j in range(30)]
                + [("unlucky.good.com", False), ("unlucky.good.com", None)])
    hosts = spark.createDataFrame([("new.bad.com",), ("new.good.com",), ("unlucky.good.com",), ("h1.bad.com",), ("",)], "host string")
    found = {r.host: r for r in host_reputation(hosts, spark.createDataFrame(outcomes, NO_OUTCOMES)).collect()}
    assert found["h1.bad.com"].upper_bound < 0.5
    assert found["new.bad.com"].good_share < 0.4 < 0.6 < found["new.good.com"].good_share
    assert found["unlucky.good.com"].good_share < found["new.good.com"].good_share
    assert found["unlucky.good.com"].upper_bound > 0.5  # one poor page doesn't condemn a host
