"""URL filtering by rules, then by the reputation of the page's host.

Reputation is learnt from pages with a known outcome. Few outcomes say little
about a host, so its share of good pages is shrunk towards that of its
registered domain, that towards its suffix's, and that towards the share of all
pages, each through a beta-binomial prior whose strength is estimated from how
much the groups differ. A host is blocked only when even the upper bound of its
posterior share lies below what is asked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabquant.llm.words import lower_ascii, stored

#: Public suffixes of two labels, below which a registered domain has three.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "net.au", "co.jp", "co.nz", "com.br", "co.in", "co.za")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, in lower case."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def suffix_of(host: Column) -> Column:
    last_two = F.substring_index(host, ".", -2)
    return F.when(last_two.isin(*LONG_SUFFIXES), last_two).otherwise(F.substring_index(host, ".", -1))


def domain_of(host: Column) -> Column:
    long = F.substring_index(host, ".", -2).isin(*LONG_SUFFIXES)
    return F.when(long, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does.

    A rule is a verdict and a host with the start of a path, like
    ``("block", "example.org/ads/")``; it also holds for all subdomains.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _strength(groups: DataFrame) -> float:
    """Pseudo-outcomes of the beta prior over ``groups`` (``good``, ``n``), by moments.

    The variance of the groups' shares beyond what coin tosses give is their
    correlation; its inverse is the prior's weight. Groups that don't differ
    give a heavy prior.
    """
    row = groups.where("n > 0").agg(
        F.count("*").alias("k"), F.sum("n").alias("n"), F.sum("good").alias("good"),
        F.sum(F.col("n") * F.col("n")).alias("nn"), F.sum(F.col("good") * F.col("good") / F.col("n")).alias("gg")).first()
    if not row.k or row.k < 2 or not 0 < row.good < row.n:
        return 100.0
    share = row.good / row.n
    spread = (row.gg - row.n * share * share) / (share * (1 - share))
    room = row.n - row.nn / row.n - (row.k - 1)
    correlation = (spread - (row.k - 1)) / room if room > 0 else 0.0
    return 1 / min(max(correlation, 1e-3), 0.5) - 1


def host_reputation(hosts: DataFrame, outcomes: DataFrame, credible: float = 1.645) -> DataFrame:
    """Posterior share of good pages per host: ``host``, ``good_share``, ``upper_bound``.

    ``hosts`` has one row per host to judge; ``outcomes`` has ``host`` and a
    boolean ``good`` per labelled page, nulls ignored. ``credible`` is the bound's
    distance from the posterior mean in standard deviations. Without any outcome
    all hosts get a share of one.
    """
    seen = outcomes.where(F.col("good").isNotNull()).groupBy("host").agg(
        F.count_if("good").alias("good"), F.count("*").alias("n"))
    known = stored(hosts.select("host").distinct().join(seen, "host", "full").select(
        "host", domain_of(F.col("host")).alias("domain"), suffix_of(F.col("host")).alias("suffix"),
        F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("n", F.lit(0)).alias("n")), "host-outcomes")
    total = known.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    domains = known.groupBy("domain", "suffix").agg(F.sum("good").alias("d_good"), F.sum("n").alias("d_n"))
    suffixes = domains.groupBy("suffix").agg(F.sum("d_good").alias("s_good"), F.sum("d_n").alias("s_n"))
    weight = {"host": _strength(known),
              "domain": _strength(domains.select(F.col("d_good").alias("good"), F.col("d_n").alias("n"))),
              "suffix": _strength(suffixes.select(F.col("s_good").alias("good"), F.col("s_n").alias("n")))}
    shrunk = lambda good, n, prior, level: (F.col(good) + weight[level] * prior) / (F.col(n) + weight[level])
    mean = F.lit(total.good / total.n if total.n else 1.0)
    suffixes = suffixes.select("suffix", shrunk("s_good", "s_n", mean, "suffix").alias("s_share"))
    domains = domains.join(suffixes, "suffix").select(
        "domain", shrunk("d_good", "d_n", F.col("s_share"), "domain").alias("d_share"))
    share = shrunk("good", "n", F.col("d_share"), "host")
    judged = known.join(domains, "domain").select("host", "n", share.alias("good_share"))
    deviation = F.sqrt(F.col("good_share") * (1 - F.col("good_share")) / (F.col("n") + weight["host"] + 1))
    return judged.select("host", "good_share", (F.col("good_share") + credible * deviation).alias("upper_bound"))


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]],
                least_good_share: float = 0.5) -> DataFrame:
    """Judge every page's ``url``: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``good_share``.

    Rules decide where one fits. Elsewhere a page is blocked when the upper bound
    of its host's good share is below ``least_good_share``. A null url, or one
    without ``://``, has an empty host, which is judged like any other.
    """
    url = F.col("url")
    split = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    ruled = split.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    reputation = stored(host_reputation(split.select("host"), outcomes), "host-reputation")
    verdict = F.when(F.col("upper_bound") < least_good_share, "block").otherwise("allow")
    return ruled.join(reputation, "host", "left").select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", verdict).alias("verdict"), "good_share")
