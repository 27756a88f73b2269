"""Judge urls by rules and, where none fits, by the reputation of their host.

Pages that a rule decides are labelled outcomes: good where it allows, bad where it blocks.  A
host's share of good pages is shrunk towards that of its registered domain, which is shrunk towards
its suffix, and that towards all pages.  How strongly is estimated from the outcomes themselves
(empirical Bayes, beta-binomial).  A host is blocked when even the upper bound of its share is low.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrecon.llm.common import ascii_lower
from arrecon.session import kept


class Rule(NamedTuple):
    """Decides the urls below ``path`` on ``host`` and all its subdomains."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)

#: Suffixes of several labels whose domains belong to separate owners.
SUFFIXES = ("ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "com.br", "co.in", "co.jp", "co.nz", "co.za")


def with_address(pages: DataFrame) -> DataFrame:
    """Add host and path; both are empty for a url that is null or has no ``://``."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)"))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.expr("substring(rest, length(host) + 1)"), r"^[^?#]*", 0)
    return (
        pages.withColumn("rest", F.coalesce(rest, F.lit("")))
        .withColumn("host", F.coalesce(host, F.lit("")))
        .withColumn("path", path)
        .withColumn("host", ascii_lower(F.col("host")))
        .drop("rest")
    )


def with_rule(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the longest rule that fits a page's host and path, and its verdict; else null."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):  # the longest is asked first
        own = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        fits = own & F.col("path").startswith(rule.path)
        name = F.when(fits, rule.host + rule.path).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return pages.withColumns({"rule": name, "verdict": verdict})


def _shrunk(groups: DataFrame, parents: DataFrame | None, by: str, above: str, root: float) -> DataFrame:
    """Add the posterior ``a`` and ``b`` of each group's share of good pages, and its mean.

    The prior's mean is the parent's posterior mean.  Its weight comes from the spread of the
    groups around their parents beyond what chance explains.
    """
    if parents is None:
        groups = groups.withColumn("prior", F.lit(root))
    else:
        prior = parents.select(F.col(above), F.col("mean").alias("prior"))
        groups = groups.join(prior, above)
    chance = F.col("prior") * (1 - F.col("prior"))
    spread = F.col("pages") * (F.col("good") / F.col("pages") - F.col("prior")) ** 2
    found = groups.filter("pages > 0").agg(
        F.sum(spread).alias("s"), F.sum(chance).alias("a"), F.sum(chance * (F.col("pages") - 1)).alias("b")
    ).first()
    alike = (found.s - found.a) / found.b if found.b else 0.5
    alike = min(max(alike, 0.001), 0.9)
    weight = 1 / alike - 1
    return (
        groups.withColumn("a", F.col("prior") * weight + F.col("good"))
        .withColumn("b", (1 - F.col("prior")) * weight + F.col("pages") - F.col("good"))
        .withColumn("mean", F.col("a") / (F.col("a") + F.col("b")))
    )


def host_reputation(pages: DataFrame, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """Per host: the posterior of its share of good pages.

    ``pages`` has host and verdict; a null verdict is an unlabelled page.  Hosts without labelled
    pages take what their domain, suffix or all pages suggest.  A suffix is the last label of a host,
    or the longest of ``suffixes`` that it ends with; its domain has one label more.
    """
    name = F.regexp_replace(F.regexp_replace("host", r"^.*@", ""), r"\.?(:\d*)?$", "")
    labels, length = F.split(name, r"\."), F.lit(1)
    for suffix in sorted(suffixes, key=len):  # the longest is asked first
        length = F.when((name == suffix) | name.endswith("." + suffix), suffix.count(".") + 1).otherwise(length)

    def last(count: Column) -> Column:
        return F.array_join(F.slice(labels, F.greatest(F.size(labels) - count + 1, F.lit(1)), count), ".")

    hosts = pages.groupBy("host").agg(
        F.count("verdict").alias("pages"), F.count(F.when(F.col("verdict") == "allow", 1)).alias("good")
    )
    hosts = hosts.withColumns({"suffix": last(length), "domain": last(length + 1)})
    hosts = kept(hosts, "reputation-hosts")
    sums = [F.sum("pages").alias("pages"), F.sum("good").alias("good")]
    domains = hosts.groupBy("domain", "suffix").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    total = suffixes.agg(*sums).first()
    root = ((total.good or 0) + 1) / ((total.pages or 0) + 2)
    suffixes = _shrunk(suffixes, None, "suffix", "", root)
    domains = _shrunk(domains, suffixes, "domain", "suffix", root)
    return _shrunk(hosts, domains.select("domain", "mean"), "host", "domain", root)


def upper_bound(a: Column, b: Column, deviations: float) -> Column:
    """The posterior mean plus ``deviations`` standard deviations of a beta distribution."""
    n = a + b
    return a / n + deviations * F.sqrt(a * b / (n * n * (n + 1)))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = RULES,
    least_good: float = 0.5,
    deviations: float = 1.64,
    suffixes: Sequence[str] = SUFFIXES,
) -> DataFrame:
    """Per page: host, path, the rule that decides it, and whether it is allowed or blocked.

    Without a rule, a page is blocked if the upper bound of its host's share of good pages lies
    below ``least_good``.  Every row is judged, repeated ones alike; a url without host is judged
    as an unknown host.
    """
    ruled = with_rule(with_address(pages.select("page_id", "url")), rules).drop("url")
    hosts = host_reputation(ruled, suffixes)
    hosts = hosts.select(F.col("host").alias("known"), upper_bound(F.col("a"), F.col("b"), deviations).alias("reputation"))
    hosts = kept(hosts, "reputation")
    own = F.when(F.col("reputation") < least_good, "block").otherwise("allow")
    return ruled.join(hosts, F.col("host") == F.col("known"), "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", own).alias("verdict"), "reputation"
    )
