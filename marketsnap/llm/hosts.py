"""URL filtering by rules and, where none fits, by the reputation of the host.

Reputation comes from pages with a known outcome (good or not).  A host's share of good pages
is estimated with a beta-binomial model whose prior is its registered domain's estimate,
that domain's prior is its suffix's, and the suffix's is the share over all pages.  How much a
level pulls on the next is fitted to how far its members really differ.  DataFrame
expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsnap.llm.frames import read_table

# A rule is a host and the beginning of a path; it also covers the host's subdomains.
RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]
MOST_RULES = 500  # a hand-kept list becomes part of the query's plan; longer ones are given as a table

SURE = 1.645  # standard deviations: one-sided 95 %
GOOD_ENOUGH = 0.5


def url_host(url: Column) -> Column:
    """What stands between the first `://` and `/`, `?`, `#` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end; empty without `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as struct(rule, verdict), or null."""
    if len(rules) > MOST_RULES:
        raise ValueError(f"{len(rules)} rules; give more than {MOST_RULES} as a table")
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r)):
        name, slash, rest = rule.partition("/")
        here = (host == name) | host.endswith("." + name)
        fits.append(F.when(here & path.startswith(slash + rest),
                           F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def looked_up_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """pages (host, path, more) with `fit`, the longest rule that fits, from a table of any length (rule, verdict).

    Each distinct host and path asks for the rules that could fit it: each of its parent hosts with each
    beginning of its path that is as long as some rule's.
    """
    split = rules.select("rule", "verdict", (F.length("rule") - F.length(F.substring_index("rule", "/", 1))).alias("long"))
    lengths = F.array(*[F.lit(row["long"]) for row in split.select("long").distinct().collect()]).cast("array<int>")  # lengths of paths
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    begins = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substr(F.col("path"), F.lit(1), n))
    asked = pages.select("host", "path").distinct().select(
        "host", "path", F.explode(F.flatten(F.transform(parents, lambda p: F.transform(begins, lambda b: F.concat(p, b))))).alias("rule"))
    fit = F.struct("rule", "verdict")
    found = (asked.join(split, "rule").groupBy("host", "path")
             .agg(F.min_by(fit, F.struct(-F.length("rule"), F.col("rule"), F.col("verdict"))).alias("fit")))
    return pages.join(found, ["host", "path"], "left")


def _pull(groups: DataFrame, mean: Column) -> float:
    """How many outcomes the prior is worth: from the spread of groups (good, n, and the prior mean)."""
    p = F.col("good") / F.col("n")
    k, total, squares, spread = groups.where("n > 0").agg(
        F.count(F.lit(1)), F.sum("n"), F.sum(F.col("n").cast("double") * F.col("n")),
        F.sum(F.col("n") * (p - mean) * (p - mean) / (mean * (1 - mean)))).first()
    free = (total - squares / total - (k - 1)) if k else 0
    alike = (spread - (k - 1)) / free if free > 0 else 0.5
    alike = min(max(alike, 0.001), 0.9)
    return 1 / alike - 1


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """host, good, n, share and upper: the estimated share of good pages and its upper bound.

    outcomes has host and good (boolean, null where unknown), one row for each page.  Hosts
    without any known outcome get their domain's estimate.  Null hosts count as empty.
    """
    hosts = outcomes.groupBy(F.coalesce("host", F.lit("")).alias("host")).agg(
        F.count_if("good").alias("good"), F.count("good").alias("n"))
    labels = F.split("host", r"\.")
    hosts = hosts.withColumns({"suffix": F.element_at(labels, -1),
                               "domain": F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".")})
    good, n = hosts.agg(F.coalesce(F.sum("good"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    parents = hosts.groupBy("suffix").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    mean = F.lit((good + 1) / (n + 2))

    def estimated(groups: DataFrame, prior: Column) -> DataFrame:
        pull = _pull(groups, prior)
        return groups.withColumns({"share": (prior * pull + F.col("good")) / (pull + F.col("n")),
                                   "weight": F.col("n") + pull})

    suffixes = estimated(parents, mean).select("suffix", F.col("share").alias("prior"))
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    domains = estimated(domains.join(suffixes, "suffix"), F.col("prior")).select("domain", F.col("share").alias("prior"))
    found = estimated(hosts.join(domains, "domain"), F.col("prior"))
    error = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    return found.select("host", "good", "n", "share", F.least(F.lit(1.0), F.col("share") + SURE * error).alias("upper"))


def judge_pages(pages: DataFrame, rules: list[tuple[str, str]] | DataFrame) -> DataFrame:
    """page_id, host, path, rule, verdict for each page (page_id, url), by a list or a table (rule, verdict) of rules.

    The longest fitting rule decides.  Pages under a rule are also the known outcomes from which
    hosts get their reputation; another page is blocked if its host's share of good pages is
    below one half even at its upper bound.  A null url, or one without `://`, has an empty host.
    """
    read = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    if isinstance(rules, DataFrame):
        ruled = looked_up_rules(read, rules)
    else:
        ruled = read.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    known = host_reputation(ruled.select("host", (F.col("fit.verdict") == "allow").alias("good")))
    unsafe = known.select("host", (F.col("upper") < GOOD_ENOUGH).alias("unsafe"))
    return ruled.join(unsafe, "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(F.col("unsafe"), "block").otherwise("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's url under the standing rules."""
    return judge_pages(read_table(spark, tables_dir, "pages"), RULES)
