"""Allow or block pages by address rules and, where none fits, by the reputation of their host.

Reputation comes from labelled pages. Beta-binomial priors shrink a host's share of
good pages towards that of its registered domain, that towards its suffix's, and
that towards the overall share. How strongly is learned from how much the shares
differ beyond chance. A host passes if its posterior's lower bound does.
"""

from __future__ import annotations

import string
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The list of publicsuffix.org: suffixes under which anyone can register a domain.
SUFFIX_FILE = Path(__file__).with_name("public_suffix_list.dat")


def suffix_rules() -> set[str]:
    """The rules of the suffix list, those beyond ASCII also in the form that addresses use."""
    lines = (line.strip() for line in SUFFIX_FILE.read_text(encoding="utf-8").splitlines())
    rules = {line for line in lines if line and not line.startswith("//")}
    coded = lambda part: part if part.isascii() else "xn--" + part.encode("punycode").decode()
    return rules | {".".join(map(coded, rule.split("."))) for rule in rules}


def split_host(host: str, rules: set[str]) -> tuple[str, str]:
    """The registered domain of a host and its public suffix; a suffix is its own domain."""
    parts = host.split(".")
    at = len(parts) - 1
    for i in range(len(parts)):
        name, above = ".".join(parts[i:]), ".".join(parts[i + 1:])
        if "!" + name in rules:
            at = i + 1
            break
        if name in rules or "*." + above in rules:
            at = i
            break
    return ".".join(parts[max(at - 1, 0):]), ".".join(parts[at:])


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda group: F.coalesce(F.regexp_extract(url, pattern, group), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def document_number(path: Column) -> Column:
    """The number that ends a path, as in ``/en/12``, ``/en/12/`` and ``/en/12.html``; null without one."""
    return F.regexp_extract(path, r"/([0-9]+)(\.[A-Za-z]+)?/?$", 1).try_cast("long")


def rule_match(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null without one.

    A rule is a host and the start of a path, such as ``example.org/en/``. It fits the
    host and its subdomains.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules.items(), key=lambda r: (len(r[0]), r[0])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _shrunk(groups: DataFrame, mean: str, name: str) -> DataFrame:
    """Add the posterior (``a``, ``b`` and their mean under ``name``) of groups (good, total) with prior mean ``mean``."""
    m = F.least(F.greatest(F.col(mean), F.lit(1e-3)), F.lit(1 - 1e-3))
    # Chance alone makes each group's scaled squared deviation 1 on average; what goes beyond grows with its size.
    excess = groups.filter("total > 0").agg(F.sum(F.pow(F.col("good") - F.col("total") * m, 2) / (F.col("total") * m * (1 - m))) - F.count("*"),
                                            F.sum("total") - F.count("*")).first()
    spread = min(max((excess[0] or 0) / (excess[1] or 1), 1e-3), 0.9)
    weight = 1 / spread - 1
    return (groups.withColumn("a", m * weight + F.col("good")).withColumn("b", (1 - m) * weight + F.col("total") - F.col("good"))
            .withColumn(name, F.col("a") / (F.col("a") + F.col("b"))))


def host_reputation(hosts: DataFrame, deviations: float = 2.0) -> DataFrame:
    """Add ``reputation`` and ``lower_bound`` to hosts (host, good, total); hosts without labels get their domain's share."""
    rules = suffix_rules()

    @F.pandas_udf("domain string, suffix string")
    def split(names: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([split_host(name, rules) for name in names], columns=["domain", "suffix"])

    hosts = hosts.withColumn("__split", split("host")).select(*hosts.columns, "__split.*")
    sums = lambda frame, *keys: frame.groupBy(*keys).agg(F.sum("good").alias("good"), F.sum("total").alias("total"))
    domains = sums(hosts, "domain", "suffix")
    suffixes = sums(domains, "suffix")
    overall = suffixes.agg((F.sum("good") + 1) / (F.sum("total") + 2)).first()[0] or 0.5
    suffixes = _shrunk(suffixes.withColumn("overall", F.lit(float(overall))), "overall", "suffix_share").select("suffix", "suffix_share")
    domains = _shrunk(domains.join(suffixes, "suffix"), "suffix_share", "domain_share").select("domain", "domain_share")
    found = _shrunk(hosts.join(domains, "domain"), "domain_share", "reputation")
    n = F.col("a") + F.col("b")
    return found.withColumn("lower_bound", F.col("reputation") - deviations * F.sqrt(F.col("a") * F.col("b") / (n * n * (n + 1)))).drop("a", "b")


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], key: str = "page_id", url: str = "url",
                least_share: float = 0.5, labelled: Column | None = None) -> DataFrame:
    """One row (key, host, path, rule, verdict, lower_bound) for each page.

    ``outcomes`` (key, good) labels some pages, 1 for good ones; null outcomes don't
    count. If they are about something else than pages, such as documents, ``labelled``
    says which one a page shows, from its ``host`` and ``path``. Pages without a host
    share one reputation.
    """
    host, path = host_and_path(F.col(url))
    rule, verdict = rule_match(F.col("host"), F.col("path"), rules)
    parsed = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    known = outcomes.select(F.col(key).alias("__key"), F.col("good").cast("double").alias("good")).filter("good is not null")
    counts = (parsed.join(known, (F.col(key) if labelled is None else labelled) == F.col("__key"), "left").groupBy("host")
              .agg(F.coalesce(F.sum("good"), F.lit(0.0)).alias("good"), F.count("good").alias("total")))
    reputation = host_reputation(counts).select("host", "lower_bound")
    by_host = F.when(F.col("lower_bound") >= least_share, "allow").otherwise("block")
    return (parsed.join(reputation, "host").withColumn("rule", rule).withColumn("verdict", F.coalesce(verdict, by_host))
            .select(key, "host", "path", "rule", "verdict", "lower_bound"))
