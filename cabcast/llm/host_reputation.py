"""Judge page addresses by the reputation of their host.

Labelled page outcomes (1 for a bad page, 0 for a good one) are counted per
host.  Hosts with few pages say little, so each host's rate of bad pages is
shrunk towards that of its registered domain, the domain's towards that of its
suffix, and the suffix's towards the overall rate.  The strength of each step
is estimated from how much the rates at that level really differ (a
beta-binomial model).  A host is blocked when the lower bound of its posterior
rate lies above a threshold, so doubt speaks for the host.
"""

from __future__ import annotations

from collections.abc import Sequence
from importlib import resources
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.llm.tables import written

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A fixed verdict for a host with its subdomains, where the path starts as given."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """Lower-case host of a url; empty for null or text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def public_suffixes() -> list[str]:
    """Suffixes of several labels under which anyone can register a domain, also as they are written in urls."""
    lines = (resources.files(__package__) / "public_suffixes.txt").read_text("utf-8").splitlines()
    rules = [line for line in lines if not line.startswith("//")]
    encoded = [".".join(x if x.isascii() else "xn--" + x.encode("punycode").decode() for x in r.split(".")) for r in rules]
    return list(dict.fromkeys(rules + encoded))


def is_address(host: Column) -> Column:
    """Whether a host is a numeric address, which belongs to no domain."""
    return host.rlike(r"^(\d+(\.\d+){3}|\[.*\])(:\d*)?$")


def registered_domain(host: Column, suffixes: Sequence[str] = ()) -> Column:
    """The last two labels of a host, or one more than its longest listed suffix has (``co.uk``).

    ``*.ck`` lists every suffix of two labels under ``ck``, and ``!www.ck``
    makes an exception: it is a domain itself.  A port is left out, and an
    address stands for itself.
    """
    host = F.regexp_replace(host, r":\d*$", "")
    domain = F.substring_index(host, ".", -2)
    for labels in sorted({s.count(".") + 1 for s in suffixes}):
        own = [s for s in suffixes if s.count(".") + 1 == labels]
        last, longer = F.substring_index(host, ".", -labels), F.substring_index(host, ".", -labels - 1)
        listed = last.isin([s for s in own if s[0] not in "*!"])
        if wild := [s[2:] for s in own if s.startswith("*.")]:
            listed |= F.substring_index(host, ".", 1 - labels).isin(wild)
        domain = F.when(listed, longer).otherwise(domain)
        if exceptions := [s[1:] for s in own if s.startswith("!")]:
            domain = F.when(last.isin(exceptions), last).otherwise(domain)
    return F.when(is_address(host), host).otherwise(domain)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """(text, verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<text:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("text"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _strength(children: DataFrame, parent_rate: str) -> float:
    """Pseudo-count of the prior that links children to their parents' rates.

    Method of moments: of the variance of the children's rates, the part that
    binomial noise doesn't explain.  Between 1 (children differ freely) and
    10,000 (children are alike).
    """
    mean = F.least(F.greatest(F.col(parent_rate), F.lit(1e-6)), F.lit(1 - 1e-6))
    squares = F.col("pages") * F.pow(F.col("bad") / F.col("pages") - mean, 2) / (mean * (1 - mean))
    row = children.where("pages > 0").agg(
        F.sum(squares).alias("s"), F.count(F.lit(1)).alias("k"), F.sum("pages").alias("n")).first()
    if not row["k"] or row["n"] <= row["k"]:
        return 1.0
    likeness = (row["s"] - row["k"]) / (row["n"] - row["k"])
    return min(max(1 / max(likeness, 1e-9) - 1, 1.0), 10_000.0)


def _shrunk(counts: DataFrame, parent_rate: str, rate: str) -> tuple[DataFrame, float]:
    strength = _strength(counts, parent_rate)
    return counts.withColumn(
        rate, (F.col(parent_rate) * strength + F.col("bad")) / (F.col("pages") + strength)), strength


def host_reputations(
    outcomes: DataFrame, suffixes: Sequence[str] = (), doubt: float = 1.645,
) -> DataFrame:
    """One row per host of ``outcomes`` (host, bad): pages, bad pages, posterior rate and its lower bound.

    A null outcome doesn't count.  Hosts are counted before anything is
    joined, so a host with very many pages costs no more than another.
    """
    bad = F.col("bad").cast("double")
    hosts = written(
        outcomes.groupBy("host").agg(F.count(bad).cast("double").alias("pages"), F.coalesce(F.sum(bad), F.lit(0.0)).alias("bad"))
        .withColumn("domain", registered_domain(F.col("host"), suffixes))
        .withColumn("suffix", F.when(is_address(F.col("host")), "").otherwise(
            F.expr("substring(domain, length(substring_index(domain, '.', 1)) + 2)"))),
        "host-counts")
    total = hosts.agg(F.sum("bad").alias("bad"), F.sum("pages").alias("pages")).first()
    overall = ((total["bad"] or 0.0) + 0.5) / ((total["pages"] or 0.0) + 1)
    sums = [F.sum("pages").alias("pages"), F.sum("bad").alias("bad")]
    suffix, _ = _shrunk(hosts.groupBy("suffix").agg(*sums).withColumn("overall", F.lit(overall)), "overall", "suffix_rate")
    domain, _ = _shrunk(
        hosts.groupBy("domain", "suffix").agg(*sums).join(suffix.select("suffix", "suffix_rate"), "suffix"),
        "suffix_rate", "domain_rate")
    ranked, strength = _shrunk(hosts.join(domain.select("domain", "domain_rate"), "domain"), "domain_rate", "rate")
    spread = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("pages") + strength + 1))
    return ranked.select("host", "domain", "suffix", "pages", "bad", "rate",
                         F.greatest(F.col("rate") - doubt * spread, F.lit(0.0)).alias("rate_at_least"))


def noisy_page(html: Column, most: float = 0.12) -> Column:
    """Outcome label of a page from its visible text: 1 if over ``most`` of it is neither letters, digits nor space."""
    visible = F.regexp_replace(F.regexp_replace(html, r"(?s)<(script|style)\b.*?</\1>", " "), r"<[^>]*>|&\w+;", " ")
    symbols = F.length(F.regexp_replace(visible, r"[\p{L}\p{N}\s]+", ""))
    return (symbols > most * F.length(F.regexp_replace(visible, r"\s+", ""))).cast("int")


def judge_pages(
    pages: DataFrame, outcome: Column, rules: Sequence[Rule] = (), most_bad: float = 0.5, suffixes: Sequence[str] = (),
) -> DataFrame:
    """One row per page: host, path, the rule that decided (or null), and the verdict.

    Without a rule, a page is blocked if its host's rate of bad pages is above
    ``most_bad`` beyond doubt.  A page without a host is judged with all others
    of that kind.  Repeated pages each keep their row.
    """
    parted = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    outcomes = pages.select(host_of(F.col("url")).alias("host"), outcome.alias("bad"))
    known = host_reputations(outcomes, suffixes)
    judged = parted.join(known.select("host", "rate", "rate_at_least"), "host", "left")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("rate_at_least") > most_bad, "block").otherwise("allow")
    return judged.withColumn("_rule", rule).select(
        "page_id", "host", "path", F.col("_rule.text").alias("rule"),
        F.coalesce(F.col("_rule.verdict"), own).alias("verdict"), "rate", "rate_at_least")
