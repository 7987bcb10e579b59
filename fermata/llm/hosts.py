"""URL filter: hand-written rules first, then a host's reputation from labelled page outcomes.

A page's outcome is good or bad, as the caller labels it; by default a page is bad if its host or path
holds a word that names unwanted content. Single bad pages of a good host stay, bad hosts go as a whole.

Reputations are empirical-Bayes estimates of a host's share of good pages. The counts of a host are
shrunk towards its registered domain, those of the domain towards its suffix, and those of the
suffix towards all pages, with beta-binomial priors whose strength comes from how much the shares
differ at that level. A page is blocked if even the upper bound of its host's share is too low.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fermata.llm.storage import stored

#: Labels that, before a country's two letters, form a suffix under which domains are registered.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gob", "gov", "go", "ltd", "mil", "ne", "net", "nom", "or", "org", "sch")
#: Words in a url that name gambling, adult content, and pirated or dubious goods.
UNWANTED = ("adult", "bet", "bets", "betting", "bingo", "casino", "casinos", "escort", "escorts", "gambling", "jackpot", "payday",
            "poker", "porn", "roulette", "sex", "slots", "torrents", "viagra", "warez", "xxx")


@dataclass(frozen=True)
class Rule:
    verdict: str
    host: str
    path: str = "/"


RULES = (Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
         Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The part after the first ``://`` up to ``/``, ``?``, ``#``, with A-Z lowered; then up to ``?``, ``#``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def longest_rule(rules: tuple[Rule, ...], field: str) -> Column:
    """``field`` (``name`` or ``verdict``) of the longest rule that fits columns host and path, else null."""
    fits = [F.when((F.concat(F.lit("."), "host").endswith(f".{r.host}")) & F.col("path").startswith(r.path),
                   F.lit(r.host + r.path if field == "name" else r.verdict))
            for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def domain_and_suffix(host: Column) -> tuple[Column, Column]:
    """The registered domain of a host and the suffix it stands under; an address is its own domain, without suffix."""
    name = F.regexp_replace(host, "^.*@|:[0-9]*$", "")
    address = name.rlike(r"^([0-9.]+|\[.*\])$")
    last = F.substring_index(name, ".", -2)
    deep = last.rlike(rf"^({'|'.join(SECOND_LEVEL)})\.[a-z][a-z]$")
    domain = F.when(address, name).when(deep, F.substring_index(name, ".", -3)).otherwise(last)
    return domain, F.when(address, "").otherwise(F.regexp_replace(domain, r"^[^.]*\.", ""))


def wanted_page() -> Column:
    """Whether columns host and path hold no unwanted word; null for a page without host."""
    words = F.lower(F.concat_ws("/", "host", "path"))
    return F.when(F.col("host") != "", ~words.rlike(rf"(?<![a-z])({'|'.join(UNWANTED)})(?![a-z])"))


def _strength(counts: DataFrame) -> float:
    """Strength of the beta prior of the groups' shares, by the method of moments (columns n, good)."""
    share = F.col("good") / F.col("n")
    x = counts.filter("n > 0").agg(F.count("*").alias("k"), F.sum("n").alias("n"), F.sum("good").alias("good"),
                                   F.sum(F.col("n") * F.col("n")).alias("nn"),
                                   F.sum(F.col("n") * share * share).alias("npp")).first()
    if not x.n or x.k < 2 or x.good in (0, x.n):
        return 10.0
    p = x.good / x.n
    spread, free = x.npp - x.n * p * p, x.n - x.nn / x.n - (x.k - 1)
    within = (spread / (p * (1 - p)) - (x.k - 1)) / free if free > 0 else 0.0
    return min(max(1 / min(max(within, 1e-4), 0.9) - 1, 0.5), 1000.0)


def reputations(outcomes: DataFrame, bound: float = 1.64) -> DataFrame:
    """(host, n: long, good: long) counts to (host, share, upper): posterior mean and upper bound.

    Hosts without outcomes (n = 0) get the estimate of their domain, suffix or all pages. ``upper``
    lies ``bound`` standard deviations of the posterior above the mean. One row per host comes in.
    """
    domain, suffix = domain_and_suffix(F.col("host"))
    hosts = stored(outcomes.withColumns({"domain": domain, "suffix": suffix}), "hosts")
    total = hosts.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    prior = F.lit((total.good or 0) / total.n if total.n else 0.5)
    above = None
    for level in ("suffix", "domain"):
        keys = ["suffix", "domain"] if level == "domain" else ["suffix"]
        counts = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        strength = _strength(counts)
        if above is not None:
            counts, prior = counts.join(above, "suffix"), F.col("suffix_share")
        above = counts.select(*keys, ((F.col("good") + prior * strength) / (F.col("n") + strength)).alias(f"{level}_share"))
    strength = _strength(hosts)
    a = F.col("good") + F.col("domain_share") * strength
    total = F.col("n") + strength
    share = a / total
    return hosts.join(above, ["suffix", "domain"]).select(
        "host", share.alias("share"), (share + bound * F.sqrt(share * (1 - share) / (total + 1))).alias("upper"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, least: float = 0.5, good: Column | None = None) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, share, upper.

    The longest fitting rule decides. Other pages go by their host's reputation: block if ``upper`` is
    below ``least``, else allow. ``good`` is the labelled outcome of a page (null: unknown), from columns
    of ``pages``; without it, ``wanted_page`` labels them. A null url and one without ``://`` have an empty
    host and path, and that empty host's reputation. Repeated rows are judged alike.
    """
    host, path = host_and_path(F.coalesce(F.col("url"), F.lit("")))
    labelled = [] if good is None else [good.cast("boolean").alias("good")]
    pages = pages.select("page_id", host.alias("host"), path.alias("path"), *labelled).withColumns(
        {"rule": longest_rule(rules, "name"), "ruled": longest_rule(rules, "verdict")})
    outcome = wanted_page() if good is None else F.col("good")
    outcomes = pages.groupBy("host").agg(F.count(outcome).alias("n"), F.count_if(outcome).alias("good"))
    verdict = F.coalesce("ruled", F.when(F.col("upper") < least, "block").otherwise("allow"))
    return pages.join(reputations(outcomes), "host", "left").select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "share", "upper")


def judge_urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts for every row of the ``pages`` table."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))
