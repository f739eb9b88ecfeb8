"""URL filter: explicit rules, and trust spread over the links between hosts.

Hosts that pages under an allow rule live on are trusted seeds, hosts of pages
under a block rule are blocked seeds.  Personalised PageRank carries trust
along links, and distrust against them: who links to blocked hosts is suspect.
A host without a rule is blocked when its distrust outweighs its trust.

Defined results: a null URL, or one without ``://``, has an empty host and
path, fits no rule and is allowed for want of evidence; repeated rows are judged
alike; pages without links change nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewise.llm.tables import written

LINK = r"""(?i)href\s*+=\s*+["']?https?://([^/?#"'>\s]++)"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    place: str

    def fits(self) -> Column:
        host, _, path = self.place.partition("/")
        return ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith("/" + path)


def located(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` (``A-Z`` lower-cased) and ``path`` of their ``url``."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substr(url, instr(url, '://') + 3)")).otherwise("")
    return pages.withColumn("host", F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)).withColumn(
        "path", F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    )


def ruled(pages: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``pages`` with the longest fitting ``rule`` and its ``verdict``, or nulls."""
    ordered = sorted(rules, key=lambda r: -len(r.place))
    rule = F.coalesce(F.lit(None).cast("string"), *(F.when(r.fits(), r.place) for r in ordered))
    verdict = F.coalesce(F.lit(None).cast("string"), *(F.when(r.fits(), r.verdict) for r in ordered))
    return pages.withColumns({"rule": rule, "verdict": verdict})


def host_scores(pages: DataFrame, damping: float = 0.85, turns: int = 10) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` after ``turns`` steps of both walks.

    ``pages`` has ``host``, ``verdict`` and ``html``.  Links are summed per
    pair of hosts first, so a host with many pages is a few rows.
    """
    links = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("to"))
    links = links.groupBy("host", F.translate("to", UPPER, LOWER).alias("to")).agg(F.count("*").alias("links")).where("host <> to and host <> ''")
    both = links.select(F.lit("allow").alias("walk"), "host", "to", "links").unionByName(
        links.select(F.lit("block").alias("walk"), F.col("to").alias("host"), F.col("host").alias("to"), "links")
    )
    total = both.groupBy("walk", "host").agg(F.sum("links").alias("all"))
    steps = written(both.join(total, ["walk", "host"]).select("walk", "host", "to", (F.col("links") / F.col("all")).alias("part")), "url-links")
    seeds = pages.where("verdict is not null and host <> ''").groupBy(F.col("verdict").alias("walk"), "host").agg(F.count("*").alias("pages"))
    weight = seeds.groupBy("walk").agg(F.sum("pages").alias("all"))
    seeds = written(seeds.join(weight, "walk").select("walk", "host", (F.col("pages") / F.col("all")).alias("rank")), "url-seeds")
    ranks = seeds
    for _ in range(turns):
        spread = ranks.join(steps, ["walk", "host"]).select("walk", F.col("to").alias("host"), (F.col("rank") * F.col("part") * damping).alias("rank"))
        start = seeds.withColumn("rank", F.col("rank") * (1 - damping))
        ranks = written(spread.unionByName(start).groupBy("walk", "host").agg(F.sum("rank").alias("rank")), "url-ranks")
    return ranks.groupBy("host").agg(
        F.coalesce(F.sum(F.when(F.col("walk") == "allow", F.col("rank"))), F.lit(0.0)).alias("trust"),
        F.coalesce(F.sum(F.when(F.col("walk") == "block", F.col("rank"))), F.lit(0.0)).alias("distrust"),
    )


def judge(pages: DataFrame, rules: tuple[Rule, ...], weight: float = 3.0) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    Without a rule, a page is blocked when its host's distrust is more than ``weight`` times its trust.
    """
    pages = ruled(located(pages.select("page_id", "url", "html")), rules)
    bad = host_scores(pages).where(F.col("distrust") > weight * F.col("trust")).select("host", F.lit("block").alias("by_links"))
    return pages.drop("html").join(bad, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "by_links", F.lit("allow")).alias("verdict")
    )
