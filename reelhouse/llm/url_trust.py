"""Judge page addresses by rules, and hosts without a rule by trust that spreads over the link graph.

Trust starts at hosts whose pages the rules mostly allow and follows links;
distrust starts at hosts whose pages they mostly block and runs against the
links, to the hosts that point there.  Both are personalised PageRanks over
host edges.  A host and the domain above it link to each other if both have pages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.staging import stored

DAMPING = 0.85
#: Steps between two looks at whether any verdict can still change.
STEPS = 4
#: Weight on its way below which scores count as equal.
LEAST = 1e-9
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for ``host`` with all subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def _host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def _ruled(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """``src``, ``dst``, ``weight``: links between hosts, each host's weights adding up to 1."""
    links = pages.select(F.col("host").alias("src"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("dst"))
    links = links.withColumn("dst", F.translate("dst", _UPPER, _LOWER))
    above = F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1)
    hosts = pages.select("host").distinct()
    kin = hosts.select(F.col("host").alias("src"), above.alias("dst")).join(hosts.select(F.col("host").alias("dst")), "dst", "left_semi").select("src", "dst")
    kin = kin.union(kin.select("dst", "src"))
    counted = links.union(kin).where("src <> '' and dst <> '' and src <> dst").groupBy("src", "dst").agg(F.count("*").alias("n"))
    total = counted.groupBy("src").agg(F.sum("n").alias("total"))
    return counted.join(total, "src").select("src", "dst", (F.col("n") / F.col("total")).alias("weight"))


def host_trust(judged: DataFrame, edges: DataFrame) -> DataFrame:
    """``host``, ``trust``, ``distrust`` that reach each host from those that the rules mostly allow or block.

    Steps go on until they reach no new host and the weight still on its way cannot turn any verdict.  After k steps
    that is at most ``DAMPING ** (k + 1)`` times the number of trusted seeds for trust, which is shared out, and times one for
    distrust, which is an average over a host's links.
    """
    share = lambda v: F.avg(F.coalesce((F.col("found.verdict") == v).cast("double"), F.lit(0.0)))
    shares = judged.where("host <> ''").groupBy("host").agg(share("allow").alias("allow"), share("block").alias("block"))
    seeds = shares.select("host", (F.col("allow") > 0.5).cast("double").alias("trust"), (F.col("block") > 0.5).cast("double").alias("distrust"))
    seeds = stored(seeds, "seeds")
    # Distrust runs backwards: a host takes it from the hosts it links to, by the share of its own links.
    flows = edges.select("src", "dst", F.col("weight").alias("t"), F.lit(0.0).alias("d"))
    flows = stored(flows.union(edges.select("dst", "src", F.lit(0.0), "weight")), "flows")
    start = seeds.select("host", (F.col("trust") * (1 - DAMPING)).alias("trust"), (F.col("distrust") * (1 - DAMPING)).alias("distrust"))
    scores, reached, steps = start, -1, 0
    seeded = seeds.agg(F.sum("trust")).first()[0] or 0.0
    while True:
        for _ in range(STEPS):
            sent = flows.join(scores, flows["src"] == scores["host"]).select(
                F.col("dst").alias("host"), (DAMPING * F.col("trust") * F.col("t")).alias("trust"), (DAMPING * F.col("distrust") * F.col("d")).alias("distrust")
            )
            scores = start.union(sent).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        scores, steps = stored(scores, "scores"), steps + STEPS
        coming = DAMPING ** (steps + 1)
        lead = F.col("distrust") - F.col("trust")
        open_ = (lead <= coming * seeded) & (-lead < coming)
        touched = scores.where("trust > 0 or distrust > 0").agg(F.count("*").alias("hosts"), F.count_if(open_).alias("open")).first()
        if touched["hosts"] == reached and (not touched["open"] or coming * max(1.0, seeded) < LEAST):
            return scores
        reached = touched["hosts"]


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of each page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.  The longest rule that fits decides.  Else a host is
    blocked if more distrust than trust reaches it.  A null address, or one without ``://``, has an empty host and path
    and is allowed.
    """
    path = F.coalesce(F.regexp_extract("url", _URL, 2), F.lit(""))
    judged = pages.select("page_id", "html", _host(F.col("url")).alias("host"), path.alias("path"))
    judged = judged.withColumn("found", _ruled(F.col("host"), F.col("path"), rules))
    scores = host_trust(judged, host_edges(judged))
    blocked = scores.where("distrust > trust").select("host", F.lit("block").alias("spread"))
    verdict = F.coalesce("found.verdict", "spread", F.lit("allow"))
    return judged.drop("html").join(blocked, "host", "left").select("page_id", "host", "path", "found.rule", verdict.alias("verdict"))
