"""URL filtering by rules, and by trust and distrust spread over the link graph of hosts.

Where no rule decides, the host does. Personalised PageRank starts from the hosts whose pages the rules
allow and follows links; distrust starts from the hosts whose pages they block and follows links
backwards, to those that link to them. A host with more distrust than trust is blocked.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.tables import staged

DAMPING = 0.6
STEADY = 1e-9
SMALLEST = 1e-300
ROUNDS_A_STEP = 5
LINK = r"""(?i)\bhref\s*=\s*["']?\s*((?:https?:)?//[^\s"'>]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits. A rule ``host/path`` fits the host and its subdomains where the path starts like its own."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, rest = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links between hosts, ``source, target``: those on pages, and both ways between a host and the domain above it.

    Every domain above a host is linked to the next one, with or without pages of its own.
    """
    found = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("url"))
    on_pages = staged(
        found.select("host", url_host(F.concat(F.lit("http:"), F.regexp_replace("url", r"(?i)^https?:", ""))).alias("target"))
        .distinct().withColumnRenamed("host", "source"),
        "page-links",
    )
    labels = F.split("host", r"\.")
    level = lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    above = (
        pages.select("host").union(on_pages.select("target")).distinct().where(F.size(labels) > 2)
        .select(F.explode(F.transform(F.sequence(F.lit(1), F.size(labels) - 2), lambda i: F.struct(level(i).alias("host"), level(i + 1).alias("above")))).alias("link"))
        .select("link.*").where(F.col("above").rlike(r".\..")).distinct()
    )
    return (
        on_pages.union(above.select("host", "above")).union(above.select("above", "host"))
        .where("source != target and source != '' and target != ''").distinct()
    )


def spread_trust(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Trust and distrust of every host they reach: ``host, trust, distrust``.

    ``seeds`` has ``host, trusted, blocked``, its numbers of pages of either kind. Rounds go on until no
    new host is reached and no score changes by more than ``STEADY`` of itself, however small it is, so
    that a host's two scores can be compared. Scores below ``SMALLEST`` are beyond what a double holds exactly.
    """
    total = seeds.agg(F.sum("trusted"), F.sum("blocked")).first()
    start = staged(
        seeds.select("host", F.explode(F.array(F.struct(F.lit(1).alias("kind"), (F.col("trusted") / F.lit(float(total[0] or 1))).alias("score")), F.struct(F.lit(-1).alias("kind"), (F.col("blocked") / F.lit(float(total[1] or 1))).alias("score")))).alias("s"))
        .select("host", "s.kind", "s.score").where("score > 0"),
        "trust-seeds",
    )
    links = staged(links, "host-links")
    shares = [
        links.join(links.groupBy(a).agg(F.count("*").alias("links")), a).select(F.lit(kind).alias("kind"), F.col(a).alias("host"), F.col(b).alias("to"), (F.lit(DAMPING) / F.col("links")).alias("share"))
        for kind, a, b in ((1, "source", "target"), (-1, "target", "source"))
    ]
    shares = staged(shares[0].union(shares[1]), "trust-shares")
    now, settled = start, False
    while not settled:
        before = now
        for _ in range(ROUNDS_A_STEP):
            moved = now.join(shares, ["kind", "host"]).select(F.col("to").alias("host"), "kind", (F.col("score") * F.col("share")).alias("score"))
            now = moved.union(start.withColumn("score", F.col("score") * (1 - DAMPING))).groupBy("host", "kind").agg(F.sum("score").alias("score"))
        now = staged(now, "trust")
        change = F.abs(F.col("score") - F.coalesce("earlier", F.lit(0.0)))
        settled = (
            now.join(before.withColumnRenamed("score", "earlier"), ["host", "kind"], "left")
            .where(change > STEADY * F.col("score") + SMALLEST).isEmpty()
        )
    side = F.col("kind") == 1
    return now.groupBy("host").agg(
        F.coalesce(F.sum(F.when(side, F.col("score"))), F.lit(0.0)).alias("trust"), F.coalesce(F.sum(F.when(~side, F.col("score"))), F.lit(0.0)).alias("distrust")
    )


def judge_urls(pages: DataFrame, rules: dict[str, str], threshold: float = 1.0) -> DataFrame:
    """Allow or block every url.

    ``pages`` has ``page_id, url, html``; ``rules`` maps ``host/path`` to allow or block. Returns ``page_id, host, path, rule, verdict,
    trust, distrust``. The longest fitting rule decides; without one, a host is blocked if its
    distrust exceeds ``threshold`` times its trust. Null urls and those without ``://`` have an empty host
    and are allowed, as is a host that neither trust nor distrust reaches. Repeated rows each return.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = ruled.withColumn("ruled", F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string")))
    seeds = ruled.where("ruled is not null").groupBy("host").agg(F.count_if(F.col("ruled") == "allow").alias("trusted"), F.count_if(F.col("ruled") == "block").alias("blocked"))
    scores = spread_trust(seeds, host_links(parts.select("host", "html")))
    spread = F.when(F.col("distrust") > threshold * F.col("trust"), "block").otherwise("allow")
    return ruled.drop("html").join(scores, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", spread).alias("verdict"), F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust")
    )
