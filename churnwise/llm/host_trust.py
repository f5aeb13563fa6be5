"""URL verdicts from rules, and from trust that travels along host links.

Hosts with allowed pages are trusted seeds, hosts with blocked pages are blocked seeds.
Personalised PageRank carries trust forwards along links (who a trusted host links to) and
distrust backwards (who links to a blocked host). A host is blocked if distrust makes up more
than a threshold share of what reached it. Rules always come before the host's verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.scratch import stored

LINK = r"""(?i)\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between ``://`` and the path, A-Z in lower case, and the path without query or fragment.

    Both are empty for a null url or one without ``://``.
    """
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return (
        F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER),
        F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1),
    )


def parent_domains(host: Column) -> Column:
    """The host and every domain above it: ``a.b.org``, ``b.org``, ``org``."""
    labels = F.split(host, r"\.")
    return F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, rules): for each of the ``hosts`` its rules (rule, verdict), the longest first."""
    above = hosts.select("host", F.explode(parent_domains(F.col("host"))).alias("domain"))
    parts = rules.filter("rule is not null").dropDuplicates(["rule"]).select(F.split("rule", "/", 2)[0].alias("domain"), "rule", "verdict")
    found = above.join(parts, "domain").groupBy("host")
    return found.agg(F.sort_array(F.collect_list(F.struct(F.length("rule").alias("length"), "rule", "verdict")), asc=False).alias("rules"))


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, n) between different hosts of (host, html): links, and the ties of a site.

    A host and the domain directly above it vouch for each other, as one owner runs both;
    top-level domains are left out.
    """
    linked = pages.select("host", F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), 1))).alias("to"))
    linked = linked.select(F.col("host").alias("source"), F.translate("to", UPPER, LOWER).alias("target"))
    above = F.get(parent_domains(F.col("host")), F.lit(1))
    site = pages.filter(r"host like '%.%.%'").select("host", above.alias("above")).distinct()
    ties = site.select(F.col("host").alias("source"), F.col("above").alias("target"))
    links = linked.unionAll(ties).unionAll(ties.select(F.col("target").alias("source"), F.col("source").alias("target")))
    return links.filter("source != target and source != '' and target != ''").groupBy("source", "target").agg(F.count("*").alias("n"))


def spread_trust(links: DataFrame, seeds: DataFrame, damping: float = 0.85, rounds: int = 10) -> DataFrame:
    """(host, trust, distrust) by personalised PageRank from ``seeds`` (host, allowed, blocked).

    A seed starts with its share of all allowed and blocked pages, so both kinds weigh alike.
    Evidence travels at most ``rounds`` links.
    """
    forward = links.select(F.lit("trust").alias("kind"), F.col("source").alias("giver"), F.col("target").alias("host"), "n")
    backward = links.select(F.lit("distrust").alias("kind"), F.col("target").alias("giver"), F.col("source").alias("host"), "n")
    flows = forward.unionAll(backward)
    given = flows.groupBy("kind", "giver").agg(F.sum("n").alias("total"))
    flows = stored(flows.join(given, ["kind", "giver"]).select("kind", "giver", "host", (F.col("n") / F.col("total")).alias("part")), "flows")
    kinds = F.array(F.struct(F.lit("trust").alias("kind"), F.col("allowed").alias("n")), F.struct(F.lit("distrust").alias("kind"), F.col("blocked").alias("n")))
    start = seeds.select("host", F.explode(kinds).alias("seed")).select("host", "seed.*").filter("n > 0")
    total = start.agg(F.sum("n")).first()[0] or 1
    start = stored(start.select("kind", "host", (F.col("n") / total).alias("score")), "seeds")
    scores = start
    for turn in range(1, rounds + 1):
        moved = flows.join(scores.withColumnRenamed("host", "giver"), ["kind", "giver"])
        moved = moved.select("kind", "host", (damping * F.col("part") * F.col("score")).alias("score"))
        own = start.select("kind", "host", ((1 - damping) * F.col("score")).alias("score"))
        scores = moved.unionAll(own).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if turn % 5 == 0:
            scores = stored(scores, "scores")
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return scores.groupBy("host").agg(of("trust"), of("distrust"))


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    threshold: float = 0.75,
) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust) for every row.

    ``rules`` hold ``domain/path`` strings with the verdict ``allow`` or ``block``. A rule fits
    its domain and all below it if the url's path starts with the rule's; the longest wins.
    Without a rule, a host is blocked if distrust exceeds ``threshold`` of its trust and distrust
    together; hosts that nothing reached, and urls without a host, are allowed.
    """
    host, path = host_and_path(F.col(url_column))
    parsed = pages.select(F.col(id_column).alias("page_id"), host.alias("host"), path.alias("path"))
    # Both tables by host are stored before pages join them, so that Spark can split the join of a host with very many pages.
    fitting = stored(host_rules(parsed.select("host").distinct(), rules), "host_rules")
    fits = F.filter("rules", lambda r: F.startswith(F.col("path"), F.concat(F.lit("/"), F.split(r["rule"], "/", 2)[1])))
    ruled = parsed.join(fitting, "host", "left").select("page_id", "host", "path", F.get(fits, F.lit(0)).alias("first"))
    ruled = stored(ruled.select("page_id", "host", "path", "first.rule", "first.verdict"), "ruled_pages")
    seeds = ruled.filter("rule is not null").groupBy("host").agg(
        F.count_if(F.col("verdict") == "allow").alias("allowed"), F.count_if(F.col("verdict") == "block").alias("blocked"))
    links = host_links(pages.select(host.alias("host"), F.col(html_column).alias("html")))
    scores = stored(spread_trust(links, seeds), "host_scores")
    share = F.col("distrust") / (F.col("trust") + F.col("distrust"))
    by_host = F.when(F.coalesce(share > threshold, F.lit(False)), "block").otherwise("allow")
    return ruled.join(scores, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", by_host).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
