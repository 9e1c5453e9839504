"""Allowing and blocking of web pages by host rules, and by the hosts' links where no rule speaks.

Rules judge a host with its subdomains, or a part of their paths. Trust then
spreads from hosts that the rules allow to the hosts they link to, and distrust
from hosts that the rules block to the hosts that link to them: both are
personalised PageRanks over the links between hosts. A host that gets more
distrust than trust is blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairpath.functions.ranking import stored

# (verdict, host, beginning of the path); the longest rule that fits a page wins.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
RULES_SCHEMA = "verdict string, host string, path string"

DAMPING = 0.85
ROUNDS = 20  # leaves 0.85**20, four hundredths, of the scores unsent
ROUNDS_PER_TABLE = 5
MOST_LABELS = 127  # of a host name

# The host of a link that names one; other links stay on their page's host.
LINKED_HOST = r"""(?i)\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(_lower(F.regexp_extract(url, "://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_links(pages: DataFrame) -> DataFrame:
    """``(host, to, n)``: the number of pages of ``host`` that link to the other host ``to``."""
    linked = F.array_distinct(F.regexp_extract_all("html", F.lit(LINKED_HOST), F.lit(1)))
    found = pages.select(host_of(F.col("url")).alias("host"), F.explode(linked).alias("to"))
    return found.withColumn("to", _lower(F.col("to"))).where("host <> '' AND host <> to").groupBy("host", "to").agg(
        F.count(F.lit(1)).alias("n"))


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, rules)``: the rules for each host or a domain above it, longest first, blocking before allowing."""
    labels = F.split("host", r"\.", -1)
    count = F.size(labels)
    domains = F.transform(F.sequence(F.greatest(F.lit(1), count - MOST_LABELS + 1), count),
                          lambda i: F.array_join(F.slice(labels, i, count), "."))
    rule = F.struct((-F.length("text")).alias("order"), F.when(F.col("verdict") == "block", 0).otherwise(1).alias("mild"),
                    "text", "rule_path", "verdict")
    named = rules.select(_lower(F.col("host")).alias("domain"), F.col("path").alias("rule_path"), "verdict",
                         F.concat(_lower(F.col("host")), "path").alias("text"))
    return hosts.select("host", F.explode(domains).alias("domain")).join(named, "domain").groupBy("host").agg(
        F.sort_array(F.collect_set(rule)).alias("rules"))


def spread_scores(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(kind, host, score)``: personalised PageRank of both kinds from the ``seeds (kind, host)``.

    ``trust`` follows the links, ``distrust`` runs against them. Each kind's
    seeds share a score of one. Only hosts with a score have a row.
    """
    ways = links.select(F.explode(F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("host"), F.col("to"), F.col("n")),
        F.struct(F.lit("distrust").alias("kind"), F.col("to").alias("host"), F.col("host").alias("to"), F.col("n")),
    )).alias("way")).select("way.*")
    all_n = ways.groupBy("kind", "host").agg(F.sum("n").alias("all_n"))
    ways = stored(ways.join(all_n, ["kind", "host"]).select(
        "kind", "host", "to", (F.lit(DAMPING) * F.col("n") / F.col("all_n")).alias("share")), "url_filter")
    of_kind = seeds.groupBy("kind").agg(F.count(F.lit(1)).alias("of_kind"))
    start = stored(seeds.join(of_kind, "kind").select(
        "kind", "host", ((1 - DAMPING) / F.col("of_kind")).alias("score")), "url_filter")
    scores = start
    for k in range(1, ROUNDS + 1):
        sent = scores.join(ways, ["kind", "host"]).select("kind", F.col("to").alias("host"), (F.col("score") * F.col("share")).alias("score"))
        scores = start.unionByName(sent).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if k % ROUNDS_PER_TABLE == 0:
            scores = stored(scores, "url_filter")
    return scores


def filter_urls(pages: DataFrame, rules: DataFrame | None = None, links: DataFrame | None = None) -> DataFrame:
    """One row ``(page_id, host, path, rule, verdict, trust, distrust)`` per page row.

    ``rule`` is the longest of the ``rules (verdict, host, path)`` that fits
    the page, and ``verdict`` what it says. Without one, the page's host is
    judged: blocked if its distrust exceeds its trust, else allowed. Hosts
    start the spread if the rules allow, or block, more than half of their
    pages. ``links (host, to, n)`` default to those in ``html``.

    A NULL url, or one without ``://``, has an empty host and path, fits no rule
    and is allowed. Repeated rows are judged one by one, extra columns are
    ignored, and no pages give no rows. Without links or rules, hosts keep what
    the rules alone give them.
    """
    if rules is None:
        rules = pages.sparkSession.createDataFrame(RULES, RULES_SCHEMA)
    url = F.col("url")
    split = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    known = _rules_by_host(split.select("host").distinct(), rules)
    fitting = F.filter("rules", lambda r: F.startswith(F.col("path"), r.rule_path))
    ruled = stored(split.join(known, "host", "left").withColumn("hit", F.get(fitting, F.lit(0))).select(
        "page_id", "host", "path", F.col("hit.text").alias("rule"), F.col("hit.verdict").alias("ruled")), "url_filter")

    mostly = F.when(F.avg(F.when(F.col("ruled") == "allow", 1).otherwise(0)) > 0.5, "trust").when(
        F.avg(F.when(F.col("ruled") == "block", 1).otherwise(0)) > 0.5, "distrust")
    seeds = ruled.groupBy("host").agg(mostly.alias("kind")).where("kind IS NOT NULL")
    scores = spread_scores(host_links(pages) if links is None else links, seeds)
    score = {kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)
             for kind in ("trust", "distrust")}
    judged = ruled.join(scores.groupBy("host").agg(*score.values()), "host", "left")
    by_links = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", by_links).alias("verdict"),
                         *[F.coalesce(kind, F.lit(0.0)).alias(kind) for kind in score])
