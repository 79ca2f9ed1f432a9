"""URL filter: rules for known hosts, and trust spread over links for others.

Personalised PageRank carries trust from allowed hosts along links, and
distrust from blocked hosts against them: who links to bad sites is suspect.
A host is blocked when its distrust exceeds its trust.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chaosledger.llm.tables import join_by_frequent_key, read, saved

# (verdict, host, start of the path); a short list known to every task.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"),
         ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
# Scores are final when none changes by more than this share of itself.
TOLERANCE = 1e-3
# Share of a host's score that it passes on; the rest stays with the seeds.
DAMPING = 0.85
# A host is blocked when its distrust is more than this many times its trust.
THRESHOLD = 1.0

# A link's target, with its quotes if it has any.
LINK = r"""(?i)<a\s(?:[^>]*?[\s"'])?href\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)"""

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A to Z
    in lower case; empty for null and for no ://."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), UPPER, UPPER.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple = RULES) -> Column:
    """(length, rule, verdict) of the longest rule that fits; null if none does.

    A rule fits its host and all hosts below it, if the path starts alike.
    """
    fits = [F.when(((host == name) | host.endswith("." + name)) & path.startswith(start),
                   F.struct(F.lit(len(name + start)).alias("length"), F.lit(name + start).alias("rule"),
                            F.lit(verdict).alias("verdict"))) for verdict, name, start in rules]
    return F.array_max(F.array(*fits))


def hrefs(html: Column) -> Column:
    """The link targets of all <a> tags, in any case and way of quoting."""
    values = F.regexp_extract_all(html, F.lit(LINK), 1)
    return F.transform(values, lambda x: F.regexp_replace(x, r"""(?s)^(["'])\s*(.*?)\s*\1$""", "$2"))


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, weight): links between hosts, counted.

    A host and the host above it (x.org for m.x.org) count as linked once each
    way if both have pages. Links within a host, relative ones too, say
    nothing about others.
    """
    href = pages.filter("host != ''").select("host", F.explode(hrefs(F.col("html"))).alias("href"))
    outside = href.filter(F.col("href").contains("://") | F.col("href").startswith("//"))
    target = host_of(F.concat(F.lit(":"), F.regexp_replace("href", "^[^/]*", "")))
    linked = outside.select(F.col("host").alias("source"), target.alias("target"), F.lit(1).alias("weight"))
    hosts = pages.select("host").filter("host != ''").distinct()
    family = hosts.select(F.col("host").alias("below"), F.regexp_extract("host", r"^[^.]*\.(.*)$", 1).alias("host")).join(hosts, "host")
    both = F.array(F.struct(F.col("below").alias("source"), F.col("host").alias("target")),
                   F.struct(F.col("host").alias("source"), F.col("below").alias("target")))
    return (linked.unionByName(family.select(F.explode(both).alias("link"), F.lit(1).alias("weight")).select("link.*", "weight"))
            .filter("target != '' AND source != target").groupBy("source", "target").agg(F.sum("weight").alias("weight")))


def spread(links: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE,
           damping: float = DAMPING) -> DataFrame:
    """(node, trust, distrust) for every node that a seed reaches.

    links: (source, target, weight). seeds: (node, trust, distrust), of which
    each column is scaled to a sum of 1. Nodes without links pass nothing on.
    Rounds go on until scores are final; a node that is reached for the first
    time counts as changed, so distance from the seeds sets no limit. A node
    with very many links sends its score to them; its links stay where they are.
    """
    side = lambda kind, node: F.concat(F.lit(f"{kind} "), F.col(node))
    steps = F.array(*[F.struct(side(kind, a).alias("at"), side(kind, b).alias("to"))
                      for kind, a, b in (("trust", "source", "target"), ("distrust", "target", "source"))])
    edges = saved(links.select(F.explode(steps).alias("step"), "weight").select("step.*", "weight"), "host-steps")
    n_edges = edges.count()
    out = saved(edges.groupBy("at").agg(F.sum("weight").alias("total"), F.count(F.lit(1)).alias("edges")), "host-edges")
    sums = seeds.agg(F.sum("trust"), F.sum("distrust")).first()
    given = F.array(*[F.struct(side(kind, "node").alias("at"), (F.col(kind) / F.lit(float(s or 1))).alias("score"))
                      for kind, s in zip(("trust", "distrust"), sums, strict=True)])
    start = saved(seeds.select(F.explode(given).alias("s")).select("s.*").filter("score > 0"), "host-seeds")
    scores, changed = start, True
    while changed:
        sent = scores.join(out, "at").select("at", "edges", (damping * F.col("score") / F.col("total")).alias("share"))
        passed = join_by_frequent_key(edges, sent, "at", "edges", n_edges).select(
            F.col("to").alias("at"), (F.col("weight") * F.col("share")).alias("score"))
        new = passed.unionByName(start.withColumn("score", (1 - damping) * F.col("score"))).withColumn("old", F.lit(0.0))
        old = scores.select("at", F.lit(0.0).alias("score"), F.col("score").alias("old"))
        both = saved(new.unionByName(old).groupBy("at").agg(F.sum("score").alias("score"), F.sum("old").alias("old")),
                     "host-scores")
        changed = not both.filter(F.abs(F.col("score") - F.col("old")) > tolerance * F.col("score")).isEmpty()
        scores = both.drop("old").filter("score > 0")
    kind, node = F.substring_index("at", " ", 1), F.regexp_replace("at", "^[a-z]* ", "")
    of = lambda name: F.sum(F.when(kind == name, F.col("score")).otherwise(0.0)).alias(name)
    return scores.groupBy(node.alias("node")).agg(of("trust"), of("distrust"))


def judge(pages: DataFrame, rules: tuple = RULES, threshold: float = THRESHOLD) -> DataFrame:
    """(page_id, host, path, rule, verdict) for each row of pages (page_id, url, html).

    The longest fitting rule decides. Without one, the host's trust does; a
    host that nothing is known about is allowed. Seeds are the hosts with
    pages under rules, by the share of these that is allowed or blocked.
    """
    pages = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    ruled = saved(pages.drop("html").withColumn("by", matching_rule(F.col("host"), F.col("path"), rules))
                  .select("page_id", "host", "path", "by.rule", "by.verdict"), "urls")
    share = lambda verdict: F.coalesce(F.avg((F.col("verdict") == verdict).cast("double")), F.lit(0.0))
    hosts = saved(ruled.groupBy("host").agg(F.count(F.lit(1)).alias("pages"), share("allow").alias("trust"),
                                            share("block").alias("distrust")), "hosts")
    scores = spread(host_links(pages), hosts.filter("host != ''").select(F.col("host").alias("node"), "trust", "distrust"))
    blocked = F.coalesce(F.col("d") > threshold * F.col("t"), F.lit(False))
    verdicts = saved(hosts.select("host", "pages").join(
        scores.select(F.col("node").alias("host"), F.col("trust").alias("t"), F.col("distrust").alias("d")), "host", "left")
        .select("host", "pages", F.when(blocked, "block").otherwise("allow").alias("by_links")), "host-verdicts")
    return join_by_frequent_key(ruled, verdicts, "host", "pages", ruled.count()).select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "by_links").alias("verdict"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, rule and verdict."""
    return judge(read(spark, folder, "pages"))
