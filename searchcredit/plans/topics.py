"""Topics: groups of queries and landing pages that clicks link more than chance would.

A grouping's score is, over all pairs of a query and a page in one topic, their
clicks less what their totals would give by chance. With the pages' topics held
fixed, what a query adds to the score does not depend on other queries, so all
queries move to their best topic at once; then all pages do. No such step lowers
the score, and it ends when no single move gains more than ``MIN_GAIN``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.config import AttributionConfig
from searchcredit.plans.attribution import attribution_run
from searchcredit.sources.tables import ensure_checkpoint_dir

MIN_GAIN = 0.01


def _moved(members: DataFrame, others: DataFrame, links: DataFrame, total: int, step: int) -> DataFrame:
    """``members`` (id, clicks, topic) in their best topics for the given ``others``, and whether they moved.

    ``links`` has id, other and clicks.
    """
    mass = others.groupBy("topic").agg(F.sum("clicks").alias("mass"))
    linked = (
        links.select("id", "other", F.col("clicks").alias("linked")).join(others.select(F.col("id").alias("other"), "topic"), "other")
        .groupBy("id", "topic").agg(F.sum("linked").alias("linked")).join(mass, "topic")
    )
    here = members.join(mass, "topic", "left").select("id", "clicks", F.col("topic").alias("now"), F.coalesce("mass", F.lit(0)).alias("now_mass"))
    by_chance = lambda mass: F.col("clicks") * F.col(mass) / F.lit(float(total))
    best = linked.join(here, "id").groupBy("id", "clicks", "now", "now_mass").agg(
        F.max(F.struct((F.col("linked") - by_chance("mass")).alias("gain"), "topic")).alias("best"),
        F.coalesce(F.max(F.when(F.col("topic") == F.col("now"), F.col("linked"))), F.lit(0)).alias("now_linked"),
    )
    alone = F.concat(F.lit(f"{step} "), "id")  # a new topic adds nothing and costs nothing
    better = F.greatest("best.gain", F.lit(0.0)) > F.col("now_linked") - by_chance("now_mass") + MIN_GAIN
    target = F.when(F.col("best.gain") > 0, F.col("best.topic")).otherwise(alone)
    return best.select("id", "clicks", F.when(better, target).otherwise(F.col("now")).alias("topic"), better.alias("moved"))


def click_topics(clicks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Queries and pages, each as (id, clicks, topic), from ``clicks`` (query, page, clicks; one row a pair).

    At first every page is a topic, with the queries that click it most.
    """
    ensure_checkpoint_dir(clicks.sparkSession)
    clicks = clicks.checkpoint()
    total = clicks.agg(F.sum("clicks")).first()[0] or 0
    most = F.min(F.struct(-F.col("clicks"), F.col("page").alias("page")))["page"]
    queries = clicks.groupBy(F.col("query").alias("id")).agg(F.sum("clicks").alias("clicks"), most.alias("topic")).checkpoint()
    pages = clicks.groupBy(F.col("page").alias("id")).agg(F.sum("clicks").alias("clicks")).withColumn("topic", F.col("id")).checkpoint()
    sides = [queries, pages]
    links = [clicks.select(F.col(a).alias("id"), F.col(b).alias("other"), "clicks") for a, b in (("query", "page"), ("page", "query"))]
    step = quiet = 0
    while quiet < 2 and total:
        side = step % 2
        found = _moved(sides[side], sides[1 - side], links[side], total, step).checkpoint()
        quiet = 0 if found.where("moved").limit(1).count() else quiet + 1
        sides[side] = found.drop("moved")
        step += 1
    return sides[0], sides[1]


def topic_attribution(search: DataFrame, events: DataFrame, cfg: AttributionConfig, materialize: bool = False) -> DataFrame:
    """Every query and page with its topic, clicks and attributed revenue; a topic has its most-clicked query's name, or page's without one."""
    run = attribution_run(search, events, cfg, materialize)
    clicks = run.weighted.where("page_norm is not null").groupBy("query", F.col("page_norm").alias("page")).agg(F.sum("clicks").alias("clicks"))
    result = run.result.select("query", "page", "att_revenue")
    if materialize:
        result = result.checkpoint()
    named = []
    for kind, members in zip(("query", "page"), click_topics(clicks)):
        earned = result.groupBy(F.col(kind).alias("id")).agg(F.sum("att_revenue").alias("att_revenue"))
        named.append(members.join(earned, "id", "left").withColumn("kind", F.lit(kind)))
    members = named[0].unionByName(named[1])
    rank = F.struct((F.col("kind") == "page").alias("page"), (-F.col("clicks")).alias("less"), "id")
    names = members.groupBy("topic").agg(F.min(rank)["id"].alias("name"))
    return members.join(names, "topic").select(
        "kind", F.col("id").alias("member"), F.col("name").alias("topic"), F.col("clicks").cast("bigint").alias("clicks"),
        F.coalesce("att_revenue", F.lit(0.0)).alias("att_revenue"),
    )
