"""Attribution with misspelt queries counted under their most-clicked spelling.

Two queries are neighbours when one character apart. They are found by deletion:
of two texts that differ in one place, either one with a character deleted is the
other, or both are equal once the character at that place is deleted. Equal keys
meet in a join, so no two queries are compared that are not neighbours, and only
the best neighbour behind each key is passed on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.config import AttributionConfig
from searchcredit.operators.search import BUCKET_KEYS
from searchcredit.plans.attribution import AttributionRun, attribution_run
from searchcredit.sources.tables import ensure_checkpoint_dir

MIN_LENGTH = 5


def best_neighbours(queries: DataFrame) -> DataFrame:
    """(query, parent): every query's highest-ranked neighbour that ranks above it; ``queries`` has query and clicks, one row each.

    More clicks rank higher, then the smaller text. Digits never count as misspelt.
    """
    ranked = queries.where(F.length("query") >= MIN_LENGTH).select("query", F.struct((-F.col("clicks")).alias("less"), F.col("query").alias("text")).alias("rank"))
    place = F.explode(F.sequence(F.lit(1), F.length("query"))).alias("place")
    cut = ranked.select("query", "rank", place).where(~F.substring("query", F.col("place"), F.lit(1)).rlike("[0-9]")).select(
        "query", "rank", "place",
        F.concat(F.substring("query", F.lit(1), F.col("place") - 1), F.substring("query", F.col("place") + 1, F.length("query"))).alias("rest"),
    )
    replaced = cut.groupBy("rest", "place").agg(F.min("rank").alias("best"), F.count(F.lit(1)).alias("n")).where("n > 1")
    longer = cut.groupBy("rest").agg(F.min("rank").alias("best"))
    found = (
        cut.join(replaced, ["rest", "place"]).select("query", "rank", "best")
        .union(ranked.join(longer, F.col("query") == F.col("rest")).select("query", "rank", "best"))
        .union(cut.join(ranked.select(F.col("query").alias("rest"), F.col("rank").alias("best")), "rest").select("query", "rank", "best"))
    )
    return found.where("best < rank").groupBy("query").agg(F.min("best")["text"].alias("parent"))


def main_spellings(queries: DataFrame) -> DataFrame:
    """(query, main) for every query that has a better spelling: where its chain of best neighbours ends."""
    ensure_checkpoint_dir(queries.sparkSession)
    up = best_neighbours(queries).checkpoint()
    while True:  # each round doubles how far along its chain a query sees
        beyond = up.select(F.col("query").alias("parent"), F.col("parent").alias("beyond"))
        further = up.join(beyond, "parent", "left").select("query", F.coalesce("beyond", "parent").alias("parent"), F.col("beyond").isNotNull().alias("moved")).checkpoint()
        up = further.drop("moved")
        if further.where("moved").limit(1).count() == 0:
            return up.withColumnRenamed("parent", "main")


def spelling_merged_attribution(search: DataFrame, events: DataFrame, cfg: AttributionConfig, materialize: bool = False) -> DataFrame:
    """The attribution over main spellings, with the number of original queries behind each row as ``spellings``."""
    run = attribution_run(search, events, cfg, materialize)
    buckets = run.search_buckets.checkpoint() if materialize else run.search_buckets
    main = main_spellings(buckets.groupBy("query").agg(F.sum("clicks").alias("clicks")))
    spelt = buckets.join(main, "query", "left").withColumn("main", F.coalesce("main", "query"))
    merged = spelt.groupBy(F.col("main").alias("query"), *BUCKET_KEYS).agg(F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions"))
    behind = spelt.select("main", "page_norm", "query").distinct().groupBy(F.col("main").alias("query"), F.col("page_norm").alias("page")).agg(F.count(F.lit(1)).alias("spellings"))
    result = AttributionRun(merged, run.sessions, cfg, materialize=materialize).result
    return result.join(behind, ["query", "page"], "left").select(*result.columns, "spellings")
