"""Query classification: three brand tiers, then generic intent by word lists.

Everything is a chain of built-in ``contains`` / ``rlike`` tests evaluated per
row inside whole-stage code generation; no Python runs per query.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.config import INTENTS, AttributionConfig
from searchcredit.functions.text import any_substring, portable_pattern, word_pattern, word_start_pattern


def brand_tiers(query: Column, cfg: AttributionConfig) -> dict[str, Column]:
    """Columns for the brand rules on an already lower-cased query.

    ``term_hit``: a brand term is a substring. ``token_hits``: how many distinct
    tokens start a word. ``vetoed``: a negative term is a substring. ``branded``:
    not vetoed, and a term hit or enough token hits.
    """
    term_hit = any_substring(query, cfg.lower_terms)
    tokens = cfg.lower_tokens
    if tokens:
        token_hits = sum((query.rlike(word_start_pattern(t)).cast("int") for t in tokens), F.lit(0))
    else:
        token_hits = F.lit(0)
    token_hits = token_hits.cast("int")
    vetoed = any_substring(query, cfg.lower_negatives)
    tier_two = (token_hits >= F.lit(cfg.brand_min_token_matches)) if tokens else F.lit(False)
    branded = ~vetoed & (term_hit | tier_two)
    return {"term_hit": term_hit, "token_hits": token_hits, "vetoed": vetoed, "branded": branded}


def generic_intent(query: Column, cfg: AttributionConfig) -> Column:
    """First match wins: transactional, commercial, navigational, else informational."""

    def matches(pattern: str | None, words: tuple[str, ...]) -> Column:
        return query.rlike(word_pattern(words) if pattern is None else portable_pattern(pattern))

    return (
        F.when(matches(cfg.transactional_pattern, cfg.transactional_words), F.lit("transactional"))
        .when(matches(cfg.commercial_pattern, cfg.commercial_words), F.lit("commercial"))
        .when(matches(cfg.navigational_pattern, cfg.navigational_words), F.lit("navigational"))
        .otherwise(F.lit("informational"))
    )


def check_patterns(spark: SparkSession, cfg: AttributionConfig) -> None:
    """Reject an invalid intent pattern by trying it on one literal, before any export is read."""
    for pattern in cfg.intent_patterns:
        try:
            spark.range(1).select(F.lit("").rlike(portable_pattern(pattern))).collect()
        except PySparkException as error:
            raise ValueError(f"invalid intent pattern: {pattern}") from error


def intent_of(query: Column, cfg: AttributionConfig) -> Column:
    """The five-way label; the cheap substring tests run before the regexes."""
    tiers = brand_tiers(query, cfg)
    return F.when(tiers["branded"], F.lit("branded")).otherwise(generic_intent(query, cfg))


def weight_of(intent: Column, cfg: AttributionConfig) -> Column:
    """The intent's weight; anything unknown weighs as informational."""
    expr = None
    for name in INTENTS[:-1]:
        w = F.lit(float(cfg.weights[name]))
        expr = F.when(intent == F.lit(name), w) if expr is None else expr.when(intent == F.lit(name), w)
    return expr.otherwise(F.lit(float(cfg.weights["informational"])))


def brand_match_tiers(queries: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Which brand rules fire for each query (one row per input row)."""
    tiers = brand_tiers(F.col("query"), cfg)
    return queries.select("query", *(tiers[k].alias(k) for k in ("term_hit", "token_hits", "vetoed", "branded")))


def classify_intent(df: DataFrame, cfg: AttributionConfig) -> DataFrame:
    return df.withColumn("intent", intent_of(F.col("query"), cfg))


def weight_clicks(classified: DataFrame, cfg: AttributionConfig) -> DataFrame:
    return classified.withColumn("intent_weight", weight_of(F.col("intent"), cfg)).withColumn(
        "weighted_clicks", F.col("clicks") * F.col("intent_weight")
    )
