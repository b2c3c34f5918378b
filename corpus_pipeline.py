"""From raw documents to a training mix, in stages that are each written before the next reads them.

Every stage takes ``(spark, docs, data_dir)``, docs being what the stage before
kept, and returns documents with the columns they came with; the last adds
``copies``, how often each is used in the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.llm import decontaminate, mixing, pii, quality_rules, simhash
from searchcredit.llm.jobs import domains, table
from searchcredit.sources.tables import run_path

# Shares of the final mix's tokens. Poor documents are gone by then, so none are asked for.
MIX_TARGETS = {"good": 0.99, "toxic": 0.01}
MAX_USES = 4.0  # text repeated up to four times still teaches a model nearly as much as new text


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good(docs, table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs, shingle=3, max_distance=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, table(spark, data_dir, "benchmark"), width=10)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind, and count the characters again."""
    masked = pii.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set how often each document is used, so that the domains' tokens meet their target weights."""
    return mixing.draw_mix(docs, domains(table(spark, data_dir, "labels")), MIX_TARGETS, MAX_USES)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; their tables go to a new folder of the shared directory."""
    folder = run_path(spark, data_dir, "corpus_pipeline")
    docs = table(spark, data_dir, "documents")
    for k, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{k}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
