"""The corpus jobs: each applies one operator to a folder of Parquet tables.

A job takes ``(spark, data_dir)``; the folder holds ``documents`` (doc_id, text,
...), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text),
``conversations`` (conv_id, turn, role, text) and ``pages`` (page_id, url, html).
Documents are reported by id, with digests in place of long results; the
operators themselves give texts, spans and files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.llm import align, binary_codes, chat, decontaminate, mixing, ngram_svm, pii, quality_rules, simhash, substring, suffix_tree, warc, whiten
from searchcredit.sources.tables import run_path

# Share of all tokens that each domain shall have in the mix.
MIX_TARGETS = {"good": 0.97, "poor": 0.02, "toxic": 0.01}
PREDICTED_GOOD = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    # Workers started on this machine import the library from where this process did.
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment.setdefault("PYTHONPATH", os.environ.get("PYTHONPATH") or root)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def domains(labels: DataFrame) -> DataFrame:
    """(doc_id, domain) of labelled documents: poor, toxic or good."""
    poor, toxic = F.col("quality") == 0, F.col("toxic") == 1
    return labels.where("quality is not null").select("doc_id", F.when(poor, "poor").when(toxic, "toxic").otherwise("good").alias("domain"))


def _fold(parts: int) -> Column:
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)), F.lit(0))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of every document, and whether the rules and the isolation forest keep it."""
    stats = quality_rules.statistics(table(spark, data_dir, "documents"))
    forest = quality_rules.fit(stats, table(spark, data_dir, "labels"))
    return quality_rules.with_verdicts(stats, forest).select("doc_id", "stats.*", "base_failed", "anomaly", "kept").drop("n_lines")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest doc_id among its near duplicates."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"), shingle=3, max_distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from four fifths of the labelled ones."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    known = labels.where(_fold(5) != 0).select("doc_id", (F.col("quality") > 0).cast("int").alias("class"))
    score = ngram_svm.probabilities(ngram_svm.fit(docs, known, 2), "text")[1]
    scored = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= PREDICTED_GOOD).cast("int"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations that are no beginning of a longer one, as training text."""
    return chat.format_chats(table(spark, data_dir, "conversations"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability by word counts and by the suffix tree, learned from nine tenths of them."""
    held_out = _fold(10) == 0
    scored = suffix_tree.score_texts(table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document because a passage of 35 words with them occurs elsewhere, and a digest of the rest."""
    cut = substring.remove_repeats(table(spark, data_dir, "documents"), width=35)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's domain probabilities and the rate at which it is used in the target mix."""
    rated, _, _, names = mixing.mix(table(spark, data_dir, "documents"), domains(table(spark, data_dir, "labels")), MIX_TARGETS)
    return rated.select("doc_id", "tokens", *[F.col("posterior")[i].alias(f"p_{n}") for i, n in enumerate(names)], "rate")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and the items."""
    found = decontaminate.find_benchmark(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), width=10)
    items = F.col("found.items")
    return found.select(
        "doc.doc_id", "found.n_words", "found.n_hit", F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.sort_array(items), ","), 256).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and secrets in every document, as kind:start:end."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    exact = F.filter("spans", lambda s: s.kind != "secret")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")
    counts = [count(kind) for kind in pii.KINDS[: pii.EXACT]]
    found = pii.find_personal_data(table(spark, data_dir, "documents"))
    return found.select("doc_id", *counts, F.sha2(listed(exact), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def web_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives in a new folder of the shared directory and list the records read back."""
    folder = run_path(spark, data_dir, "web_archives")
    warc.write_archives(table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's whitened values on the eight leading principal components."""
    return whiten.whiten_embeddings(table(spark, data_dir, "embeddings"), 8)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many embeddings of the same label each one nearly equals, and the smallest vec_id of its group."""
    found = binary_codes.near_duplicate_vectors(table(spark, data_dir, "embeddings"), min_cosine=0.98)
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def tokenizer_links(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual its token pairs are in all of them.

    ``tokenizers`` is the folder with both files, by default that in the environment variable TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = align.TokenizerPair.from_files(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("n_groups") == 0, "").otherwise(F.sha2("groups", 256))
    aligned = align.align_texts(table(spark, data_dir, "documents"), files).withColumn("groups", digest)
    path = run_path(spark, data_dir, "aligned_tokens")
    aligned.write.parquet(path)
    return align.weigh_links(spark.read.parquet(path)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")
    )
