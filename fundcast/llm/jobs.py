"""The corpus operators applied to the tables of a folder.

Each job takes ``(spark, folder)``, reads ``documents`` or ``embeddings`` there as a whole and returns
rows for every document or vector.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.llm import decontaminate, language_id, licenses, line_dedup, lm_scoring, mixing, ngram_join, pii, quality_rules, substring_dedup, top_k, vectors, whitening
from fundcast.llm.tables import written

#: Weights of a mix, repeated over the sources in the order of their names, and how much each
#: source's share moves from early to late training.
MIX_WEIGHTS = (5.0, 2.0, 1.0)
MIX_SLOPES = (-0.5, 0.0, 0.5)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _fold(n: int) -> Column:
    """Fold of a document by the checksum of its id; a null id is like an empty one."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % n


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every text under a unigram and a maximum-entropy model, both learned
    from six of seven folds; ``held_out`` marks the seventh."""
    docs = _documents(spark, folder).select("doc_id", "text", (_fold(7) == 2).alias("held_out")).withColumn("train", ~F.col("held_out"))
    return lm_scoring.score_texts(docs, "train").select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which ones."""
    found = decontaminate.find_contamination(_documents(spark, folder).select("doc_id", "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    ids = F.sha2(F.array_join("item_ids", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), ids.alias("items_sha256"), "contaminated", "item_ids")


def mix_to_weights(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix takes, and when in training."""
    sizes = written(mixing.size_documents(_documents(spark, folder)), "sizes")
    mixed = mixing.mix_sources(sizes, mixing.ranked_weights(sizes, MIX_WEIGHTS, MIX_SLOPES))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "positions")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near duplicates of every document."""
    return ngram_join.near_duplicate_groups(_documents(spark, folder))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every text, learned from the labels of two of three folds; ``held_out`` marks
    the third."""
    docs = _documents(spark, folder)
    model = language_id.train_language_model(docs.where(_fold(3) != 1))
    rows = docs.select("doc_id", (_fold(3) == 1).alias("held_out"), "text")
    return language_id.identify_languages(rows, model).select("doc_id", "held_out", "lang_pred", "score")


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every text names, and where its fixed phrases stand."""
    found = licenses.scan_licenses(_documents(spark, folder).select("doc_id", "text"))
    fixed = F.filter("licenses", lambda d: d["fixed"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda d: d["label"]))), ",")
    starts = F.transform(fixed, lambda d: d["start"])
    return found.select(
        "doc_id", "n_words", F.size(fixed).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(fixed).alias("base_labels"), labels(F.col("licenses")).alias("labels"), F.coalesce(F.array_max(F.transform("licenses", lambda d: d["confidence"])), F.lit(0.0)).alias("score"),
    )


def _is_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def find_pii(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every text."""
    found = pii.find_personal_data(_documents(spark, folder).select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter("pii", _is_kind(kind))).cast("long").alias(f"n_{kind}") for kind in pii.BASE_KINDS]
    base = F.filter("pii", lambda s: s["kind"].isin(*pii.BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("pii")).alias("spans"))


def find_similar_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document that repeat or resemble an earlier line of the corpus.

    ``n_lines`` counts the lines with a word, ``n_removed`` those that go, ``kept_lines`` lists the
    places of those that stay.
    """
    docs = _documents(spark, folder).select("doc_id", "text")
    n_lines = F.size(F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    lines = docs.select("doc_id", F.coalesce(n_lines, F.lit(0)).cast("long").alias("n_lines"))
    kept = F.coalesce("places", F.array().cast("array<int>"))
    return lines.join(line_dedup.lines_to_keep(docs), "doc_id", "left").select("doc_id", "n_lines", (F.col("n_lines") - F.size(kept)).alias("n_removed"), kept.alias("kept_lines"))


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages repeated anywhere, and a digest of the rest."""
    cut = substring_dedup.remove_repeated_passages(_documents(spark, folder).select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every text and whether it passes all quality rules."""
    judged = quality_rules.apply_quality_rules(_documents(spark, folder).select("doc_id", "text"), measures=quality_rules.MEASURES)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", *quality_rules.MEASURES, failed.alias("base_failed"), "kept")


def _embeddings(spark: SparkSession, folder: str, factor: int) -> DataFrame:
    """The usable embeddings, each component as the whole number below ``factor`` times its value."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where(vectors.is_finite("embedding"))
    return rows.select("vec_id", vectors.scaled("embedding", factor).alias("vector"))


def find_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings with the highest inner products for every hundredth one."""
    rows = _embeddings(spark, folder, 1024)
    return top_k.top_k(rows, rows.where(F.col("vec_id") % 100 == 0), 10)


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whitening.whiten(_embeddings(spark, folder, 256), 4)
