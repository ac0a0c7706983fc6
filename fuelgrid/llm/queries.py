"""Corpus operators applied to whole tables: functions of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelgrid.llm import (bpe, class_lm, decision_rules, filter_audit, langid, mixing, pivot_search, projection_dedup, quality,
                          simhash, source_divergence, suffix_dedup, token_files)
from fuelgrid.llm.common import id_remainder, read_table, tokenizer_file
from fuelgrid.session import work_path


def class_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under the class model and a unigram baseline; a tenth is held out."""
    scores = class_lm.score_texts(read_table(spark, tables_dir, "documents"),
                                  "crc32(cast(cast(doc_id as string) as binary)) % 10 != 0")
    return scores.select(F.col("id").alias("doc_id"), (~F.col("training")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), simhash.fingerprint_text(F.col("fp")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches by integer inner product for every fiftieth vector."""
    found = pivot_search.top_k(read_table(spark, tables_dir, "embeddings"))
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out."""
    labels = read_table(spark, tables_dir, "labels").where(id_remainder("doc_id", 5) != 0)
    scores = quality.score_quality(read_table(spark, tables_dir, "documents"), labels)
    return scores.select(F.col("id").alias("doc_id"), (id_remainder("id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of near duplicates and group of every vector; the first vector of a group is kept."""
    found = projection_dedup.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def word_bpe_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    coded = bpe.encode_and_decode(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return coded.select(F.col("id").alias("doc_id"), F.floor(F.length("ids") / 4).alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes or more that occur again."""
    cleaned = suffix_dedup.remove_repeats(read_table(spark, tables_dir, "documents"))
    return cleaned.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                          F.sha2("kept", 256).alias("kept_sha256"))


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place and checksum in the token files, read back from them."""
    path = work_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", F.floor(F.length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the weighted mix takes of every document."""
    taken = mixing.taken_words(read_table(spark, tables_dir, "documents"))
    return taken.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    found = langid.identify(docs, docs.where(id_remainder("doc_id", 3) != 1), ["doc_id"])
    return found.select("doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language lie apart in their use of words, and the terms that mark each source."""
    found = source_divergence.divergence(read_table(spark, tables_dir, "documents"))
    return found.select("lang", "source", "part", "item", "value", "rank")


def filter_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five quality filters removes from every source, in every order of the filters."""
    return filter_audit.order_effects(filter_audit.count_failures(
        spark, f"{tables_dir}/documents.parquet", read_table(spark, tables_dir, "labels")))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the fixed and the learned quality rules keep, with the counts that they look at."""
    found = decision_rules.judge(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "rule")
