"""Prepare a document corpus for language-model training.

Each stage takes the documents that the stage before it left, and all but the last
return the columns of ``documents``.  ``run`` writes every stage's
result to the cluster's shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelgrid.llm import bpe, langid, mixing, simhash, suffix_dedup
from fuelgrid.llm.common import read_table, stored, tokenizer_file

LETTER = r"\p{L}"
#: A passage that occurs again is cut from this many bytes on: some 35 words of prose.
PASSAGE_BYTES = 200


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language; documents without any letter go.

    Without a single label to learn from, ``lang`` stays as it is.
    """
    packed = docs.select(F.struct(*docs.columns).alias("doc"), "text", "lang")
    found = langid.identify(packed, packed, ["doc"])
    known = F.col("lang_pred") != langid.UNDETERMINED
    return (found.where(known | F.col("doc.text").rlike(LETTER))
            .select(F.col("doc").withField("lang", F.when(known, F.col("lang_pred")).otherwise(F.col("doc.lang"))).alias("doc"))
            .select("doc.*"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    kept = simhash.near_duplicate_groups(docs).where("id = component").select(F.col("id").alias("doc_id"))
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occurred before out of the texts; documents of which nothing is left go.

    The first copy of a passage, by document id and position, stays.
    """
    packed = docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("doc"))
    cleaned = suffix_dedup.remove_repeats(packed, keep=["doc"], length=PASSAGE_BYTES, keep_first=True, whole_characters=True)
    text = F.col("kept").cast("string")
    return (cleaned.where("n_removed = 0 or n_removed < n_bytes").select("doc.*", text.alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The weighted mix of the sources as documents; one that is taken twice comes twice."""
    mixed = mixing.mixed_documents(docs)
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids, text): token ids as little-endian unsigned 32-bit integers, and the text decoded from them."""
    coded = bpe.encode_and_decode(docs, tokenizer_file("word_bpe_49k.json"))
    return coded.select(F.col("id").alias("doc_id"), F.floor(F.length("ids") / 4).alias("n_tokens"), "ids",
                        F.col("text").cast("string").alias("text"))


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_copies),
    ("repeated passage removal", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
