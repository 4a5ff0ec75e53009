"""From raw documents to token ids: the corpus operators one after the other.

``STAGES`` lists them in order.  Each takes a session, the documents so far and the folder of the
other tables, and returns what is left of the documents in the same columns; the last returns
token ids.  ``run`` stores each stage's result as Parquet in the shared checkpoint folder and reads it
back for the next, so that a lost executor repeats one stage at most.

Null texts count as empty everywhere; repeated rows leave with the near-duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm import bpe, decontaminate, quality, secrets, simhash
from bourse.llm.common import tokenizer_file
from bourse.storage import new_work_dir, read_table

#: Documents less likely than this to be of good quality go.
GOOD = 0.7


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier, learned from ``labels``, accepts."""
    score = quality.quality_function(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(score(docs["text"]) >= GOOD)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked."""
    return simhash.one_of_each(docs, shingle=3, max_bits=2)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no item of ``benchmark``."""
    return decontaminate.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with live-looking credentials struck out of their texts."""
    clean = secrets.redacted(docs, owner_col="source", repository_col="doc_id")
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's byte-level BPE ids, and whether they decode to its text again."""
    out = bpe.encoded(docs.select("doc_id", "lang", "source", "text"), tokenizer_file("byte_bpe_50k.json"))
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return out.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), exact.alias("exact"))


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_of_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("secret scan", without_secrets),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the documents in ``sf_dir`` that pass every stage."""
    docs, path = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
