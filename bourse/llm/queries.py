"""The corpus operators applied to a folder of tables: each function takes a session and the
folder that holds ``documents.parquet`` and the other inputs, and returns one result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm import bpe, decontaminate, phrases, pitman_yor, quality, ranked, secrets, simhash, substrings, topk, toxicity
from bourse.llm import token_files as token_blocks
from bourse.llm.common import tokenizer_file
from bourse.llm.labelled import fold
from bourse.storage import new_work_dir, read_table


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's probability of good quality, learned from three quarters of the labels."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    good = quality.quality_function(docs, labels.where(~held_out))
    out = docs.select("doc_id", held_out.alias("held_out"), good(F.col("text")).alias("score"))
    return out.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's probability of being toxic, learned from four fifths of the labels."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    toxic = toxicity.toxicity_function(docs, labels.where(~held_out))
    out = docs.select("doc_id", held_out.alias("held_out"), toxic(F.col("text")).alias("score"))
    return out.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"), shingle=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of each document's byte-level BPE ids and of the text decoded from them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    out = bpe.encoded(docs, tokenizer_file("byte_bpe_50k.json"))
    return out.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as packed token ids, and describe each document as read back from the files."""
    path = new_work_dir(spark, "tokens")
    token_blocks.write_tokens(read_table(spark, sf_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_blocks.read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches by integer inner product of every twentieth vector among all others."""
    rows = topk.quantised(read_table(spark, sf_dir, "embeddings"), scale=64)
    return topk.top_k(rows, F.col("id") % 20 == 0, k=20)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in each document, each document being a repository and its source the owner."""
    found = secrets.scan(read_table(spark, sf_dir, "documents"), owner_col="source", repository_col="doc_id")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != secrets.KINDS.index("opaque"))
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(secrets.described(base), 256).alias("base_sha256"),
        secrets.described(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: ~s["example"])).cast("long").alias("n_live"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that hold benchmark items: the document, the item, its words and how many were edited."""
    return decontaminate.leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document lie in passages of 35 words that occur elsewhere, and a digest of the rest."""
    found = substrings.repeated_words(read_table(spark, sf_dir, "documents"), window=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best documents for each benchmark item by lexical score."""
    return ranked.search(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), k=20)


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return phrases.collocations(read_table(spark, sf_dir, "documents"), longest=3, least=10, covered=50, most=2000)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's log probability under a model of word pairs that learns from six sevenths of the documents."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 7) == 2, F.lit(False))
    found = pitman_yor.scores(docs, train=~held_out)
    return found.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
