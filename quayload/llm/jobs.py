"""Ready-made corpus jobs ``(spark, data_dir)`` over a data folder's tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayload.llm import decontaminate, embeddings, language_model, minhash, packing, pages, suffix_array, suffix_tree, token_store, toxicity, whitening
from quayload.llm.work import new_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the data folder's tables."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level tokenizer of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their distinct word pairs."""
    return minhash.near_duplicates(table(spark, data_dir, "documents"), words=2)


def token_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a token file written for the whole corpus, as read back from it."""
    docs = table(spark, data_dir, "documents")
    path = new_path(docs, "tokens")
    token_store.write_token_file(docs, path, tokenizer_file())
    rows = token_store.read_token_file(spark, path)
    return rows.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document in training sequences of at most 1024 tokens."""
    pieces = packing.pack_sequences(table(spark, data_dir, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more, whatever their labels."""
    return embeddings.near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def _held_out() -> Column:
    """Rows whose labels only ever measure the scores."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of the rows that scores may be learned from."""
    return table(spark, data_dir, "labels").where(~_held_out())


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of three quarters of the ids."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.fit(docs, training_labels(spark, data_dir))
    scored = toxicity.score(docs.select("doc_id", "text"), model, score_col="score")
    return scored.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_text(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once strings of 400 bytes that occur again are removed."""
    rows = suffix_array.remove_repeats(table(spark, data_dir, "documents"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains an item of the benchmark, word for word or nearly so."""
    return decontaminate.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without passages of 13 words that an earlier one has."""
    rows = suffix_tree.remove_repeated_passages(table(spark, data_dir, "documents"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding in the eight directions in which embeddings vary most, each with variance 1."""
    return whitening.whitened_components(table(spark, data_dir, "embeddings"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under an n-gram model of nine tenths of the ids."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    rows = language_model.score_texts(table(spark, data_dir, "documents"), ~held_out)
    return rows.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
