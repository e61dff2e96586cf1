"""The corpus operators applied to the tables of a data folder, each as (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import jaccard_join, language_id, passage_dedup, piece_viterbi, quality_model, quality_rules, source_mix, token_files, top_k_search, word_piece_counts
from farebox.session import run_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file on the driver; its folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def id_fold(folds: int) -> Column:
    """A fixed fold of each document: the CRC-32 of its id as text, modulo the number of folds."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def passages_between_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Long passages that documents repeat from earlier ones."""
    return passage_dedup.repeated_passages(read_table(spark, folder, "documents"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return jaccard_join.near_duplicates(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that never saw fold 1 of 3."""
    docs = read_table(spark, folder, "documents")
    held_out = id_fold(3) == 1
    model = language_id.fit_languages(docs.where(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, and read each one's place, length and checksum back from them."""
    path = run_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json").decode(), end_id=1)
    return token_files.document_digests(token_files.read_token_files(spark, path))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document."""
    return piece_viterbi.encode_documents(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model that never saw fold 2 of 4."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = id_fold(4) == 2
    model = quality_model.fit_quality(docs.where(~held_out), labels.where(~held_out))
    return quality_model.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word-piece count of every document."""
    return word_piece_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every 20th vector among all others."""
    return top_k_search.top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from every document."""
    return source_mix.mix_documents(read_table(spark, folder, "documents"))


def document_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, and the verdict of rules learned from the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return quality_rules.apply_rules(docs, quality_rules.fit_rules(docs, read_table(spark, folder, "labels")))
