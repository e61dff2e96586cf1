"""Turn raw documents into training data: filter, remove repetition, mix, and encode.

Every stage takes the documents that the one before it kept. `run` writes each stage's
result as Parquet in the session's shared folder and reads it again, so a lost executor
never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import jaccard_join, passage_dedup, piece_viterbi, quality_model, source_mix
from farebox.llm.queries import read_table, tokenizer_file
from farebox.operators.joins import free_name
from farebox.session import run_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality model rejects."""
    model = quality_model.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return quality_model.keep_good(docs, model)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near duplicates, keep the document with the smallest id.

    Rows that share an id, or have none, can't be told apart by it: of those with equal texts one stays.
    """
    copies = jaccard_join.near_duplicates(docs).where("component_id <> doc_id").select("doc_id")
    left = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    unclear = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null")
    return left if unclear.isEmpty() else left.dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long passages that an earlier document already has."""
    return passage_dedup.remove_passages(docs, passage_dedup.repeated_passages(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their weights; documents stay whole."""
    uses, use = free_name(docs, "uses"), free_name(docs, "use")
    taken = source_mix.mix_documents(docs).where("taken > 0")
    # Rows that share an id are used as often as the one that is used most.
    times = taken.groupBy(F.col("doc_id").alias("id")).agg(F.max(F.ceil(F.col("taken") / F.col("size"))).cast("int").alias(uses))
    rows = docs.join(times, docs["doc_id"].eqNullSafe(times["id"])).select(*[docs[c] for c in docs.columns], uses)
    return rows.withColumn(use, F.explode(F.sequence(F.lit(1), F.col(uses)))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document of the mix."""
    return piece_viterbi.encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
