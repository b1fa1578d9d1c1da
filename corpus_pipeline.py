"""From raw documents to packed training sequences.

Each stage reads what the one before it kept, stored as Parquet in the cluster's shared work
area, so a lost executor never repeats more than one stage. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import jobs, packing, parity_join, personal_data, preference, winnowing
from playmart.operators.scratch import Scratch
from playmart.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality model, learned from ``labels``, accepts."""
    model = preference.learn_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return docs.where(preference.quality_score(model, "text") >= preference.CUT_SCORE)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    first = parity_join.near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias("first")).distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["first"]), "left_semi").dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of ``benchmark``."""
    return winnowing.drop_leaks(docs, read_table(spark, root, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of the documents in training sequences."""
    return packing.pack_documents(docs, jobs.default_tokenizer())


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; returns the packed sequences."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for i, (name, stage) in enumerate(STAGES):
        docs = scratch.write(stage(spark, docs, root), name)
        if i:
            scratch.drop(STAGES[i - 1][0])
    return docs
