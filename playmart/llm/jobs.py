"""Jobs over a folder of tables: each reads whole tables and returns one row per text or piece."""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import (anchors, byte_repeats, content_sort, packing, parity_join, personal_data, preference, repetition,
                          templates, vector_codes, winnowing)
from playmart.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of ``documents``: doc_id, n_shingles, component_id."""
    return parity_join.near_duplicates(read_table(spark, root, "documents"))


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """``documents`` without passages of 20 words that occur earlier: word counts and a digest."""
    cut = anchors.remove_repeated_passages(read_table(spark, root, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repetition_quality(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures of ``documents`` and whether each text is kept."""
    return repetition.repetition_rules(read_table(spark, root, "documents"))


def repeated_bytes_removed(spark: SparkSession, root: str) -> DataFrame:
    """``documents`` without strings of 200 bytes that occur more than once: sizes and a digest."""
    cut = byte_repeats.remove_repeated_bytes(read_table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Words of ``documents`` that repeat ``benchmark`` items, and a digest of those items' ids."""
    leaks = winnowing.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return leaks.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of ``documents``, learned from ``labels`` that aren't held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = preference.learn_quality(docs, read_table(spark, root, "labels"))
    scored = docs.select("doc_id", preference.held_out("doc_id").alias("held_out"),
                         preference.quality_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= preference.CUT_SCORE).cast("int"))


def default_tokenizer() -> str:
    """The lower-casing word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of ``documents`` in training sequences, with a checksum of their token ids."""
    pieces = packing.pack_documents(read_table(spark, root, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "window", "step_group")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in ``documents``: counts and a digest of usual formats, and all spans as text."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents"))
    kinds = F.array(*[F.lit(k) for k in personal_data.KINDS])

    def text(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    counts = [F.size(F.filter("seeds", partial(_has_kind, kind))).cast("long").alias(f"n_{name}")
              for kind, name in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(text("seeds"), 256).alias("base_sha256"), text("spans").alias("spans"))


def _has_kind(kind: int, span: Column) -> Column:
    return span["kind"] == kind


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of ``pages`` and its length in code points."""
    return templates.extract_main_text(read_table(spark, root, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_template")


def vector_codes_of_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Codes of ``embeddings``, their errors and a digest of the codebooks."""
    compressed = vector_codes.compress_vectors(read_table(spark, root, "embeddings"))
    return compressed.codes.withColumn("codebooks_sha256", F.lit(compressed.digest()))


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of ``documents`` that are equal apart from white space, and the one that stays of each."""
    return content_sort.exact_duplicates(read_table(spark, root, "documents"))
