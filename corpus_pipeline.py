"""From raw documents to packed training sequences.

Each stage takes what the stage before it kept, does its work on all of it, and
returns the columns of ``documents``; the last returns the packed pieces. ``run``
writes every stage as Parquet and reads it again, so a lost executor repeats at
most the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopspark.llm.decontamination import find_leaks
from shopspark.llm.language import identify_languages, sample_texts
from shopspark.llm.line_dedup import remove_repeated_lines
from shopspark.llm.ngram_join import jaccard_classes
from shopspark.llm.packing import pack_texts
from shopspark.session import materialize
from shopspark.sources.folders import read_table


#: Phrases per character from which on a text is in no known language; known ones take under a half.
UNKNOWN = 0.9


def _key() -> Column:
    """Tells rows apart by id and text, so that missing and repeated ids need no care."""
    return F.xxhash64("doc_id", "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language that the labelled ones have, such as those in another script.

    A text goes if it is null or has no letter, or if nearly every character of its words
    is one that the labelled texts lack or never have next to the others. Without labels every text with letters stays.
    """
    samples = sample_texts(docs.select(F.col("doc_id").alias("id"), "text", "lang"))
    if not samples:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    rest = F.struct(*(f"`{c}`" for c in docs.columns if c != "text")).alias("doc")
    found = identify_languages(docs.select(rest, "text"), samples, keep_text=True)
    found = found.filter((F.col("lang_pred") != "und") & (F.col("phrases") < UNKNOWN))
    return found.select(*("text" if c == "text" else F.col(f"doc.`{c}`").alias(c) for c in docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of three lines or more that an earlier document has; documents left empty go."""
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), "text")
    shorter = remove_repeated_lines(rows).filter((F.col("lines_removed") == 0) | (F.trim("text") != ""))
    new = {"text": F.col("text"), "n_chars": F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("doc.n_chars")).cast("long")}
    return shorter.select(*(new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class whose five-word shingles are at least 80 % alike."""
    classes = jaccard_classes(docs.select(_key().alias("id"), "text"))
    kept = classes.filter("id = component").select(F.col("id").alias("_key")).distinct()
    joined = docs.withColumn("_key", _key()).join(kept, "_key")
    # Repeated rows share a key; the join has brought them together already.
    first = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    return joined.withColumn("_first", first).filter("_first = 1").select(*(f"`{c}`" for c in docs.columns))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``."""
    leaks = find_leaks(docs.select(_key().alias("id"), "text"), read_table(spark, folder, "benchmark"))
    return docs.withColumn("_key", _key()).join(leaks.select(F.col("id").alias("_key")).distinct(), "_key", "left_anti").select(*(f"`{c}`" for c in docs.columns))


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens, similar ones together."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_texts(docs.select(F.col("doc_id").alias("id"), "text"), vocabulary).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("repeated_lines", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_benchmark_copies),
    ("packing", pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` of a folder and return the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
