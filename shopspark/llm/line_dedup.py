"""Remove passages that repeat across a corpus, found by windows of lines.

Every three consecutive lines form a window; where one or two lines already hold fifty
words, they are a window of their own, and so is a whole text of fewer lines. Windows that
occur more than once keep their first occurrence (smallest id, then text, then place); the
lines that later occurrences cover are removed, overlapping windows together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark.sources.folders import read_table

WINDOW = 3
#: Words from which on fewer lines are a window.
WORDS = 50


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``id``, ``text_hash`` and ``covered`` (line numbers from 0 to remove) of texts with repeats."""
    lines = F.transform(F.split("text", "\n", -1), lambda x: F.trim(x))
    words = lambda x: F.length(x) - F.length(F.translate(x, " ", "")) + 1
    keyed = docs.filter(F.trim("text") != "").select("id", F.xxhash64("text").alias("text_hash"), lines.alias("lines"))
    keyed = keyed.select("id", "text_hash", F.transform("lines", lambda x: F.xxhash64(x)).alias("h"), F.transform("lines", words).alias("n"))
    one, size = lambda i: F.get("n", i), F.size("h")
    wide = lambda i: F.when(one(i) >= WORDS, 1).when(one(i) + one(i + 1) >= WORDS, 2).otherwise(F.when(size < WINDOW, size).otherwise(WINDOW))
    window = F.transform(
        F.filter(F.sequence(F.lit(0), size - 1), lambda i: i + wide(i) <= size),
        lambda i: F.struct(F.xxhash64(F.slice("h", i + 1, wide(i))).alias("w"), i.alias("line"), wide(i).alias("lines")),
    )
    windows = keyed.select("id", "text_hash", F.inline(window))
    place = F.struct("id", "text_hash", "line")
    first = windows.groupBy("w").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first <> last")
    later = windows.join(first.select("w", "first"), "w").filter(place != F.col("first"))
    covered = F.array_sort(F.array_distinct(F.flatten(F.transform(F.collect_set(F.struct("line", "lines")), lambda x: F.sequence(x["line"], x["line"] + x["lines"] - 1)))))
    return later.groupBy("id", "text_hash").agg(covered.alias("covered"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with shortened ``text`` and a new column ``lines_removed``; other columns pass.

    ``docs`` has ``id`` and ``text``. Windows are compared by 64-bit hashes of their lines without blanks at the
    ends. Null and blank texts stay as they are; a short text that repeats another whole one becomes empty.
    Rows with the same id and text count as one occurrence and are treated alike.
    """
    rows = docs.select(F.struct("*").alias("row"))
    found = repeated_lines(docs.select("id", "text"))
    same = F.col("row.id").eqNullSafe(F.col("id")) & (F.xxhash64("row.text") == F.col("text_hash"))
    kept = F.filter(F.split("row.text", "\n", -1), lambda x, i: ~F.array_contains("covered", i))
    text = F.when(F.col("covered").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    removed = F.when(F.col("covered").isNull(), 0).otherwise(F.size("covered")).cast("long")
    rest = [c for c in docs.columns if c != "lines_removed"]
    return rows.join(found, same, "left").select(
        *(text.alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in rest), removed.alias("lines_removed")
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents``, their text without passages that an earlier document has."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    return remove_repeated_lines(docs).withColumnRenamed("id", "doc_id")
