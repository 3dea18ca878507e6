"""Mix the sources of a corpus to wanted weights.

Every source gets a share of the mix by its weight, like water poured into
vessels: a source that would be read more than the allowed number of times is
filled to that limit, and what is left flows to the others by their weights,
until none is above its limit. A source's documents are then taken as often as
its share asks for: some whole rounds, and a last round over part of them, in an
order that only the seed decides.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopspark.llm.words import slices, word_counts
from shopspark.llm.work import Stages
from shopspark.sources.folders import read_table

#: A word with the white space before it.
SPACED_WORD = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"
#: Documents of a source that are put in order by one task.
BUCKET = 2_000
SEED = 42


def numbered(rows: DataFrame, *order, stages: Stages) -> DataFrame:
    """Add ``number``, from 0 in the given order, without bringing all rows into one task."""
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stages.write(placed.withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", 33)
    before, offsets = 0, []
    for key, count in sorted(placed.groupBy(part.alias("part")).count().collect()):
        offsets.append((key, before - (key << 33)))
        before += count
    starts = F.broadcast(rows.sparkSession.createDataFrame(offsets, "_part long, _start long"))
    return placed.join(starts, part == F.col("_part")).withColumn("number", F.col("_place") + F.col("_start")).drop("_place", "_part", "_start")


def fill_level(sources: DataFrame, total: int, rounds: float) -> float | None:
    """Words for each unit of weight so that ``sources(weight, source_size)`` give ``total`` words.

    None of them gives more than ``rounds`` times its size; if that is not enough
    for ``total``, the result is None and every source gives its most.
    """
    most, level = F.col("source_size") * rounds, 0.0
    while True:
        full = most < F.col("weight") * F.lit(level)
        held, open_weight = sources.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight:
            return None
        higher = (total - (held or 0)) / open_weight
        if higher <= level:
            return level
        level = higher


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.0, rounds: int = 3, seed: int = SEED) -> DataFrame:
    """How often the mix takes each row of ``docs(id, source, size)``.

    ``weights(source, weight)`` has one row per source, which may be null; a source
    that it lacks, or whose weight is null or not above 0, is left out of the mix. The
    mix has ``share`` times the words of all documents, and no document is taken more
    than ``rounds`` times. Adds ``source_size`` (words of the source), ``target`` (words
    the mix wants of it), ``copies`` (times the document is taken whole) and ``part``
    (words taken from its beginning once more; only one document of a source is cut).
    A source's words come to its target, rounded. Null sizes count as 0; repeated rows
    are documents of their own; the same rows and seed give the same mix.
    """
    stages = Stages(docs.sparkSession)
    docs = stages.write(docs.select("id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size")))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    named = weights.select(F.col("source").alias("_source"), weight.alias("weight"))
    sources = sizes.join(named, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source").fillna(0.0, ["weight"])
    sources = stages.write(sources)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = fill_level(sources.filter("weight > 0"), round(total * share), rounds)
    most = (F.col("source_size") * rounds).cast("double")
    target = F.when(F.col("weight") <= 0, 0.0).otherwise(most if level is None else F.least(most, F.col("weight") * level))
    words = F.round(target).cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0).cast("long")
    sources = sources.select(F.col("source").alias("_source"), "source_size", "rows", target.alias("target"), whole.alias("copies"), (words - whole * F.col("source_size")).alias("last"))

    # The last round goes through a source by seeded hash. Buckets of hashes are put in
    # order on their own; what the buckets before it hold tells where each begins.
    chance = F.xxhash64(F.lit(seed), "id").cast("double") / 2.0**64 + 0.5
    dealt = docs.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    dealt = stages.write(dealt.withColumn("bucket", F.floor(chance * F.ceil(F.col("rows") / BUCKET)).cast("long")))
    by_source = Window.partitionBy("source").orderBy("bucket")
    begins = dealt.groupBy("source", "bucket").agg(F.sum("size").alias("_held"))
    begins = begins.select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"), (F.sum("_held").over(by_source) - F.col("_held")).alias("_begin"))
    inside = Window.partitionBy("source", "bucket").orderBy(F.xxhash64(F.lit(seed), "id"), "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.withColumn("_end", F.sum("size").over(inside))
    placed = placed.join(begins, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket")))
    left = F.col("last") - F.col("_begin") - F.col("_end") + F.col("size")
    part = F.greatest(F.lit(0), F.least(left, F.col("size"))).cast("long")
    again = (part == F.col("size")) & (part > 0)
    return placed.select(
        "id", "source", "size", "source_size", "target",
        (F.col("copies") + again.cast("long")).alias("copies"), F.when(again, 0).otherwise(part).cast("long").alias("part"),
    )


def mixed_texts(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mix itself: ``id``, ``copy`` (from 1) and ``text`` of ``docs(id, text)`` for every time it is taken.

    ``mix`` is what ``mix_sources`` returns for the same documents, whose ids are
    distinct and not null.
    """
    times = F.col("copies") + (F.col("part") > 0).cast("long")
    taken = docs.select("id", "text").join(mix.select("id", "copies", "part"), "id").filter(times > 0)
    taken = taken.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), times)))
    words = F.slice(F.regexp_extract_all("text", F.lit(SPACED_WORD), F.lit(0)), F.lit(1), F.col("part").cast("int"))
    return taken.select("id", "copy", F.when(F.col("copy") > F.col("copies"), F.array_join(words, "")).otherwise(F.col("text")).alias("text"))


def _sizes(batches):
    for piece in slices(batches):
        yield pa.RecordBatch.from_arrays([piece["id"], piece["source"], pa.array(word_counts(piece["text"]))], names=["id", "source", "size"])


def sized_texts(docs: DataFrame) -> DataFrame:
    """``id``, ``source`` and ``size`` in words of ``docs(id long, source string, text string)``; null texts have none."""
    return docs.select("id", "source", "text").mapInArrow(_sizes, "id long, source string, size long")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix as large as ``documents`` takes of each one.

    The sources, in the order of their names with null last, weigh 5, 2 and 1 in turn.
    """
    stages = Stages(spark)
    docs = stages.write(sized_texts(read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "source", "text")))
    order = numbered(docs.select("source").distinct(), F.col("source").isNull(), "source", stages=stages)
    turn = F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), (F.col("number") % 3 + 1).cast("int"))
    mix = mix_sources(docs, order.select("source", turn.alias("weight")))
    taken = F.col("copies") * F.col("size") + F.col("part")
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"))
