"""One spelling for each city across the customer, seller and location tables."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shopspark.operators.stats import join_small
from shopspark.plans import cleaning
from shopspark.session import job_dir, materialize
from shopspark.sources.sinks import write_table

#: City column of each cleaned table that has one.
CITY_COLUMNS = {"customers": "customer_city", "sellers": "seller_city", "geolocation": "geolocation_city"}


@F.pandas_udf(StringType())
def _decompose(text: pd.Series) -> pd.Series:
    return text.str.normalize("NFD")


def city_key(city: Column | str) -> Column:
    """What all spellings of a city share: its letters and digits without accents or case, in words.

    Empty for a text without any letter or digit, null for null.
    """
    plain = F.lower(F.regexp_replace(_decompose(city), r"\p{M}+", ""))
    return F.btrim(F.regexp_replace(plain, r"[^\p{L}\p{Nd}]+", " "))


def unify_cities(counted: DataFrame) -> DataFrame:
    """``unified_city`` for each row of ``counted(city, row_count)``: the most frequent spelling of that city.

    Among equally frequent ones the first in code point order. A spelling without letters and digits stays as it is.
    """
    keyed = materialize(counted.withColumn("key", city_key("city")))
    named = keyed.filter("key != ''")
    best = named.groupBy("key").agg(F.min_by("city", F.struct(-F.col("row_count"), F.col("city"))).alias("unified_city"))
    return keyed.join(best, "key", "left").select("city", "row_count", F.coalesce("unified_city", "city").alias("unified_city"))


def unify_city_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every spelling of a city with its rows and its unified name; the three cleaned tables are written with unified names."""
    raw = cleaning.read_raw_tables(spark, folder, cleaning.raw_sources(CITY_COLUMNS))
    cleaned = {}
    for name in CITY_COLUMNS:
        clean, sources = cleaning.CLEANERS[name]
        cleaned[name] = materialize(clean(*[raw[s] for s in sources]))
    cities = None
    for name, column in CITY_COLUMNS.items():
        own = cleaned[name].select(F.col(column).alias("city"))
        cities = own if cities is None else cities.unionByName(own)
    unified = materialize(unify_cities(cities.filter("city is not null").groupBy("city").agg(F.count(F.lit(1)).alias("row_count"))))
    out = job_dir(spark, "unified-cities", folder)
    for name, column in CITY_COLUMNS.items():
        names = unified.select(F.col("city").alias(column), "unified_city")
        table = join_small(cleaned[name], names, [column]).withColumn(column, F.col("unified_city"))
        write_table(table.select(cleaned[name].columns), out, cleaning.CLEANED_NAMES[name])
    return unified
