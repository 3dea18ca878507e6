"""CSV folder scan with declared schemas.

Fields are read as text first, the usual missing-value tokens are turned into
nulls, and only then are columns cast to their declared types. Reading numbers
directly would let a stray ``NA`` turn a numeric column into text, and would
drop the leading zeros of postal prefixes.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shopspark.operators.stats import one_row
from shopspark.sources.folders import ROW_ORDER, list_entries
from shopspark.sources.schemas import RAW_SCHEMAS_DDL

# Text read as a missing value in any column.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "None", "NaN", "nan")
# In a column of numbers these also stand for a missing value; in text they may be data.
NUMBER_NULL_TOKENS = (
    *NULL_TOKENS, "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "n/a",
)
WHOLE_NUMBER = r"^-?(0|[1-9][0-9]{0,17})$"
NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?$"


def _text_schema(schema: StructType) -> StructType:
    return StructType([StructField(f.name, StringType(), True) for f in schema.fields])


def _with_number_types(text: DataFrame) -> DataFrame:
    """Columns that hold only numbers become bigint or double; codes with leading zeros stay text."""
    cols = {c: F.when(~F.col(f"`{c}`").isin(*NULL_TOKENS), F.col(f"`{c}`")) for c in text.columns}
    patterns = {"bigint": WHOLE_NUMBER, "double": NUMBER}
    fits = one_row(text.agg(F.lit(0).alias("_"), *[
        F.every(v.rlike(p)).alias(f"{kind}{i}") for i, v in enumerate(cols.values()) for kind, p in patterns.items()
    ]))
    kinds = [next((k for k in patterns if fits[f"{k}{i}"]), "string") for i in range(len(cols))]
    return text.select(*[v.cast(kind).alias(c) for (c, v), kind in zip(cols.items(), kinds, strict=True)])


def read_csv_table(
    spark: SparkSession, path: str, schema: StructType | None = None, *, multiline: bool = True, with_order: bool = False
) -> DataFrame:
    """Read one CSV file (or folder of CSV parts) with a header row.

    ``multiline`` keeps quoted line breaks intact. It makes each file one task
    (files are still read in parallel), so for very large single files known
    to hold no line breaks inside fields, turn it off to let Spark split them.
    ``with_order`` adds the file order of each row of a declared table.
    """
    reader = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is None:
        return _with_number_types(reader.csv(path))
    text = reader.schema(_text_schema(schema)).option("enforceSchema", False).csv(path)
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        is_text = isinstance(field.dataType, StringType)
        c = F.when(c.isin(*(NULL_TOKENS if is_text else NUMBER_NULL_TOKENS)), F.lit(None)).otherwise(c)
        if not is_text:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    if with_order:
        # Rows of one part of a file are read in order by one task.
        file, start = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
        cols.append(F.struct(file.alias("file"), start.alias("start"), F.monotonically_increasing_id().alias("row")).alias(ROW_ORDER))
    return text.select(*cols)


def csv_folder_scan(
    spark: SparkSession,
    folder: str,
    schemas: dict[str, StructType] | None = None,
    *,
    single_line: Collection[str] = (),
    with_order: bool = False,
) -> dict[str, DataFrame]:
    """Load every ``*.csv`` directly inside ``folder`` as a table named by its stem.

    Known raw tables use their declared schema; other files are inferred.
    Tables named in ``single_line`` hold no line breaks inside fields, so Spark
    may split their files over tasks.
    An empty folder is an error.
    """
    entries = list_entries(spark, folder, ".csv")
    if not entries:
        raise FileNotFoundError(f"no CSV file in {folder}")
    declared = {k: StructType.fromDDL(v) for k, v in RAW_SCHEMAS_DDL.items()}
    if schemas:
        declared.update(schemas)
    return {
        stem: read_csv_table(spark, path, declared.get(stem), multiline=stem not in single_line, with_order=with_order)
        for stem, path in entries.items()
    }
