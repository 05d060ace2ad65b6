"""Typed tables as CSV files with a header, read back without loss.

Any text survives: commas, quotes, line breaks, surrounding whitespace, and empty
text apart from null. Columns come back with their declared types, and a value that does
not fit its type stops the read instead of turning into null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.sources.raw_zone import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS, mark_text, unmark_text

# Files with line breaks inside values cannot be split, so each holds a bounded number of rows.
ROWS_PER_FILE = 1_000_000


def _typed(column: str, kind: T.DataType) -> Column:
    text = F.col(column)
    if isinstance(kind, T.StringType):
        return unmark_text(text)
    value = text.try_cast(kind)
    problem = F.concat(F.lit(f"{column} does not hold a value of type {kind.simpleString()}: "), text)
    return F.when(text.isNotNull() & value.isNull(), F.raise_error(problem).cast(kind)).otherwise(value)


def write_typed_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to the new folder ``path``, each file with a header naming the columns in order."""
    texts = []
    for field in df.schema.fields:
        text = F.col(field.name).cast("string")
        if isinstance(field.dataType, T.StringType):
            text = mark_text(text)
        texts.append(text.alias(field.name))
    options = {**CSV_WRITE_OPTIONS, "lineSep": "\n", "maxRecordsPerFile": ROWS_PER_FILE}
    df.select(*texts).write.options(**options).csv(path)


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a header as ``schema``; a differing header or a misfit value is an error."""
    texts = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    options = {**CSV_READ_OPTIONS, "lineSep": "\n", "mode": "FAILFAST", "enforceSchema": "false", "maxCharsPerColumn": "-1"}
    rows = spark.read.schema(texts).options(**options).csv(path)
    return rows.select(*[_typed(f.name, f.dataType).alias(f.name) for f in schema.fields])
