"""Comma-separated files with a fixed schema, such as exports from the order system.

Files are split and parsed in parallel (one record per line). A UTF-8
byte-order mark at the start of a file never reaches a column name or value:
with a header it sits in the skipped header line, and without one it is
stripped from the first field. An unquoted empty field reads as NULL and a
quoted empty field (``""``) as an empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

BOM = "﻿"
# Marks NULL inside the parser; no delivered field consists of a NUL character.
_NULL_MARK = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType, header: bool = True, multi_line: bool = False) -> DataFrame:
    """Read CSV with ``schema``; values that do not parse as their type become NULL.

    ``multi_line`` allows line breaks within quoted values; each file is then read by one task.
    """
    as_text = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    raw = (
        spark.read.schema(as_text)
        .option("header", header)
        .option("nullValue", _NULL_MARK)
        .option("mode", "PERMISSIVE")
        .option("multiLine", multi_line)
        .csv(path)
    )
    first = schema.fields[0].name
    raw = raw.withColumn(first, F.regexp_replace(F.col(first), f"^{BOM}", ""))
    return raw.select(
        *[
            (F.col(f.name) if isinstance(f.dataType, StringType) else F.col(f.name).try_cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write CSV: NULL as an empty field, an empty string as ``""``."""
    (
        df.write.mode("overwrite")
        .option("header", header)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
