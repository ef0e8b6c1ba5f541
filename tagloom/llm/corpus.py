"""The corpus tables that the text operators read, and where they keep results in between."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.session import new_run_dir
from tagloom.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared run folder and read it back.

    This cuts the lineage: what follows neither repeats the work nor needs the executors that did it.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
