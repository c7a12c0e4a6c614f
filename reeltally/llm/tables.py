"""Schemas and readers for a text corpus's Parquet tables, and holdout fold assignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

NUM_FOLDS = 5
CLASSIFIER_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` assigns the row to ``fold``. False for null ids."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % NUM_FOLDS).eqNullSafe(fold)


def read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    """Read ``doc_id`` and ``label`` for classifier training, excluding the test fold."""
    labels = read_table(spark, data_dir, "labels").filter(
        ~in_fold(CLASSIFIER_TEST_FOLD)
    )
    return labels.select("doc_id", col(label_column).alias("label"))
