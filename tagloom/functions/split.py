"""Repeatable train/test assignment by key.

The split of a value depends only on the value: the MD5 digest of
``"<seed>:" + value``, its first 8 hex digits read as an unsigned integer,
modulo 100. Buckets below ``test_percent`` are test. Unlike ``randomSplit``
this never depends on partitioning, row order or the other rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 11          # seed of the reference 80/20 split
TEST_PERCENT = 20  # share of keys held out for testing


def split_bucket(key: Column, seed: int = SEED) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def is_test(key: Column, seed: int = SEED, test_percent: int = TEST_PERCENT) -> Column:
    return split_bucket(key, seed) < test_percent


def split_label(key: Column, seed: int = SEED, test_percent: int = TEST_PERCENT) -> Column:
    return F.when(is_test(key, seed, test_percent), F.lit("test")).otherwise(F.lit("train"))
