"""Repeated deliveries and tables stored as folders give the same results as single files. All rows are made up."""

import os

from pyspark.sql import functions as F

from tagloom import schemas
from tagloom.operators import audiences as A
from tagloom.operators import gender as G
from tagloom.plans.audiences import tag_feed_upsert
from tagloom.plans.streams import action_stream_ingest, streaming_item_action_counts, streaming_rfm_refresh
from tagloom.plans.weights import user_top_items
from tagloom.sources.csv import read_csv, write_csv

TABLES = ["user_tag_feed", "user_actions", "shop_orders", "action_dim", "action_tag_counts"]


def as_folders(spark, data_root, scratch):
    """The same tables, each as a folder of three part files."""
    for name in TABLES:
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def rows(df):
    return sorted(map(str, df.collect()))


def test_streams_read_folders_like_files(spark, data_root, scratch):
    folders = as_folders(spark, data_root, scratch)
    for job in (tag_feed_upsert, action_stream_ingest, streaming_item_action_counts, streaming_rfm_refresh):
        want = rows(job(spark, f"{data_root}/sf0.001"))
        assert want and rows(job(spark, folders)) == want, job.__name__


def test_second_feed_delivery_adds_to_the_table(spark, scratch):
    def deliver(folder, user):
        row = [(user, "job", "clerk", None, "crm")]
        df = spark.createDataFrame(row, "user_id string, tag_family string, tag_value string, updated_at timestamp, source string")
        df.withColumn("updated_at", F.timestamp_seconds(F.lit(1_590_000_000))).write.parquet(f"{folder}/user_tag_feed.parquet")
        return {r.user_id for r in tag_feed_upsert(spark, folder, f"{scratch}/current").collect()}

    assert deliver(f"{scratch}/monday", "u1") == {"u1"}
    assert deliver(f"{scratch}/tuesday", "u2") == {"u1", "u2"}


def test_weights_follow_a_replaced_table(spark, data_root, scratch):
    folders = as_folders(spark, data_root, scratch)
    before = user_top_items(spark, folders).count()
    counts = spark.read.parquet(f"{data_root}/sf0.001/action_tag_counts.parquet")
    counts.limit(5).write.mode("overwrite").parquet(f"{folders}/action_tag_counts.parquet")
    assert user_top_items(spark, folders).count() <= 5 < before


def test_colons_and_bounds_of_terms(spark):
    terms = spark.createDataFrame([("u", "a:b", "c", "a:b:c"), ("u", "a", "b:c", "a:b:c")], "user_id string, tag_family string, tag_value string, term string")
    crowds = spark.createDataFrame([(1, "a:b:c")], "crowd_id int, tags string")
    assert A.build_members(terms, A.parse_definitions(crowds)).collect() == [(1, "u")]
    assert A.compare(terms, ">", "Z").count() == 1


def test_users_without_prices_get_a_gender_bin(spark):
    features = spark.createDataFrame([("u", 1, None)], "user_id string, gender int, amount_bin int")
    assert [r.amount_bin for r in G.training_rows(features).collect()] == [len(G.AMOUNT_BINS)]


def test_csv_keeps_padding_and_line_breaks(spark, scratch):
    orders = spark.createDataFrame([(1, " o1 ", "u\nv", 1.5, None, 3)], schemas.SHOP_ORDERS)
    write_csv(orders, os.path.join(scratch, "csv"))
    assert read_csv(spark, os.path.join(scratch, "csv"), schemas.SHOP_ORDERS, multi_line=True).collect() == orders.collect()
