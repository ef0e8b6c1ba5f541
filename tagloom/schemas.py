"""Fixed schemas of the raw input tables.

Inputs are always read with these schemas, never inferred, so a delivery with
an extra, missing or retyped column fails at the scan instead of deep inside a
job.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SHOP_ORDERS = _struct(
    ("order_sk", LongType()),
    ("order_id", StringType()),
    ("user_id", StringType()),
    ("final_total_amount", DoubleType()),
    ("finish_time", StringType()),
    ("finish_time_hour", IntegerType()),
)
ORDER_LINES = _struct(
    ("user_id", StringType()),
    ("order_id", StringType()),
    ("category_id", StringType()),
    ("price", DoubleType()),
    ("finish_time", StringType()),
    ("finish_time_hour", IntegerType()),
)
SHOP_USERS = _struct(
    ("user_sk", LongType()),
    ("user_id", StringType()),
    ("user_lv_cd", IntegerType()),
    ("gender", IntegerType()),
    ("age", IntegerType()),
    ("occupation", StringType()),
    ("seniority", IntegerType()),
    ("income", DoubleType()),
)
USER_ACTIONS = _struct(
    ("user_id", StringType()),
    ("item_id", StringType()),
    ("time", StringType()),
    ("action_type", IntegerType()),
    ("cate", IntegerType()),
    ("brand", IntegerType()),
    ("arrived_at", TimestampType()),
)
GOODS_REVIEWS = _struct(
    ("user_id", StringType()),
    ("item_id", StringType()),
    ("content", StringType()),
    ("label", DoubleType()),
)
USER_TAG_FEED = _struct(
    ("user_id", StringType()),
    ("tag_family", StringType()),
    ("tag_value", StringType()),
    ("updated_at", TimestampType()),
    ("source", StringType()),
)
ACTION_TAG_COUNTS = _struct(
    ("user_id", StringType()),
    ("item_id", StringType()),
    ("tags", MapType(StringType(), StringType())),
)
GOODS = _struct(
    ("item_sk", LongType()),
    ("item_id", StringType()),
    ("a1", IntegerType()),
    ("a2", IntegerType()),
    ("a3", IntegerType()),
    ("cate", IntegerType()),
    ("brand", IntegerType()),
)
TAG_DICT = _struct(
    ("tag_rule", IntegerType()),
    ("tag_id", IntegerType()),
    ("tag_level", IntegerType()),
    ("tag_name", StringType()),
    ("tag_level_second", IntegerType()),
    ("tag_id_string", StringType()),
    ("tag_name_cn", StringType()),
)
ACTION_DIM = _struct(
    ("action_id", IntegerType()),
    ("action_name", StringType()),
    ("action_weight", DoubleType()),
    ("action_tag_id", IntegerType()),
)
CROWDS = _struct(
    ("crowd_id", IntegerType()),
    ("crowd_name", StringType()),
    ("crowd_type_cn", StringType()),
    ("crowd_count", LongType()),
    ("expire", IntegerType()),
    ("crowd_group", StringType()),
    ("crowd_group_second", StringType()),
    ("ch_id", IntegerType()),
    ("tags", StringType()),
)
TAG_CHANGES = _struct(
    ("change_id", LongType()),
    ("op", StringType()),
    ("tag_id", IntegerType()),
    ("tag_name", StringType()),
    ("tag_name_cn", StringType()),
    ("tag_rule", IntegerType()),
    ("tag_level_second", IntegerType()),
    ("changed_at", TimestampType()),
)

TAGS_TYPE = _struct(
    ("type_id", LongType()),
    ("type_name", StringType()),
    ("type_parent_id", LongType()),
    ("type_group", StringType()),
)
REVIEW_LEXICON = _struct(("word", StringType()), ("cost", IntegerType()))
REVIEW_STOP_WORDS = _struct(("word", StringType()))

# Tag rows, the canonical output of every tagging job.
TAG_ROWS = _struct(
    ("user_id", StringType()),
    ("tag_family", StringType()),
    ("tag_value", StringType()),
)

TABLES = {
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "shop_users": SHOP_USERS,
    "user_actions": USER_ACTIONS,
    "goods_reviews": GOODS_REVIEWS,
    "user_tag_feed": USER_TAG_FEED,
    "action_tag_counts": ACTION_TAG_COUNTS,
    "goods": GOODS,
    "tag_dict": TAG_DICT,
    "action_dim": ACTION_DIM,
    "crowds": CROWDS,
    "tag_changes": TAG_CHANGES,
    "tags_type": TAGS_TYPE,
    "review_lexicon": REVIEW_LEXICON,
    "review_stop_words": REVIEW_STOP_WORDS,
}
