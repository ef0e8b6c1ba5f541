"""The worth of audiences, and sentiment training with a stop list from a file."""

import re
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.ml import PipelineModel

from tagloom.operators.orders import valid_orders
from tagloom.plans import audiences, retention, text
from tagloom.plans.common import Tables
from tests import compare as C


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_audience_value_equals_a_plain_count(spark, scale):
    base = C.data_dir(scale)
    orders = defaultdict(list)
    for r in valid_orders(Tables(spark, base).shop_orders).collect():
        if C.dt.date(2020, 4, 30) < r.order_date <= C.dt.date(2020, 5, 30):
            orders[r.user_id].append(Decimal(str(r.final_total_amount or 0)).quantize(Decimal("0.01")))
    held = {r.crowd_id: [] for r in Tables(spark, base).crowds.collect()}
    for r in audiences.audience_build_export(spark, base).collect():
        held[r.crowd_id].append(r.user_id)
    want = {(c, len(u), sum(x in orders for x in u), sum(len(orders.get(x, [])) for x in u), sum((sum(orders.get(x, [])) for x in u), Decimal(0))) for c, u in held.items()}
    got = retention.audience_value_report(spark, base)
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(held)


def test_stop_list_from_a_file(spark, scratch):
    base = C.data_dir("sf0.001")
    (C.Path(scratch) / "words.txt").write_text("FAST\n\n delivery \n", encoding="utf-8")
    report = text.sentiment_with_stop_list(spark, base, f"{scratch}/words.txt", f"{scratch}/model").first()
    reviews = {(r.user_id, r.item_id, r.content, r.label) for r in Tables(spark, base).goods_reviews.collect() if r.label in (0, 1) and (r.content or "").strip()}
    removed = sum(len([w for w in re.findall(r"[^\W_]+", re.sub("[㐀-鿿]", " ", content.lower())) if w in ("fast", "delivery")]) for _, _, content, _ in reviews)
    assert report.removed_count == removed > 0 and report.token_count > removed and 0 < report.test_rows < len(reviews)
    # the stored model removes the same words
    scored = PipelineModel.load(f"{scratch}/model/model").transform(spark.createDataFrame([("Fast delivery, good",)], "content string"))
    assert scored.first().tokens == ["good"]
