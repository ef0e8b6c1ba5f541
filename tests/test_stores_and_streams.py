"""Restart safety, idempotence and order independence of the stored tables and streams,
the catalogue against a brute-force sequential version, and plan shape checks."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tagloom import schemas
from tagloom.operators import catalogue as CAT
from tagloom.operators.feed import current_tags, merge_current, normalise_feed
from tagloom.plans import profiles as PR
from tagloom.plans.common import Tables
from tagloom.sources.tag_table import read_tag_table, write_tag_families
from tagloom.sources.csv import BOM, read_csv
from tagloom.streaming import ingest, item_counts
from tests import compare as C


def _split_actions(spark, base: str, out: str, parts: int) -> list:
    """Write user_actions as several files in arrival order, plus the rows of each file."""
    rows = (
        spark.read.parquet(f"{base}/user_actions.parquet").orderBy("arrived_at", "user_id", "item_id", "time").collect()
    )
    os.makedirs(out, exist_ok=True)
    size = len(rows) // parts + 1
    chunks = [rows[i * size:(i + 1) * size] for i in range(parts)]
    arrow_schema = pa.schema([
        ("user_id", pa.string()), ("item_id", pa.string()), ("time", pa.string()), ("action_type", pa.int32()),
        ("cate", pa.int32()), ("brand", pa.int32()), ("arrived_at", pa.timestamp("us", tz="UTC")),
    ])
    for i, chunk in enumerate(chunks):
        cols = {name: [r[name] for r in chunk] for name in arrow_schema.names}
        pq.write_table(pa.table(cols, schema=arrow_schema), f"{out}/user_actions_{i:03d}.parquet")
    return chunks


def test_ingest_is_exactly_once_across_restarts(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    src = os.path.join(scratch, "src")
    chunks = _split_actions(spark, base, src, 3)
    t = Tables(spark, base)
    out = os.path.join(scratch, "ingest")
    def reader():
        return spark.readStream.schema(schemas.USER_ACTIONS).option("maxFilesPerTrigger", 1).parquet(src)
    ingest.run_ingest(spark, reader(), t.action_dim, f"{out}/facts", f"{out}/q", f"{out}/ck")
    first = ingest.read_facts(spark, f"{out}/facts").count()
    # a late copy of the first file arrives after a restart: nothing new may be stored
    arrow = pq.read_table(f"{src}/user_actions_000.parquet")
    pq.write_table(arrow, f"{src}/user_actions_999.parquet")
    ingest.run_ingest(spark, reader(), t.action_dim, f"{out}/facts", f"{out}/q", f"{out}/ck")
    facts = ingest.read_facts(spark, f"{out}/facts")
    assert facts.count() == first
    want = C.rows_of_duck(C.duck(base), C.sql_text("action_stream_facts"))
    assert C.same(C.rows_of_spark(facts), want)


def test_ingest_reads_a_batch_once_for_each_output(spark, scratch):
    at = dt.datetime(2020, 5, 2)
    # Rows made up for the test: a copy, one without item and brand, and three invalid ones.
    rows = [
        ("u", "a", "2020-05-01 10:00:00", 1, 7, 3, at), ("u", "a", "2020-05-01 10:00:00", 1, 7, 3, at),
        ("u", None, "2020-05-02 10:00:00", 1, 7, None, at), (None, "a", "2020-05-01 10:00:00", 1, 7, 3, at),
        ("u", "a", "2020-02-30 10:00:00", 1, 7, 3, at), ("u", "a", "2020-05-03 10:00:00", 9, 7, 3, at),
    ]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    dim = spark.createDataFrame([(1,)], "action_id int")
    actions = spark.createDataFrame(rows, schemas.USER_ACTIONS)
    for i, batch in enumerate((actions, actions, actions.limit(0))):
        before = read.value
        ingest.apply_ingest_batch(batch.mapInArrow(counted, schemas.USER_ACTIONS), i, f"{scratch}/facts", f"{scratch}/bad", dim)
        assert read.value - before == (0 if i == 2 else 2 * len(rows))
    facts = ingest.read_facts(spark, f"{scratch}/facts").select("user_id", "item_id", "event_date", "brand").collect()
    assert sorted(map(tuple, facts), key=repr) == [("u", "a", dt.date(2020, 5, 1), 3), ("u", None, dt.date(2020, 5, 2), None)]
    assert spark.read.parquet(f"{scratch}/bad").groupBy("batch").count().orderBy("batch").collect() == [(0, 3), (1, 3)]


def test_hourly_counts_respect_lateness_bounds(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    src = os.path.join(scratch, "src")
    chunks = _split_actions(spark, base, src, 5)
    out = os.path.join(scratch, "counts")
    stream = spark.readStream.schema(schemas.USER_ACTIONS).option("maxFilesPerTrigger", 1).parquet(src)
    item_counts.run_hourly_counts(spark, stream, Tables(spark, base).action_dim, f"{out}/c", f"{out}/ck")
    got = {(r.window_start, r.item_id, r.action_type): r.n for r in item_counts.read_counts(spark, f"{out}/c").collect()}
    valid = {r[0] for r in spark.read.parquet(f"{base}/action_dim.parquet").select("action_id").collect()}
    upper, lower = {}, {}
    latest_before = None
    for chunk in chunks:
        batch_latest = latest_before
        for r in chunk:
            ok = r["user_id"] is not None and r["action_type"] in valid and r["time"] and len(r["time"]) == 19
            try:
                ts = dt.datetime.strptime(r["time"], "%Y-%m-%d %H:%M:%S") if ok else None
            except ValueError:
                ts = None
            if ts is None:
                continue
            key = (ts.replace(minute=0, second=0), r["item_id"], r["action_type"])
            upper[key] = upper.get(key, 0) + 1
            droppable = batch_latest is not None and ts < batch_latest - dt.timedelta(days=1)
            if not droppable:
                lower[key] = lower.get(key, 0) + 1
            latest_before = ts if latest_before is None else max(latest_before, ts)
    for key, n in lower.items():
        assert got.get(key, 0) >= n
    for key, n in got.items():
        assert n <= upper.get(key, 0)


def test_feed_merge_is_order_independent_and_idempotent(spark, data_root):
    feed = Tables(spark, os.path.join(data_root, "odd")).user_tag_feed
    norm = normalise_feed(feed)
    at_once = C.rows_of_spark(current_tags(norm))
    a, b, c = norm.randomSplit([0.3, 0.3, 0.4], seed=7)
    forward = merge_current(merge_current(merge_current(None, a), b), c)
    backward = merge_current(merge_current(merge_current(None, c), b), a)
    again = merge_current(forward, norm)
    assert C.rows_of_spark(forward) == at_once == C.rows_of_spark(backward) == C.rows_of_spark(again)


def test_family_write_replaces_only_owned_and_empties_missing(spark, scratch):
    path = os.path.join(scratch, "tags")
    rows = spark.createDataFrame(
        [("u1", "rfm", "key_value"), ("u1", "recency", "over_30d"), ("u2", "loyalty", "repeat")],
        "user_id string, tag_family string, tag_value string",
    )
    write_tag_families(rows, path, ["rfm", "recency", "loyalty"])
    new = spark.createDataFrame([("u3", "loyalty", "churned")], "user_id string, tag_family string, tag_value string")
    write_tag_families(new, path, ["loyalty", "recency"])
    once = sorted(read_tag_table(spark, path).collect())
    write_tag_families(new, path, ["loyalty", "recency"])
    assert sorted(read_tag_table(spark, path).collect()) == once
    assert [tuple(r) for r in once] == [("u1", "rfm", "key_value"), ("u3", "loyalty", "churned")]


def _brute_force_catalogue(tag_dict_rows, change_rows):
    tags = {r["tag_id"]: dict(r.asDict(), tag_status=1) for r in tag_dict_rows}
    seen, changes = set(), []
    for r in change_rows:
        if r["change_id"] not in seen:
            seen.add(r["change_id"])
            changes.append(r)
    changes.sort(key=lambda r: (r["changed_at"], r["change_id"]))
    for r in changes:
        op = (r["op"] or "").strip().lower()
        if op == "rename" and r["tag_id"] in tags and r["tag_name"] is not None:
            tags[r["tag_id"]]["tag_name"] = r["tag_name"]
        elif op == "delete" and r["tag_id"] in tags:
            tags[r["tag_id"]]["tag_status"] = -1
        elif op == "insert":
            if any(t["tag_name_cn"] == r["tag_name_cn"] and t["tag_rule"] == r["tag_rule"] for t in tags.values()):
                continue
            new_id = max(tags) + 1
            tags[new_id] = {
                "tag_id": new_id, "tag_rule": r["tag_rule"], "tag_name": r["tag_name"], "tag_name_cn": r["tag_name_cn"],
                "tag_level": 2, "tag_level_second": r["tag_level_second"], "tag_id_string": None, "tag_status": 1,
            }
    cols = CAT.CATALOGUE_COLUMNS
    return sorted(tuple(t[c] for c in cols) for t in tags.values())


def test_catalogue_matches_sequential_application(spark, data_root):
    for scale in ("sf0.001", "odd"):
        t = Tables(spark, os.path.join(data_root, scale))
        got = sorted(tuple(r) for r in CAT.apply_catalogue_changes(t.tag_dict, t.tag_changes).select(*CAT.CATALOGUE_COLUMNS).collect())
        assert got == _brute_force_catalogue(t.tag_dict.collect(), t.tag_changes.collect())


def test_catalogue_edits_of_new_tags(spark):
    # made-up catalogue and edit log: an insert, then a rename and a delete of the new id, an edit before it exists
    tag_dict = spark.createDataFrame([(1, 10, 2, "a", 1, "TG_01_01_10", "fam")], CAT_SCHEMA)
    def ts(h):
        return dt.datetime(2020, 5, 1, h)
    changes = spark.createDataFrame(
        [
            (1, "rename", 11, "too_early", None, None, None, ts(1)),
            (2, " INSERT", None, "b", "fam", 2, 1, ts(2)),
            (3, "rename", 11, "b2", None, None, None, ts(3)),
            (4, "insert", None, "dup", "fam", 2, 1, ts(4)),
            (5, "delete", 11, None, None, None, None, ts(5)),
            (5, "delete", 11, None, None, None, None, ts(5)),
            (6, "rename", 10, None, None, None, None, ts(6)),
            (7, "archive", 10, None, None, None, None, ts(7)),
        ],
        schemas.TAG_CHANGES,
    )
    got = sorted(tuple(r) for r in CAT.apply_catalogue_changes(tag_dict, changes).select(*CAT.CATALOGUE_COLUMNS).collect())
    assert got == _brute_force_catalogue(tag_dict.collect(), changes.collect())
    assert got == [(10, 1, "a", "fam", 2, 1, "TG_01_01_10", 1), (11, 2, "b2", "fam", 2, 1, None, -1)]


CAT_SCHEMA = schemas.TAG_DICT


def test_bom_csv_with_and_without_header(spark, scratch):
    # made-up export rows with a byte-order mark, NULLs and empty strings
    text = BOM + 'order_sk,order_id,user_id,final_total_amount,finish_time,finish_time_hour\n1,a,u,1.5,"",3\n2,,u2,,2020-01-01,\n'
    path = os.path.join(scratch, "csv")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    rows = [tuple(r) for r in read_csv(spark, path, schemas.SHOP_ORDERS, header=True).orderBy("order_sk").collect()]
    assert rows == [(1, "a", "u", 1.5, "", 3), (2, None, "u2", None, "2020-01-01", None)]
    headless = os.path.join(scratch, "csv2")
    os.makedirs(headless)
    with open(os.path.join(headless, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write(BOM + "7,x,u,2.0,2020-01-02,4\n")
    assert [tuple(r) for r in read_csv(spark, headless, schemas.SHOP_ORDERS, header=False).collect()] == [
        (7, "x", "u", 2.0, "2020-01-02", 4)
    ]


def test_plans_stay_in_the_jvm_and_push_down(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    from tagloom.plans import customer_value, weights

    for df in (customer_value.rfm_scorecard(spark, base), weights.user_top_items(spark, base)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    tags = customer_value.rfm_tag_rows(spark, base)
    assert "BroadcastHashJoin" in tags._jdf.queryExecution().executedPlan().toString()
    stored = PR.profile_build(spark, base)
    scan = PR.P.scan_key_range(stored, "6203000000050", "6203000000100")
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(user_id), GreaterThanOrEqual(user_id,6203000000050)" in plan


def test_catalogue_pages_follow_tag_id_order(spark, data_root):
    from tagloom.plans import catalogue as CP

    base = os.path.join(data_root, "sf0.001")
    t = Tables(spark, base)
    full = _brute_force_catalogue(t.tag_dict.collect(), t.tag_changes.collect())
    active = [r for r in full if r[7] != -1]
    for page, size, retired in [(0, 5, False), (2, 5, False), (0, 7, True), (99, 5, False)]:
        rows = active if not retired else full
        want = [(page * size + i + 1, r[0], r[2], r[3], r[7]) for i, r in enumerate(rows[page * size:(page + 1) * size])]
        got = [tuple(r) for r in CP.tag_catalog_page(spark, base, page, size, retired).orderBy("position").collect()]
        assert got == want


def test_tag_hierarchy_attaches_both_levels(spark, data_root):
    from tagloom.plans import catalogue as CP

    base = os.path.join(data_root, "sf0.001")
    rows = CP.tag_hierarchy(spark, base).collect()
    assert rows and all(r.group_type_id == r.tag_level_second and r.family_name == r.tag_family for r in rows)
    assert all(r.family_type_id == int(r.tag_id_string.split("_")[2]) for r in rows)
    assert {r.group_name for r in rows} <= {"customer_value", "user_attribute", "behaviour_preference"}
