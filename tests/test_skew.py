"""Results stay whole and exact when one user holds a third of all rows.

The rows are made up for the test.
"""

import math
import random
from tagloom.operators import weights as W

DIM = [(1, "view", 2.0, 61), (2, "cart", 4.0, 62), (3, "uncart", -3.0, 63), (4, "order", 6.0, 64), (5, "follow", 5.0, 65), (6, "click", 1.0, 66)]


def _brute_force(rows):
    counts = {}
    for u, i, tags in rows:
        for k, v in tags.items():
            if 1 <= int(k) <= 6:
                counts[(u, i, int(k))] = counts.get((u, i, int(k)), 0) + int(v)
    total = sum(counts.values())
    df = {}
    for (_, _, a), n in counts.items():
        df[a] = df.get(a, 0) + n
    pair = {}
    for (u, i, _), n in counts.items():
        pair[(u, i)] = pair.get((u, i), 0) + n
    weight = {a: w for a, _, w, _ in DIM}
    out = {}
    for (u, i, a), n in counts.items():
        if n > 0:
            out[(u, i, a)] = n / pair[(u, i)] * math.log(total / df[a]) * n * 0.3 * weight[a]
    return out


def test_weights_and_top_items_with_a_hot_user(spark):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        rows.append(("hot", f"i{i:05d}", {str(rng.randint(1, 6)): str(rng.randint(1, 9)) for _ in range(rng.randint(1, 3))}))
    for u in range(600):
        for j in range(10):
            rows.append((f"u{u:04d}", f"i{rng.randint(0, 4999):05d}", {str(rng.randint(1, 6)): str(rng.randint(1, 9))}))
    unique = {(u, i, tuple(sorted(t.items()))): (u, i, t) for u, i, t in rows}
    rows = list(unique.values())
    counts = spark.createDataFrame(rows, "user_id string, item_id string, tags map<string,string>")
    dim = spark.createDataFrame(DIM, "action_id int, action_name string, action_weight double, action_tag_id int")
    got = {(r.user_id, r.item_id, r.action_id): r.tag_weight for r in W.tag_weights(W.usable_counts(counts, dim), dim).collect()}
    want = _brute_force(rows)
    assert set(got) == set(want)
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-12) for k in want)
    prefs = {}
    for (u, i, _), w in want.items():
        prefs[(u, i)] = max(prefs.get((u, i), -math.inf), w)
    best = {}
    for (u, i), p in prefs.items():
        if u not in best or (p, -ord_key(i)) > (best[u][1], -ord_key(best[u][0])):
            best[u] = (i, p)
    top = {r.user_id: (r.item_id, r.preference) for r in W.top_items(W.item_preference(W.tag_weights(W.usable_counts(counts, dim), dim)), 1).collect()}
    assert set(top) == set(best)
    assert all(top[u][0] == best[u][0] for u in best)


def ord_key(item: str) -> int:
    return int(item[1:])
