"""Profile store operators on small hand-made tables."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest

from tabscope.operators import store
from tabscope.session import ship_package


def test_latest_per_key_ties_and_repeats(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    rows = [(1, "h", 10, t1, "a"), (1, "h", 11, t2, "b"), (1, "h", 12, t2, "c"), (1, "h", 12, t2, "c"),
            (2, "h", 13, t1, "d")]
    df = spark.createDataFrame(rows, "user_id long, file_hash string, profile_id long, saved_at timestamp, v string")
    out = {(r["user_id"]): r for r in store.current_profiles(df, with_count=True).collect()}
    assert out[1]["profile_id"] == 12 and out[1]["v"] == "c" and out[1]["write_count"] == 3
    assert out[2]["profile_id"] == 13 and out[2]["write_count"] == 1


def test_history_page_bounds(spark):
    rows = [(1, i, dt.datetime(2025, 1, 1) + dt.timedelta(days=i % 5)) for i in range(30)]
    df = spark.createDataFrame(rows, "user_id long, profile_id long, created_at timestamp")
    page = store.history_page(df, 1, 10, 5).orderBy("rn").collect()
    expected = sorted(rows, key=lambda r: (r[2], r[1]), reverse=True)[5:15]
    assert [r["profile_id"] for r in page] == [r[1] for r in expected]
    assert [r["rn"] for r in page] == list(range(6, 16))
    with pytest.raises(ValueError):
        store.history_page(df, 1, 0, 0)
    with pytest.raises(ValueError):
        store.history_page(df, 1, 10, -1)


def test_block_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    vecs = rng.normal(size=(60, 8))
    owners = [i % 2 for i in range(60)]
    df = spark.createDataFrame([(i, owners[i], [float(x) for x in vecs[i]]) for i in range(60)],
                               "pid long, owner long, vec array<double>")
    got = store.group_topk_cosine(df, ["owner"], k=5, block_size=7).collect()
    got_map = {}
    for r in got:
        got_map.setdefault(r["profile_id"], []).append((r["rank"], r["neighbor_id"], r["score"]))
    unit = vecs / np.linalg.norm(vecs, axis=1, keepdims=True)
    for a in range(60):
        cands = [(round(float(unit[a] @ unit[b]), 4), b) for b in range(60) if b != a and owners[b] == owners[a]]
        best = sorted(cands, key=lambda t: (-t[0], t[1]))[:5]
        mine = [(n, s) for _, n, s in sorted(got_map[a])]
        assert mine == [(b, s) for s, b in best]


def test_reuse_lookup_window(spark):
    base = dt.datetime(2025, 3, 1, 12)
    rows = [(1, 7, base, "x"), (2, 7, base + dt.timedelta(hours=23), "x"), (3, 7, base + dt.timedelta(hours=48), "x"),
            (4, 8, base + dt.timedelta(hours=1), "x"), (5, 7, base + dt.timedelta(hours=48), "x")]
    df = spark.createDataFrame(rows, "file_id long, user_id long, uploaded_at timestamp, file_hash string")
    out = {r["file_id"]: r["reused_from"] for r in store.reuse_lookup(df).collect()}
    assert out == {1: None, 2: 1, 3: None, 4: None, 5: 3}


@pytest.mark.parametrize("cell_size, probes", [(64, 8), (8, 3)])
def test_index_finds_most_neighbours_and_always_some(spark, cell_size, probes):
    """Vectors in groups, one owner with a third of them, and owners with two or one."""
    ship_package(spark)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((30, 24))
    vecs = np.concatenate([centres[rng.integers(0, 30, 900)] + 0.35 * rng.standard_normal((900, 24)), rng.standard_normal((21, 24))])
    owners = [1] * 600 + [2 + i % 5 for i in range(300)] + [100 + i // 2 for i in range(21)]
    emb = spark.createDataFrame([(i, o, v.tolist()) for i, (o, v) in enumerate(zip(owners, vecs))], "pid long, owner long, vec array<double>")
    found = {}
    for r in store.indexed_neighbours(emb, cell_size=cell_size, probes=probes).collect():
        found.setdefault(r["profile_id"], []).append((r["rank"], r["neighbor_id"], r["score"]))
    unit = vecs / np.linalg.norm(vecs, axis=1, keepdims=True)
    hits = total = 0
    for i, owner in enumerate(owners):
        others = [j for j, o in enumerate(owners) if o == owner and j != i]
        best = sorted(others, key=lambda j: (-round(unit[i] @ unit[j], 4), j))[:5]
        got = sorted(found.get(i, []))
        assert len(got) == len(best) and [r for r, _, _ in got] == list(range(1, len(got) + 1))
        assert all(j in others and s == pytest.approx(unit[i] @ unit[j], abs=1e-4) for _, j, s in got)
        hits, total = hits + len(set(best) & {j for _, j, _ in got}), total + len(best)
    assert hits / total >= 0.9


def test_content_key_ignores_place_and_order_only(spark):
    rows = [(i, f"name{i % 3}", None if i % 4 else [i]) for i in range(20)]
    schema = "id long, name string, parts array<long>"
    key = store.content_key(spark.createDataFrame(rows, schema))
    assert key == store.content_key(spark.createDataFrame(rows[::-1], schema).repartition(5)) and len(key) == 64
    assert key != store.content_key(spark.createDataFrame(rows + rows[:1], schema))
    assert key != store.content_key(spark.createDataFrame(rows, schema.replace("name", "label")))
    assert store.content_key(spark.createDataFrame([], schema)) != key


def test_preprocessing_changes_the_stored_profile(spark):
    raw = spark.createDataFrame([(1, "made up for this test"), (2, None)], "id long, note string")
    user = 4711
    store.save_profile(spark, raw, "raw", {"num_rows": 2, "num_columns": 2, "quality_score": {"overall": 80}}, user)
    store.record_preprocessing(spark, raw.orderBy("note"), "raw", [{"op": "drop_missing_rows"}],
                               {"num_rows": 1, "num_columns": 2, "quality_score": {"overall": 99}}, ["one row left"], user)
    stored, = store.stored_profiles(spark).where(f"user_id = {user}").collect()
    result = json.loads(stored["result"])
    assert result == {"num_rows": 1, "num_columns": 2, "quality_score": {"overall": 80}}
    assert stored["num_rows"] == 1 and stored["created_at"] < stored["saved_at"]
    assert json.loads(stored["preprocessing_ops"]) == [{"op": "drop_missing_rows"}]
    assert store.stored_result(spark, store.content_key(raw), user) == stored["result"]
    assert store.stored_result(spark, store.content_key(raw), user + 1) is None


def test_merged_documents_keep_score_and_advice():
    old = '{"num_rows": 5, "quality_score": 1, "extra": [1]}'
    assert json.loads(store.merge_results(old, '{"num_rows": 4, "quality_score": 2}')) == {
        "num_rows": 4, "quality_score": 1, "extra": [1]}
    assert json.loads(store.merge_results(None, None)) == {}
    assert json.loads(store.merge_results("no json", '{"num_rows": 4}')) == {"num_rows": 4}


def test_only_confirmed_target_fields_survive_a_merge():
    old = {"num_rows": 5, "target_analysis": {"target_column": "y", "task_type": "regression", "imbalance_ratio": 9.0}}
    new = {"num_rows": 4, "target_analysis": {"target_column": "z", "task_type": None, "imbalance_ratio": 1.5, "time_column": "t"}}
    assert json.loads(store.merge_results(json.dumps(old), json.dumps(new)))["target_analysis"] == {
        "target_column": "y", "task_type": "regression", "imbalance_ratio": 1.5}
    assert json.loads(store.merge_results(json.dumps(old), None)) == old
