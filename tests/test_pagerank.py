"""PageRank: golden values on tiny graphs, brute force on skewed random graphs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from arachne.operators import pagerank as pr

TINY = [("a", "b"), ("b", "a"), ("c", "a"), ("d", "a"), ("a", "d")]
MULTI = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (3, 4), (5, 1)]


def edges_df(spark, rows, kind="string"):
    return spark.createDataFrame(rows, f"src {kind}, dst {kind}")


def as_dict(df, key="id"):
    return {r[key]: r["rank"] for r in df.collect()}


@pytest.mark.parametrize(
    "rounds,expected",
    [
        (0, {"a": 1.0, "b": 1.0, "c": 1.0, "d": 1.0}),
        (1, {"a": 2.7, "b": 0.575, "d": 0.575}),
        (2, {"a": 1.1275, "b": 1.2975, "d": 1.2975}),
        (5, {"a": 2.107029375, "b": 0.66833796875, "d": 0.66833796875}),
    ],
)
def test_fixed_rounds_on_tiny_graph(spark, rounds, expected):
    got = as_dict(pr.pagerank_fixed(edges_df(spark, TINY), iterations=rounds))
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-12)


def test_fixed_rounds_ignore_parallel_edges(spark):
    once = as_dict(pr.pagerank_fixed(edges_df(spark, TINY), iterations=5))
    twice = as_dict(pr.pagerank_fixed(edges_df(spark, TINY + TINY[:3]), iterations=5))
    assert once == pytest.approx(twice)


def test_converged_on_tiny_graph(spark):
    got = as_dict(pr.pagerank_converged(edges_df(spark, TINY)))
    expected = {"a": 1.917767952, "b": 0.965051380, "c": 0.15, "d": 0.965051380}
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-8)


def test_converged_on_multigraph(spark):
    e = edges_df(spark, MULTI, "long")
    plain = as_dict(pr.pagerank_converged(e))
    scaled = as_dict(pr.pagerank_converged(e, normalize=True))
    want_plain = {1: 0.585805, 2: 0.481916, 3: 0.725455, 4: 0.458305, 5: 0.15}
    want_scaled = {1: 1.219675, 2: 1.003372, 3: 1.510432, 4: 0.954213, 5: 0.312307}
    for k in want_plain:
        assert plain[k] == pytest.approx(want_plain[k], abs=1e-6)
        assert scaled[k] == pytest.approx(want_scaled[k], abs=1e-6)
    assert sum(scaled.values()) == pytest.approx(5.0)


def brute_fixed(rows, n):
    edges = set(rows)
    deg = {}
    for s, _ in edges:
        deg[s] = deg.get(s, 0) + 1
    ranks = {s: 1.0 for s, _ in edges}
    for _ in range(n):
        nxt = {}
        for s, d in edges:
            if s in ranks:
                nxt[d] = nxt.get(d, 0.0) + ranks[s] / deg[s]
        ranks = {v: 0.15 + 0.85 * t for v, t in nxt.items()}
    return ranks


def brute_converged(rows, tol=1e-4):
    deg = {}
    for s, _ in rows:
        deg[s] = deg.get(s, 0) + 1
    verts = {v for e in rows for v in e}
    delta = {v: 0.15 for v in verts}
    rank = dict(delta)
    while True:
        nxt = {}
        for s, d in rows:
            if delta.get(s, 0.0) > tol:
                nxt[d] = nxt.get(d, 0.0) + delta[s] / deg[s]
        if not nxt:
            return rank
        delta = {v: 0.85 * t for v, t in nxt.items()}
        for v, t in delta.items():
            rank[v] += t


def skewed_graph(seed=7, n=300, m=4000):
    """A random multigraph where vertex 0 sends and receives a third of the edges."""
    rnd = random.Random(seed)
    rows = []
    for _ in range(m):
        r = rnd.random()
        if r < 0.33:
            rows.append((0, rnd.randrange(n)))
        elif r < 0.5:
            rows.append((rnd.randrange(n), 0))
        else:
            rows.append((rnd.randrange(n), rnd.randrange(n)))
    rows += [(5, 5), (6, 6), (7, 8), (7, 8)]
    return rows


def test_fixed_rounds_match_brute_force_with_a_hub(spark):
    rows = skewed_graph()
    got = as_dict(pr.pagerank_fixed(edges_df(spark, rows, "long"), iterations=5))
    want = brute_fixed(rows, 5)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-9)


def test_converged_matches_brute_force_with_a_hub(spark):
    rows = skewed_graph(seed=11)
    got = as_dict(pr.pagerank_converged(edges_df(spark, rows, "long")))
    want = brute_converged(rows)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-9)


def test_hub_source_is_split_across_buckets(spark):
    rows = skewed_graph(n=5000)
    layout = pr._layout(edges_df(spark, rows, "long"), 8, merge_parallel=False)
    try:
        hub = spark.range(1).select(F.xxhash64(F.lit(0).cast("long")).alias("h")).first().h
        assert layout.hubs.get(hub, 0) > 1
        buckets = layout.edges.where(F.col("src") == 0).select("bucket").distinct().count()
        assert buckets == layout.hubs[hub]
        assert layout.keys == ["src", "bucket"]
    finally:
        layout.release()


def test_struct_keyed_hubs_rank_like_plain_keys(spark):
    rows = skewed_graph(n=5000, seed=21)
    plain = as_dict(pr.pagerank_fixed(edges_df(spark, rows, "long"), iterations=3))
    keyed = spark.createDataFrame([(("d", s), ("d", t)) for s, t in rows], "src struct<d:string,p:long>, dst struct<d:string,p:long>")
    got = {r["id"]["p"]: r["rank"] for r in pr.pagerank_fixed(keyed, iterations=3).collect()}
    assert got.keys() == plain.keys()
    for k in plain:
        assert got[k] == pytest.approx(plain[k], rel=1e-9)


def test_ranks_do_not_depend_on_partitioning(spark):
    rows = skewed_graph(seed=3)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = as_dict(pr.pagerank_converged(edges_df(spark, rows, "long")))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = as_dict(pr.pagerank_converged(edges_df(spark, rows, "long")))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k], rel=1e-9)


def test_every_fixed_rank_is_above_reset(spark):
    ranks = as_dict(pr.pagerank_fixed(edges_df(spark, skewed_graph(seed=5), "long"), iterations=3))
    assert min(ranks.values()) > 0.15


def test_acyclic_graph_empties(spark):
    chain = [(1, 2), (2, 3), (3, 4)]
    assert pr.pagerank_fixed(edges_df(spark, chain, "long"), iterations=5).count() == 0


def test_warm_start_reaches_the_fixed_point(spark):
    rows = sorted(set(skewed_graph(seed=9)))
    e = edges_df(spark, rows, "long")
    cold = as_dict(pr.pagerank_warm(e, tol=1e-10))
    first_half = edges_df(spark, rows[: len(rows) // 2], "long")
    warm_start = pr.pagerank_warm(first_half, tol=1e-6)
    warm = as_dict(pr.pagerank_warm(e, start=warm_start, tol=1e-10))
    for k in cold:
        assert warm[k] == pytest.approx(cold[k], rel=1e-7)


def test_convergence_guard_raises(spark):
    with pytest.raises(pr.ConvergenceError):
        pr.pagerank_converged(edges_df(spark, TINY), max_iterations=3)
    with pytest.raises(ValueError, match="damping"):
        pr.pagerank_converged(edges_df(spark, TINY), damping=1.0)


def test_top_ranked_orders_ties_by_key(spark):
    ranks = spark.createDataFrame([(3, 1.0), (1, 1.0), (2, 2.0), (4, 0.5)], "id long, rank double")
    got = [(r["position"], r["id"]) for r in pr.top_ranked(ranks, k=3).orderBy("position").collect()]
    assert got == [(1, 2), (2, 1), (3, 3)]


def test_name_ranks_fans_out_twice_named_ids(spark):
    ranks = spark.createDataFrame([(1, 0.5), (2, 0.7), (9, 0.1)], "id long, rank double")
    index = spark.createDataFrame([(1, "x.test"), (1, "www.x.test"), (2, "y.test"), (3, "z.test")], "id long, url string")
    got = sorted((r["url"], r["rank"]) for r in pr.name_ranks(index, ranks).collect())
    assert got == [("www.x.test", 0.5), ("x.test", 0.5), ("y.test", 0.7)]


def test_fixed_ranks_keep_their_total_when_no_mass_is_lost(spark):
    rnd = random.Random(13)
    n = 400
    ring = [(i, (i + 1) % n) for i in range(n)]
    extra = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(3000)] + [(0, rnd.randrange(n)) for _ in range(2000)]
    ranks = as_dict(pr.pagerank_fixed(edges_df(spark, ring + extra, "long"), iterations=7))
    assert len(ranks) == n
    assert sum(ranks.values()) == pytest.approx(float(n), rel=1e-9)
