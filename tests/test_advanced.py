"""Checks of the graph, order-statistic, sampling and similarity jobs against brute-force
versions computed in Python from the same cleaned lines."""

import math
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cellarflow.operators import graph, sampling, stats
from cellarflow.operators.similarity import top_k_cosine_peers
from cellarflow.plans import advanced
from cellarflow.plans import sql_reference as ref
from tests.helpers import duck


def _bronze(data_dir, cols):
    _, rows = duck(f"{ref.WITH_FLAGGED} SELECT {cols} FROM sales_flagged", data_dir)
    return rows


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_families_match_union_find(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = _bronze(data_dir, "CE_BRAND_FLVR, upper(regexp_replace(" + ref.stripped_sql("BRAND_NM") + ", '" + ref.WS
                   + "+', ' ', 'g')) AS n, " + ref.stripped_sql("BRAND_NM") + " AS s, BRAND_NM")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_name = defaultdict(set)
    for code, n, s, raw in rows:
        if code == "UNKNOWN" or raw is None or s in ("", "nan"):
            continue
        by_name[n].add(code)
        find(code)
    for codes in by_name.values():
        codes = sorted(codes)
        for c in codes[1:]:
            parent[find(c)] = find(codes[0])
    groups = defaultdict(list)
    for c in list(parent):
        groups[find(c)].append(c)
    want = {c: (min(g), len(g)) for g in groups.values() for c in g}
    got = {r.CE_BRAND_FLVR: (r.family_id, r.family_size) for r in advanced.brand_code_families(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_outliers_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = _bronze(data_dir, "INPUT_FILE, CE_BRAND_FLVR, TRADE_CHNL_DESC, USD_VOLUME FROM sales_flagged "
                   "WHERE VOLUME IS NOT NULL AND NOT AMOUNT_INVALID --")
    groups = defaultdict(list)
    for f, code, ch, v in rows:
        groups[(code, ch)].append((f, v))
    want = Counter()
    for key, items in groups.items():
        if len(items) < 20:
            continue
        vals = [v for _, v in items]
        med = statistics.median(vals)
        mad = statistics.median([abs(v - med) for v in vals])
        if mad == 0:
            continue
        for f, v in items:
            z = (float(v) - float(med)) / (1.4826 * float(mad))
            if abs(z) > 3.5:
                want[(f, key[0], key[1], float(v), round(float(med), 6), round(float(mad), 6), round(z, 6))] += 1
    got = Counter((r.INPUT_FILE, r.CE_BRAND_FLVR, r.TRADE_CHNL_DESC, r.USD_VOLUME, round(r.median, 6),
                   round(r.mad, 6), round(r.robust_z, 6))
                  for r in advanced.amount_outliers_by_brand_channel(spark, data_dir).collect())
    assert got == want and sum(want.values()) > 0


def test_sample_leaves_lines_where_they_are(spark, capsys):
    """Large strata aren't gathered in one task each, whatever sizes Spark expects."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sample = sampling.stratified_sample(spark.range(1000).select(F.col("id") % 2, "id").toDF("s", "v"), "s", 0.01, 1, ["s", "v"])
        sample.explain()
        assert "BroadcastHashJoin" in capsys.readouterr().out
        assert Counter(r.s for r in sample.collect()) == {0: 5, 1: 5}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sample_sizes_exact_and_reproducible(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    a = advanced.stratified_audit_sample(spark, sf001)
    rows = a.collect()
    again = advanced.stratified_audit_sample(spark, sf001).repartition(7).collect()
    assert Counter(map(tuple, rows)) == Counter(map(tuple, again))
    _, n = duck(f"{ref.WITH_STAR} SELECT BTLR_ORG_LVL_C_DESC, count(*) FROM sales_bronze GROUP BY 1", sf001)
    got = Counter(r.BTLR_ORG_LVL_C_DESC for r in rows)
    for d, c in n:
        assert got[d] == max(1, math.floor(0.01 * c + 0.5))
    _, allrows = duck(f"{ref.WITH_STAR} SELECT INPUT_FILE, \"DATE\", CE_BRAND_FLVR, BTLR_ORG_LVL_C_DESC, "
                      "TRADE_CHNL_DESC, USD_VOLUME FROM sales_bronze", sf001)
    pool = Counter(tuple(r) for r in allrows)
    assert not (Counter(map(tuple, rows)) - pool)
    other = advanced.stratified_audit_sample(spark, sf001, seed=7).collect()
    assert Counter(map(tuple, other)) != Counter(map(tuple, rows))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_similarity_matches_brute_force(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    rows = _bronze(sf001, "BTLR_ORG_LVL_C_DESC, " + ref.brand_sql("BRAND_NM") + ", USD_VOLUME")
    vec = defaultdict(lambda: defaultdict(float))
    sums = defaultdict(lambda: defaultdict(lambda: 0))
    for d, b, v in rows:
        sums[d][b] += v
    for d in sums:
        for b in sums[d]:
            vec[d][b] = float(sums[d][b])
    norm = {d: math.sqrt(sum(x * x for x in vec[d].values())) for d in vec}
    live = sorted(d for d in vec if norm[d] > 0)
    want = {}
    for a in live:
        sims = []
        for p in live:
            if p != a:
                dot = sum(x * vec[p].get(b, 0.0) for b, x in vec[a].items())
                sims.append((-dot / (norm[a] * norm[p]), p))
        for i, (s, p) in enumerate(sorted(sims)[:5]):
            want[(a, i + 1)] = (p, round(-s, 9))
    got = {(r.distributor, r.rank): (r.peer, round(r.similarity, 9))
           for r in advanced.brand_mix_similarity(spark, sf001).collect()}
    assert got == want


def test_long_chain_is_one_component(spark):
    edges = [(f"{i:04}", f"name {i + j}") for i in range(500) for j in (0, 1)] + [("alone", "other")]
    found = graph.connected_components(spark.createDataFrame(edges, "code string, name string"), "code", "name")
    assert {(r.code, r.component) for r in found.collect()} == {(f"{i:04}", "0000") for i in range(500)} | {("alone", "alone")}


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_exact_median_with_and_without_exchange_reuse(spark, reuse):
    values = spark.range(1_200_000).select((F.col("id") % 2).alias("g"), (F.col("id") * 7919 % 1_200_007).alias("v"), F.lit(1).cast("long").alias("_n"))
    want = {r.g: r.m for r in values.groupBy("g").agg(F.percentile("v", F.lit(0.5)).alias("m")).collect()}
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        assert {r.g: r["median"] for r in stats.exact_group_median(values, ["g"], "v").collect()} == want
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_similarity_in_small_blocks(spark):
    # Made-up vectors over several blocks, with returns, entities that share nothing and one without sales.
    rows = [(f"e{i}", f"d{(i * j) % 17}-{i % 3}", float(i % 5 - j)) for i in range(40) for j in range(4)] + [("alone", "x", 1.0), ("also alone", "y", -2.0), ("none", "x", 0.0)]
    vectors = {}
    for e, d, v in rows:
        vectors.setdefault(e, {}).setdefault(d, 0.0)
        vectors[e][d] += v
    norm = {e: math.sqrt(sum(x * x for x in v.values())) for e, v in vectors.items()}
    live = [e for e in vectors if norm[e] > 0]
    dot = lambda a, b: sum(x * vectors[b].get(d, 0.0) for d, x in vectors[a].items())
    want = {a: sorted((-round(dot(a, b) / norm[a] / norm[b], 9) + 0.0, b) for b in live if b != a)[:5] for a in live}
    summed = spark.createDataFrame([(e, d, v) for e, of in vectors.items() for d, v in of.items()], "e string, d string, v double")
    got = {}
    for r in top_k_cosine_peers(summed, "e", "d", "v", block=8).orderBy("e", "rank").collect():
        got.setdefault(r.e, []).append((-round(r.similarity, 9) + 0.0, r.peer))
    assert {a: [s for s, _ in x] for a, x in got.items()} == {a: [s for s, _ in x] for a, x in want.items()}
    assert got["alone"] == want["alone"] and got["also alone"] == want["also alone"]
