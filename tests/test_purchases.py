"""Purchases, cohorts and restated totals against plain counts; recommendations against held-out purchases."""

import zlib
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cellarflow.operators import purchases
from cellarflow.plans import customers
from cellarflow.plans.layers import Layers


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def brand(name):
    words = (name or "").split()
    return None if not words or words == ["nan"] else words[0]


def test_brands_bought_together(spark, folder):
    baskets = defaultdict(set)
    for r in Layers(spark, folder).sales_bronze.select("INVOICE_NO", "BRAND_NM").collect():
        if r.INVOICE_NO is not None and brand(r.BRAND_NM) not in (None, "UNKNOWN"):
            baskets[r.INVOICE_NO].add(brand(r.BRAND_NM))
    single = Counter(b for basket in baskets.values() for b in basket)
    pairs = Counter(p for basket in baskets.values() for p in combinations(sorted(basket, key=str.encode), 2))
    found = {(r.brand_a, r.brand_b): r for r in customers.brands_bought_together(spark, folder).collect()}
    assert {p: (r.n_invoices, r.invoices_a, r.invoices_b) for p, r in found.items()} == {p: (n, single[p[0]], single[p[1]]) for p, n in pairs.items()}
    assert all(r.lift == pytest.approx(r.n_invoices * len(baskets) / (r.invoices_a * r.invoices_b)) for r in found.values())


def test_one_huge_basket(spark):
    # Made-up purchases: one buyer has 1,500 brands, others two each.
    rows = [("all", f"b{i:04}") for i in range(1500)] + [(f"x{i}", b) for i in range(20) for b in ("b0001", "b0002", "b0001")]
    found = purchases.bought_together(spark.createDataFrame(rows, "buyer string, brand string"))
    assert found.count() == 1500 * 1499 // 2
    assert tuple(found.orderBy(F.desc("n_invoices")).first()) == ("b0001", "b0002", 21, 21, 21, 1.0)
    assert purchases.bought_together(spark.createDataFrame([], "buyer string, brand string")).collect() == []


def test_cohorts(spark, folder):
    months = defaultdict(set)
    for r in Layers(spark, folder).sales_flagged.select("OUTLET_CD", "DATE", "DATE_DEFAULTED").collect():
        if r.OUTLET_CD is not None and not r.DATE_DEFAULTED:
            months[r.OUTLET_CD].add(r.DATE.year * 12 + r.DATE.month - 1)
    size = Counter(min(m) for m in months.values())
    active = Counter((min(m), x - min(m)) for m in months.values() for x in m)
    found = [tuple(r) for r in customers.outlet_cohort_retention(spark, folder).collect()]
    assert sorted(found) == sorted((c // 12, c % 12 + 1, since, size[c], n, n / size[c]) for (c, since), n in active.items())
    assert sum(r[3] for r in found if r[2] == 0) == len(months)


def test_restated_totals(spark, folder):
    seen, known = set(), {}
    landing = spark.read.parquet(f"{folder}/landing_objects.parquet").where("path like '%.csv' and lower(path) like '%sales%'").distinct().withColumn("utc", F.date_format("landed_at", "yyyy-MM"))
    for r in landing.orderBy("landed_at", "path").collect():
        if r.content_md5 is None or r.content_md5 not in seen:
            known.setdefault(r.path, tuple(map(int, r.utc.split("-"))))
        seen.add(r.content_md5)
    sums = defaultdict(lambda: [0, Decimal(0)])
    for r in Layers(spark, folder).sales_flagged.select("INPUT_FILE", "DATE", "DATE_DEFAULTED", "USD_VOLUME").collect():
        if r.INPUT_FILE in known and not r.DATE_DEFAULTED:
            cell = sums[(r.DATE.year, r.DATE.month, *known[r.INPUT_FILE])]
            cell[0], cell[1] = cell[0] + 1, cell[1] + r.USD_VOLUME
    expected, so_far = [], defaultdict(Decimal)
    for months in sorted(sums):
        so_far[months[:2]] += sums[months][1]
        expected.append((*months, *sums[months], so_far[months[:2]]))
    assert sorted(tuple(r) for r in customers.sales_restatement_by_month(spark, folder).collect()) == expected


def hash_of(text):
    return zlib.crc32(text.encode())


def tastes(spark):
    """Made-up purchases: outlets of each of four kinds buy six of their kind's ten brands."""
    rows = [(f"outlet {i}", f"brand {i % 4}-{b}") for i in range(400) for b in sorted(range(10), key=lambda b: hash_of(f"{i} {b}"))[:6]]
    return spark.createDataFrame(rows, "buyer string, brand string")


@pytest.mark.parametrize("made_up, margin", [(True, 2), (False, 1)])
def test_recommendations_beat_popularity(spark, sf001, made_up, margin):
    bought = tastes(spark) if made_up else purchases.brand_purchases(Layers(spark, sf001).sales_bronze, "OUTLET_CD")
    hidden = {}
    for buyer, name in sorted(set(map(tuple, bought.collect()))):
        if hash_of(buyer + name) % 4 == 0:
            hidden.setdefault(buyer, name)
    rest = bought.join(spark.createDataFrame(list(hidden.items()), "buyer string, brand string"), ["buyer", "brand"], "left_anti")
    owned, popular = defaultdict(set), Counter()
    for buyer, name in set(map(tuple, rest.collect())):
        owned[buyer].add(name)
        popular[name] += 1
    found = defaultdict(list)
    for r in purchases.recommended_brands(rest).orderBy("buyer", "rank").collect():
        found[r.buyer].append(r.brand)
    assert all(len(names) == min(5, len(popular) - len(owned[buyer])) and not set(names) & owned[buyer] for buyer, names in found.items())
    ranking = [name for name, _ in popular.most_common()]
    by_popularity = {buyer: [name for name in ranking if name not in owned[buyer]][:5] for buyer in owned}
    hits = lambda lists: sum(name in lists.get(buyer, []) for buyer, name in hidden.items() if buyer in owned)
    assert hits(found) > margin * hits(by_popularity)
