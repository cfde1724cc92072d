"""How often jobs work out their input: long inputs must not be cleaned again for every step."""

from decimal import Decimal

from cellarflow.operators import graph, key_tests, similarity, stats
from cellarflow.plans import incremental


def watched(frame):
    """The same rows, and a count of how many were worked out."""
    seen = frame.sparkSession.sparkContext.accumulator(0)

    def note(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return frame.mapInArrow(note, frame.schema), seen


def test_outliers_read_the_lines_twice(spark):
    rows = [("a", Decimal(n % 7)) for n in range(40)] + [("a", Decimal(500)), ("b", Decimal(9))]
    lines, seen = watched(spark.createDataFrame(rows, "code string, amount decimal(18,4)"))
    found = stats.robust_outliers(lines, ["code"], "amount").collect()
    assert [(r.code, r.amount, r.median, r.mad) for r in found] == [("a", 500, 3, 2)]
    assert seen.value == 2 * len(rows)


def test_key_tests_read_each_table_once(spark):
    dim, dim_seen = watched(spark.createDataFrame([(1,), (2,), (2,), (None,)], "id int"))
    fact, fact_seen = watched(spark.createDataFrame([(1, 1, 2), (2, 3, 2), (3, None, 4)], "n int, dim_id int, other_id int"))
    found = key_tests.check_keys({"dim": dim, "fact": fact}, {"dim": "id", "fact": "n"}, {"fact": {"dim_id": "dim", "other_id": "dim"}}).collect()
    assert {(r.column_name, r.test, r.n_rows, r.n_failing) for r in found} == {
        ("id", "not_null", 4, 1), ("id", "unique", 4, 2), ("n", "not_null", 3, 0), ("n", "unique", 3, 0), ("dim_id", "foreign_key", 3, 1), ("other_id", "foreign_key", 3, 1)}
    assert (dim_seen.value, fact_seen.value) == (4, 3)


def test_similar_vectors_are_worked_out_once(spark):
    vectors, seen = watched(spark.createDataFrame([("a", "x", 1.0), ("b", "x", 2.0), ("c", "y", 1.0)], "name string, part string, v double"))
    found = similarity.top_k_cosine_peers(vectors, "name", "part", "v", 1).collect()
    assert {(r.name, r.peer, r.similarity) for r in found} == {("a", "b", 1.0), ("b", "a", 1.0), ("c", "a", 0.0)}
    assert seen.value == 3


def test_brand_upsert_cleans_each_batch_once(spark, sf0001, scratch_dir, monkeypatch):
    clean, counts = incremental.BrandUpsert.clean_lines, []

    def noted(self, paths):
        lines, seen = watched(clean(self, paths))
        counts.append((clean(self, paths).count(), seen))
        return lines

    monkeypatch.setattr(incremental.BrandUpsert, "clean_lines", noted)
    incremental.dim_brand_upsert(spark, sf0001, scratch_dir).collect()
    assert counts and all(seen.value == n for n, seen in counts)


def test_code_families_read_the_lines_once(spark):
    rows = [("1", "Cola"), ("2", " cola"), ("2", "Lime"), ("3", "Lemon"), ("UNKNOWN", "Lemon")]
    lines, seen = watched(spark.createDataFrame(rows, "CE_BRAND_FLVR string, BRAND_NM string"))
    found = graph.brand_code_families(lines).collect()
    assert {(r.CE_BRAND_FLVR, r.family_id, r.family_size) for r in found} == {("1", "1", 2), ("2", "1", 2), ("3", "3", 1)}
    assert seen.value == len(rows)
