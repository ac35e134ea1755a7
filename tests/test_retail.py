"""Retail basket jobs against independent SQL, plus item-set checks against brute force."""

import datetime as dt
import itertools
import random
from collections import Counter

import pytest

from bizlens import operators
from bizlens.operators.baskets import commonest_sets
from bizlens.plans import retail, retail_sql as q
from bizlens.sources import read_tables
from bizlens.sources.sinks import stored_step
from bizlens.sources.tables import SCHEMAS
from tests.conftest import check_against_sql

CASES = [
    (retail.run_monthly_report, q.MONTHLY_REPORT_SQL),
    (retail.run_ingest_lines, q.INGEST_LINES_SQL),
    (retail.run_totals, q.TOTALS_SQL),
    (retail.run_basket_size, q.BASKET_SIZE_SQL),
    (retail.run_revenue_quartiles, q.REVENUE_QUARTILES_SQL),
    (retail.run_discount_per_txn, q.DISCOUNT_PER_TXN_SQL),
    (retail.run_member_split, q.MEMBER_SPLIT_SQL),
    (retail.run_member_revenue, q.MEMBER_REVENUE_SQL),
    (retail.run_top_products, q.TOP_PRODUCTS_SQL),
    (retail.run_segment_totals, q.SEGMENT_TOTALS_SQL),
    (retail.run_category_totals, q.CATEGORY_TOTALS_SQL),
    (retail.run_segment_leaders, q.SEGMENT_LEADERS_SQL),
    (retail.run_category_leaders, q.CATEGORY_LEADERS_SQL),
    (retail.run_product_share, q.PRODUCT_SHARE_SQL),
    (retail.run_segment_share, q.SEGMENT_SHARE_SQL),
    (retail.run_category_share, q.CATEGORY_SHARE_SQL),
    (retail.run_penetration, q.PENETRATION_SQL),
    (retail.run_top_triples, q.TOP_TRIPLES_SQL),
    (retail.run_exact_triples, q.EXACT_TRIPLES_SQL),
    (retail.run_frequent_sets, q.FREQUENT_SETS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    check_against_sql(job(spark, sf_dir), duck, sql)


def _lines(spark, baskets):
    rows = [(t, p, 1, 10, 5, True, None) for t, items in baskets.items() for p in items]
    return spark.createDataFrame(rows, SCHEMAS["basket_lines"])


def test_itemsets_match_brute_force(spark):
    baskets = {"t1": ["a", "b"], "t2": ["a", "b", "c"], "t3": ["a", "b", "c", "d", "e"],
               "t4": ["c", "b", "a", "a"],           # a product scanned twice
               "t5": ["d", "e", "f"], "t6": ["x"]}
    lines = _lines(spark, baskets)
    sets = {tuple(r.items): r.n_txns for r in retail.frequent_sets(lines, 0.3).collect()}
    expected = {}
    for k in (1, 2, 3):
        for items in baskets.values():
            for combo in itertools.combinations(sorted(set(items)), k):
                expected[combo] = expected.get(combo, 0) + 1
    expected = {c: n for c, n in expected.items() if n >= 0.3 * len(baskets)}
    assert sets == expected
    exact = retail.exact_triples(lines).collect()
    assert sorted((r.prod_1, r.prod_2, r.prod_3, r.n_txns) for r in exact) == [
        ("a", "b", "c", 2)]
    top = retail.top_triples(lines, spark.createDataFrame([], SCHEMAS["product_catalog"]))
    assert [(r.prod_1, r.prod_2, r.prod_3, r.n_txns) for r in top.collect()] == [
        ("a", "b", "c", 3)]


def test_shares_sum_to_100(spark, sf_dir):
    shares = retail.run_category_share(spark, sf_dir).collect()
    assert abs(sum(r.overall_pct for r in shares) - 100.0) < 1e-9
    for seg in {r.segment_name for r in retail.run_product_share(spark, sf_dir).collect()}:
        part = retail.run_product_share(spark, sf_dir).where(f"segment_name = '{seg}'").collect()
        assert abs(sum(r.segment_pct for r in part) - 100.0) < 1e-9
        break


def test_approx_quartiles_within_rank_error(spark, sf_dir, duck):
    approx = retail.run_quartiles_approx(spark, sf_dir).collect()[0]
    values = sorted(v for (v,) in duck.sql(
        "SELECT sum(CAST(qty AS BIGINT) * price) FROM basket_lines WHERE txn_id IS NOT NULL "
        "GROUP BY txn_id").fetchall())
    n = len(values)
    for p, got in zip((0.25, 0.5, 0.75), (approx.p25, approx.p50, approx.p75)):
        lo = sum(1 for v in values if v < got)
        hi = sum(1 for v in values if v <= got)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_commonest_sets_match_a_count_of_all(spark):
    rng = random.Random(4)
    baskets = [sorted(rng.sample("abcdefghij", rng.randint(0, 7))) for _ in range(150)]
    table = spark.createDataFrame(list(enumerate(baskets)), "txn_id int, items array<string>")
    for size in (1, 2, 3, 4):
        counts = Counter(s for b in baskets for s in itertools.combinations(b, size))
        most = max(counts.values())
        found = {tuple(r["items"]): r["n_txns"] for r in commonest_sets(table, "txn_id", size).collect()}
        assert found == {s: n for s, n in counts.items() if n == most}
    assert commonest_sets(table, "txn_id", 8).count() == 0


def test_commonest_triple_of_large_baskets(spark):
    """A basket of 1,000 products has 166 million triples, of which only frequent ones are built."""
    large = [f"p{i:04}" for i in range(1000)]
    small = [["p0001", "p0002", "x"], ["p0001", "p0002", "x"], ["p0001", "x"]]
    table = spark.createDataFrame(list(enumerate([large, *small])), "txn_id int, items array<string>")
    assert [tuple(r) for r in commonest_sets(table, "txn_id", 3).collect()] == [(["p0001", "p0002", "x"], 2)]


def test_sets_of_many_different_baskets_take_few_rows(spark, monkeypatch):
    """Ten products make 1,023 sets at most, and no step stores more rows than that, however many baskets there are."""
    rng = random.Random(7)
    baskets = [sorted(rng.sample("abcdefghij", rng.randint(3, 9))) for _ in range(1500)]
    table = spark.createDataFrame(list(enumerate(baskets)), "txn_id int, items array<string>")
    stored = []
    monkeypatch.setattr(operators.baskets, "stored_step", lambda df: stored.append(stored_step(df)) or stored[-1])
    found = {tuple(r["items"]): r["n_txns"] for r in operators.baskets.sets_held_often(table, need=150).collect()}
    counts = Counter(s for b in baskets for size in range(1, 10) for s in itertools.combinations(b, size))
    assert found == {s: n for s, n in counts.items() if n >= 150}
    assert max(len(s) for s in found) >= 4 and max(df.count() for df in stored) <= 1023


def _report(spark, lines, catalog):
    return retail.monthly_report(spark.createDataFrame(lines, SCHEMAS["basket_lines"]),
                                 spark.createDataFrame(catalog, SCHEMAS["product_catalog"]))


def test_monthly_report_counts_each_transaction_once_in_every_group(spark):
    jan, later, feb = dt.datetime(2021, 1, 5, 9), dt.datetime(2021, 1, 20, 9), dt.datetime(2021, 2, 1)
    catalog = [("a", "A", "s1", "c1", 10), ("b", "B", "s1", "c1", 10), ("x", "X", "s2", "c1", 10), ("n", "N", None, None, 10)]
    lines = [("t1", "a", 1, 10, 0, None, jan), ("t1", "b", 1, 10, 0, True, later), ("t1", "a", 2, 10, 50, False, later),
             ("t1", "a", 1, 10, 0, True, feb), ("t2", "x", 1, 10, 0, False, jan), ("t2", "a", 1, 10, 0, True, jan),
             ("t3", "n", 1, 10, 0, None, jan), ("t3", "n", 1, 10, 0, None, jan),
             # Lines that count for nothing.
             (None, "a", 1, 10, 0, True, jan), ("t4", "?", 1, 10, 0, True, jan), ("t5", "a", 1, 10, 0, True, None)]
    found = {(r.month.month, r.level, r.category_name, r.segment_name, r.prod_id): (r.total_qty, r.n_txns, round(r.member_pct))
             for r in _report(spark, lines, catalog).collect()}
    assert found == {
        (1, "all", None, None, None): (8, 3, 67), (1, "category", "c1", None, None): (6, 2, 100),
        (1, "category", None, None, None): (2, 1, 0), (1, "segment", "c1", "s1", None): (5, 2, 100),
        (1, "segment", "c1", "s2", None): (1, 1, 0), (1, "segment", None, None, None): (2, 1, 0),
        (1, "product", "c1", "s1", "a"): (4, 2, 50), (1, "product", "c1", "s1", "b"): (1, 1, 100),
        (1, "product", "c1", "s2", "x"): (1, 1, 0), (1, "product", None, None, "n"): (2, 1, 0),
        (2, "all", None, None, None): (1, 1, 100), (2, "category", "c1", None, None): (1, 1, 100),
        (2, "segment", "c1", "s1", None): (1, 1, 100), (2, "product", "c1", "s1", "a"): (1, 1, 100)}


def test_monthly_report_keeps_no_transactions_in_memory_while_reading_lines(spark, small_dir):
    report = retail.monthly_report(*read_tables(spark, small_dir, "basket_lines", "product_catalog"))
    plan = report._jdf.queryExecution().executedPlan().toString()
    reading = plan[plan.rindex("Exchange hashpartitioning("):]
    assert "txn_id" in reading.splitlines()[0] and "Aggregate" not in reading
