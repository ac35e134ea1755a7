"""Interest metric jobs against independent SQL, plus parsing and audit edge rows."""

import datetime as dt

import pytest

from bizlens.plans import interest, interest_sql as q
from bizlens.sources.tables import SCHEMAS
from tests.conftest import check_against_sql

CASES = [
    (interest.run_top_by_month, q.TOP_BY_MONTH_SQL),
    (interest.run_clean, q.CLEAN_SQL),
    (interest.run_rows_by_month, q.ROWS_BY_MONTH_SQL),
    (interest.run_null_months, q.NULL_MONTHS_SQL),
    (interest.run_key_audit, q.KEY_AUDIT_SQL),
    (interest.run_joined, q.JOINED_SQL),
    (interest.run_created_audit, q.CREATED_AUDIT_SQL),
    (interest.run_full_coverage, q.FULL_COVERAGE_SQL),
    (interest.run_cumulative, q.CUMULATIVE_SQL),
    (interest.run_removal, q.REMOVAL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    check_against_sql(job(spark, sf_dir), duck, sql)


def _raw(spark, rows):
    full = [(None, None, my, iid, 1.0, 1.0, 1, 1.0) for my, iid in rows]
    return spark.createDataFrame(full, SCHEMAS["interest_raw"])


def test_month_formats_and_quarantine(spark):
    raw = _raw(spark, [("07-18", "1"), ("07-2018", " 2 "), ("7-19", "3"), (None, "4"),
                       ("13-2018", "5"), ("07-2018", None), ("", "6"), ("07-2018", "x7")])
    good, bad = interest.split_clean(raw)
    got = {r.interest_id: r.month for r in good.collect()}
    assert got == {1: dt.date(2018, 7, 1), 2: dt.date(2018, 7, 1), 3: dt.date(2019, 7, 1),
                   4: None, 6: None}
    assert sorted(r.interest_id for r in bad.collect()) == ["5", "x7"]
    counts = interest.null_months(raw).collect()[0]
    assert (counts.n_rows_before, counts.n_rows_after) == (8, 7)


def test_threshold_is_strictly_above(spark):
    # ten interests: one covers 2 months, nine cover 1 month; 90 percent is reached exactly at 1
    rows = [("01-2019", "1"), ("02-2019", "1")] + [("01-2019", str(i)) for i in range(2, 11)]
    cum = {r.n_months: r for r in interest.cumulative(_raw(spark, rows)).collect()}
    assert cum[2].cumulative_pct == 10.0 and cum[1].cumulative_pct == 100.0
    assert cum[1].is_threshold and not cum[2].is_threshold
    rem = interest.removal(_raw(spark, rows)).collect()[0]
    assert (rem.threshold, rem.n_interests_removed, rem.n_rows_removed) == (1, 0, 0)
