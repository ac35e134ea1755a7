"""Weekly sales jobs against independent SQL, plus parsing edge rows."""

import datetime as dt
from decimal import Decimal

import pytest

from bizlens.plans import weekly, weekly_sql as q
from bizlens.sources.tables import SCHEMAS
from tests.conftest import check_against_sql

CASES = [
    (weekly.run_impact_areas, q.IMPACT_AREAS_SQL),
    (weekly.run_clean, q.CLEAN_SQL),
    (weekly.run_weekday, q.WEEKDAY_SQL),
    (weekly.run_missing_weeks, q.MISSING_WEEKS_SQL),
    (weekly.run_txns_by_year, q.TXNS_BY_YEAR_SQL),
    (weekly.run_region_month, q.REGION_MONTH_SQL),
    (weekly.run_platform_share, q.PLATFORM_SHARE_SQL),
    (weekly.run_platform_totals, q.PLATFORM_TOTALS_SQL),
    (weekly.run_demographic_share, q.DEMOGRAPHIC_SHARE_SQL),
    (weekly.run_contribution, q.CONTRIBUTION_SQL),
    (weekly.run_txn_size, q.TXN_SIZE_SQL),
    (weekly.run_impact, q.IMPACT_SQL),
    (weekly.run_impact_by_year, q.IMPACT_BY_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    check_against_sql(job(spark, sf_dir), duck, sql)


def test_parsing_and_bands(spark):
    rows = [("9/3/20", "R", "Retail", "C1", "New", 3, 10),
            ("09/03/95", "R", "Shopify", " null ", "New", 0, 0),
            ("28/12/20", "R", "Retail", "F4", "Guest", 200, 201),      # ISO week 53
            ("31/2/20", "R", "Retail", None, "Guest", 1, 1),           # no such day
            ("2020-03-09", "R", "Retail", "F2", "Guest", 1, 1)]        # wrong shape
    raw = spark.createDataFrame(rows, SCHEMAS["weekly_raw"])
    good, bad = weekly.split_clean(raw)
    got = {r.week_date: r for r in good.collect()}
    assert sorted(r.week_date for r in bad.collect()) == ["2020-03-09", "31/2/20"]
    r = got[dt.date(2020, 3, 9)]
    assert (r.age_band, r.demographic, r.avg_transaction) == ("Young Adults", "Couples",
                                                              Decimal("3.33"))
    r = got[dt.date(1995, 3, 9)]
    assert (r.segment, r.age_band, r.avg_transaction) == ("unknown", "unknown", None)
    r = got[dt.date(2020, 12, 28)]
    assert r.iso_week == 53 and r.avg_transaction == Decimal("1.01")
    weeks = {x.week_number for x in weekly.missing_weeks(good).collect()}
    assert 53 not in weeks and 11 not in weeks and 1 in weeks and len(weeks) == 50


def test_impact_baseline_week_counts_as_after(spark):
    rows = [("8/6/20", "R", "Retail", "C1", "New", 1, 5),
            ("15/6/20", "R", "Retail", "C1", "New", 1, 7),
            ("18/5/20", "R", "Retail", "C1", "New", 1, 11),     # exactly 4 weeks before
            ("13/7/20", "R", "Retail", "C1", "New", 1, 13)]     # 4 weeks after: outside
    raw = spark.createDataFrame(rows, SCHEMAS["weekly_raw"])
    got = {r.weeks: r for r in weekly.impact(raw).collect()}
    assert (got[4].sales_before, got[4].sales_after) == (16, 7)
    assert (got[12].sales_before, got[12].sales_after) == (16, 20)
