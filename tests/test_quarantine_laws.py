"""Cleaning jobs lose no rows: clean plus quarantined rows account for the whole input."""

import os

from bizlens.plans import click, delivery, interest, retail, weekly
from bizlens.sources import read_table
from tests.conftest import data_root


def _dirs():
    return [os.path.join(data_root(), "sf0.01"), os.path.join(data_root(), "odd")]


def test_event_ingest_law(spark):
    for d in _dirs():
        usable = click.run_events_clean(spark, d).count()
        quarantined = spark.table("click_events_quarantine").count()
        assert usable + quarantined == read_table(spark, d, "page_events").distinct().count()


def test_trip_cleaning_law(spark):
    for d in _dirs():
        clean = delivery.run_clean_trips(spark, d).count()
        quarantined = spark.table("courier_trips_quarantine").count()
        assert clean + quarantined == read_table(spark, d, "courier_trips").distinct().count()


def test_basket_ingest_law(spark):
    for d in _dirs():
        valid = retail.run_ingest_lines(spark, d).count()
        invalid = spark.table("basket_lines_quarantine").count()
        assert valid + invalid == read_table(spark, d, "basket_lines").count()


def test_weekly_and_interest_laws(spark):
    for d in _dirs():
        good = weekly.run_clean(spark, d).count()
        bad = spark.table("weekly_quarantine").count()
        assert good + bad == read_table(spark, d, "weekly_raw").count()
        clean = interest.run_clean(spark, d).count()
        counts = spark.table("interest_clean_counts").collect()[0]
        quarantined = spark.table("interest_quarantine").count()
        assert counts.n_rows_before == read_table(spark, d, "interest_raw").count()
        assert clean + quarantined == counts.n_rows_after
