"""The report entry points and the streaming load against their SQL statements."""

from __future__ import annotations

from edrates.plans import reports
from edrates.plans.clean import CLEAN_DEMOGRAPHICS_SQL
from tests.compare import assert_same, duck


def test_model_tables_build(spark, sf0001):
    assert_same(reports.model_tables_build_job(spark, sf0001), duck(sf0001),
                reports.MODEL_TABLES_BUILD_SQL)


def test_descriptive_report(spark, sf0001):
    assert_same(reports.descriptive_report_job(spark, sf0001), duck(sf0001),
                reports.DESCRIPTIVE_REPORT_SQL)
