"""Published tables and reports."""

from datetime import date

import pytest

from deedworks.catalog import JOBS
from deedworks.concurrency import map_concurrently
from deedworks.plain_sql import expand_sql, load_plain_sql
from deedworks.plans.publish import (
    CLIENT_REPORTS,
    MANAGEMENT_REPORTS,
    publish_normalized_store,
    read_published_reports,
    refresh_reports,
)
from deedworks.reports.clients import lead_funnel_by_source
from deedworks.reports.rentals import lease_term_profile
from tests.support import assert_matches_sql, collect_sorted


@pytest.fixture(scope="module")
def published_dir(spark, tiny_dir, awkward_dir, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("published"))
    publish_normalized_store(spark, tiny_dir, target)
    counts = publish_normalized_store(spark, awkward_dir, target, view_prefix="flat_")
    assert_matches_sql(counts, load_plain_sql("publish_normalized_store"), awkward_dir)
    return target


@pytest.mark.usefixtures("published_dir")
def test_published_tables_are_readable_by_name(spark, awkward_dir):
    roles = """
        SELECT client_id, role_type, bool_or(is_active IS TRUE) AS is_active
        FROM ${role_entries} WHERE role_type IS NOT NULL GROUP BY ALL"""
    result = spark.sql("SELECT client_id, role_type, is_active FROM flat_client_roles")
    assert_matches_sql(result, expand_sql(roles), awkward_dir)


def test_reports_run_on_a_store_as_they_do_on_exports(
    spark, published_dir, awkward_dir
):
    named_features = f"SELECT * FROM ({load_plain_sql('feature_entries')}) WHERE feature_name IS NOT NULL"

    def compare(name):
        statement = load_plain_sql(name, feature_entries=named_features)
        assert_matches_sql(JOBS[name](spark, published_dir), statement, awkward_dir)

    map_concurrently(
        spark,
        compare,
        [report.__name__ for report in CLIENT_REPORTS + MANAGEMENT_REPORTS],
    )


def test_a_refresh_replaces_its_own_date_and_keeps_the_others(
    spark, tiny_dir, sample_dir, tmp_path
):
    target = str(tmp_path)
    today = date(2025, 10, 1)
    far_future = date(2040, 1, 1)
    reports = [lead_funnel_by_source, lease_term_profile]
    refresh_reports(spark, tiny_dir, reports, target, today)
    future_counts = refresh_reports(spark, sample_dir, reports, target, far_future)
    refresh_reports(spark, sample_dir, reports[:1], target, today)

    current = read_published_reports(spark, target, today)
    assert collect_sorted(current["lead_funnel_by_source"]) == collect_sorted(
        lead_funnel_by_source(spark, sample_dir)
    )
    assert collect_sorted(current["lease_term_profile"]) == collect_sorted(
        lease_term_profile(spark, tiny_dir)
    )
    assert collect_sorted(future_counts) == [
        ("lead_funnel_by_source", far_future, 0),
        ("lease_term_profile", far_future, 3),
    ]
    assert (
        "conversion_rate_pct"
        in read_published_reports(spark, target, far_future)[
            "lead_funnel_by_source"
        ].columns
    )
