"""Tests that approximate aggregates stay within their error bounds and that models generalize to holdout data."""

from bisect import bisect_left, bisect_right
from datetime import date
from statistics import median

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from deedworks.models.lead_conversion import lead_conversion_model
from deedworks.models.sale_price import sale_price_model
from deedworks.models.tenant_risk import tenant_risk_model, with_payment_history
from deedworks.plain_sql import expand_sql
from deedworks.reports.offices import approx_office_reach
from deedworks.reports.pricing import approx_price_quantiles
from tests.support import create_frame, collect_sorted, run_sql, write_tables


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_office_reach_is_within_tolerance(spark, data_dir):
    _, exact = run_sql(
        """SELECT office_id, year(scheduled_datetime) AS year, count(*), count(DISTINCT client_id)
        FROM appointments JOIN employees ON agent_id = employee_id GROUP BY CUBE (office_id, year)""",
        data_dir,
    )
    estimates = collect_sorted(approx_office_reach(spark, data_dir))
    assert estimates == [
        (*exact_fields, pytest.approx(client_count, rel=0.03, abs=1))
        for *exact_fields, client_count in exact
    ]


def test_approx_price_quantiles_are_within_rank_error(spark, data_dir):
    query = """
        SELECT state, type_name, list(paid ORDER BY paid) FROM ${sales_of_homes}
        WHERE status = 'completed' AND paid > 0 GROUP BY ALL"""
    exact = run_sql(expand_sql(query), data_dir)[1]
    for estimate, (*group_key, prices) in zip(
        collect_sorted(approx_price_quantiles(spark, data_dir)), exact, strict=True
    ):
        assert estimate[:3] == (*group_key, len(prices))
        for quantile, approx_price in zip((0.1, 0.5, 0.9), estimate[3:], strict=True):
            ranks = [
                rank for rank, price in enumerate(prices, 1) if price == approx_price
            ]
            assert (
                min(abs(rank - quantile * len(prices)) for rank in ranks)
                <= 1 + len(prices) / 1000
            )


@pytest.fixture(params=["sample_dir", "large_dir"])
def training_dir(request):
    return request.getfixturevalue(request.param)


def holdout_auc(predictions) -> float:
    """Return the test-set ROC AUC: the fraction of positive/negative pairs ranked correctly, with ties counting half."""
    positives, negatives = (
        sorted(
            row.probability
            for row in predictions
            if row.subset == "test" and row.label == label
        )
        for label in (1, 0)
    )
    u_statistic = (
        sum(
            bisect_left(negatives, score) + bisect_right(negatives, score)
            for score in positives
        )
        / 2
    )
    return u_statistic / (len(positives) * len(negatives))


@pytest.mark.parametrize(
    ("model", "at_least"), [(lead_conversion_model, 0.68), (tenant_risk_model, 0.64)]
)
def test_classifiers_meet_minimum_holdout_auc(spark, training_dir, model, at_least):
    assert holdout_auc(model(spark, training_dir).collect()) >= at_least


def test_price_model_beats_median_baseline_on_holdout(spark, training_dir):
    predictions = sale_price_model(spark, training_dir).collect()
    baseline = median(
        float(row.actual_price) for row in predictions if row.subset == "train"
    )
    holdout = [row for row in predictions if row.subset == "test"]
    model_error = median(
        abs(row.predicted_price / float(row.actual_price) - 1) for row in holdout
    )
    assert model_error <= 0.7 * median(
        abs(baseline / float(row.actual_price) - 1) for row in holdout
    )


@pytest.mark.parametrize(
    ("model", "scored_rows", "plausible"),
    [
        (
            lead_conversion_model,
            "SELECT lead_id FROM leads",
            "probability BETWEEN 0 AND 1",
        ),
        (
            sale_price_model,
            "SELECT property_id FROM listings",
            "predicted_price BETWEEN 1e-9 AND 1e15",
        ),
        (
            tenant_risk_model,
            """SELECT payment_id FROM lease_payments JOIN leases USING (lease_id)
            WHERE payment_type = 'rent' AND status IN ('failed', 'completed')""",
            "probability BETWEEN 0 AND 1",
        ),
    ],
    ids=["leads", "prices", "tenants"],
)
def test_scores_every_row_with_edge_case_or_missing_training_data(
    spark, awkward_dir, tmp_path, model, scored_rows, plausible
):
    no_training_dir = write_tables(
        tmp_path,
        leads=[{}],
        listings=[{}],
        leases=[{}],
        lease_payments=[{"status": "failed"}],
    )
    for input_dir in (awkward_dir, no_training_dir):
        scored_df = model(spark, input_dir)
        assert (
            collect_sorted(scored_df.filter(plausible), scored_df.columns[0])
            == run_sql(scored_rows, input_dir)[1]
        )


def test_holdout_labels_do_not_leak_into_lead_scores(spark, tiny_dir, tmp_path):
    leads = pq.read_table(f"{tiny_dir}/leads.parquet")
    relabeled = [
        (
            lead
            if lead["created_at"] and lead["created_at"].year < 2025
            else lead | {"lead_status": "converted"}
        )
        for lead in leads.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(relabeled, leads.schema), tmp_path / "leads.parquet"
    )
    before, after = (
        dict(
            collect_sorted(
                lead_conversion_model(spark, input_dir), "lead_id", "probability"
            )
        )
        for input_dir in (tiny_dir, tmp_path)
    )
    assert after == pytest.approx(before)


@pytest.mark.parametrize("common_amenities", [1500, 5000])
def test_rare_amenity_affects_price_despite_high_cardinality(
    spark, tmp_path, common_amenities
):
    def make_listing(index, *extra_amenities):
        amenities = [
            f"amenity {(index * 37 + step * step) % common_amenities}"
            for step in range(30)
        ]
        return {
            "features": [
                {"feature_name": name} for name in (*amenities, *extra_amenities)
            ]
        }

    sold_listings = [
        make_listing(index, *["Helipad"] * (index < 5)) for index in range(2000)
    ]
    sales = [
        {
            "property_id": property_id,
            "status": "completed",
            "closing_date": date(2024, 1, 1),
            "transaction_amount": price,
        }
        for property_id, price in enumerate([400_000] * 5 + [100_000] * 1995, 1)
    ]
    data_dir = write_tables(
        tmp_path,
        listings=[*sold_listings, make_listing(7000), make_listing(7000, "Helipad")],
        deals=sales,
    )
    (_, base_price), (_, helipad_price) = collect_sorted(
        sale_price_model(spark, data_dir), "property_id", "predicted_price"
    )[-2:]
    assert helipad_price > 1.1 * base_price


def test_payment_history_uses_only_prior_days(spark):
    days_and_labels = [(1, 1), (1, 0), (2, 1), (3, 0)]
    payments = [
        (index, 7, date(2024, 1, day), label)
        for index, (day, label) in enumerate(days_and_labels)
    ]
    history_df = with_payment_history(
        create_frame(
            spark, payments, "id int, renter_id int, payment_date date, label int"
        )
    )
    assert collect_sorted(history_df, "id", "failed", "paid") == [
        (0, 0, 0),
        (1, 0, 0),
        (2, 1, 1),
        (3, 2, 1),
    ]
