"""Predict the probability that a tenant's next rent payment fails."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deedworks.functions.expressions import literal, to_aliased_columns, project
from deedworks.models.linear import TRAINING_CUTOFF, hash_features, predict_logistic
from deedworks.sources.tables import open_tables


def with_payment_history(payments: DataFrame) -> DataFrame:
    """Add counts of the renter's ``failed`` and ``paid`` payments on strictly earlier days.

    The window runs over one row per renter and day, so its partition stays small even for a renter with many leases.
    """
    daily_keys = ["renter_id", "payment_date"]
    daily_counts = payments.groupBy(*daily_keys).agg(
        *to_aliased_columns(failed="sum(label)", paid="sum(1 - label)")
    )
    prior_days_window = "PARTITION BY renter_id ORDER BY payment_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    running_counts = {
        outcome: f"coalesce(sum({outcome}) OVER ({prior_days_window}), 0)"
        for outcome in ("failed", "paid")
    }
    return payments.join(
        project(daily_counts, *daily_keys, **running_counts), daily_keys
    )


def tenant_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Score every settled rent payment by logistic regression on its method and the renter's payment history.

    Payments before ``cutoff`` are the ``train`` set. A payment's own outcome and later payments are never features.
    """
    tables = open_tables(spark, data_dir)
    settled = tables["lease_payments"].filter(
        "payment_type = 'rent' AND status IN ('failed', 'completed')"
    )
    payments = project(
        settled.join(tables["leases"].select("lease_id", "renter_id"), "lease_id"),
        "payment_id",
        "renter_id",
        "payment_date",
        "payment_method",
        subset=f"IF(payment_date < {literal(cutoff)}, 'train', 'test')",
        label="int(status = 'failed')",
    )
    # A weighted difference of these two features is the log odds of the renter's smoothed failure rate.
    history_features = ["ln(failed + 1)", "ln(paid + 4)"]
    scored = predict_logistic(
        with_payment_history(payments),
        hash_features(method="payment_method"),
        history_features,
    )
    return project(
        scored, "payment_id", "renter_id", "subset", "label", probability="prediction"
    )
