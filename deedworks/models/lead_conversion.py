"""Lead conversion prediction."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deedworks.functions.expressions import first_matching_label, start_of_day, project
from deedworks.models.linear import TRAINING_CUTOFF, hash_features, predict_logistic
from deedworks.reports.clients import BUDGET_BAND_EXPR
from deedworks.sources.tables import open_tables


def lead_conversion_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Score every lead using logistic regression on its source, interest, budget and missing-value indicators.

    Converted or lost leads go in the ``train`` set if created before ``cutoff`` and in the ``test`` set
    otherwise. All other leads are ``open``.
    """
    leads = project(
        open_tables(spark, data_dir)["leads"],
        "lead_id",
        label="CASE lead_status WHEN 'converted' THEN 1 WHEN 'closed_lost' THEN 0 END",
        subset=first_matching_label(
            {"open": "label IS NULL", "train": f"created_at < {start_of_day(cutoff)}"},
            "test",
        ),
        traits=hash_features(
            source="lead_source",
            interest="interest_type",
            budget=BUDGET_BAND_EXPR,
            **{
                f"lacks_{column}": f"{column} IS NULL"
                for column in ("budget_min", "email", "phone", "property_id")
            },
        ),
    )
    return project(
        predict_logistic(leads, "traits"),
        "lead_id",
        "subset",
        "label",
        probability="prediction",
    )
