"""Linear models shared by all prediction jobs.

Both predict functions fit ``label`` on the rows whose ``subset`` is ``train`` and add a ``prediction`` to every
row. Their inputs are ``hashed_features``, an array of the row's hashed categorical features, and
``numeric_features`` of roughly unit scale. Features unseen in training and null numeric values contribute zero.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.ml import Model, Pipeline, Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedworks.functions.expressions import extend, project
from deedworks.sources.scratch import checkpoint_with

TRAINING_CUTOFF = date(2025, 1, 1)

# Every categorical feature is hashed to one of this many coefficients, bounding model size regardless of cardinality.
NUM_HASHED_FEATURES = 2**16
# The ridge penalty, expressed as an equivalent number of training rows.
PRIOR_ROWS = 4.0


def hash_feature(name: str, value: str) -> str:
    """Return SQL for the hash index of feature ``name`` with this value. Null is treated as its own category."""
    return f"int(pmod(xxhash64('{name}', string({value})), {NUM_HASHED_FEATURES}))"


def hash_features(**values: str) -> str:
    """Return SQL for an array with one ``hash_feature`` index per keyword argument."""
    return f"array({', '.join(hash_feature(name, value) for name, value in values.items())})"


def _with_score(
    df: DataFrame,
    hashed_features: str,
    vocabulary: list[str],
    numeric_features: Iterable[str],
    model: Model,
) -> DataFrame:
    """Add the model's linear ``_score`` as a SQL expression, so that executors need neither vectors nor the model."""
    weights = model.coefficients.toArray().tolist()
    weights_by_index = dict(zip(map(int, vocabulary), weights, strict=False))
    terms = [
        f"{model.intercept}D",
        f"aggregate(array_distinct({hashed_features}), 0D, (score, slot) -> score + _weights[slot])",
        *(
            f"{weight}D * {feature}"
            for weight, feature in zip(
                weights[len(vocabulary) :], numeric_features, strict=True
            )
        ),
    ]
    # A scalar subquery keeps the weights out of the plan's expressions, which Spark would copy and print many times.
    weights_csv = F.lit(
        ",".join(
            str(weights_by_index.get(index, 0)) for index in range(NUM_HASHED_FEATURES)
        )
    )
    weights_df = df.sparkSession.range(1, numPartitions=1).agg(
        F.split(F.max(weights_csv), ",").cast("array<double>")
    )
    return project(
        df.withColumn("_weights", weights_df.scalar()),
        "* EXCEPT (_weights)",
        _score=" + ".join(terms),
    )


def _predict(
    df: DataFrame,
    hashed_features: str,
    numeric_features: Sequence[str],
    estimator: Predictor,
    prediction_expr: str,
) -> DataFrame:
    numeric_cols = {
        f"number_{index}": f"coalesce(CAST({feature} AS DOUBLE), 0)"
        for index, feature in enumerate(numeric_features)
    }
    examples = project(
        df.filter("subset = 'train'"),
        "label",
        words=f"CAST({hashed_features} AS ARRAY<STRING>)",
        **numeric_cols,
    )
    # Deduplicate examples into weighted rows, so each training iteration scans only distinct examples.
    train_df, label_stats = checkpoint_with(
        examples.groupBy(*examples.columns).count(),
        rows="sum(count)",
        lowest="min(label)",
        highest="max(label)",
        spread="sqrt(abs(sum(count * label * label) / sum(count) - pow(sum(count * label) / sum(count), 2)))",
    )
    if label_stats["lowest"] == label_stats["highest"]:
        # With a constant label or no training rows there is nothing to fit, so predict a constant.
        return extend(
            df,
            prediction=f"double({label_stats['lowest'] if label_stats['rows'] else 0.5})",
        )

    # Spark divides the penalty of a linear regression by the standard deviation of its labels.
    penalty = (
        PRIOR_ROWS
        / label_stats["rows"]
        * (label_stats["spread"] if isinstance(estimator, LinearRegression) else 1)
    )
    stages = [
        CountVectorizer(
            inputCol="words",
            outputCol="traits",
            vocabSize=NUM_HASHED_FEATURES,
            binary=True,
        ),
        VectorAssembler(inputCols=["traits", *numeric_cols], outputCol="features"),
        estimator.setParams(weightCol="count", regParam=penalty),
    ]
    vectorizer, _, model = Pipeline(stages=stages).fit(train_df).stages
    scored = _with_score(
        df, hashed_features, vectorizer.vocabulary, numeric_cols.values(), model
    )
    return project(scored, "* EXCEPT (_score)", prediction=prediction_expr)


def predict_logistic(
    df: DataFrame, hashed_features: str, numeric_features: Sequence[str] = ()
) -> DataFrame:
    """Predict the probability that ``label`` is 1 using logistic regression."""
    return _predict(
        df,
        hashed_features,
        numeric_features,
        LogisticRegression(tol=1e-4),
        "1 / (1 + exp(-_score))",
    )


def predict_ridge(
    df: DataFrame, hashed_features: str, numeric_features: Sequence[str] = ()
) -> DataFrame:
    """Predict ``label`` using ridge regression. Fitting takes a single pass with up to 4096 features in use."""
    return _predict(
        df,
        hashed_features,
        numeric_features,
        LinearRegression(standardization=False),
        "_score",
    )
