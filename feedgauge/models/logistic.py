"""Logistic regression for the scoring models, fitted with Spark ML and applied as a column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.numbers import total
from feedgauge.workspace import checkpoint_dataframe


def fit_probability(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    penalty: float = 0.001,
) -> Column:
    """Fit the boolean ``label_col`` on non-null ``feature_cols`` and return the probability expression.

    Identical examples are aggregated into one weighted row, so low-cardinality features keep the training
    set small regardless of input size. If either class is missing, no model is fitted and the
    smoothed positive rate is returned.
    """
    grouped = examples.groupBy(*feature_cols, label_col).agg(
        F.count("*").alias("weight")
    )
    grouped = checkpoint_dataframe(grouped)
    positive_count, row_count = (
        count or 0
        for count in grouped.agg(
            total("weight", F.col(label_col)), F.sum("weight")
        ).first()
    )
    if positive_count in (0, row_count):
        return F.lit((positive_count + 1) / (row_count + 2))

    vector = array_to_vector(
        F.array(*(F.col(name).cast("double") for name in feature_cols))
    )
    train_df = grouped.select(
        vector.alias("features"),
        F.col(label_col).cast("double").alias("label"),
        "weight",
    )
    model = LogisticRegression(weightCol="weight", regParam=penalty).fit(train_df)
    terms = (
        float(coef) * F.col(name)
        for name, coef in zip(feature_cols, model.coefficients.toArray())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
