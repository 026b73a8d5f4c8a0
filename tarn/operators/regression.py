"""Linear models that are fitted in one pass and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit

# A small ridge penalty keeps the normal equations solvable when there are fewer examples than features.
_RIDGE_PENALTY = 1e-4


def fit_linear(df: DataFrame, features: Sequence[Column], label: Column) -> Column:
    """Fit ``label`` by least squares and return the prediction expression, or zero if ``df`` is empty.

    Features and label must not be null. ``df`` is read more than once, so it should be checkpointed.
    """
    if df.isEmpty():
        return lit(0.0)
    training_df = df.select(
        array_to_vector(array(*features)).alias("features"), label.alias("label")
    )
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(training_df)
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients.toArray(), features)
    )
    return sum(terms, lit(model.intercept))
