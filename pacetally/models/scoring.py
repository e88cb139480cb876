"""Binary classification, shared by the robot and churn models."""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, exp, lit

from pacetally.session import cached

log = logging.getLogger(__name__)

REG_PARAM = 0.01
MIN_EXAMPLES_PER_CLASS = 3


def fit_probability(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column | None:
    """Fit a logistic regression and return its predicted probability as an expression over ``feature_cols``.

    ``label_col`` must be boolean, and features must not be null. If either class has too few examples, log a warning
    and return ``None``.
    """
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(examples)
    with cached(
        assembled.select("features", col(label_col).cast("double").alias("label"))
    ) as training:
        class_counts = training.agg(
            *(count_if(col("label") == value) for value in (0, 1))
        ).first()
        if min(class_counts) < MIN_EXAMPLES_PER_CLASS:
            log.warning(
                "%s has only %d false and %d true examples; scoring by a fixed rule",
                label_col,
                *class_counts
            )
            return None
        model = LogisticRegression(regParam=REG_PARAM, tol=1e-4).fit(training)
    weights = zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)
    margin = sum((col(name) * weight for name, weight in weights), lit(model.intercept))
    return 1 / (1 + exp(-margin))
