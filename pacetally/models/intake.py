"""Least-squares regression on integer columns, solved exactly."""

import json
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pacetally.operators.skew import with_task_group

Matrix = list[list[Fraction]]


def fit_least_squares(
    df: DataFrame, target: str, predictors: Sequence[str]
) -> DataFrame:
    """Fit ordinary least squares with an intercept and return ``(term, coefficient, rows, r_squared)``.

    Rows with a null target or predictor are dropped. If the solution is not unique, coefficients and ``r_squared`` are
    null, whereas Spark ML would silently pick one solution. The Gram matrix is computed in one pass, and the normal
    equations are solved in rational arithmetic to distinguish collinearity from rounding error.
    """
    gram = _compute_gram_matrix(
        df.dropna(subset=[target, *predictors]), [*predictors, target]
    )
    row_count = gram[0][0]
    sum_y = gram[0][-1]
    sum_yy = gram[-1][-1]
    terms = ["intercept", *predictors]
    solution = _solve_normal_equations(gram[:-1])
    r_squared = None
    if solution is not None and (ss_total := sum_yy - sum_y * sum_y / row_count):
        ss_residual = sum_yy - sum(
            weight * row[-1] for weight, row in zip(solution, gram[:-1], strict=True)
        )
        r_squared = float(1 - ss_residual / ss_total)
    coefficients = (
        [None] * len(terms)
        if solution is None
        else [float(weight) for weight in solution]
    )
    fit = df.sparkSession.createDataFrame(
        pa.table({"term": terms, "coefficient": pa.array(coefficients, "double")})
    )
    return fit.withColumns(
        {
            "rows": lit(int(row_count)).cast("bigint"),
            "r_squared": lit(r_squared).cast("double"),
        }
    )


def _compute_gram_matrix(df: DataFrame, columns: Sequence[str]) -> Matrix:
    """Compute the exact Gram matrix of ``columns``, with a leading intercept column, using two-stage aggregation.

    The sums can overflow 64 bits, and Spark's decimal arithmetic is many times slower than a matrix product per batch.
    """
    dim = len(columns) + 1

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim, dim), dtype=object)
        for batch in batches:
            values = np.column_stack(
                [np.ones(len(batch), dtype=np.int64), *batch.columns]
            )
            if len(batch) * max(int(values.max()), -int(values.min())) ** 2 >= 2**63:
                values = values.astype(object)
            gram += (values.T @ values).astype(object)
        yield pa.record_batch({"sums": [json.dumps(gram.tolist())]})

    def merge_partials(partials: pa.Table) -> pa.Table:
        matrices = (
            np.array(json.loads(gram_json), dtype=object)
            for gram_json in partials["sums"].to_pylist()
        )
        return pa.table(
            {
                "sums": [
                    json.dumps(
                        sum(matrices, np.zeros((dim, dim), dtype=object)).tolist()
                    )
                ]
            }
        )

    partial_sums = with_task_group(
        df.select(*columns).mapInArrow(aggregate_partition, "sums string")
    )
    total = merge_partials(
        partial_sums.groupBy("task_group")
        .applyInArrow(merge_partials, "sums string")
        .toArrow()
    )
    return [
        [Fraction(value) for value in row]
        for row in json.loads(total["sums"][0].as_py())
    ]


def _solve_normal_equations(matrix: Matrix) -> list[Fraction] | None:
    """Solve the augmented ``matrix`` by Gauss-Jordan elimination; return ``None`` if the solution is not unique.

    The coefficient matrix is positive semi-definite, so a zero pivot always means that it is singular.
    """
    for column in range(len(matrix)):
        if not matrix[column][column]:
            return None
        pivot_row = [value / matrix[column][column] for value in matrix[column]]
        matrix = [
            [x - row[column] * y for x, y in zip(row, pivot_row, strict=True)]
            for row in matrix
        ]
        matrix[column] = pivot_row
    return [row[-1] for row in matrix]
