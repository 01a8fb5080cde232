"""Ordinary least squares over any number of rows, from one aggregation."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _solve(matrix: list[list[int]]) -> list[list[Fraction]] | None:
    """Exact inverse of a square matrix of integers, or None where there is none."""
    size = len(matrix)
    rows = [[Fraction(v) for v in row] + [Fraction(i == j) for j in range(size)]
            for i, row in enumerate(matrix)]
    for i in range(size):
        pivot = next((r for r in range(i, size) if rows[r][i]), None)
        if pivot is None:
            return None
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [v / rows[i][i] for v in rows[i]]
        for r in range(size):
            if r != i and rows[r][i]:
                rows[r] = [v - rows[r][i] * w for v, w in zip(rows[r], rows[i])]
    return [row[size:] for row in rows]


def least_squares(df: DataFrame, terms: Sequence[str], outcome: str, scale: int = 1) -> DataFrame:
    """Fit ``outcome / scale`` by a sum of terms: term, coefficient, std_error and n_rows.

    Terms and outcome are whole numbers without nulls. The sums of their products are exact
    and small in number, so they meet on the driver, where the equations are solved in
    fractions: dependent terms are recognised with certainty, and neither the order of rows nor
    their number costs precision. Standard errors are the classical ones. Both figures
    are null when terms depend on each other or there are no more rows than terms.
    """
    columns = [*terms, outcome]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    value = {c: F.col(c).cast("decimal(19,0)") for c in columns}
    sums = df.agg(F.count(F.lit(1)), *[
        F.sum((value[columns[i]] * value[columns[j]]).cast("decimal(38,0)")) for i, j in pairs]).first()
    n, products = sums[0], {}
    for (i, j), total in zip(pairs, sums[1:]):
        products[i, j] = products[j, i] = int(total or 0)
    size = len(terms)
    inverse = _solve([[products[i, j] for j in range(size)] for i in range(size)]) if n > size else None
    rows: list[tuple] = [(term, None, None, n) for term in terms]
    if inverse is not None:
        fitted = [sum(inverse[i][j] * products[j, size] for j in range(size)) for i in range(size)]
        left = products[size, size] - sum(fitted[i] * products[i, size] for i in range(size))
        rows = [(term, float(fitted[i] / scale), math.sqrt(left * inverse[i][i] / (n - size)) / scale, n)
                for i, term in enumerate(terms)]
    return df.sparkSession.createDataFrame(rows, "term string, coefficient double, std_error double, n_rows long")
