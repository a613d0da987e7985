"""Least squares from sufficient statistics: Spark aggregates the data, and only the small Gram matrix is collected."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Eigenvalue threshold below which unit-norm columns are treated as linearly dependent.
DEPENDENCE_TOLERANCE = 1e-11


def compute_gram_matrices(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> dict[tuple, np.ndarray]:
    """Compute the Gram matrix of a leading intercept term and `columns` for each group.

    Results are collected to the driver, so the number of groups should be small.
    """
    terms = ["1D", *[f"double({name})" for name in columns]]
    sums_sql = ", ".join(
        f"sum({left} * {right})"
        for left, right in combinations_with_replacement(terms, 2)
    )
    matrices = {}
    for *key, values in df.groupBy(*by).agg(expr(f"array({sums_sql})")).collect():
        upper = np.zeros((len(terms), len(terms)))
        upper[np.triu_indices(len(terms))] = [value or 0.0 for value in values]
        matrices[tuple(key)] = upper + np.triu(upper, 1).T
    return matrices


def has_full_rank(gram: np.ndarray) -> bool:
    """Return whether the columns underlying a Gram matrix are linearly independent."""
    norms = np.sqrt(np.diag(gram))
    return bool(
        norms.all()
        and np.linalg.eigvalsh(gram / np.outer(norms, norms))[0] > DEPENDENCE_TOLERANCE
    )


def ridge_coefficients(
    gram: np.ndarray, target_count: int, penalty: float
) -> np.ndarray:
    """Fit a ridge regression of the last `target_count` columns on the others.

    Returns one row of coefficients per term, starting with the unpenalised intercept.
    """
    term_count = len(gram) - target_count
    penalty_matrix = np.diag([0.0, *[penalty] * (term_count - 1)])
    return np.linalg.lstsq(
        gram[:term_count, :term_count] + penalty_matrix, gram[:term_count, term_count:]
    )[0]


def solve_singular(
    gram: np.ndarray, moments: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Return one solution of rank-deficient normal equations, using `scales` to normalize each term."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(scales, scales))
    basis = eigenvectors[:, eigenvalues > DEPENDENCE_TOLERANCE]
    return (
        basis
        @ (
            basis.T
            @ (moments / scales)
            / eigenvalues[eigenvalues > DEPENDENCE_TOLERANCE]
        )
        / scales
    )
