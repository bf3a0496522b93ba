"""Single-pass cross-validation of the linear model's regularization parameters.

Sums and sums of products are sufficient statistics for fitting an elastic net and computing its
held-out squared error. Spark aggregates them once per fold and category. Each hyperparameter
combination is then fitted and scored from a small *Gram matrix*, without rescanning the data. The
matrix's rows and columns are ordered: intercept, numeric features, category rank, label.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from waypost.operators.features import DEFAULT_SEED, with_random_draw
from waypost.operators.ranking import rank_by_frequency
from waypost.operators.regression import LINEAR_SETTINGS
from waypost.sources.scratch import Workspace, materialize

# Treat variance below this fraction of the mean square as rounding error in a constant feature.
_CONSTANT_TOLERANCE = 1e-12


class TrialResult(NamedTuple):
    """A hyperparameter combination and its cross-validation error.

    Results sort best first: by ``mean_rmse``, then ``penalty``, then ``mix`` (the L1 ratio).
    """

    mean_rmse: float
    penalty: float
    mix: float
    n_rows: int


def cross_validate_linear(
    df: DataFrame,
    label_col: str,
    numeric_cols: Sequence[str],
    category_col: str,
    penalties: Sequence[float],
    l1_ratios: Sequence[float],
    n_folds: int = 3,
    seed: int = DEFAULT_SEED,
) -> list[TrialResult]:
    """Evaluate the ``fit_linear`` model for each penalty and L1 ratio on the same random folds.

    Category ranks and standard deviations are computed from the training folds only. Held-out rows
    with a category unseen in training are skipped.
    """
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, not {n_folds}")
    variables = [*numeric_cols, label_col]
    complete_df = df.select(*variables, category_col).dropna()
    reference_row = complete_df.select(*variables).first()
    if reference_row is None:
        raise ValueError("there are no complete rows to cross-validate on")
    with Workspace():
        sums_df = _sums_of_products(
            assign_folds(complete_df, n_folds, seed),
            reference_row,
            ["fold", category_col],
        )
        splits = _gram_matrices(
            materialize(sums_df), len(variables), category_col, n_folds
        )

    # Each row appears in the training set of all but one split.
    n_rows = round(sum(train[0, 0] for train, _ in splits) / (n_folds - 1))
    trials = []
    for penalty, l1_ratio in product(penalties, l1_ratios):
        fold_rmses = [
            _rmse(_fit_elastic_net(train, penalty, l1_ratio), test)
            for train, test in splits
        ]
        trials.append(
            TrialResult(
                float(np.mean(fold_rmses)), float(penalty), float(l1_ratio), n_rows
            )
        )
    return trials


def assign_folds(df: DataFrame, n_folds: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Assign each row to a random ``fold``, independent of row order and partitioning."""
    return (
        with_random_draw(df, seed)
        .withColumn("fold", (col("draw") * n_folds).cast("int"))
        .drop("draw")
    )


def _sums_of_products(
    rows: DataFrame, reference_row: Row, by: Sequence[str]
) -> DataFrame:
    """Compute ``s_i_j``, the sum of the product of terms i and j, for each group.

    Term 0 is the constant 1, followed by the columns of `reference_row`.
    """
    # Shift by a reference row to avoid losing precision on large values such as epoch seconds.
    terms = [
        lit(1.0),
        *(col(name) - float(value) for name, value in reference_row.asDict().items()),
    ]
    pairs = combinations_with_replacement(range(len(terms)), 2)
    sums = [F.sum(terms[i] * terms[j]).alias(f"s_{i}_{j}") for i, j in pairs]
    return rows.groupBy(*by).agg(*sums)


def _gram_matrices(
    sums_df: DataFrame, n_variables: int, category_col: str, n_folds: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the (train, test) Gram matrices for each held-out fold."""
    splits_df = sums_df.withColumn(
        "held_out", explode(lit(list(range(n_folds))))
    ).withColumn("is_test", col("fold") == col("held_out"))
    train_counts_df = (
        splits_df.filter("NOT is_test")
        .groupBy("held_out", category_col)
        .agg(F.sum("s_0_0").alias("n"))
    )
    ranks_df = rank_by_frequency(train_counts_df, category_col, "n", ["held_out"])

    # Rank is constant within a category, so its products are those of term 0 scaled by the rank.
    terms = [(term, "1") for term in range(n_variables + 1)]
    terms.insert(-1, (0, "rank"))
    cell_exprs = ", ".join(
        f"s_{min(i, j)}_{max(i, j)} * {left} * {right}"
        for (i, left), (j, right) in product(terms, repeat=2)
    )
    totals_df = (
        splits_df.join(ranks_df, ["held_out", category_col])
        .selectExpr(
            "held_out", "is_test", f"posexplode(array({cell_exprs})) AS (cell, value)"
        )
        .groupBy("held_out", "is_test", "cell")
        .sum("value")
    )
    values = [total for *_, total in sorted(totals_df.collect())]
    shape = (n_folds, 2, len(terms), len(terms))
    if len(values) < np.prod(shape):
        raise ValueError(f"too few rows to train and score on each of {n_folds} folds")
    return [(train, test) for train, test in np.reshape(values, shape)]


def _fit_elastic_net(gram: np.ndarray, penalty: float, l1_ratio: float) -> np.ndarray:
    """Fit by coordinate descent (Friedman 2010) and return the intercept and unscaled weights."""
    n = gram[0, 0]
    means = gram[0, 1:] / n
    second_moments = gram[1:, 1:] / n
    covariance = second_moments - np.outer(means, means)
    *feature_varies, label_varies = np.diag(covariance) > _CONSTANT_TOLERANCE * np.diag(
        second_moments
    )

    weights = np.zeros(len(feature_varies))
    if label_varies:
        l1_penalty = penalty * l1_ratio
        l2_penalty = penalty * (1 - l1_ratio) / np.sqrt(covariance[-1, -1])
        for _ in range(LINEAR_SETTINGS["maxIter"]):
            for j in np.flatnonzero(feature_varies):
                # The penalty applies to the weight of the feature scaled to unit sample variance.
                stddev = np.sqrt(covariance[j, j] * n / (n - 1))
                weights[j] = 0.0
                residual_cov = covariance[j, -1] - covariance[j, :-1] @ weights
                soft_thresholded = np.sign(residual_cov) * max(
                    abs(residual_cov) - l1_penalty * stddev, 0.0
                )
                weights[j] = soft_thresholded / (
                    covariance[j, j] + l2_penalty * stddev**2
                )
    return np.append(means[-1] - means[:-1] @ weights, weights)


def _rmse(coefficients: np.ndarray, gram: np.ndarray) -> float:
    residual_weights = np.append(coefficients, -1.0)
    return np.sqrt(max(residual_weights @ gram @ residual_weights / gram[0, 0], 0.0))
