"""Logistic regression by Newton's method, estimating event probability regardless of duration."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from garrigue.functions.expressions import literal
from garrigue.survival.blocks import Block, Sums, TrainingBlocks
from garrigue.survival.scaling import FeatureScale


def fit_logistic_regression(
    df: DataFrame,
    scales: Sequence[FeatureScale],
    l2_penalty: float = 1.0,
    max_iter: int = 100,
) -> str:
    """Fit the model and return the probability of ``has_event`` as a SQL expression.

    The L2 penalty keeps the weights finite when the classes are linearly separable.
    """
    weights = np.zeros(1 + len(scales))
    with TrainingBlocks(
        df.selectExpr("*", "0 AS no_wait"), scales, "no_wait"
    ) as blocks:
        for _ in range(max_iter if blocks.at_risk.any() else 0):
            gradient, hessian = blocks.sum(
                partial(_compute_gradient_and_hessian, weights)
            )
            regularized_hessian = hessian + l2_penalty * np.eye(len(weights))
            step = np.linalg.solve(regularized_hessian, gradient - l2_penalty * weights)
            # Damp the update, since a full Newton step can overshoot far from the optimum.
            weights = weights + step / max(np.abs(step).max(), 1)
            if np.abs(step).max() < 1e-10:
                break
    # Round for reproducibility: the last digits depend on the order in which blocks are summed.
    terms = zip(weights.round(8), ["1", *(scale.scaled() for scale in scales)])
    return f"1 / (1 + exp(-({' + '.join(f'{literal(weight)} * {x}' for weight, x in terms)})))"


def _compute_gradient_and_hessian(weights: np.ndarray, block: Block) -> Sums:
    x = np.vstack([np.ones(len(block["event"])), block["x"]])
    probability = (1 + np.tanh(weights @ x / 2)) / 2
    return (
        x @ (block["event"] - probability),
        (x * probability * (1 - probability)) @ x.T,
    )
