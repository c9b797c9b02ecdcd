"""Optimisation and persistence helpers shared by the small models in this package."""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable
from dataclasses import asdict
from typing import TypeVar

import numpy as np
from pyspark.sql import SparkSession

from reelpulse.sources.files import SharedPath

Model = TypeVar("Model")


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Return the parameters after up to ``max_iter`` L-BFGS iterations. ``objective`` returns the loss and gradient."""
    params, history = initial_params, deque(maxlen=12)
    loss, gradient = objective(params)
    for _ in range(max_iter):
        direction = -_apply_inverse_hessian(gradient, history)
        for step_size in 0.5 ** np.arange(30):
            next_loss, next_gradient = objective(params + step_size * direction)
            if next_loss <= loss + 1e-4 * step_size * (gradient @ direction):
                break
        if not loss - next_loss > 1e-10 * max(abs(loss), 1):
            break
        step = step_size * direction
        gradient_delta = next_gradient - gradient
        if step @ gradient_delta > 1e-12:
            history.append((step, gradient_delta))
        params = params + step
        loss = next_loss
        gradient = next_gradient
    return params


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Save a model as a new JSON file on the cluster's storage."""
    SharedPath(spark, path).publish_text(json.dumps(asdict(model)))


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a ``model_class`` instance from a file written by ``save_model``."""
    return model_class(**json.loads(SharedPath(spark, path).read_text()))


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ result / (step @ gradient_delta))
        result -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    result *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        result += (alpha - gradient_delta @ result / (step @ gradient_delta)) * step
    return result
