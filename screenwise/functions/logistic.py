"""Several logistic regressions over the same rows at once.

Models that are trained on different parts of the data, such as the folds of a
cross-validation, need the same scans.  So all of them take their Newton steps
together: one pass over the rows sums the gradient and curvature of each model,
and a few passes reach the exact optimum.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearModel:
    """Coefficients of the scaled features, and the intercept, in the log-odds."""

    coefficients: list[float]
    intercept: float


@dataclass(frozen=True)
class Training:
    """What one model is trained on: its parts of the data, the numbers' shifts and scales, and each class's weight."""

    parts: frozenset[int]
    shifts: np.ndarray
    scales: np.ndarray
    weights: tuple[float, float]


def _sums(training: Training, beta: np.ndarray, parts: np.ndarray, labels: np.ndarray, numbers: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Loss, gradient and curvature of a model over a batch of rows, in one array.

    Of the indicators only those that are 1 take part: what they add up to is counted by place.
    """
    own = np.isin(parts, list(training.parts))
    size, y, places = len(beta), labels[own], places[own].T
    x = np.column_stack([(numbers[own] - training.shifts) / training.scales, np.ones(len(y))])
    dense = [*range(x.shape[1] - 1), size - 1]
    score = (x * beta[dense]).sum(axis=1) + beta[places].sum(axis=0)
    weight = np.where(y == 1, training.weights[1], training.weights[0])
    chance = 1 / (1 + np.exp(-np.clip(score, -700, 700)))
    loss = (weight * np.logaddexp(0, np.where(y == 1, -score, score))).sum()
    slope, bend = weight * (chance - y), weight * chance * (1 - chance)

    gradient, curvature = np.zeros(size), np.zeros((size, size))
    gradient[dense] = np.einsum("ri,r->i", x, slope)
    bent = x * bend[:, None]
    curvature[np.ix_(dense, dense)] = np.einsum("ri,rj->ij", bent, x)
    for i, place in enumerate(places):
        gradient += np.bincount(place, slope, size)
        for at, column in zip(dense, bent.T, strict=True):
            crossed = np.bincount(place, column, size)
            curvature[at] += crossed
            curvature[:, at] += crossed
        curvature[np.diag_indices(size)] += np.bincount(place, bend, size)
        for other in places[:i]:
            crossed = np.bincount(place * size + other, bend, size * size).reshape(size, size)
            curvature += crossed + crossed.T
    return np.concatenate([[loss], gradient, curvature.ravel()])


def fit_together(
    rows: DataFrame, trainings: Sequence[Training], n_features: int, c: float = 1.0, tolerance: float = 1e-10, max_passes: int = 60
) -> list[LinearModel]:
    """The models that minimize half their squared coefficients plus ``c`` times their weighted log loss.

    ``rows`` have an int ``part``, an int ``label`` of 0 or 1, ``numbers``, an array of doubles with
    the first features, and ``places``, an array of ints that tells which of the other features are
    1; the rest are 0.  They are read once per pass, so they should be stored or cached.
    Intercepts are not penalized.
    """
    size = n_features + 1
    penalty = np.append(np.ones(size - 1), 0.0)
    betas, previous = np.zeros((len(trainings), size)), np.full(len(trainings), np.inf)
    steps, active = np.zeros_like(betas), list(range(len(trainings)))

    for _ in range(max_passes):
        now = {i: (trainings[i], betas[i].copy()) for i in active}

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = {i: np.zeros(1 + size + size * size) for i in now}
            for batch in batches:
                parts, labels = (batch.column(name).to_numpy() for name in ("part", "label"))
                if not len(parts):
                    continue
                numbers, places = (batch.column(name).flatten().to_numpy().reshape(len(parts), -1) for name in ("numbers", "places"))
                for i, (training, beta) in now.items():
                    totals[i] += _sums(training, beta, parts, labels, numbers, places.astype(np.int64))
            for i, total in totals.items():
                columns = [pa.array(np.full(len(total), i), pa.int32()), pa.array(np.arange(len(total)), pa.int32()), pa.array(total)]
                yield pa.RecordBatch.from_arrays(columns, ["model", "place", "value"])

        totals = np.zeros((len(trainings), 1 + size + size * size))
        summed = rows.mapInArrow(sums, "model int, place int, value double").groupBy("model", "place").agg(F.sum("value"))
        for model, place, value in summed.collect():  # as many numbers as the models' curvatures have
            totals[model, place] = value
        for i in list(active):
            loss = c * totals[i, 0] + (penalty * betas[i] ** 2).sum() / 2
            if loss > previous[i] + 1e-9 * abs(loss):  # the last step went too far
                steps[i] /= 2
                betas[i] -= steps[i]
                continue
            previous[i] = loss
            gradient = c * totals[i, 1 : 1 + size] + penalty * betas[i]
            curvature = c * totals[i, 1 + size :].reshape(size, size) + np.diag(penalty)
            steps[i] = -np.linalg.solve(curvature, gradient)
            betas[i] += steps[i]
            if np.abs(steps[i]).max() < tolerance:
                active.remove(i)
        if not active:
            return [LinearModel(beta[:-1].tolist(), float(beta[-1])) for beta in betas]
    raise RuntimeError(f"the regression did not settle in {max_passes} passes")
