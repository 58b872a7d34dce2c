"""Fit L2-regularised logistic regression by Newton's method, in about ten passes over the training rows.

MLlib's solver takes hundreds of passes, in each of which every task sends a value for every station.
Here a task sends partial sums only for the stations and districts in its partition, so the total sent is
a small multiple of the model's size. Several regressions on the same rows share their passes.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hazecast.domain import LABEL, NUMERIC_PREDICTORS
from hazecast.models.encoding import SLOT_COLUMNS, stack_columns
from hazecast.models.packing import unpack_rows

MAX_ITERATIONS = 2000
TOLERANCE = 1e-8

# Parameter vector layout: one coefficient per slot, the intercept, and a constant zero indexed by slot -1.
_INTERCEPT = -2
_DENSE = [*range(len(NUMERIC_PREDICTORS)), _INTERCEPT]
_LOSS_ROUNDING = 1e-12
_SUMS = ("loss", "gradient", "dense", "groups", "errors", "mixed")


@dataclass(frozen=True)
class Objective:
    """A penalised log loss with class ``weights``. The intercept is initialised from the weighted ``base_odds``."""

    weights: Sequence[float]
    penalty: float
    base_odds: float


@dataclass(frozen=True)
class _TaylorExpansion:
    """The penalised loss at one point, with its gradient and Hessian.

    ``dense`` is the Hessian block for the numeric predictors and the intercept. ``groups`` lists the
    indicator slots that co-occur, and ``mixed`` holds the cross terms between each group and the dense parameters.
    """

    loss: float
    gradient: np.ndarray
    penalty: np.ndarray
    dense: np.ndarray
    groups: np.ndarray
    mixed: np.ndarray

    def newton_step(self) -> np.ndarray:
        """Solve for the Newton step using preconditioned conjugate gradients."""
        diagonal = 1 + _sum_by_slot(self.groups, self.mixed[:, -1], len(self.gradient))
        dense_block = self.dense + np.diag(self.penalty[_DENSE])
        scale = np.outer(*[dense_block.diagonal() ** -0.5] * 2)
        dense_inverse = np.linalg.pinv(dense_block * scale, hermitian=True) * scale

        def precondition(vector: np.ndarray) -> np.ndarray:
            result = vector / diagonal
            result[_DENSE] = dense_inverse @ vector[_DENSE]
            return result

        step = np.zeros_like(self.gradient)
        residual = -self.gradient
        direction = precondition(residual)
        sq_norm = initial_sq_norm = residual @ direction
        for _ in range(MAX_ITERATIONS):
            if sq_norm <= initial_sq_norm * TOLERANCE:
                break
            hessian_product = self._curvature_times(direction)
            step_size = sq_norm / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            preconditioned_residual = precondition(residual)
            sq_norm, prev_sq_norm = residual @ preconditioned_residual, sq_norm
            direction = preconditioned_residual + sq_norm / prev_sq_norm * direction
        return step

    def _curvature_times(self, vector: np.ndarray) -> np.ndarray:
        group_sums = vector[self.groups].sum(axis=0)
        group_products = self.mixed @ vector[_DENSE] + self.mixed[:, -1] * group_sums
        product = self.penalty * vector + _sum_by_slot(
            self.groups, group_products, len(vector)
        )
        product[_DENSE] += self.dense @ vector[_DENSE] + group_sums @ self.mixed
        return product


class _NewtonSolver:
    """Newton's method with step halving for one objective. Stops when the predicted decrease is within ``TOLERANCE``."""

    def __init__(self, objective: Objective, n_features: int) -> None:
        self.weights = np.array(objective.weights)
        self.penalties = np.append(np.full(n_features, objective.penalty), [0, 0])
        self.point = np.append(np.zeros(n_features), [math.log(objective.base_odds), 0])
        self._step = np.zeros_like(self.point)
        self._here: _TaylorExpansion | None = None

    @property
    def trial(self) -> np.ndarray:
        """The next point to evaluate."""
        return self.point + self._step

    @property
    def is_finished(self) -> bool:
        """Whether the solver has converged at ``point``."""
        return self._here is not None and -self._here.gradient @ self._step <= TOLERANCE

    def advance(self, expansion: _TaylorExpansion) -> None:
        """Given the expansion at ``trial``, accept that point or halve the step if the loss increased."""
        if self._here is None and not np.isfinite(expansion.dense).all():
            raise ValueError("logistic regression needs finite predictors")
        if self._here is None or expansion.loss <= self._here.loss * (
            1 + _LOSS_ROUNDING
        ):
            self.point, self._here, self._step = (
                self.trial,
                expansion,
                expansion.newton_step(),
            )
        else:
            self._step = self._step / 2


def minimise_log_losses(
    packed: DataFrame, n_features: int, objectives: Sequence[Objective]
) -> list[tuple[np.ndarray, float]]:
    """Return the coefficients and intercept that minimise each objective over the packed training rows."""
    solvers = active_solvers = [
        _NewtonSolver(objective, n_features) for objective in objectives
    ]
    for _ in range(MAX_ITERATIONS + 1):
        sums = _add_up(
            packed, [(solver.trial, solver.weights) for solver in active_solvers]
        )
        for idx, solver in enumerate(active_solvers):
            solver.advance(
                _build_taylor_expansion(
                    [sums[f"{name}_{idx}"] for name in _SUMS],
                    solver.trial,
                    solver.penalties,
                )
            )
        if not (
            active_solvers := [
                solver for solver in active_solvers if not solver.is_finished
            ]
        ):
            break
    return [
        (solver.point[:n_features], float(solver.point[_INTERCEPT]))
        for solver in solvers
    ]


def _add_up(
    packed: DataFrame, trials: Sequence[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    """Compute the partial ``_SUMS`` for every trial in one pass, combining consecutive rows with the same indicators."""
    columns = [f"{name}_{idx}" for idx in range(len(trials)) for name in _SUMS]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in unpack_rows(batches):
            features = np.vstack(
                [stack_columns(batch, NUMERIC_PREDICTORS), np.ones(len(batch))]
            )
            slots, labels, sums = (
                stack_columns(batch, SLOT_COLUMNS),
                batch[LABEL].to_numpy(),
                [],
            )
            starts = np.flatnonzero(np.append(True, np.diff(slots).any(axis=0)))
            for point, class_weights in trials:
                weights = np.where(labels, class_weights[1], class_weights[0])
                margins = point[_DENSE] @ features + point[slots].sum(axis=0)
                loss_if_0 = np.logaddexp(0, margins)
                loss_if_1 = np.logaddexp(0, -margins)
                errors = weights * (np.exp(-loss_if_1) - labels)
                hessian_terms = features * (weights * np.exp(-loss_if_0 - loss_if_1))
                sums += (
                    weights @ np.where(labels, loss_if_1, loss_if_0),
                    features @ errors,
                    hessian_terms @ features.T,
                )
                sums += (
                    slots[:, starts].T,
                    np.add.reduceat(errors, starts),
                    np.add.reduceat(hessian_terms, starts, axis=1).T,
                )
            yield pa.record_batch(
                [[np.ravel(partial_sum).astype(float)] for partial_sum in sums], columns
            )

    return packed.mapInArrow(
        compute_partial_sums, ", ".join(f"{name} array<double>" for name in columns)
    ).toArrow()


def _build_taylor_expansion(
    sums: Sequence[pa.ChunkedArray], point: np.ndarray, penalties: np.ndarray
) -> _TaylorExpansion:
    n_dense = len(_DENSE)
    loss, dense_gradient, dense, groups, errors, mixed = (
        column.combine_chunks().flatten().to_numpy() for column in sums
    )
    groups = np.ascontiguousarray(
        groups.reshape(-1, len(SLOT_COLUMNS)).T, np.int64
    ) % len(point)
    gradient = penalties * point + _sum_by_slot(groups, errors, len(point))
    gradient[_DENSE] += dense_gradient.reshape(-1, n_dense).sum(axis=0)
    dense = dense.reshape(-1, n_dense, n_dense).sum(axis=0)
    mixed = mixed.reshape(-1, n_dense)
    return _TaylorExpansion(
        loss.sum() + penalties @ point**2 / 2, gradient, penalties, dense, groups, mixed
    )


def _sum_by_slot(
    groups: np.ndarray, values: np.ndarray, n_parameters: int
) -> np.ndarray:
    """For each indicator slot, sum ``values`` over the groups that contain it."""
    totals = sum(np.bincount(slots, values, n_parameters) for slots in groups)
    totals[-1] = 0
    return totals
