"""Matrix-free solver for the leading eigenpairs of a symmetric matrix.

This is the block Jacobi-Davidson method (Sleijpen and van der Vorst, 1996). A matrix product costs
one pass over the data regardless of the number of vectors, so products are batched per block.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Takes vectors as the columns of a matrix, and returns their products with the implicit matrix.
LinearOperator = Callable[[np.ndarray], np.ndarray]

# Convergence tolerance relative to the largest eigenvalue; smaller residuals are rounding error.
TOLERANCE = 8 * np.finfo(float).eps

_MAX_ITERATIONS = 1000
_INNER_TOLERANCE = 1e-3
_LINEAR_DEPENDENCE_TOLERANCE = 1e-8


@dataclass(frozen=True)
class SolverConfig:
    """Tuning parameters for the Jacobi-Davidson solver.

    The solver refines ``guards`` extra eigenpairs so that a small spectral gap after the last
    requested pair does not slow convergence. Each correction uses up to ``inner_steps`` matrix
    products. Once the subspace has ``max_blocks`` blocks, it is restarted from its leading half.
    """

    guards: int = 4
    inner_steps: int = 4
    max_blocks: int = 12
    seed: int = 0


@dataclass(frozen=True)
class Eigenpairs:
    """Eigenvalues in descending order, unit eigenvectors as columns, and residual norms."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray


def find_leading_eigenpairs(
    operator: LinearOperator, dimension: int, count: int, config: SolverConfig
) -> Eigenpairs:
    """Find the ``count`` largest eigenpairs, or all if there are fewer, to double precision.

    Each iteration extracts the subspace's Ritz pairs by Rayleigh-Ritz, locks the leading ones that
    have converged, and expands the subspace with a correction for each remaining active pair.
    """
    count = min(count, dimension)
    block_size = count + config.guards
    locked = locked_images = basis = images = np.zeros((dimension, 0))
    initial_vectors = np.random.default_rng(config.seed).standard_normal(
        (dimension, block_size)
    )
    new_vectors = _orthonormalise_against(initial_vectors, basis)
    max_abs_eigenvalue = 0.0
    for _ in range(_MAX_ITERATIONS if count else 0):
        values, basis, images = _rayleigh_ritz(
            np.hstack([basis, new_vectors]), np.hstack([images, operator(new_vectors)])
        )
        # Residuals are orthogonal to the subspace, so any component within it is rounding error.
        residuals = _project_out(images - basis * values, np.hstack([locked, basis]))
        residual_norms = np.linalg.norm(residuals, axis=0)
        max_abs_eigenvalue = max(max_abs_eigenvalue, np.abs(values).max())
        converged = (
            residual_norms[: count - locked.shape[1]] <= TOLERANCE * max_abs_eigenvalue
        )
        n_converged = int(np.cumprod(converged).sum())
        locked = np.hstack([locked, basis[:, :n_converged]])
        locked_images = np.hstack([locked_images, images[:, :n_converged]])
        if locked.shape[1] == count:
            break

        active = slice(n_converged, n_converged + block_size - locked.shape[1])
        # Adding the residual norm biases poorly converged pairs towards the top of the spectrum.
        shifts = values[active] + residual_norms[active]
        deflation_basis = np.hstack([locked, basis[:, active]])
        corrections = _solve_correction_equations(
            operator, deflation_basis, shifts, residuals[:, active], config.inner_steps
        )
        needs_restart = basis.shape[1] >= config.max_blocks * block_size
        retained = slice(
            n_converged,
            (
                n_converged + max(config.max_blocks // 2, 1) * block_size
                if needs_restart
                else None
            ),
        )
        basis = basis[:, retained]
        images = images[:, retained]
        full_basis = np.hstack([locked, basis])
        new_vectors = _orthonormalise_against(corrections, full_basis)
        if not new_vectors.size:
            new_vectors = _orthonormalise_against(residuals[:, active], full_basis)
    if locked.shape[1] < count:
        raise ArithmeticError(
            f"Only {locked.shape[1]} of {count} eigenpairs have converged"
        )
    return _sort_eigenpairs(locked, locked_images)


def _rayleigh_ritz(basis: np.ndarray, images: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the subspace's Ritz values in descending order, with their vectors and images."""
    # Re-orthonormalise, since repeated rotations would accumulate a loss of orthogonality.
    inverse_cholesky = np.linalg.inv(np.linalg.cholesky(basis.T @ basis)).T
    projected = inverse_cholesky.T @ (basis.T @ images) @ inverse_cholesky
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    rotation = inverse_cholesky @ rotation[:, ::-1]
    return values[::-1], basis @ rotation, images @ rotation


def _solve_correction_equations(
    operator: LinearOperator,
    basis: np.ndarray,
    shifts: np.ndarray,
    residuals: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Approximately solve ``P (A - shift) P t = -residual``, where ``P`` projects out ``basis``."""

    def apply_projected_operator(vectors: np.ndarray) -> np.ndarray:
        vectors = _project_out(vectors, basis)
        return _project_out(operator(vectors) - vectors * shifts, basis)

    return minres(
        apply_projected_operator,
        -_project_out(residuals, basis),
        max_steps,
        _INNER_TOLERANCE,
    )


def minres(
    operator: LinearOperator, rhs: np.ndarray, max_steps: int, reduction: float
) -> np.ndarray:
    """Solve one symmetric system per column of ``rhs`` by MINRES (Paige and Saunders, 1975).

    Stops after ``max_steps`` matrix products, or once every relative residual norm is at most
    ``reduction``.
    """
    signed_residual_norms = np.linalg.norm(rhs, axis=0)
    tolerances = reduction * signed_residual_norms
    lanczos = _divide_or_zero(rhs, signed_residual_norms)
    solution = prev_lanczos = direction = prev_direction = np.zeros_like(rhs)
    off_diagonal = sine = prev_sine = np.zeros_like(signed_residual_norms)
    cosine = prev_cosine = np.ones_like(signed_residual_norms)
    for _ in range(max_steps):
        if (np.abs(signed_residual_norms) <= tolerances).all():
            break
        image = operator(lanczos) - off_diagonal * prev_lanczos
        diagonal = (lanczos * image).sum(axis=0)
        image -= diagonal * lanczos
        next_off_diagonal = np.linalg.norm(image, axis=0)

        # Apply the last two Givens rotations to the new column; a third zeroes its subdiagonal.
        top = prev_sine * off_diagonal
        middle = sine * diagonal + prev_cosine * cosine * off_diagonal
        bottom = cosine * diagonal - prev_cosine * sine * off_diagonal
        pivot = np.hypot(bottom, next_off_diagonal)
        prev_cosine = cosine
        cosine = _divide_or_zero(bottom, pivot)
        prev_sine = sine
        sine = _divide_or_zero(next_off_diagonal, pivot)

        next_direction = _divide_or_zero(
            lanczos - top * prev_direction - middle * direction, pivot
        )
        solution = solution + cosine * signed_residual_norms * next_direction
        signed_residual_norms = -sine * signed_residual_norms
        prev_direction = direction
        direction = next_direction
        prev_lanczos = lanczos
        lanczos = _divide_or_zero(image, next_off_diagonal)
        off_diagonal = next_off_diagonal
    return solution


def _orthonormalise_against(candidates: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalise ``candidates`` against an orthonormal ``basis``, dropping dependent ones."""
    extended_basis = basis
    for candidate in _divide_or_zero(candidates, np.linalg.norm(candidates, axis=0)).T:
        orthogonal = _project_out(candidate, extended_basis)
        if np.linalg.norm(orthogonal) > _LINEAR_DEPENDENCE_TOLERANCE:
            orthogonal = _project_out(
                orthogonal / np.linalg.norm(orthogonal), extended_basis
            )
            extended_basis = np.column_stack(
                [extended_basis, orthogonal / np.linalg.norm(orthogonal)]
            )
    return extended_basis[:, basis.shape[1] :]


def _sort_eigenpairs(vectors: np.ndarray, images: np.ndarray) -> Eigenpairs:
    """Sort by descending eigenvalue, and make each vector's largest-magnitude entry positive."""
    values = (vectors * images).sum(axis=0)
    residual_norms = np.linalg.norm(images - vectors * values, axis=0)
    signs = np.array([np.sign(max(vector, key=abs)) for vector in vectors.T])
    order = np.argsort(-values, kind="stable")
    return Eigenpairs(values[order], (vectors * signs)[:, order], residual_norms[order])


def _project_out(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return vectors - basis @ (basis.T @ vectors)


def _divide_or_zero(values: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    """Divide each column by its divisor, returning zeros where the divisor is zero."""
    return np.divide(values, divisors, out=np.zeros_like(values), where=divisors != 0)
