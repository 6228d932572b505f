"""Tests for matrix-free whitening against a dense eigendecomposition."""

import math

import numpy as np
import pyarrow as pa
import pytest

from channelkpi.llm.jacobi_davidson import SolverConfig, find_leading_eigenpairs, minres
from channelkpi.llm.queries import whitened_embeddings
from channelkpi.llm.whitening import (
    Covariance,
    fit_whitening,
    identity_error,
    with_deviation,
)
from tests.llm.embeddings import (
    CONFLICTING_COLUMNS,
    read_embeddings,
    make_vector_df,
    write_embeddings,
)
from tests.support.compare import collect_by_key

SPECTRA = {
    "falling": 1 / np.arange(1, 301),
    "nearly flat": np.linspace(1.2, 1, 300),
    "with ties": np.r_[5, 5, 5, 3, 3, np.linspace(2, 1, 295)],
    "tied at the cut": np.r_[np.full(20, 2.0), np.linspace(1, 0, 280)],
    "one far ahead": np.r_[1e6, np.linspace(2, 1, 299)],
    "of low rank": np.r_[3, 2, 1, np.zeros(297)],
    "zero": np.zeros(300),
    "smaller than asked": np.r_[3.0, 2, 1],
}


def make_matrix_with_spectrum(spectrum):
    size = len(spectrum)
    rotation = np.linalg.qr(np.random.default_rng(1).standard_normal((size, size)))[0]
    matrix = rotation * spectrum @ rotation.T
    return (matrix + matrix.T) / 2


def reference_whitening(rows, n_components):
    """Return the whitened rows and each component's explained variance ratio."""
    centred = rows - rows[0]
    centred = centred - centred.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(rows))
    variances = variances[::-1]
    axes = axes[:, ::-1][:, :n_components]
    top_variances = variances[:n_components]
    return centred @ axes / np.sqrt(top_variances), top_variances / variances.sum()


def assert_close_up_to_sign(actual, expected):
    signs = np.sign((actual * expected).sum(axis=0))
    np.testing.assert_allclose(actual, expected * signs, rtol=0, atol=1e-10)


@pytest.mark.parametrize(
    "search", [SolverConfig(), SolverConfig(guards=2, inner_steps=8, max_blocks=3)]
)
@pytest.mark.parametrize("name", SPECTRA)
def test_solver_converges_to_double_precision(name, search):
    spectrum = SPECTRA[name]
    matrix = make_matrix_with_spectrum(SPECTRA[name])
    eigenpairs = find_leading_eigenpairs(matrix.dot, len(matrix), 8, search)
    tolerance = 1e-13 * spectrum[0]
    np.testing.assert_allclose(eigenpairs.values, spectrum[:8], rtol=0, atol=tolerance)
    assert (
        np.abs(
            matrix @ eigenpairs.vectors - eigenpairs.vectors * eigenpairs.values
        ).max()
        <= tolerance
    )
    assert eigenpairs.residuals.max() <= tolerance
    identity = np.eye(len(eigenpairs.values))
    np.testing.assert_allclose(
        eigenpairs.vectors.T @ eigenpairs.vectors, identity, rtol=0, atol=1e-13
    )


def test_solver_shrinks_block_as_eigenpairs_lock_and_needs_few_passes():
    matrix = make_matrix_with_spectrum(1 / np.arange(1, 1001))
    block_sizes = []

    def matmul(vectors):
        block_sizes.append(vectors.shape[1])
        return matrix @ vectors

    find_leading_eigenpairs(matmul, 1000, 8, SolverConfig(guards=4))
    assert block_sizes[0] == 12 > block_sizes[-1] and block_sizes == sorted(
        block_sizes, reverse=True
    )
    assert len(block_sizes) < 50


def test_minres_minimizes_residual_of_each_indefinite_system():
    matrix = make_matrix_with_spectrum(np.linspace(-1, 2, 30))
    rhs_matrix = np.column_stack(
        [np.random.default_rng(2).standard_normal((30, 2)), np.zeros(30)]
    )
    solutions = minres(matrix.dot, rhs_matrix, 5, reduction=0)
    for rhs, solution in zip(rhs_matrix.T, solutions.T, strict=True):
        krylov = np.column_stack(
            [np.linalg.matrix_power(matrix, n) @ rhs for n in range(5)]
        )
        expected = krylov @ np.linalg.lstsq(matrix @ krylov, rhs)[0]
        np.testing.assert_allclose(solution, expected, atol=1e-10)


@pytest.mark.parametrize("origin", [10**7, 10**12], ids=["in singles", "in doubles"])
def test_covariance_centres_vectors_before_multiplying(spark, origin):
    # At this offset, squaring uncentred values would lose the variance to rounding error.
    samples = np.random.default_rng(3).integers(-50, 50, (200, 5))
    covariance = Covariance(
        make_vector_df(spark, enumerate((samples + origin).tolist()))
    )
    expected = np.cov(samples.T, bias=True)
    np.testing.assert_allclose(
        covariance.times(np.eye(5)), expected, rtol=0, atol=1e-11
    )
    assert covariance.trace == pytest.approx(expected.trace(), rel=1e-14)


def test_whitened_embeddings_match_dense_decomposition(spark, small_dir):
    ids, embeddings = zip(*sorted(read_embeddings(small_dir)), strict=True)
    rows = np.floor(1024 * np.array(embeddings)).astype(np.int64) + 100_000
    whitened, explained = reference_whitening(rows, 8)
    result_df = whitened_embeddings(spark, small_dir)
    assert result_df.schema.simpleString() == (
        "struct<vec_id:bigint,component:int,n:bigint,deviation:bigint,whitened:double,"
        "explained:double,identity_error:double>"
    )
    table = result_df.orderBy("vec_id", "component").toArrow()
    actual = {
        name: table[name].to_numpy().reshape(len(ids), 8) for name in table.column_names
    }
    assert (actual["vec_id"].T == ids).all() and (
        actual["component"] == np.arange(1, 9)
    ).all()
    assert (actual["n"] == len(ids)).all()
    assert (
        actual["deviation"].T == ((len(ids) * rows - rows.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert_close_up_to_sign(actual["whitened"], whitened)
    np.testing.assert_allclose(actual["explained"][0], explained, rtol=1e-12)
    assert 0 < actual["identity_error"].max() == actual["identity_error"].min() < 1e-12


def test_whitening_handles_edge_cases_and_unseen_vectors(spark):
    valid_rows = [
        (1, [1, 2, 7]),
        (1, [1, 2, 7]),
        (None, [5, -3, 7]),
        (3, [2, 9]),
        (4, []),
        (5, [8]),
    ]
    invalid_rows = [
        (6, None),
        (7, [1, None, 3]),
        (8, [math.nan, 1, 1]),
        (9, [1, 1, 1, math.inf]),
    ]
    vectors_df = make_vector_df(spark, valid_rows + invalid_rows, pa.float64())
    whitening = fit_whitening(vectors_df, 8)
    assert whitening.count == 6 and sum(whitening.explained) == pytest.approx(1)
    whitened_df = whitening.apply(vectors_df)
    assert set(whitened_df.columns) == {"vec_id", "vector", *CONFLICTING_COLUMNS}
    valid_rows.sort(key=lambda row: row[0] or 0)
    rows = np.array([vector + [0] * (3 - len(vector)) for _, vector in valid_rows])
    actual = np.array([row.vector for row in whitened_df.orderBy("vec_id").collect()])
    assert_close_up_to_sign(actual, reference_whitening(rows, 3)[0])
    assert identity_error(whitened_df) < 1e-12

    unseen_df = make_vector_df(
        spark, [(1, [1, 2, 7, 100]), (2, rows.mean(axis=0))], pa.float64()
    )
    transformed = collect_by_key(whitening.apply(unseen_df), "vec_id", "vector")
    np.testing.assert_allclose(
        [transformed[1], transformed[2]], [actual[1], np.zeros(3)], atol=1e-12
    )


def test_deviation_is_exact_or_null_on_overflow(spark):
    clustered_rows = [(1, [2**62, 1]), (2, [2**62 + 1, 2]), (3, [2**62 + 3, 2])]
    actual = collect_by_key(
        with_deviation(make_vector_df(spark, clustered_rows)), "vec_id", "deviation"
    )
    assert actual == {1: 16 + 4, 2: 1 + 1, 3: 25 + 1}
    overflow_df = with_deviation(
        make_vector_df(spark, [(1, [2**40]), (2, [0]), (3, [-(2**40)])])
    )
    assert collect_by_key(overflow_df, "vec_id", "deviation") == {
        1: None,
        2: 0,
        3: None,
    }


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(1, None), (2, [math.nan]), (3, [])], []),
        ([(1, [0.3, 0.1]), (2, [0.3, 0.1]), (3, [0.3, 0.1])], []),
        ([(1, [1.0, 0.5]), (2, [0.0]), (3, [-1e30, 0.0])], [(1, 1, 1.0), (2, 1, -1.0)]),
    ],
)
def test_drops_zero_variance_components(spark, tmp_path, rows, expected):
    result_df = whitened_embeddings(spark, write_embeddings(tmp_path, rows))
    actual = result_df.selectExpr(
        "vec_id", "component", "round(whitened, 12)"
    ).collect()
    assert sorted(actual) == expected
