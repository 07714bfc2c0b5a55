"""Test whitening and its eigensolver against NumPy."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from rollbook.llm import jobs
from rollbook.llm.spectral import leading_eigenpairs, polar_factor
from rollbook.llm.whitening import WhiteningModel, fit_whitening
from tests.compare import get_query_plan
from tests.llm.corpus import table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"
SPECTRA = {
    "even": np.linspace(-3, 9, 64),
    "graded": 0.5 ** np.arange(48),
    "repeated": np.repeat([5.0, 2.0, 0.0], [3, 9, 20]),
    "clustered": 1 + 1e-13 * np.arange(30),
    "one direction": np.eye(40)[0],
    "all equal": np.full(7, 3.0),
    "two": np.array([1.0, 3.0]),
    "one": np.array([4.0]),
    "nothing": np.zeros(5),
}


def make_symmetric_matrix(eigenvalues, seed=0):
    basis, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((len(eigenvalues),) * 2)
    )
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2


def assert_valid_eigendecomposition(matrix):
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, len(matrix))
    tolerance = 1e-13 * max(np.linalg.norm(matrix), 1e-300)
    assert np.abs(eigenvalues - np.linalg.eigvalsh(matrix)[::-1]).max() <= tolerance
    assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() <= tolerance
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(len(matrix))).max() <= 1e-13
    assert leading_eigenpairs(matrix, 4)[0] == pytest.approx(
        eigenvalues[:4], abs=tolerance
    )


@pytest.mark.parametrize("name", SPECTRA)
@pytest.mark.parametrize("scale", [1e-20, 1, 1e30])
def test_edge_case_spectra_are_decomposed_to_double_precision(name, scale):
    assert_valid_eigendecomposition(make_symmetric_matrix(SPECTRA[name]) * scale)
    assert_valid_eigendecomposition(np.diag(SPECTRA[name]) * scale)


def test_eigensolver_handles_shifts_equal_to_an_eigenvalue():
    rng = np.random.default_rng(0)
    assert_valid_eigendecomposition(np.array([[2.0, 1, 0], [1, 2, 1], [0, 1, 2]]))
    for _ in range(500):
        sparse = rng.integers(-1, 2, (rng.integers(1, 6), rng.integers(2, 9))).astype(
            float
        )
        assert_valid_eigendecomposition(sparse.T @ sparse)


def test_polar_factor_matches_svd():
    matrix = np.random.default_rng(0).standard_normal((30, 30))
    left, _, right = np.linalg.svd(matrix)
    assert np.abs(polar_factor(matrix) - left @ right).max() < 1e-12


def assert_is_whitened(result_df, rows):
    """Check the job's output against exact integer arithmetic and NumPy's eigensolver."""
    quantized_rows = [
        (vec_id, tuple(math.floor(256 * float(np.float32(x))) for x in vector))
        for vec_id, vector in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    dim = max(len(vector) for _, vector in quantized_rows)

    def zero_pad(vectors):
        return np.array(
            [vector + (0,) * (dim - len(vector)) for vector in vectors], object
        )

    distinct_vectors = zero_pad({vector for _, vector in quantized_rows})
    n = len(distinct_vectors)
    sums = distinct_vectors.sum(axis=0)
    centred = ((n * distinct_vectors - sums) / n).astype(float)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / n)
    num_components = min(4, np.linalg.matrix_rank(centred))
    quantized_rows.sort(key=lambda row: str(row[0]))
    scaled_deviations = n * zero_pad(vector for _, vector in quantized_rows) - sums
    actual = sorted(result_df.collect(), key=lambda row: str(row.vec_id))
    assert len(actual) == num_components * len(quantized_rows)
    for component in range(1, num_components + 1):
        component_rows = [row for row in actual if row.component == component]
        expected = (
            (scaled_deviations / n).astype(float)
            @ eigenvectors[:, -component]
            / math.sqrt(eigenvalues[-component])
        )
        whitened = np.array([row.whitened for row in component_rows])
        assert [(row.vec_id, row.n) for row in component_rows] == [
            (vec_id, n) for vec_id, _ in quantized_rows
        ]
        assert [row.deviation for row in component_rows] == list(
            (scaled_deviations**2).sum(axis=1)
        )
        assert whitened * np.sign(whitened @ expected) == pytest.approx(
            expected, abs=1e-7
        )
        (explained_ratio,) = {row.explained for row in component_rows}
        assert explained_ratio == pytest.approx(
            eigenvalues[-component] / eigenvalues.sum(), rel=1e-9
        )
    (error,) = {row.identity_error for row in actual}
    assert 0 <= error < 1e-9


def run_whitening_job(spark, folder, rows):
    table(spark, rows, EMBEDDINGS_SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    return jobs.whitened_embeddings(spark, str(folder))


def test_job_matches_brute_force_with_one_udf_pass_and_no_shuffle(spark, medium):
    input_columns = pq.read_table(f"{medium}/embeddings.parquet").to_pydict()
    result_df = jobs.whitened_embeddings(spark, medium)
    assert get_query_plan(result_df).count(
        ") ArrowEvalPython"
    ) == 1 and "Exchange" not in get_query_plan(result_df)
    assert_is_whitened(
        result_df, zip(input_columns["vec_id"], input_columns["embedding"])
    )


def test_handles_edge_case_rows(spark, tmp_path):
    typical = np.random.default_rng(0).standard_normal((30, 3)).tolist()
    edge_cases = [
        None,
        [],
        [1.0],
        [None, 1.0],
        [math.nan] * 3,
        [0.0, math.inf],
        [-0.0] * 3,
        typical[0],
    ]
    rows = [*enumerate(typical + edge_cases), (3, typical[3]), (None, [2.0, 2.0, 2.0])]
    assert_is_whitened(run_whitening_job(spark, tmp_path, rows), rows)


def test_preserves_precision_with_large_mean_and_many_duplicates(spark, tmp_path):
    noise = np.random.default_rng(0).standard_normal((200, 6)) * [
        50,
        20,
        5,
        1,
        0.5,
        0.2,
    ]
    rows = list(enumerate((1e6 + noise).tolist() + [[1e6] * 6] * 100))
    assert_is_whitened(run_whitening_job(spark, tmp_path, rows), rows)


def test_drops_zero_variance_components(spark, tmp_path):
    rows = [(n, [n * 1.0, n * 2.0, 7.0, n % 2 * 1.0, 0.0]) for n in range(9)]
    result_df = run_whitening_job(spark, tmp_path, rows)
    assert result_df.count() == 2 * 9
    assert_is_whitened(result_df, rows)


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]] * 3])
def test_returns_no_components_for_fewer_than_two_distinct_vectors(
    spark, tmp_path, vectors
):
    assert run_whitening_job(spark, tmp_path, enumerate(vectors)).collect() == []


def test_deviation_is_null_on_long_overflow(spark, tmp_path):
    result_df = run_whitening_job(spark, tmp_path, [(1, [1e12]), (2, [-1e12])])
    assert sorted(result_df.select("whitened", "deviation").collect()) == [
        (-1, None),
        (1, None),
    ]


def test_deserialized_model_whitens_vectors_and_detects_drift(spark):
    correlated = np.random.default_rng(0).standard_normal(
        (400, 8)
    ) @ make_symmetric_matrix(np.arange(1.0, 9))
    vectors_df, drifted_df = (
        table(
            spark,
            [(row,) for row in matrix.tolist()] + [(None,)],
            "point array<double>",
        )
        for matrix in (correlated, 2 * correlated + 1)
    )
    model = WhiteningModel.from_bytes(
        fit_whitening(vectors_df, column="point").to_bytes()
    )

    actual = [
        row[0] for row in vectors_df.select(model.whiten(spark, "point")).collect()
    ]

    whitened = np.array([row for row in actual if row is not None])
    assert actual.count(None) == 1 and model.explained.sum() == pytest.approx(1)
    assert np.abs(whitened.T @ whitened / 400 - np.eye(8)).max() < 1e-12
    assert model.identity_error(drifted_df, "point") == pytest.approx(3)
