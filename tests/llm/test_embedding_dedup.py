import math

import numpy as np
import pytest

from tests.llm.support import reference_component_labels, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows, write_tables
from tillsight.frames import from_rows
from tillsight.llm.embedding_dedup import link_embeddings
from tillsight.llm.queries import embedding_duplicates
from tillsight.llm.queries_sql import COSINE_COMPONENTS_SQL
from tillsight.llm.subspaces import split_into_subspaces, is_within_squared_distance


def create_embeddings_df(spark, rows):
    return with_conflicting_columns(
        from_rows(spark, rows, "vec_id long, embedding array<double>")
    )


def generate_test_vectors(dim):
    """Generate random vectors, pairs straddling the threshold, a dense cluster and duplicates."""
    rng = np.random.default_rng(dim)
    base = rng.normal(size=(400, dim))
    neighbours = base[:300] + rng.normal(size=(300, dim)) * rng.uniform(
        0.25, 0.4, (300, 1)
    )
    dense_cluster = base[-1] + rng.normal(size=(400, dim)) * 0.22
    matrix = np.vstack(
        [base, neighbours * 7, dense_cluster, dense_cluster[:20], [base[0]] * 30]
    )
    return rng.permutation(matrix)


def test_synthetic_vectors_match_reference_sql(spark, tmp_path):
    rows = [
        (n, vector, 0)
        for n, vector in enumerate(generate_test_vectors(64)[:400].tolist())
    ]
    data_dir = write_tables(tmp_path, embeddings=rows)
    assert_matches_sql(
        embedding_duplicates(spark, data_dir), data_dir, COSINE_COMPONENTS_SQL
    )


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        embedding_duplicates(spark, sample_dir), sample_dir, COSINE_COMPONENTS_SQL
    )


@pytest.mark.parametrize(("length", "block_width"), [(64, 8), (11, 2)])
def test_fine_grids_and_shared_cells_match_brute_force(
    spark, length, block_width, either_route
):
    matrix = generate_test_vectors(length)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    labels = reference_component_labels(
        len(matrix), zip(*np.nonzero(adjacency), strict=True)
    )
    expected = [
        (n, int(adjacency[n].sum()) - 1, label, n == label)
        for n, label in enumerate(labels)
    ]
    df = create_embeddings_df(spark, enumerate(matrix.tolist()))
    assert_rows(link_embeddings(df, block_width=block_width, cell_size=50), expected)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, start=100),
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (None, [1e300, 1e299]),
        (2, [1e-300, -0.0]),
        (3, [-1.0, 0.0]),
        (4, [1.0]),
        (5, [1.0, 0.0, 0.0, 0.0, 0.0]),
        (6, [19.0, 5.0, 3.0, 2.0, 1.0]),
    ]
    assert_rows(
        link_embeddings(create_embeddings_df(spark, rows)),
        [
            *((n, 0, n, True) for n in [*range(100, 112), 3, 4]),
            *[(1, 3, 1, True)] * 2,
            (None, 3, 1, False),
            (2, 3, 1, False),
            (5, 1, 5, True),
            (6, 1, 5, False),
        ],
    )


def test_handles_empty_input(spark):
    assert link_embeddings(create_embeddings_df(spark, [])).count() == 0


def test_subspaces_preserve_unit_norm_and_yield_few_false_positives():
    blocks = split_into_subspaces(
        np.random.default_rng(0).normal(size=(2000, 64)), 8, 0.95, seed=0
    )
    assert np.allclose(sum((block**2).sum(axis=1) for block, _ in blocks), 1)
    match_counts = sum(
        is_within_squared_distance(block[:1000], block[1000:], threshold)
        for block, threshold in blocks
    )
    assert np.mean(match_counts > 0) < 0.001
