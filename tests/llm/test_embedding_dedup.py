"""Tests for lattice decoding, and for embedding deduplication against a brute-force reference."""

import math

import numpy as np
import pytest

from tests.compare import as_tuples, assert_rows_equal
from tests.llm.corpus import embeddings, connected_components
from tillwatch.llm import lattice
from tillwatch.llm.embedding_dedup import EmbeddingDeduplicator


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def vectors_at_cosine(rng, vectors, cosine):
    """Generate random unit vectors with exactly the given cosine similarity to the input unit vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors):
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    ) & ~np.eye(len(vectors), dtype=bool)
    components = connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), root_id, root_id == vec_id)
        for vec_id, root_id in components.items()
    ]


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (500, 8))
    nearest = lattice.nearest_points(points)
    offsets = lattice.neighbour_steps()
    assert len(offsets) == 241
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        nearest % 1 == nearest[:, :1] % 1
    ).all()
    assert (
        np.linalg.norm(nearest[:, None] + offsets - points[:, None], axis=2).argmin(
            axis=1
        )
        == 0
    ).all()


def test_probes_are_nearest_cells_sorted_by_distance():
    point = np.random.default_rng(1).normal(0, 3, (1, 16))
    first, second = (
        lattice.nearest_points(block) + lattice.neighbour_steps()
        for block in np.split(point, 2, axis=1)
    )
    centres = np.hstack([np.repeat(first, 241, axis=0), np.tile(second, (241, 1))])
    closest = centres[np.linalg.norm(centres - point, axis=1).argsort()[:8]]
    assert (
        lattice.nearest_cells(point, 8).ravel().tolist()
        == lattice.nearest_cells(closest, 1).ravel().tolist()
    )


@pytest.mark.parametrize("vectors", [10**4, 10**9])
def test_index_maintains_recall_and_low_collision_rate_across_sizes(vectors):
    index = lattice.LatticeIndex.sized(
        math.sqrt(0.2), math.sqrt(2), 0.98, 48 / vectors, probes=8, seed=0
    )
    rng = np.random.default_rng(2)
    originals = normalize_vectors(rng.normal(size=(300, 64)))
    probe_cells = index.cells(originals)
    primary_cells = index.cells(vectors_at_cosine(rng, originals, 0.9))[
        :, : index.tables
    ]
    assert (
        np.mean(
            [
                np.isin(primary, probed).any()
                for primary, probed in zip(primary_cells, probe_cells)
            ]
        )
        > 0.94
    )
    collisions = (
        primary_cells[:, None, :5] == primary_cells[None, :, :5]
    ).sum() / 5 - 300
    assert collisions <= 3 * 300**2 * 48 / vectors + 1


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(3)
    originals = normalize_vectors(rng.normal(size=(800, 64)))
    above = vectors_at_cosine(rng, originals[:400], 0.900001)
    below = vectors_at_cosine(rng, originals[400:], 0.899999)
    vectors = np.vstack([originals, above, below])
    actual = sorted(
        as_tuples(
            EmbeddingDeduplicator().groups(
                embeddings(spark, enumerate(vectors.tolist()))
            )
        )
    )
    expected = brute_force_dedup(vectors)
    assert all(
        row == expected_row or row == (row[0], 0, row[0], True)
        for row, expected_row in zip(actual, expected)
    )
    assert (
        sum(row[1] for row in actual)
        >= 0.97 * sum(row[1] for row in expected)
        == 0.97 * 800
    )


def test_neighbour_counts_are_exact_for_dense_and_partially_connected_clusters(spark):
    rng = np.random.default_rng(4)
    centre, unrelated = normalize_vectors(rng.normal(size=(2, 1, 32)))
    neighbour = vectors_at_cosine(rng, centre, 0.905)
    clusters = [
        vectors_at_cosine(rng, np.repeat(vector, size, axis=0), 0.997)
        for vector, size in ((centre, 400), (neighbour, 100))
    ]
    scaled_duplicates = unrelated * np.arange(1, 51)[:, None]
    exact_duplicates = np.repeat(unrelated, 50, axis=0)
    vectors = np.vstack(
        [*clusters, scaled_duplicates, exact_duplicates, rng.normal(size=(100, 32))]
    )
    vectors = rng.permutation(vectors)
    groups_df = EmbeddingDeduplicator(recall=1 - 1e-7).groups(
        embeddings(spark, enumerate(vectors.tolist()))
    )
    assert_rows_equal(groups_df, brute_force_dedup(vectors))


def test_invalid_vectors_have_no_matches_and_duplicate_rows_count_once(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    vector = [1.0, 2.0]
    rows = [
        (20, vector),
        (20, vector),
        (21, [2.0, 4.0]),
        (21, None),
        (22, [*vector, 0.0]),
        (None, vector),
    ]
    groups_df = EmbeddingDeduplicator().groups(
        embeddings(spark, [*enumerate(invalid_vectors), *rows])
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), 22)
    ]
    assert_rows_equal(groups_df, [*singletons, (20, 1, 20, True), (21, 1, 20, False)])
