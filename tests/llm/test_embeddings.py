import math

import numpy as np
import pytest

from orgweave.llm import embeddings, jobs
from orgweave.session import create_local_df
from tests.helpers import read_table, collect_sorted_tuples
from tests.llm.corpora import with_extra_columns, find_connected_components


def create_embeddings_df(spark, rows):
    return create_local_df(spark, rows, "vec_id long, embedding array<double>")


def reference_result(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    components = find_connected_components(
        len(unit_vectors), zip(*np.nonzero(adjacency))
    )
    rows = (
        (
            vec_id,
            int(adjacency[vec_id].sum()) - 1,
            min(component),
            vec_id == min(component),
        )
        for vec_id, component in enumerate(components)
    )
    return sorted(rows, key=repr)


def test_varied_clusters_match_brute_force_reference(spark):
    rng = np.random.default_rng(0)

    def make_cluster(size, spread):
        return rng.standard_normal(24) + spread * rng.standard_normal((size, 24))

    angles = np.arange(12) * 0.27
    chain = np.pad(
        np.stack([np.cos(angles), np.sin(angles)], axis=1), [(0, 0), (0, 22)]
    )
    vectors = np.concatenate(
        [
            make_cluster(150, 0.02),
            make_cluster(60, 0.13),
            make_cluster(20, 0),
            make_cluster(200, 9),
            chain,
            7 * chain,
        ]
    )
    vectors = rng.permutation(np.concatenate([vectors, vectors[140:170]]))
    result_df = embeddings.near_duplicates(
        create_embeddings_df(spark, list(enumerate(vectors.tolist()))),
        miss_rate=1e-6,
        block_points=16,
    )
    assert collect_sorted_tuples(result_df) == reference_result(vectors)


@pytest.mark.parametrize("points", [10, 10**6])
def test_lsh_meets_target_miss_rate_at_similarity_threshold(points):
    family = embeddings.HashFamily.tuned(points, 0.95, 0.02, seed=0)
    bases = np.linalg.qr(np.random.default_rng(1).standard_normal((4000, 64, 2)))[0]
    anchors, orthogonal = bases[..., 0], bases[..., 1]
    neighbors = 0.95 * anchors + math.sqrt(1 - 0.95**2) * orthogonal
    assert (family.buckets(anchors) == family.buckets(neighbors)).any(
        axis=1
    ).mean() >= 0.97
    assert (family.buckets(anchors) == family.buckets(orthogonal)).mean() <= max(
        0.2 / points, 1e-5
    )


def test_counts_tight_cluster_without_pairwise_comparisons(spark, monkeypatch):
    captured_tiles = []
    original_tiles = embeddings._tiles
    monkeypatch.setattr(
        embeddings,
        "_tiles",
        lambda *args: captured_tiles.append(original_tiles(*args))
        or captured_tiles[-1],
    )
    vectors = 1 + 0.01 * np.random.default_rng(2).standard_normal((2000, 8))
    result_df = embeddings.near_duplicates(
        create_embeddings_df(spark, list(enumerate(vectors.tolist())))
    )
    assert collect_sorted_tuples(
        result_df.groupBy("n_links", "component_id").count()
    ) == [(1999, 0, 2000)]
    assert captured_tiles[0].isEmpty()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, 100),
        *(
            (5, [1.0, 1.0]),
            (5, [1.0, 1.0]),
            (3, [1e300, 1e300]),
            (None, [1e-300, 1e-300]),
        ),
        *((1, [1.0, 1.0, -0.0]), (2, [-1.0, -1.0]), (None, [9.0])),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(100, 114), 1, 2)]
    expected += [
        (5, 3, 3, False),
        (5, 3, 3, False),
        (3, 3, 3, True),
        (None, 3, 3, False),
        (None, 0, None, False),
    ]
    result_df = embeddings.near_duplicates(
        with_extra_columns(create_embeddings_df(spark, rows), "vector point n_links")
    )
    assert collect_sorted_tuples(result_df) == sorted(expected, key=repr)


def test_handles_empty_input(spark):
    assert embeddings.near_duplicates(create_embeddings_df(spark, [])).isEmpty()


def test_embedding_duplicates_job_matches_reference(spark, tiny_dir):
    rows = sorted(read_table(tiny_dir, "embeddings"), key=lambda row: row["vec_id"])
    assert collect_sorted_tuples(
        jobs.embedding_duplicates(spark, tiny_dir)
    ) == reference_result(np.array([r["embedding"] for r in rows]))
