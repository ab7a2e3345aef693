"""Test that the pigeonhole similarity join finds the same pairs as a full cosine matrix."""

import numpy as np
import pytest

from tests.helpers import assert_same_rows
from tests.llm import corpora
from tillworks.llm.embeddings import find_near_duplicate_groups
from tillworks.llm.subspaces import Subspaces
from tillworks.session import create_small_dataframe


def brute_force_duplicate_groups(vectors, threshold):
    vectors_f64 = vectors.astype(np.float64)
    norms = np.linalg.norm(vectors_f64, axis=1)
    adjacency = vectors_f64 @ vectors_f64.T / np.outer(norms, norms) >= threshold
    np.fill_diagonal(adjacency, False)
    labels = corpora.reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum(), label, vec_id == label)
        for vec_id, label in labels.items()
    ]


@pytest.mark.parametrize(
    ("dimensions", "threshold", "options"),
    [
        (64, 0.9, {}),
        (64, 0.9, {"cell_bytes": 60 * 64}),
        (6, 0.97, {"cell_bytes": 16 * 8, "block_size": 2}),
    ],
)
def test_borderline_clusters_and_skewed_duplicates_match_brute_force(
    at_scale, dimensions, threshold, options
):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(100, dimensions))[
        np.minimum(rng.integers(140, size=600), 99)
    ]
    noise = rng.normal(size=centres.shape) * rng.uniform(0.1, 0.5, (600, 1))
    vectors = (centres + noise) * rng.uniform(0.01, 100, (600, 1))
    vectors = rng.permutation([*vectors, *[vectors[0]] * 300]).astype(np.float32)
    df = create_small_dataframe(
        at_scale, enumerate(vectors), "vec_id bigint, embedding array<float>"
    )
    groups = find_near_duplicate_groups(df, threshold=threshold, **options)
    assert_same_rows(
        groups.drop("embedding"), brute_force_duplicate_groups(vectors, threshold)
    )


@pytest.mark.parametrize("dimensions", [3, 64, 2500])
def test_borderline_pairs_match_brute_force_despite_quantization_clipping(
    spark, dimensions
):
    rng = np.random.default_rng(dimensions)
    # These vectors are axis-aligned after rotation, far outside the 8-bit quantization range.
    outliers = Subspaces(dimensions, 8, 0.9).encode(np.eye(dimensions)).T[:20]
    anchors = np.vstack([outliers, rng.normal(size=(40, dimensions))])
    anchors /= np.linalg.norm(anchors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=anchors.shape)
    orthogonal -= anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    cosines = 0.9 + rng.choice([-1e-9, 1e-9], (len(anchors), 1))
    vectors = np.vstack(
        [anchors, cosines * anchors + np.sqrt(1 - cosines**2) * orthogonal]
    )
    df = create_small_dataframe(
        spark, enumerate(vectors), "vec_id bigint, embedding array<double>"
    )
    assert_same_rows(
        find_near_duplicate_groups(df).drop("embedding"),
        brute_force_duplicate_groups(vectors, 0.9),
    )


def test_handles_edge_cases_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        *[(20, [3.0, 4.0])] * 2,
        (21, [3e200, 4e200]),
        (22, [3e-200, 4.1e-200]),
        (23, [-3.0, -4.0]),
        (24, [3.0, 4.0, 0.0]),
        (25, [2.0]),
        (26, [5.0]),
        (None, [3.0, 4.0]),
    ]
    df = corpora.add_conflicting_columns(
        create_small_dataframe(spark, rows, "vec_id int, embedding array<double>")
    )
    groups = find_near_duplicate_groups(df).collect()
    corpora.assert_extra_columns_preserved(groups, "n_links", "component_id", "kept")
    assert_same_rows(
        [(row.vec_id, row.n_links, row.component_id, row.kept) for row in groups],
        [
            *((vec_id, 0, vec_id, True) for vec_id in [*range(12), 23, 24, None]),
            *[(20, 3, 20, True)] * 2,
            (21, 3, 20, False),
            (22, 3, 20, False),
            (25, 1, 25, True),
            (26, 1, 25, False),
        ],
    )
    assert find_near_duplicate_groups(df.limit(0)).isEmpty()
