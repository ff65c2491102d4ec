"""Test the grid order join against the full cosine similarity matrix."""

import math
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pytest

from logtally.llm.embeddings import _GridJoin, _build_tiles, link_embeddings
from logtally.workspace import Workspace
from tests.llm.corpora import collect_by_id, reference_components, with_clashing_columns
from tests.support import create_df

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def compute_expected_components(
    vectors: np.ndarray, threshold: float
) -> dict[int, dict]:
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    component_ids = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return {
        vec_id: {
            "n_links": adjacency[vec_id].sum() - 1,
            "component_id": component_id,
            "kept": component_id == vec_id,
        }
        for vec_id, component_id in component_ids.items()
    }


@pytest.mark.parametrize(("length", "block_rows"), [(12, 20), (32, 1100)])
def test_links_and_components_match_brute_force(spark, length, block_rows):
    rng = np.random.default_rng(length)
    random_vectors = rng.normal(size=(900, length)) * rng.uniform(0.01, 100, (900, 1))
    cluster = np.sign(random_vectors[0]) + rng.normal(0, 0.35, (450, length))
    vectors = rng.permutation(
        [*random_vectors, *cluster, *[cluster[0]] * 40, *random_vectors[:5]]
    )
    vectors = vectors.astype(np.float32)
    input_df = create_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    result_df = link_embeddings(input_df, block_bytes=8 * length * block_rows)
    assert collect_by_id(result_df) == compute_expected_components(vectors, 0.9)


def test_uses_double_precision_for_similarities_near_threshold(spark):
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(200, 200))).Q
    cosines = 0.9 + np.resize([1e-12, -1e-12], (100, 1))
    rotated_vectors = cosines * basis[:100] + np.sqrt(1 - cosines**2) * basis[100:]
    rows = enumerate([*basis[:100].tolist(), *rotated_vectors.tolist()])
    input_df = create_df(spark, rows, "vec_id long, embedding array<double>")
    actual = collect_by_id(link_embeddings(input_df, block_bytes=8 * 200 * 5))
    assert [actual[vec_id]["n_links"] for vec_id in range(200)] == [1, 0] * 100


def test_prunes_distant_block_pairs(spark):
    angles = np.linspace(0, 2 * math.pi, 400, endpoint=False)
    rows = [
        (node, 1, [math.cos(angle), math.sin(angle)])
        for node, angle in enumerate(angles)
    ]
    with Workspace(spark) as workspace:
        grid_join = _GridJoin(
            threshold=0.99, length=2, dimensions=2, block_bytes=160, work=workspace
        )
        blocks_df = grid_join._blocks(
            create_df(spark, rows, "node long, copies long, embedding array<double>")
        )
        assert blocks_df.count() == 40
        assert grid_join._near_blocks(blocks_df).count() < 40 * 41 / 2 / 4


def test_tiles_are_bounded_and_cover_each_block_pair_once(spark):
    pairs = list(combinations_with_replacement(range(42), 2))
    tile_rows = _build_tiles(create_df(spark, pairs, "a long, b long")).collect()
    assert (
        sorted((row.block, partner) for row in tile_rows for partner in row.partners)
        == pairs
    )
    assert max(Counter((row.tile_a, row.tile_b) for row in tile_rows).values()) <= 8
    assert len(tile_rows) < 2 * len(pairs) / 3


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        *[
            (20, [3e38, 3e38]),
            (21, [1e-44, 1e-44]),
            (21, [1e-44, 1e-44]),
            (None, [1.0, 1.0]),
        ],
        *[(30, [1.0, 1.0, 0.0]), (31, [1.0, 1.0, 0.1]), (40, [1.0]), (41, [1.0])],
        (50, [-1.0, -1.0]),
    ]
    actual = collect_by_id(
        link_embeddings(with_clashing_columns(create_df(spark, rows, VECTOR_SCHEMA)))
    )
    assert {vec_id: tuple(row.values()) for vec_id, row in actual.items()} == {
        **{vec_id: (0, vec_id, True) for vec_id in [*range(12), 50]},
        **{
            first_id + offset: (1, first_id, not offset)
            for first_id in (20, 30, 40)
            for offset in (0, 1)
        },
    }


def test_vectors_differing_only_in_signed_zero_are_duplicates(spark):
    input_df = create_df(
        spark, [(1, [1.0, -0.0]), (2, [1.0, 0.0]), (3, [1.0, -0.0])], VECTOR_SCHEMA
    )
    actual = collect_by_id(link_embeddings(input_df))
    assert [(row["n_links"], row["component_id"]) for row in actual.values()] == [
        (2, 1)
    ] * 3


def test_empty_input(spark):
    assert link_embeddings(create_df(spark, [], VECTOR_SCHEMA)).isEmpty()
