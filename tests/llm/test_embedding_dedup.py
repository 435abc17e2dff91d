import math

import numpy as np
import pytest

from stockwarden.llm.embedding_dedup import group_embedding_duplicates, principal_axes
from tests.llm.corpus import to_sorted_tuples, with_conflicting_columns


def create_embeddings_df(spark, rows: list[tuple], element_type: str = "double"):
    df = spark.createDataFrame(
        rows, f"vec_id long, label int, embedding array<{element_type}>"
    )
    return with_conflicting_columns(df.coalesce(3))


def brute_force_dedup(rows: list[tuple], threshold: float) -> list[tuple]:
    ids, labels, matrix = map(np.array, zip(*rows))
    norms = np.linalg.norm(matrix, axis=1)
    adjacency = (matrix @ matrix.T / np.outer(norms, norms) >= threshold) & (
        labels == labels[:, None]
    )
    component_ids = ids
    while not np.array_equal(
        component_ids,
        next_ids := np.where(adjacency, component_ids, ids.max()).min(axis=1),
    ):
        component_ids = next_ids
    columns = (ids, adjacency.sum(axis=1) - 1, component_ids, ids == component_ids)
    return to_sorted_tuples(zip(*(column.tolist() for column in columns)))


@pytest.mark.parametrize(
    ("width", "threshold", "tile_rows"), [(70, 0.98, 37), (3, 0.995, 16)]
)
def test_duplicate_groups_match_brute_force(strained, width, threshold, tile_rows):
    rng = np.random.default_rng(width)
    points = list(rng.normal(size=(60, width)))
    while len(points) < 700:
        noise = rng.choice([0, 0.1, 0.2, 0.25]) * rng.normal(size=width)
        points.append(points[rng.integers(len(points))] + noise)
    rows = [
        (int(vec_id), int(rng.random() < 0.2), np.float32(point).tolist())
        for vec_id, point in zip(rng.permutation(len(points)), points)
    ]
    actual = group_embedding_duplicates(
        create_embeddings_df(strained, rows, "float"), threshold, tile_rows
    ).collect()
    assert to_sorted_tuples(actual) == brute_force_dedup(rows, threshold)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(10 + i, 1, vector) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(30, None, [1.0, 0.0]), (31, None, [1.0, 0.0]), (32, 2, [1.0, 0.0])]
    rows += [(33, 1, [1.0]), (34, 1, [1.0, *[0.0] * 5000])]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [(2, 1, [1e300, 0.0])] * 2 + [(3, 1, [1e-300, 0.0]), (None, 1, [1.0, 0.1])]
    expected_duplicates = [
        (2, 3, 2, True),
        (2, 3, 2, True),
        (3, 3, 2, False),
        (None, 3, 2, False),
    ]
    actual = group_embedding_duplicates(
        create_embeddings_df(spark, [*rows, (None, 1, [0.0, 1.0])])
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        [*expected_singletons, *expected_duplicates, (None, 0, None, False)]
    )


def test_cosine_similarity_matches_at_threshold_but_not_below(spark):
    rows = [(1, 1, [1.0, 0.0]), (2, 1, [4.0, 3.0]), (3, 1, [4.0, -3.00000000001])]
    actual = group_embedding_duplicates(
        create_embeddings_df(spark, rows), threshold=0.8
    ).collect()
    assert to_sorted_tuples(actual) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_first_principal_axis_is_dominant_direction(spark):
    rows = [(n, 1, [0.1 * (n % 3 - 1), 1.0, 1.0]) for n in range(9)]
    axes = principal_axes(create_embeddings_df(spark, rows))
    assert np.abs(axes[:, 0]) == pytest.approx([0, math.sqrt(0.5), math.sqrt(0.5)])
    assert axes @ axes.T == pytest.approx(np.eye(3))


def test_empty_input_returns_no_rows(spark):
    assert group_embedding_duplicates(create_embeddings_df(spark, [])).collect() == []
