"""Group near-duplicate embeddings with an exact, tiled similarity join along the principal axes.

Identical vectors are deduplicated first. The rest are sorted along the first axis within each
label and split into blocks. Only blocks that are close enough on that axis are compared, each
pair independently and tile by tile. Dot products are accumulated starting from the leading axes.
The remaining axes contribute at most the product of the residual norms, so a vector is pruned
once none of its pairs can reach the threshold. Blocks are large to limit how often a vector is
shuffled; tiles are small to bound memory.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwarden.llm.batches import Batches, sizes_to_offsets, concat_ranges
from stockwarden.scale.components import find_component_roots
from stockwarden.scale.joins import lookup_join
from stockwarden.scale.ordered import with_row_number
from stockwarden.session import materialize

# Dimensions beyond this limit are compared unrotated, which caps the axes matrix at 8 MB.
_MAX_ROTATED_DIMS = 1024
_FIRST_STEP_AXES = 16
# Slack added to the bounds, well above the rounding error introduced by the rotation.
_TOLERANCE = 1e-9
_FLOAT32_TOLERANCE = 1e-4
# Maximum tiles per block, reduced if the block would exceed one tile of `_MAX_WIDTH`-dim vectors.
_BLOCK_TILES = 16
_MAX_WIDTH = 2048

_BLOCK_KEY = ["label", "length", "block"]


def group_embedding_duplicates(
    embeddings_df: DataFrame, threshold: float = 0.98, tile_rows: int = 1024
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each row of `embeddings_df`.

    Two rows are linked if they share a `label` and the cosine similarity of their `embedding` is
    at least `threshold`. `component_id` is the minimum `vec_id` in the connected component, and
    `kept` flags the rows with that ID.

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a
    non-finite value. Vectors of different dimensions are never linked. Duplicate rows count as
    separate vectors. A row with a null `vec_id` is linked as usual, but never supplies the
    component ID and is not kept. Other columns are ignored, and empty input gives empty output.
    `tile_rows` does not affect the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("The threshold is a cosine.")
    digest = F.struct(
        *(F.xxhash64(F.lit(seed), "label", "embedding") for seed in (0, 1))
    )
    content_key = F.when(_is_valid_vector(), digest).alias("content")
    keyed_df = embeddings_df.select("vec_id", "label", "embedding", content_key)
    distinct_df = materialize(
        keyed_df.dropna(subset="content")
        .groupBy("content")
        .agg(
            F.first("label").alias("label"),
            F.first("embedding").alias("embedding"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
        .withColumn("length", F.size("embedding"))
    )
    axes = principal_axes(distinct_df)

    @F.arrow_udf("double")
    def project_onto_first_axis(embeddings: pa.Array) -> pa.Array:
        return pa.array(_normalize_embeddings(embeddings, len(axes)) @ axes[:, 0])

    projected_df = distinct_df.withColumn("lead", project_onto_first_axis("embedding"))
    nodes_df = with_row_number(
        projected_df, "node", ["label", "length", "lead", "content"]
    )
    tiles_per_block = F.least(
        F.lit(_BLOCK_TILES), F.greatest(F.lit(1), F.floor(_MAX_WIDTH / F.col("length")))
    )
    nodes_df = nodes_df.withColumn(
        "block", F.floor(F.col("node") / (tiles_per_block * tile_rows))
    )
    compare = partial(
        _compare_blocks, axes=axes, threshold=threshold, tile_rows=tile_rows
    )
    links_df = materialize(
        _block_pairs(nodes_df, threshold).mapInArrow(
            compare, "node long, links long, lowest long"
        )
    )
    summary_df = _summarize_links(nodes_df, links_df)
    component_id = F.coalesce("component_id", "vec_id")
    return lookup_join(
        keyed_df.select("vec_id", "content"), summary_df, "content"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def principal_axes(embeddings_df: DataFrame) -> np.ndarray:
    """Return the principal axes of the normalized embeddings as columns of an orthogonal matrix.

    Columns are sorted by descending eigenvalue, and the matrix is sized to the most common
    embedding dimension. Shorter vectors are zero-padded and longer ones keep their extra
    components, so the rotation preserves cosine similarity.
    """
    dim = min(
        embeddings_df.agg(F.mode(F.size("embedding"), True)).first()[0] or 1,
        _MAX_ROTATED_DIMS,
    )

    def compute_second_moments(batches: Batches) -> Batches:
        moments = np.zeros((dim, dim))
        for batch in batches:
            unit_vectors = _normalize_embeddings(batch["embedding"], dim)
            moments += unit_vectors.T @ unit_vectors
        flat_idx = np.flatnonzero(np.tril(moments))
        yield pa.record_batch({"cell": flat_idx, "moment": moments.ravel()[flat_idx]})

    partial_sums_df = embeddings_df.select("embedding").mapInArrow(
        compute_second_moments, "cell long, moment double"
    )
    totals = (
        partial_sums_df.groupBy("cell").agg(F.sum("moment").alias("moment")).toArrow()
    )
    moments = np.zeros(dim * dim)
    moments[totals["cell"].to_numpy()] = totals["moment"].to_numpy()
    return np.linalg.eigh(moments.reshape(dim, dim)).eigenvectors[:, ::-1].copy()


def _is_valid_vector() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _normalize_embeddings(embeddings: pa.Array, dim: int) -> np.ndarray:
    """L2-normalize each vector, then truncate or zero-pad it to `dim` components."""
    lengths = embeddings.value_lengths().to_numpy()
    starts = sizes_to_offsets(lengths)[:-1]
    values = embeddings.flatten().to_numpy().astype(np.float64)
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, starts)), lengths)
    unit_vectors = np.zeros((len(lengths), dim))
    truncated_lengths = np.minimum(lengths, dim)
    unit_vectors[np.arange(dim) < truncated_lengths[:, None]] = values[
        concat_ranges(starts, truncated_lengths)
    ]
    return unit_vectors


def _block_pairs(nodes_df: DataFrame, threshold: float) -> DataFrame:
    """Return the `left` and `right` members of each candidate block pair, once per pair.

    Linked unit vectors differ by at most `max_distance` on any axis, which allows a banded range
    join. Each block is indexed by the band it starts in, and probes the bands within range for
    itself and later blocks.
    """
    max_distance = math.sqrt(2 - 2 * threshold + _TOLERANCE)
    band_width = max(max_distance, 0.01)

    def to_band(position: Column) -> Column:
        return F.floor(position / band_width)

    ranges_df = nodes_df.groupBy(*_BLOCK_KEY).agg(
        F.min("lead").alias("low"), F.max("lead").alias("high")
    )
    bands = F.sequence(to_band(F.col("low")), to_band(F.col("high") + max_distance))
    probe_df = ranges_df.select(*_BLOCK_KEY, "high", F.explode(bands).alias("band"))
    index_df = ranges_df.select(
        "label",
        "length",
        F.col("block").alias("other"),
        "low",
        to_band(F.col("low")).alias("band"),
    )
    pairs_df = probe_df.join(index_df, ["label", "length", "band"]).filter(
        (F.col("block") <= F.col("other"))
        & (F.col("low") <= F.col("high") + max_distance)
    )
    members = F.collect_list(F.struct("node", "copies", "embedding"))
    blocks_df = nodes_df.groupBy(*_BLOCK_KEY).agg(members.alias("members"))
    with_left_df = lookup_join(pairs_df, blocks_df, _BLOCK_KEY, "inner").select(
        "label", "length", F.col("other").alias("block"), F.col("members").alias("left")
    )
    with_both_df = lookup_join(with_left_df, blocks_df, _BLOCK_KEY, "inner")
    return with_both_df.select("left", F.col("members").alias("right"))


def _compare_blocks(
    batches: Batches, axes: np.ndarray, threshold: float, tile_rows: int
) -> Batches:
    for batch in batches:
        for pair in zip(batch["left"], batch["right"]):
            left, right = (block.values.sort(by="node") for block in pair)
            for left_tile, right_tile in _candidate_tile_pairs(
                left, right, axes, threshold, tile_rows
            ):
                yield _links_between(left_tile, right_tile, axes, threshold)


def _candidate_tile_pairs(
    left: pa.StructArray,
    right: pa.StructArray,
    axes: np.ndarray,
    threshold: float,
    tile_rows: int,
) -> Iterator[tuple[pa.StructArray, pa.StructArray]]:
    """Yield the tile pairs of two sorted blocks, pruning members by a bound on the leading axes.

    Appending the residual norm as an extra coordinate gives the upper bound in one matrix product.
    """

    def build_bound_vectors(members: pa.StructArray) -> np.ndarray:
        unit_vectors, residual_norms = _project_onto_axes(
            _to_scaled_matrix(members), axes
        )
        leading = unit_vectors[:, :_FIRST_STEP_AXES]
        return np.column_stack([leading, residual_norms[:, leading.shape[1]]]).astype(
            np.float32
        )

    left_vectors = build_bound_vectors(left)
    right_vectors = build_bound_vectors(right)
    left_nodes = left.field("node").to_numpy()
    right_nodes = right.field("node").to_numpy()
    for left_start, right_start in product(
        range(0, len(left), tile_rows), range(0, len(right), tile_rows)
    ):
        if left_nodes[left_start] > right_nodes[right_start]:
            continue
        upper_bounds = (
            left_vectors[left_start : left_start + tile_rows]
            @ right_vectors[right_start : right_start + tile_rows].T
        )
        is_candidate = upper_bounds >= threshold - _FLOAT32_TOLERANCE
        if left_nodes[left_start] == right_nodes[right_start]:
            is_candidate = np.triu(is_candidate, 1)
        rows = np.flatnonzero(is_candidate.any(axis=1))
        if len(rows):
            columns = np.flatnonzero(is_candidate[rows].any(axis=0))
            yield left.take(left_start + rows), right.take(right_start + columns)


def _links_between(
    left: pa.StructArray, right: pa.StructArray, axes: np.ndarray, threshold: float
) -> pa.RecordBatch:
    """Return each linked node's degree (`links`) and component root (`lowest`) within a tile pair.

    A dense cluster therefore produces one row per vector and tile pair instead of one per link.
    """
    src, dst = find_similar_pairs(
        _to_scaled_matrix(left), _to_scaled_matrix(right), axes, threshold
    )
    members = pa.concat_arrays([left, right])
    nodes, first_idx, inverse = np.unique(members.field("node"), True, True)
    src, dst = inverse[src], inverse[dst + len(left)]
    # Comparing a tile with itself can produce duplicate links and self-loops.
    src, dst = src[src < dst], dst[src < dst]
    copies = members.field("copies").to_numpy()[first_idx]
    degrees = np.bincount(src, copies[dst], len(nodes))
    degrees = (degrees + np.bincount(dst, copies[src], len(nodes))).astype(np.int64)
    roots = nodes[_connected_components(len(nodes), src, dst)]
    return pa.record_batch({"node": nodes, "links": degrees, "lowest": roots}).filter(
        degrees > 0
    )


def _to_scaled_matrix(members: pa.StructArray) -> np.ndarray:
    """Stack the vectors, scaled losslessly by powers of two so that squaring cannot overflow."""
    values = members.field("embedding").flatten().to_numpy().astype(np.float64)
    values = values.reshape(len(members), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def find_similar_pairs(
    left: np.ndarray, right: np.ndarray, axes: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `left` and `right` row indices of pairs with cosine similarity >= `threshold`."""
    (left_rotated, left_residuals), (right_rotated, right_residuals) = (
        _project_onto_axes(left, axes),
        _project_onto_axes(right, axes),
    )
    rows = np.arange(len(left))
    columns = np.arange(len(right))
    dot_products = np.zeros((len(left), len(right)))
    start = 0
    while start < left_rotated.shape[1] and dot_products.size:
        end = min(max(2 * start, _FIRST_STEP_AXES), left_rotated.shape[1])
        dot_products += (
            left_rotated[rows, start:end] @ right_rotated[columns, start:end].T
        )
        upper_bounds = np.outer(
            left_residuals[rows, end], right_residuals[columns, end]
        )
        upper_bounds += dot_products
        is_candidate = upper_bounds >= threshold - _TOLERANCE
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        dot_products = dot_products[row_mask][:, column_mask]
        rows = rows[row_mask]
        columns = columns[column_mask]
        start = end

    candidates = np.nonzero(dot_products >= threshold - _TOLERANCE)
    rows = rows[candidates[0]]
    columns = columns[candidates[1]]
    is_match = dot_products[candidates] >= threshold + _TOLERANCE
    for i in np.flatnonzero(~is_match):
        u, v = left[rows[i]], right[columns[i]]
        is_match[i] = u @ v / math.sqrt((u @ u) * (v @ v)) >= threshold
    return rows[is_match], columns[is_match]


def _project_onto_axes(
    vectors: np.ndarray, axes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit vectors in the `axes` basis and their residual norms from each axis onward."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    unit_vectors = np.hstack(
        [
            unit_vectors[:, : len(axes)] @ axes[: unit_vectors.shape[1]],
            unit_vectors[:, len(axes) :],
        ]
    )
    residual_norms = np.sqrt(np.cumsum(unit_vectors[:, ::-1] ** 2, axis=1))[:, ::-1]
    return unit_vectors, np.pad(residual_norms, [(0, 0), (0, 1)])


def _connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the minimum index in its component, using hooking and pointer jumping."""
    parents = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        is_unmerged = parents[src] != parents[dst]
        src = parents[src[is_unmerged]]
        dst = parents[dst[is_unmerged]]
    return parents


def _summarize_links(nodes_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return `n_links` (including exact duplicates) and `component_id` for each `content` key."""
    edges_df = links_df.select(
        F.col("lowest").alias("low"), F.col("node").alias("high")
    )
    roots_df = find_component_roots(edges_df.filter("low < high").distinct())
    degrees_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    members_df = materialize(
        nodes_df.join(degrees_df, "node", "left")
        .join(roots_df, "node", "left")
        .select(
            "content",
            "first_id",
            F.coalesce("root", "node").alias("root"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    component_ids_df = members_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup_join(members_df, component_ids_df, "root").select(
        "content", "n_links", "component_id"
    )
