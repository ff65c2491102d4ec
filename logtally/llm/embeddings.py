"""Find near-duplicate vectors with an epsilon grid order join (Böhm et al., 2001).

Unit vectors with cosine similarity of at least t are within epsilon = sqrt(2 - 2t) of each other,
including under any orthogonal projection. Vectors are sorted by epsilon-wide grid cell over the
leading principal components. A pair of intervals in this order is pruned if their bounding boxes
are more than epsilon apart, and split otherwise: first by Spark into blocks, then within a task
into intervals small enough for one matrix multiplication. There are no false negatives. Pruning
depends on the variance explained by the leading components; isotropic data takes quadratic time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.arrays import get_bytes_and_offsets, list_array
from logtally.llm.corpus import deduplicate_by_key
from logtally.llm.tasks import Batches, map_batches, map_groups
from logtally.operators.components import connected_components
from logtally.operators.frames import union_all
from logtally.operators.ordering import running_sum, with_running_aggregates
from logtally.workspace import Workspace

COSINE_THRESHOLD = 0.9
GRID_DIMENSIONS = 12
BLOCK_BYTES = 2 * 1024**2

_FAN_OUT = 8
_TILE_KEY = ("tile_a", "tile_b")
_TILE_BLOCKS = 4
_LEAF_ROWS = 512
_TOLERANCE = 1e-6


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    grid_dimensions: int = GRID_DIMENSIONS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster (vec_id, embedding) rows and return (vec_id, n_links, component_id, kept).

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``.
    The minimum vec_id in each connected component is its ID and is marked as kept. Vectors that are
    null, empty or zero, or contain null or non-finite values, are never linked; neither are vectors
    of different lengths. Rows with a null vec_id are dropped, duplicate IDs resolve to their
    maximum vector, and other columns are ignored.
    """
    rows = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    rows = deduplicate_by_key(rows, "vec_id", "embedding")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_rows = rows.filter(
        is_finite & F.exists("embedding", lambda value: value != 0)
    )
    with Workspace(embeddings.sparkSession) as workspace:
        distinct_vectors = workspace.keep(
            valid_rows.groupBy("embedding").agg(
                F.min("vec_id").alias("node"), F.count("*").alias("copies")
            )
        )
        lengths = (
            distinct_vectors.groupBy(F.size("embedding"))
            .count()
            .filter("count > 1")
            .collect()
        )
        joins = (
            _GridJoin(
                threshold, length, min(length, grid_dimensions), block_bytes, workspace
            )
            for length in [length for length, _ in lengths] or [1]
        )
        links = workspace.keep(
            union_all(join.links(distinct_vectors) for join in joins)
        )
        components = connected_components(
            links.select("root", "node").toDF("a", "b").distinct()
        )
        degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
        # Join duplicates to their canonical row on a 128-bit hash to avoid reshuffling the vectors.
        hashes = (F.xxhash64(F.lit(seed), "embedding") for seed in (1, 2))
        digest = F.struct(*hashes).alias("digest")
        node_stats = distinct_vectors.select(digest, "node", "copies")
        node_stats = node_stats.join(degrees, "node", "left").join(
            components, "node", "left"
        )
        linked = valid_rows.select(digest, "vec_id").join(
            workspace.keep(node_stats), "digest"
        )

        component = F.coalesce("component", "node", "vec_id")
        return workspace.result(
            rows.join(linked, "vec_id", "left").select(
                "vec_id",
                (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias(
                    "n_links"
                ),
                component.alias("component_id"),
                (component == F.col("vec_id")).alias("kept"),
            )
        )


@dataclass(frozen=True)
class _GridJoin:
    """A similarity self-join over distinct vectors of the same length."""

    threshold: float
    length: int
    dimensions: int
    block_bytes: int
    work: Workspace

    def links(self, distinct_vectors: DataFrame) -> DataFrame:
        """Return each tile's spanning forest and per-node link counts as (node, root, links).

        A tile is a small square of the block-pair matrix. Each block is shuffled once per tile that
        needs it rather than once per pair, and group sizes stay bounded as the input grows.
        """
        blocks = self._blocks(
            distinct_vectors.filter(F.size("embedding") == self.length)
        )
        pairs = self._near_blocks(self.work.keep(blocks.select("block", "low", "high")))
        tile_blocks = blocks.drop("low", "high").join(
            _build_tiles(pairs).hint("shuffle_hash"), "block"
        )
        join_tile = partial(_join_tile, self.threshold)
        return map_groups(
            tile_blocks, _TILE_KEY, join_tile, "node long, root long, links long"
        )

    def _blocks(self, vectors: DataFrame) -> DataFrame:
        """Pack vectors into blocks in grid order, one row per block with its bounding box."""
        projected = map_batches(
            vectors,
            partial(_project, self._principal_axes(vectors)),
            "node long, copies long, embedding array<double>, point array<double>",
        )
        cell = F.transform(
            "point", lambda value: F.floor(value / _epsilon(self.threshold))
        )
        sort_keys = [cell, F.col("point")[0], F.col("node")]
        numbered = with_running_aggregates(
            projected, sort_keys, {"place": running_sum(F.lit(1))}
        )
        rows_per_block = max(1, self.block_bytes // (8 * self.length))
        return self.work.keep(
            map_groups(
                numbered.withColumn(
                    "block", F.expr(f"(place - 1) div {rows_per_block}")
                ),
                ["block"],
                _pack_block,
                "block long, low array<double>, high array<double>, "
                "nodes binary, copies binary, vectors binary, points binary",
            )
        )

    def _principal_axes(self, vectors: DataFrame) -> np.ndarray:
        """Return the leading eigenvectors of the normalized vectors' covariance, as columns."""
        moments = map_batches(
            vectors.select("embedding"), _compute_moments, "entry long, total double"
        )
        sums = moments.groupBy("entry").agg(F.sum("total").alias("total")).toArrow()
        products = np.zeros((self.length + 1, self.length + 1))
        products.flat[sums["entry"].to_numpy()] = sums["total"].to_numpy()
        products /= max(products[-1, -1], 1)
        covariance = products[:-1, :-1] - np.outer(products[-1, :-1], products[-1, :-1])
        return np.linalg.eigh(covariance).eigenvectors[:, ::-1][:, : self.dimensions]

    def _near_blocks(self, boxes: DataFrame) -> DataFrame:
        """Find candidate block pairs a <= b by splitting and pruning intervals level by level."""
        levels = math.ceil(math.log(boxes.count() + 1, _FAN_OUT))
        pairs = boxes.sparkSession.range(0, 1, 1, 1).selectExpr("id AS a", "id AS b")
        corners = [
            F.array(*(agg_func(F.col(name)[axis]) for axis in range(self.dimensions)))
            for name, agg_func in (("low", F.min), ("high", F.max))
        ]
        gaps = (
            F.expr(
                f"greatest(low_a[{axis}] - high_b[{axis}], low_b[{axis}] - high_a[{axis}], 0)"
            )
            for axis in range(self.dimensions)
        )
        within_epsilon = sum(gap * gap for gap in gaps) <= _epsilon(self.threshold) ** 2
        for level in reversed(range(levels)):
            intervals = boxes.groupBy(F.expr(f"block div {_FAN_OUT**level}")).agg(
                *corners
            )
            for side in "ab":
                first = F.col(side) * _FAN_OUT
                pairs = pairs.withColumn(
                    side, F.explode(F.sequence(first, first + _FAN_OUT - 1))
                )
                pairs = pairs.join(
                    intervals.toDF(side, f"low_{side}", f"high_{side}"), side
                )
            pairs = pairs.filter((F.col("a") <= F.col("b")) & within_epsilon).select(
                "a", "b"
            )
        return pairs


def _epsilon(threshold: float) -> float:
    return math.sqrt(2 - 2 * threshold) + _TOLERANCE


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _rescale_vectors(embeddings: pa.Array) -> np.ndarray:
    """Scale each vector by a power of two so squaring cannot overflow. Cosines are unchanged."""
    vectors = _to_matrix(embeddings)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalize_vectors(embeddings: pa.Array) -> np.ndarray:
    vectors = _rescale_vectors(embeddings)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compute_moments(batches: Batches) -> Iterator[list]:
    """Sum outer products of a partition's unit vectors, appending a 1 for the mean and count."""
    augmented = (
        np.column_stack(
            [_normalize_vectors(batch["embedding"]), np.ones(batch.num_rows)]
        )
        for batch in batches
    )
    products = np.ravel(sum((rows.T @ rows for rows in augmented), 0.0))
    yield [np.arange(len(products)), products]


def _project(axes: np.ndarray, batches: Batches) -> Iterator[list]:
    for batch in batches:
        points = _normalize_vectors(batch["embedding"]) @ axes
        point_lists = list_array(
            points.ravel(), np.arange(len(points) + 1) * axes.shape[1]
        )
        yield [batch["node"], batch["copies"], batch["embedding"], point_lists]


def _pack_block(rows: pa.RecordBatch) -> list:
    rows = rows.sort_by("place")
    vectors = _rescale_vectors(rows["embedding"])
    points = _to_matrix(rows["point"])
    arrays = rows["node"].to_numpy(), rows["copies"].to_numpy(), vectors, points
    packed = ([array.tobytes()] for array in arrays)
    return [rows["block"][:1], [points.min(axis=0)], [points.max(axis=0)], *packed]


def _build_tiles(pairs: DataFrame) -> DataFrame:
    """Return one row per tile and block. ``partners`` lists b for each pair with that block as a."""
    tile = (
        F.expr(f"{side} div {_TILE_BLOCKS}").alias(name)
        for side, name in zip("ab", _TILE_KEY)
    )
    endpoints = pairs.select(
        *tile, "a", "b", F.explode(F.array("a", "b")).alias("block")
    )
    partners = F.collect_set(F.when(F.col("block") == F.col("a"), F.col("b")))
    return endpoints.groupBy(*_TILE_KEY, "block").agg(partners.alias("partners"))


def _join_tile(threshold: float, blocks: pa.RecordBatch) -> list:
    return _Tile(blocks.sort_by("block")).join(threshold)


class _Tile:
    """A tile's blocks in grid order and the candidate block pairs to join."""

    def __init__(self, blocks: pa.RecordBatch):
        def unpack_column(name: str, dtype: type) -> np.ndarray:
            return get_bytes_and_offsets(blocks[name])[0].view(dtype)

        self._nodes = unpack_column("nodes", np.int64)
        self._copies = unpack_column("copies", np.int64)
        num_rows = len(self._nodes)
        self._vectors = unpack_column("vectors", np.float64).reshape(num_rows, -1)
        self._points = unpack_column("points", np.float64).reshape(num_rows, -1)
        self._boxes: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        offsets = get_bytes_and_offsets(blocks["nodes"])[1] // self._nodes.itemsize
        intervals = dict(
            zip(blocks["block"].to_pylist(), starmap(slice, pairwise(offsets)))
        )
        self._pairs = [
            (interval, intervals[partner])
            for interval, partners in zip(
                intervals.values(), blocks["partners"].to_pylist()
            )
            for partner in partners
        ]

    def join(self, threshold: float) -> list:
        norms = np.linalg.norm(self._vectors, axis=1)
        # Prefilter in float32, which is twice as fast. The cosine error is below one float32
        # epsilon per term, so this margin ensures every true link reaches the exact comparison.
        unit_vectors = (self._vectors / norms[:, None]).astype(np.float32)
        prefilter_threshold = (
            threshold - (unit_vectors.shape[1] + 2) * np.finfo(np.float32).eps
        )
        roots = np.arange(len(norms))
        link_counts = np.zeros(len(norms), np.int64)
        candidates = (
            self._near_intervals(*pair, _epsilon(threshold)) for pair in self._pairs
        )
        for slice_a, slice_b in chain.from_iterable(candidates):
            max_cosines = (unit_vectors[slice_b] @ unit_vectors[slice_a].T).max(axis=0)
            rows = np.flatnonzero(max_cosines >= prefilter_threshold) + slice_a.start
            if not len(rows):
                continue
            dots = self._vectors[rows] @ self._vectors[slice_b].T
            left, right = np.nonzero(
                dots / np.outer(norms[rows], norms[slice_b]) >= threshold
            )
            left, right = rows[left], right + slice_b.start
            left, right = left[left < right], right[left < right]
            np.add.at(link_counts, left, self._copies[right])
            np.add.at(link_counts, right, self._copies[left])
            roots = _union_components(roots, left, right)
        is_linked = link_counts > 0
        return [
            self._nodes[is_linked],
            self._nodes[roots[is_linked]],
            link_counts[is_linked],
        ]

    def _near_intervals(
        self, slice_a: slice, slice_b: slice, epsilon: float
    ) -> Iterator[tuple]:
        (low_a, high_a), (low_b, high_b) = self._box(slice_a), self._box(slice_b)
        gaps = np.maximum(low_a - high_b, low_b - high_a)
        if slice_a.start >= slice_b.stop or np.linalg.norm(gaps[gaps > 0]) > epsilon:
            return
        if (
            max(slice_a.stop - slice_a.start, slice_b.stop - slice_b.start)
            <= _LEAF_ROWS
        ):
            yield slice_a, slice_b
            return
        for half_a in _split_in_half(slice_a):
            for half_b in _split_in_half(slice_b):
                yield from self._near_intervals(half_a, half_b, epsilon)

    def _box(self, rows: slice) -> tuple[np.ndarray, np.ndarray]:
        if (cache_key := (rows.start, rows.stop)) not in self._boxes:
            self._boxes[cache_key] = self._points[rows].min(axis=0), self._points[
                rows
            ].max(axis=0)
        return self._boxes[cache_key]


def _split_in_half(rows: slice) -> list[slice]:
    if rows.stop - rows.start <= _LEAF_ROWS:
        return [rows]
    middle = (rows.start + rows.stop) // 2
    return [slice(rows.start, middle), slice(middle, rows.stop)]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge edges into a union-find forest, keeping every path fully compressed."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
