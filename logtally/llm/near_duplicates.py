"""Near-duplicate document clustering using ProbMinHash, LSH banding and exact verification.

Two documents are linked if their signatures share a band and their exact probability Jaccard
similarity meets the threshold. Each connected component is a cluster, identified by ``class_id``. A
single bucket may hold a third of the corpus, so its pairs are never fully enumerated:

1. Exact duplicates are collapsed into one representative.
2. Each bucket member is verified against the bucket's most central member. This resolves every
   bucket whose members end up in a single cluster.
3. The remaining buckets may still contain links between clusters. Their members go through an exact
   prefix filter (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008): the
   overlap of two texts is limited to their rarest shared shingle and those that are more frequent.
   This prunes texts that only share boilerplate. Every pair that passes the filter is verified.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    list_array,
    slice_by_size,
)
from logtally.llm.corpus import join_texts, prepare_texts
from logtally.llm.probminhash import (
    compute_band_keys,
    probability_jaccard,
    build_shingle_bags,
    compute_signatures,
    compute_log_weights,
)
from logtally.llm.tasks import CHUNK_BYTES, Batches, map_batches, map_texts
from logtally.operators.components import connected_components
from logtally.workspace import Workspace

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
BAND_ROWS = 5
FALSE_NEGATIVE_RATE = 1e-6

_TOLERANCE = 1e-9
_TILE_ROWS = 1000

# Materializes a DataFrame. Spark can split a skewed join key only if neither side comes directly
# from an aggregation.
Materializer = Callable[[DataFrame], DataFrame]


def compute_num_bands(
    threshold: float, band_rows: int, false_negative_rate: float
) -> int:
    """Return the band count that meets ``false_negative_rate`` for a pair at the threshold."""
    collision_prob = min(threshold**band_rows, 1 - false_negative_rate)
    return math.ceil(math.log(false_negative_rate) / math.log1p(-collision_prob))


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    band_rows: int = BAND_ROWS,
    false_negative_rate: float = FALSE_NEGATIVE_RATE,
) -> DataFrame:
    """Cluster near-duplicates and return (doc_id, class_id, kept) for each document.

    ``class_id`` is the smallest doc_id in the cluster, and only that document is marked ``kept``.

    Case and ASCII punctuation are ignored. A text shorter than ``shingle_words`` forms one shingle.
    A text with no words, such as a null or empty one, is clustered only with identical texts. See
    ``corpus.prepare_texts`` for how irregular rows are handled.
    """
    texts = prepare_texts(documents)
    num_bands = compute_num_bands(threshold, band_rows, false_negative_rate)
    with Workspace(documents.sparkSession) as workspace:
        sketches = workspace.keep(
            map_texts(
                texts,
                partial(_compute_sketches, shingle_words, num_bands, band_rows),
                "doc_id long, digest binary, buckets array<long>",
            )
        )
        materialize = partial(workspace.keep, most_rows=num_bands * sketches.count())
        representatives = workspace.keep(
            sketches.groupBy("digest").agg(
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("copies"),
                F.first("buckets").alias("buckets"),
            )
        )
        members = materialize(_find_candidate_buckets(representatives, materialize))
        bags = workspace.keep(
            map_texts(
                join_texts(texts, members.select("doc_id").distinct(), "semi"),
                partial(_serialize_bags, shingle_words),
                "doc_id long, shingles binary, counts binary",
            )
        )
        clusters = connected_components(
            materialize(
                _verify_pairs(_star_pairs(members, materialize), bags, threshold)
            )
        )

        members = materialize(
            _relabel(members.withColumn("class_id", F.col("doc_id")), clusters)
        )
        edges = materialize(
            _verify_pairs(
                _find_remaining_pairs(members, bags, threshold, materialize),
                bags,
                threshold,
            )
        )
        merged_clusters = connected_components(
            edges.select("class_a", "class_b").toDF("a", "b")
        )

        labels = representatives.select("digest", F.col("doc_id").alias("class_id"))
        labels = materialize(_relabel(_relabel(labels, clusters), merged_clusters))
        return workspace.result(
            sketches.join(labels, "digest").select(
                "doc_id",
                "class_id",
                (F.col("doc_id") == F.col("class_id")).alias("kept"),
            )
        )


def _compute_sketches(
    shingle_words: int, num_bands: int, band_rows: int, chunk: pa.RecordBatch
) -> list:
    bags = build_shingle_bags(chunk["text"], shingle_words)
    entries = np.column_stack([bags.shingles, bags.counts.astype(np.uint64)])
    digests = [
        xxhash.xxh3_128_digest(entries[start:end] if end > start else text.as_py())
        for (start, end), text in zip(pairwise(bags.bounds), chunk["text"])
    ]
    has_words = np.diff(bags.bounds) > 0
    band_keys = compute_band_keys(
        compute_signatures(bags, num_bands * band_rows), num_bands
    )[has_words]
    return [
        chunk["doc_id"],
        digests,
        list_array(band_keys.ravel(), lengths_to_offsets(has_words * num_bands)),
    ]


def _serialize_bags(shingle_words: int, chunk: pa.RecordBatch) -> list:
    bags = build_shingle_bags(chunk["text"], shingle_words)
    return [
        chunk["doc_id"],
        *(binary_array(v, bags.bounds) for v in (bags.shingles, bags.counts)),
    ]


def _find_candidate_buckets(
    representatives: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return (bucket, doc_id, centrality) for buckets with at least two members.

    Centrality is the sum of a document's bucket sizes, because the source of a group of edited
    copies falls into the group's largest bucket in every band.
    """
    entries = representatives.select(
        "doc_id", "copies", F.explode("buckets").alias("bucket")
    )
    bucket_sizes = entries.groupBy("bucket").agg(
        F.count("*").alias("texts"), F.sum("copies").alias("size")
    )
    members = entries.join(materialize(bucket_sizes.filter("texts > 1")), "bucket")
    weight = F.sum("size").over(Window.partitionBy("doc_id")).alias("weight")
    return members.select(
        "bucket", "doc_id", F.struct(weight, "doc_id").alias("centrality")
    )


def _star_pairs(members: DataFrame, materialize: Materializer) -> DataFrame:
    centers = materialize(
        members.groupBy("bucket").agg(F.max("centrality")["doc_id"].alias("a"))
    )
    pairs = members.join(centers, "bucket").select("a", F.col("doc_id").alias("b"))
    return materialize(pairs.filter("a != b").distinct())


def _relabel(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(
        components.withColumnRenamed("node", "class_id"), "class_id", "left"
    )
    return joined.withColumn("class_id", F.coalesce("component", "class_id")).drop(
        "component"
    )


def _verify_pairs(pairs: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs whose documents ``a`` and ``b`` meet the similarity threshold."""
    columns = pairs.columns

    def filter_similar(batches: Batches) -> Iterator[list]:
        for batch in batches:
            arrays = [
                map(partial(_deserialize_array, kind), batch[f"{name}_{side}"])
                for side in "ab"
                for name, kind in (("shingles", np.uint64), ("counts", np.int32))
            ]
            similarity = np.fromiter(map(probability_jaccard, *arrays), float)
            yield batch.select(columns).filter(
                similarity >= threshold - _TOLERANCE
            ).columns

    # Use a sort-merge join: pairs and bags both grow with the corpus, so neither can be broadcast.
    pairs_with_bags = pairs
    for side in "ba":
        side_bags = bags.toDF(side, f"shingles_{side}", f"counts_{side}")
        pairs_with_bags = pairs_with_bags.join(side_bags.hint("merge"), side)
    return map_batches(
        pairs_with_bags, filter_similar, ", ".join(f"{name} long" for name in columns)
    )


def _deserialize_array(kind: type, serialized: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(serialized.as_buffer(), kind)


def _find_remaining_pairs(
    members: DataFrame, bags: DataFrame, threshold: float, materialize: Materializer
) -> DataFrame:
    """Return cross-cluster candidate pairs by prefix filtering members of multi-cluster buckets."""
    is_mixed = (F.min("class_id") != F.max("class_id")).alias("is_mixed")
    mixed_buckets = materialize(
        members.groupBy("bucket").agg(is_mixed).filter("is_mixed")
    )
    unresolved = members.join(mixed_buckets, "bucket").select(
        "doc_id", "class_id", "centrality.weight"
    )
    unresolved = unresolved.toDF("doc_id", "class_id", "centrality").dropDuplicates(
        ["doc_id"]
    )
    entries = map_batches(
        bags.join(unresolved, "doc_id"),
        _deserialize_bags,
        "doc_id long, class_id long, centrality long, size int, total double, "
        "shingle long, weight double",
    )
    shingle_stats = entries.groupBy("shingle").agg(
        F.count("*").alias("holders"), is_mixed
    )
    suffix_window = Window.partitionBy("doc_id").orderBy(F.desc("holders"), "shingle")
    prefixes = materialize(
        entries.join(materialize(shingle_stats.filter("is_mixed")), "shingle")
        .withColumn("rest_size", F.count("*").over(suffix_window))
        .withColumn("rest_weight", F.sum("weight").over(suffix_window))
        .filter(F.col("rest_weight") >= (threshold - _TOLERANCE) * F.col("total"))
        .withColumn("excess", F.col("total") - F.col("size"))
    )
    posting_stats = materialize(
        prefixes.groupBy("shingle").agg(
            F.max_by("class_id", "centrality").alias("main_class"),
            F.ceil(F.count("*") / _TILE_ROWS).alias("tiles"),
            F.min("size").alias("least_size"),
            F.max("excess").alias("most_excess"),
        )
    )
    postings = prefixes.join(posting_stats, "shingle")

    # Every pair has a member outside the posting list's main cluster, so that cluster is never
    # self-joined. Prune probe rows that cannot reach the threshold even with a best-case match.
    max_share = _shared_weight_upper_bound(
        F.col("rest_size"), F.col("least_size"), F.col("most_excess")
    )
    is_candidate = _may_reach_threshold(
        threshold, F.col("rest_weight") / F.col("total"), max_share
    )
    probes = postings.filter((F.col("class_id") != F.col("main_class")) & is_candidate)
    x = probes.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    ).alias("x")
    y = postings.withColumn("tile", F.pmod(F.xxhash64("doc_id"), "tiles")).alias("y")
    common = F.least("x.rest_size", "y.rest_size")
    share_bounds = (
        F.least(
            F.col(f"{side}.rest_weight") / F.col(f"{side}.total"),
            _shared_weight_upper_bound(
                common, F.col(f"{side}.size"), F.col(f"{side}.excess")
            ),
        )
        for side in "xy"
    )
    is_canonical_order = F.expr("y.class_id = y.main_class OR y.class_id < x.class_id")
    return materialize(
        x.join(y, ["shingle", "tile"])
        .filter(is_canonical_order & _may_reach_threshold(threshold, *share_bounds))
        .select("y.doc_id", "x.doc_id", "y.class_id", "x.class_id")
        .toDF("a", "b", "class_a", "class_b")
        .distinct()
    )


def _deserialize_bags(batches: Batches) -> Iterator[list]:
    for batch in batches:
        for row_slice in slice_by_size(
            np.diff(get_bytes_and_offsets(batch["shingles"])[1]), CHUNK_BYTES
        ):
            chunk = batch[row_slice]
            shingles, byte_offsets = get_bytes_and_offsets(chunk["shingles"])
            weights = compute_log_weights(
                get_bytes_and_offsets(chunk["counts"])[0].view(np.int32)
            )
            offsets = byte_offsets // 8
            sizes, totals = np.diff(offsets), np.add.reduceat(weights, offsets[:-1])
            doc_columns = (
                *chunk.select(["doc_id", "class_id", "centrality"]).columns,
                sizes,
                totals,
            )
            yield [
                *(np.repeat(column, sizes) for column in doc_columns),
                shingles.view(np.int64),
                weights,
            ]


def _shared_weight_upper_bound(common: Column, size: Column, excess: Column) -> Column:
    """Bound the fraction of a text's weight in ``common`` shingles, given all weights are >= 1."""
    return (F.least(common, size) + excess) / (size + excess)


def _may_reach_threshold(threshold: float, p: Column, q: Column) -> Column:
    """Check whether the similarity upper bound 1/(1/p + 1/q - 1) meets the threshold.

    ``p`` and ``q`` are the fractions of each text's weight that it shares with the other.
    """
    return 1 / (1 / p + 1 / q - 1) >= threshold - _TOLERANCE
