"""Pack documents into training sequences, splitting only those that exceed the sequence capacity.

Pieces are hash-partitioned into pools of a few thousand. Each pool is an independent bin packing
problem with the same length distribution, solved by an island-model genetic algorithm
(``grouping_ga``) whose islands run in separate tasks. Between epochs, a shuffle migrates each
island's best packing to the next island in its pool. The search uses only piece lengths; tokens are
not moved until the result is joined back to them.
"""

import math
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from logtally.llm.corpus import prepare_texts
from logtally.llm.grouping_ga import Island
from logtally.llm.tasks import map_groups, map_texts
from logtally.llm.tokens import encoder_for
from logtally.workspace import Workspace

CAPACITY = 2048
END_OF_TEXT = 0

_TOKENIZE_BYTES = 4 * 1024**2
_PACKING_SCHEMA = (
    "pool long, island int, lengths array<int>, cost double, bins array<int>"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. ``children`` is the number of offspring per island per epoch."""

    pool_pieces: int = 8192
    islands: int = 3
    epochs: int = 2
    population: int = 4
    children: int = 30
    seed: int = 0


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    end_of_text: int = END_OF_TEXT,
) -> DataFrame:
    """Tokenize documents, append ``end_of_text`` and return (doc_id, piece, start, length, ids).

    Only documents longer than ``capacity`` tokens are split, into full pieces plus a remainder.
    ``ids`` holds unsigned 32-bit little-endian integers. A null or empty text yields one piece with
    a single token. See ``corpus.prepare_texts`` for how irregular rows are handled. The tokenizer
    file only needs to exist on the driver.
    """
    sc = documents.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def tokenize_chunk(chunk: pa.RecordBatch) -> list:
        ids, offsets = encoder_for(tokenizer_broadcast.value).encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_of_text)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        row_idx = offsets_to_row_indices(lengths_to_offsets(piece_counts))
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        piece_lengths = np.minimum(
            doc_lengths[row_idx] - piece_idx * capacity, capacity
        )
        serialized_ids = binary_array(
            ids.astype("<u4", copy=False), lengths_to_offsets(piece_lengths)
        )
        return [
            chunk["doc_id"].take(row_idx),
            piece_idx,
            piece_idx * capacity,
            piece_lengths,
            serialized_ids,
        ]

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(prepare_texts(documents), tokenize_chunk, schema, _TOKENIZE_BYTES)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``tokenize_into_pieces`` output, keeping all columns.

    Each sequence holds at most ``capacity`` tokens, contiguous from offset 0. All randomness is
    seeded, so task retries and reruns produce the same packing.
    """
    with Workspace(pieces.sparkSession) as workspace:
        pieces = workspace.keep(pieces.drop("sequence_id", "offset"))
        num_pieces, max_length = pieces.agg(F.count("*"), F.max("length")).first()
        if num_pieces and max_length > capacity:
            raise ValueError(
                f"a piece of {max_length} ids does not fit into {capacity}"
            )
        pool_id = F.pmod(
            F.xxhash64("doc_id", "piece"),
            math.ceil(num_pieces / config.pool_pieces) or 1,
        )
        members = F.sort_array(F.collect_list(F.struct("length", "doc_id", "piece")))
        pools = workspace.keep(
            pieces.groupBy(pool_id.alias("pool")).agg(members.alias("members"))
        )

        assignments = pools.join(_find_best_packings(pools, capacity, config), "pool")
        assignments = assignments.select(
            "pool", F.inline(F.arrays_zip("members", "bins"))
        ).select(
            "members.*", (F.shiftleft("pool", 32) + F.col("bins")).alias("sequence_id")
        )
        sequence_window = Window.partitionBy("sequence_id").orderBy("doc_id", "piece")
        positions = assignments.withColumn(
            "offset", F.sum("length").over(sequence_window) - F.col("length")
        )
        return workspace.result(
            pieces.join(positions.drop("length"), ["doc_id", "piece"])
        )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training rows: (sequence_id, length, ids, doc_ids, offsets)."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sequences.select(
        "sequence_id",
        "length",
        ids.alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _find_best_packings(
    pools: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return (pool, bins) with the lowest-cost packing across each pool's islands."""
    packings = pools.select(
        "pool",
        F.explode(F.lit(list(range(config.islands)))).alias("island"),
        F.col("members.length").cast("array<int>").alias("lengths"),
        F.lit(None).cast("double").alias("cost"),
        F.lit(None).cast("array<int>").alias("bins"),
    )
    for epoch in range(config.epochs):
        run_epoch = partial(_run_epoch, capacity, config, epoch)
        packings = map_groups(packings, ["pool", "island"], run_epoch, _PACKING_SCHEMA)
    return packings.groupBy("pool").agg(
        F.min(F.struct("cost", "bins"))["bins"].alias("bins")
    )


def _run_epoch(
    capacity: int, config: EvolutionConfig, epoch: int, rows: pa.RecordBatch
) -> list:
    """Evolve one island, keeping its population and copying its best packing to the next island."""
    pool_id = rows["pool"][0].as_py()
    island_id = rows["island"][0].as_py()
    lengths = rows["lengths"][0].values.to_numpy()
    island = Island(
        lengths,
        capacity,
        np.random.default_rng([config.seed, pool_id, island_id, epoch]),
    )
    # Sort so that the result does not depend on row order after the shuffle.
    initial_population = sorted(
        (bins.values.to_numpy() for bins in rows["bins"].drop_null()), key=bytes
    )
    population = island.evolve(initial_population, config.population, config.children)

    packings = [*population, population[0]]
    target_islands = [island_id] * len(population) + [(island_id + 1) % config.islands]
    costs = [island.cost(packing) for packing in packings]
    bins = [packing.astype(np.int32) for packing in packings]
    return [
        [pool_id] * len(packings),
        target_islands,
        [lengths] * len(packings),
        costs,
        bins,
    ]
