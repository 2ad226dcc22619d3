"""Blocked pairwise comparison within groups, using bounded-size tasks and without materializing the pairs.

A group's query rows (flagged ``asker``) are hashed into blocks, as are its candidates (all of its members). A *tile*
pairs one query block with one candidate block, so every query-candidate pair occurs in exactly one tile. A small group
fits in a single tile, and none of its rows are replicated.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckmeta.llm.batches import run_start_mask
from deckmeta.llm.frames import settle
from deckmeta.operators.relational import lookup_join


def deal_tiles(members: DataFrame, weight: Column, block_weight: int) -> DataFrame:
    """Replicate each row to every ``tile`` in which it is a query (``ask``) or a candidate (``answer``).

    Expects ``group``, ``member`` and ``asker`` columns. Each block has a total weight of about ``block_weight``.
    Groups without query rows produce no tiles.
    """
    count_blocks = partial(_count_blocks, weight, block_weight)
    grids = members.groupBy("group").agg(
        count_blocks(F.col("asker")).alias("height"),
        count_blocks(F.lit(True)).alias("width"),
    )
    height = F.col("height")
    width = F.col("width")
    cell = F.col("cell")
    row_start = F.pmod(F.xxhash64("member"), height) * width
    column = F.pmod(F.xxhash64("member", "group"), width)
    candidate_cells = F.sequence(column, height * width - 1, width)
    query_cells = F.sequence(row_start, row_start + width - 1)
    cells = F.when(
        F.col("asker"), F.array_union(query_cells, candidate_cells)
    ).otherwise(candidate_cells)
    replicated = lookup_join(
        members, settle(grids.filter(height > 0)), ["group"]
    ).withColumn("cell", F.explode(cells))
    is_query = F.col("asker") & (cell - cell % width == row_start)
    return _assign_tiles(replicated, members.columns, is_query, cell % width == column)


def deal_chain(members: DataFrame, weight: Column, block_weight: int) -> DataFrame:
    """Assign rows to tiles of two adjacent blocks, so each row is shuffled at most twice.

    Unlike ``deal_tiles``, this covers only some pairs of a large group. Because the tiles overlap, those pairs are
    enough to connect rows that are mostly similar.
    """
    widths = members.groupBy("group").agg(
        _count_blocks(weight, block_weight, F.lit(True)).alias("width")
    )
    block = F.pmod(F.xxhash64("member", "group"), F.col("width"))
    cells = F.array(
        *(
            F.greatest(cell, F.lit(0))
            for cell in (block - 1, F.least(block, F.col("width") - 2))
        )
    )
    replicated = lookup_join(members, widths, ["group"]).withColumn(
        "cell", F.explode(F.array_distinct(cells))
    )
    return _assign_tiles(replicated, members.columns, F.col("asker"), F.lit(True))


def map_tiles(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each ``tile``, sorted by ``member``. It may return any number of rows.

    Tiles are compute-heavy relative to their size, so the partition count is set explicitly to stop Spark from
    coalescing partitions.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            bounds = [
                *np.flatnonzero(run_start_mask(batch["tile"].to_numpy())),
                len(batch),
            ]
            yield pa.concat_batches(
                [
                    func(batch.slice(start, stop - start))
                    for start, stop in pairwise(bounds)
                ]
            )

    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(num_partitions, "tile")
        .sortWithinPartitions("tile", "member")
        .mapInArrow(process_partition, schema)
    )


def columns_to_numpy(tile: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named columns of a tile as NumPy arrays."""
    return [tile[name].to_numpy(zero_copy_only=False) for name in names]


def _count_blocks(weight: Column, block_weight: int, included: Column) -> Column:
    return F.least(
        F.ceil(F.sum(F.when(included, weight)) / block_weight), F.count_if(included)
    )


def _assign_tiles(
    df: DataFrame, columns: list[str], is_query: Column, is_candidate: Column
) -> DataFrame:
    tile = F.xxhash64(F.isnull("group"), "group", "cell").alias("tile")
    return df.select(
        tile, is_query.alias("ask"), is_candidate.alias("answer"), *columns
    ).drop("group")


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches on tile boundaries so that no tile spans multiple batches."""
    pending = []
    for batch in batches:
        tile_ids = batch["tile"].to_numpy()
        last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
        if (
            last_tile_start
            or pending
            and pending[-1]["tile"][-1].as_py() != tile_ids[0]
        ):
            yield pa.concat_batches([*pending, batch.slice(0, last_tile_start)])
            pending = []
        pending.append(batch.slice(last_tile_start))
    if pending:
        yield pa.concat_batches(pending)
