"""Shards of near-equal bytes that keep copies together: the minimax contiguous partition, in SQL functions only.

Groups of equal texts are laid end to end in the order of their first ids, and the line is cut so that the
largest shard is as small as any such cutting allows. A binary search finds that capacity, testing each value by
filling shards greedily. The search never sees the whole line. It treats the groups that it does not know as
divisible, which can only lower the answer, then looks up the groups around its cuts and searches again. Once
every cut falls between two groups, the lower bound has been reached by a real partition and is the optimum.

A group that exceeds the capacity gets a shard to itself. No cutting could make that shard smaller, and so the
other shards are balanced among themselves instead of being filled to the size of one huge group of copies.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    crc32,
    explode,
    get,
    least,
    length,
    lit,
    percentile_approx,
    struct,
    xxhash64,
)

from quern.llm.expressions import count_at_most
from quern.operators.blocks import BLOCK_COLUMN, block_count
from quern.operators.bounded import array_literal
from quern.operators.relational import with_column_evaluated_once
from quern.operators.running import RunningAggregate, with_running_aggregates
from quern.workspace import materialize

Extent = tuple[int, int]

LOOKUP_REACH = 64
_GROUP_KEYS = ("digest", "text_crc32", "size")


def greedy_boundaries(
    known: Sequence[Extent], total: int, capacity: int, shards: int
) -> list[int]:
    """Where each shard ends if it takes all that fits, or else one group, dividing none of the sorted ``known``."""
    cuts = [0]
    for _ in range(shards):
        limit = min(cuts[-1] + capacity, total)
        before = bisect_right(known, (limit, total))
        start, end = known[before - 1] if before else (0, 0)
        if limit < end:
            limit = start if start > cuts[-1] else end
        cuts.append(limit)
    return cuts[1:]


def find_min_capacity(known: Sequence[Extent], total: int, shards: int) -> int:
    """The lowest capacity at which the greedy shards hold everything."""
    return bisect_left(
        range(total),
        True,
        key=lambda size: greedy_boundaries(known, total, size, shards)[-1] == total,
    )


def _groups_near(extents: DataFrame, cuts: list[int], reach: int) -> list[Extent]:
    """The groups that lie within ``reach`` times their own size of a cut.

    They must grow geometrically with their distance, so a cut has at most about 2 * reach * ln(total) of them.
    """
    points = array_literal(cuts, "array<bigint>")
    passed = col("passed")
    distance = least(
        col("start") - get(points, passed - 1), get(points, passed) - col("end")
    )
    near = extents.withColumn("passed", count_at_most(cuts, col("start"))).where(
        distance <= col("size") * reach
    )
    return [(row.start, row.end) for row in near.select("start", "end").collect()]


def minimax_boundaries(
    extents: DataFrame, shards: int, reach: int = LOOKUP_REACH
) -> list[int]:
    """The byte at which each shard ends, for groups given as adjoining (start, end, size) from byte 0.

    ``reach`` trades the number of lookups against their size, and never changes the cuts.
    """
    total = extents.agg(F.max("end")).first()[0] or 0
    known: list[Extent] = []
    while True:
        cuts = greedy_boundaries(
            known, total, find_min_capacity(known, total, shards), shards
        )
        if {0, total}.union(*known).issuperset(cuts):
            return cuts
        known = sorted({*known, *_groups_near(extents, cuts, reach)})


def position_block(rows: DataFrame) -> Column:
    """The number of a row's block, for blocks of about equally many rows along ``position``."""
    blocks = block_count(rows.sparkSession)
    fractions = array_literal(
        [step / blocks for step in range(1, blocks)], "array<double>"
    )
    quantiles = rows.agg(percentile_approx("position", fractions, 10 * blocks)).first()[
        0
    ]
    return count_at_most(quantiles or [], col("position"))


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Per row only doc_id, size (UTF-8 bytes plus one), text_crc32, shard and slot (from 0, in id order).

    Equal texts share a shard, and null equals empty. Repeated rows count and get a slot each. A row without an
    id is ordered by the hash of its text. A group that outweighs the other shards has one to itself. The last
    shards may stay empty if there are few groups for each. No text is shuffled.
    """
    if shards < 1:
        raise ValueError("At least one shard is required.")
    content = coalesce(col("text").cast("string"), lit("")).cast("binary")
    rows = materialize(
        docs.select(
            "doc_id",
            coalesce(col("doc_id").cast("bigint"), xxhash64(content)).alias("position"),
            xxhash64(content).alias("digest"),
            crc32(content).alias("text_crc32"),
            (length(content).cast("bigint") + 1).alias("size"),
        )
    )
    block = position_block(rows)
    rows = with_column_evaluated_once(rows, BLOCK_COLUMN, block)
    # A group's rows are found again by (group, block), so that a huge group is spread like the ids are.
    groups = rows.groupBy(struct(*_GROUP_KEYS).alias("group")).agg(
        F.min("position").alias("position"),
        F.sum("size").alias("size"),
        collect_set(BLOCK_COLUMN).alias("blocks"),
    )
    bytes_so_far = {"end": RunningAggregate(col("size"))}
    extents = with_running_aggregates(
        with_column_evaluated_once(groups, BLOCK_COLUMN, block),
        [],
        ["position", "group"],
        bytes_so_far,
    )
    extents = materialize(extents.withColumn("start", col("end") - col("size")))
    shard = count_at_most(minimax_boundaries(extents, shards), col("start"))
    homes = extents.select(
        "group.*", shard.alias("shard"), explode("blocks").alias(BLOCK_COLUMN)
    )
    rows_before = {"slot": RunningAggregate(lit(1), exclusive=True)}
    placed = with_running_aggregates(
        rows.join(homes, [*_GROUP_KEYS, BLOCK_COLUMN]),
        ["shard"],
        ["position", *_GROUP_KEYS],
        rows_before,
    )
    return placed.select(
        "doc_id", "size", "text_crc32", "shard", coalesce("slot", lit(0)).alias("slot")
    )
