"""Shard assignment by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score from the hash of the document key and its own name,
divided by its weight, and the lowest score is selected. Selection probability is thus proportional to weight, and a
child's score does not depend on its siblings. When a weight changes, documents move only into or out of the subtrees
that contain it (Weil et al., "CRUSH: controlled, scalable, decentralized placement of replicated data", 2006).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    lit,
    log,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from dwellflow.llm.frames import get_shuffle_partitions, unique_column_name
from dwellflow.operators.sizing import as_lookup

_LEVELS = ("region", "rack", "number")
_RANGES_PER_TASK = 8


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. A rack or region's weight is the sum of its shard weights. A weight of 0 drains a shard."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_layout(
    shard_count: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build a layout of equally weighted shards, filling racks and regions in order.

    Adding a shard in a new region moves documents only to that shard. Adding one to an existing region increases the
    region's weight, so some of the incoming documents go to the region's other shards.
    """
    racks = (number // shards_per_rack for number in range(shard_count))
    return [
        Shard(number, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for number, rack in enumerate(racks)
    ]


def shard_for_key(key: Column, layout: Sequence[Shard]) -> Column:
    """Return the key's shard number, which depends only on the key and the layout. Null is a valid key."""
    if (
        len({shard.number for shard in layout}) < len(layout)
        or min((shard.weight for shard in layout), default=0) < 0
    ):
        raise ValueError("shards need different numbers and weights of at least 0")
    shards = sorted(
        (shard for shard in layout if shard.weight > 0), key=attrgetter(*_LEVELS)
    )
    if not shards:
        raise ValueError("some shard must have a positive weight")

    def score_child(child: Column) -> Column:
        return struct(
            _rendezvous_score(key, child).alias("time"), child.below.alias("below")
        )

    def select_child(children: Column) -> Column:
        return array_min(transform(children, score_child)).below

    return select_child(select_child(select_child(_build_shard_tree(shards, 0))))


def assign_shards(
    docs: DataFrame,
    layout: Sequence[Shard],
    shard_col: str = "shard",
    slot_col: str = "slot",
) -> DataFrame:
    """Add `shard_col`, derived from ``doc_id``, and `slot_col`, a 0-based index within the shard in pseudorandom order.

    Existing columns with these names are replaced. Rows with equal or null ids get the same shard and different slots.
    The text is not used. Shards are split into hash buckets, which are counted first, so no task holds a whole shard.
    """
    bucket_col = unique_column_name(docs, "stretch")
    offset_col = unique_column_name(docs, "before")
    num_buckets = -(
        -get_shuffle_partitions(docs) * _RANGES_PER_TASK // max(len(layout), 1)
    )
    doc_id = col("doc_id").cast("bigint")
    id_hash = shiftrightunsigned(xxhash64(doc_id), 32)
    sharded_df = docs.withColumns(
        {
            shard_col: shard_for_key(doc_id, layout),
            bucket_col: shiftright(id_hash * num_buckets, 32),
        }
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy(shard_col).orderBy(bucket_col)
    ) - col("count")
    offsets_df = as_lookup(
        sharded_df.groupBy(shard_col, bucket_col)
        .count()
        .select(shard_col, bucket_col, bucket_offset.alias(offset_col))
    )
    index_in_bucket = (
        row_number().over(
            Window.partitionBy(shard_col, bucket_col).orderBy(id_hash, doc_id)
        )
        - 1
    )
    new_cols = [name for name in (shard_col, slot_col) if name not in docs.columns]
    indexed_df = sharded_df.join(offsets_df, [shard_col, bucket_col]).withColumn(
        slot_col, col(offset_col) + index_in_bucket
    )
    return indexed_df.select(
        *[f"`{name.replace('`', '``')}`" for name in docs.columns + new_cols]
    )


def write_shards(docs: DataFrame, output_dir: str, layout: Sequence[Shard]) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard."""
    assign_shards(docs, layout).sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def count_shard_moves(
    docs: DataFrame, old_layout: Sequence[Shard], new_layout: Sequence[Shard]
) -> DataFrame:
    """Count the documents moved by a layout change, as ``n_docs`` per ``from_shard`` and ``to_shard``."""
    doc_id = col("doc_id").cast("bigint")
    shard_cols = shard_for_key(doc_id, old_layout).alias("from_shard"), shard_for_key(
        doc_id, new_layout
    ).alias("to_shard")
    moved_df = docs.select(*shard_cols).filter("from_shard != to_shard")
    return moved_df.groupBy("from_shard", "to_shard").agg(count("*").alias("n_docs"))


def _build_shard_tree(shards: list[Shard], depth: int) -> Column:
    """Build a constant array of the nodes at this depth, each with its name hash, weight, and subtree or shard number."""
    children = []
    for _, group in groupby(shards, attrgetter(_LEVELS[depth])):
        members = list(group)
        path = [lit(str(getattr(members[0], level))) for level in _LEVELS[: depth + 1]]
        subtree = (
            _build_shard_tree(members, depth + 1)
            if depth + 1 < len(_LEVELS)
            else lit(members[0].number)
        )
        weight = lit(float(sum(member.weight for member in members)))
        children.append(
            struct(
                xxhash64(*path).alias("name"),
                weight.alias("weight"),
                subtree.alias("below"),
            )
        )
    return array(*children)


def _rendezvous_score(key: Column, child: Column) -> Column:
    uniform = (shiftrightunsigned(xxhash64(child["name"], key), 11) + 0.5) / 2.0**53
    return -log(uniform) / child.weight
