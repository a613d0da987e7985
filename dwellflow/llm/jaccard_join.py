"""Exact Jaccard similarity self-join on the word shingles of documents, using parity sketches.

1. Documents with identical shingle sets are collapsed into one node.
2. Each set emits sketch segments as blocking keys, per size band (see `parity_sketch`). Similar sets share a key.
3. Sets that share a key are grouped under their minimum tag. Only group memberships are stored, never candidate pairs.
4. Groups are split into tiles of bounded size. Within a tile, the Hamming distance between sketches prunes most pairs;
   texts are fetched and compared only for the remaining candidates.

A large group of near-duplicates takes roughly linear time: its members are first connected within random tiles, and
only those left outside its largest component are then compared with all the others.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log10,
    max_by,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from dwellflow.llm import parity_sketch
from dwellflow.llm.frames import (
    skew_aware_lookup,
    prepare_python_tasks,
    row_key,
    unique_column_name,
    text_or_empty,
)
from dwellflow.llm.ragged import RaggedArray, run_starts
from dwellflow.llm.words import slice_batches, shingle_sets, word_hashes
from dwellflow.operators.components import connected_components
from dwellflow.operators.lineage import materialize, materialize_and_release, measure
from dwellflow.operators.sizing import as_lookup, broadcast_if_fits

TILE_SHINGLES = 500_000
TIERED_SHINGLES = 500_000

_MEMBER_OVERHEAD_SHINGLES = 350
_COUNTED_SHINGLES = 4_000_000
_LEAST_REPEATS = 3
_REMEMBERED_SETS = 500_000
_LABEL_BYTES = 24
_TILE = ["leader", "row_chunk", "column_chunk"]
_SUMMARIES = (
    "doc_id bigint, row_key binary, n_shingles bigint, tag bigint, proof bigint, sketch binary, "
    "repeats array<struct<shingle: bigint, sets: bigint>>"
)


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster rows, returning ``doc_id``, ``n_shingles``, ``component_id``, ``class_size`` and ``set_id`` for each.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set is its distinct n-grams of
    `shingle_words` words, or the whole text if it is shorter. Two documents match if the Jaccard similarity of their
    sets is at least `threshold`. ``component_id`` is the minimum ID in the connected component, and ``set_id`` is the
    minimum ID among documents with an identical set. Shingles are compared by their 64-bit hashes.

    A null, empty or blank text has no shingles and forms a singleton cluster. Duplicate rows share a cluster. Rows
    with a null ID are matched like any other, and a cluster of only such rows has a null ``component_id``.
    """
    return (
        _JaccardSelfJoin(docs, shingle_words, threshold)
        .classes()
        .drop("row_key", "is_first")
    )


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``other_id`` and ``similarity`` for every matching pair of distinct shingle sets.

    Matching follows `cluster_near_duplicates`, and each set is identified by its ``set_id``. Output size and runtime
    are quadratic in the size of a group of distinct near-duplicates, which `cluster_near_duplicates` avoids.
    """
    return _JaccardSelfJoin(docs, shingle_words, threshold).pairs()


def link_counts(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_links``, the number of other rows it matches directly.

    Matching follows `cluster_near_duplicates`. Exact duplicates and repeated rows are counted without generating
    their pairs, so the cost is the same as `find_similar_pairs`. A text without shingles has no matches.
    """
    return _JaccardSelfJoin(docs, shingle_words, threshold).link_counts()


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum ID in each `cluster_near_duplicates` cluster, preserving all input columns."""
    duplicates_df = (
        _JaccardSelfJoin(docs, shingle_words, threshold)
        .classes()
        .filter("class_size > 1")
    )
    status_df, metrics = measure(
        duplicates_df.groupBy("row_key", "is_first").agg(F.count("*").alias("n_rows")),
        repeated="count_if(is_first AND n_rows > 1)",
    )
    status_col = unique_column_name(docs, "verdict")
    flagged_df = skew_aware_lookup(
        docs, row_key(), status_df.withColumn("key", col("row_key")), status_col
    )
    status = col(status_col)
    deduplicated_df = flagged_df.filter(
        status.isNull() | status.is_first & (status.n_rows == 1)
    )
    if metrics["repeated"]:
        deduplicated_df = deduplicated_df.unionByName(
            flagged_df.filter(status.is_first & (status.n_rows > 1)).dropDuplicates(
                [status_col]
            )
        )
    return deduplicated_df.drop(status_col)


def _shingle_set_key() -> Column:
    """Return the shingle set's digest as a join key, or null for an empty set so that it never matches."""
    return when(col("n_shingles") > 0, struct("tag", "proof"))


@dataclass(frozen=True)
class _SimilarityRule:
    shingle_words: int
    threshold: Fraction

    def sets(self, texts: pa.Array) -> RaggedArray:
        return shingle_sets(
            word_hashes(RaggedArray.from_bytes(pc.ascii_lower(texts))),
            self.shingle_words,
        )


class _JaccardSelfJoin:
    """Steps of the self-join, each materialized on first use."""

    def __init__(self, docs: DataFrame, shingle_words: int, threshold: float):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and at most 1"
            )
        prepare_python_tasks(docs.sparkSession)
        self._docs = docs.select(
            col("doc_id").cast("bigint"),
            row_key().alias("row_key"),
            text_or_empty().alias("text"),
        )
        self._rule = _SimilarityRule(
            shingle_words, Fraction(threshold).limit_denominator(10_000)
        )

    def classes(self) -> DataFrame:
        edges_df, edge_count = self._links(self._random_tiles(), spanning=True)
        components_df = _compute_components(edges_df, edge_count)
        large_groups_df = self._members.filter("chunks > 1")
        if not large_groups_df.isEmpty():
            tiles_df = _assign_tiles(
                _flag_main_component(_with_components(large_groups_df, components_df))
            )
            new_edges_df, new_edge_count = self._links(tiles_df, spanning=True)
            components_df = (
                _compute_components(
                    edges_df.union(new_edges_df), edge_count + new_edge_count
                )
                if new_edge_count
                else components_df
            )

        sets_df = _with_components(
            self._sets, components_df, "component IS NOT NULL OR n_rows > 1"
        )
        clusters_df = sets_df.groupBy("component").agg(
            F.count("*"), F.sum("n_rows"), F.min("first")
        )
        clustered_df = skew_aware_lookup(
            sets_df,
            col("component"),
            clusters_df.toDF("key", "n_rows", "size", "first"),
            "class",
        )
        set_id = col("first.doc_id").alias("set_id")
        lookup_df = clustered_df.select(
            _shingle_set_key().alias("key"),
            "n_rows",
            "class.size",
            "class.first",
            set_id,
        )
        return skew_aware_lookup(
            self._summaries.drop("sketch", "repeats"),
            _shingle_set_key(),
            lookup_df,
            "class",
        ).selectExpr(
            "doc_id",
            "row_key",
            "n_shingles",
            "if(class IS NULL, doc_id, class.first.doc_id) AS component_id",
            "coalesce(class.size, 1) AS class_size",
            "if(class IS NULL, doc_id, class.set_id) AS set_id",
            "class IS NULL OR class.first.row_key = row_key AS is_first",
        )

    def pairs(self) -> DataFrame:
        edges_df = self._all_links()
        doc_ids_df = self._sets.select("node", "first.doc_id")
        pairs_df = edges_df.join(doc_ids_df.toDF("one", "one_id"), "one").join(
            doc_ids_df.toDF("other", "other_id"), "other"
        )
        ordered_pairs_df = pairs_df.select(
            sort_array(array("one_id", "other_id")).alias("ids"), "similarity"
        )
        return ordered_pairs_df.selectExpr(
            "ids[0] AS doc_id", "ids[1] AS other_id", "similarity"
        )

    def link_counts(self) -> DataFrame:
        directed_edges_df = self._all_links().selectExpr(
            "stack(2, one, other, other, one) AS (node, partner)"
        )
        neighbors_df = directed_edges_df.join(
            self._sets.selectExpr("node AS partner", "n_rows"), "partner"
        ).select("node", "n_rows")
        duplicates_df = self._sets.filter("n_rows > 1").selectExpr(
            "node", "n_rows - 1 AS n_rows"
        )
        degrees_df = (
            neighbors_df.union(duplicates_df)
            .groupBy("node")
            .agg(F.sum("n_rows").alias("n_links"))
        )
        lookup_df = self._sets.join(degrees_df, "node").select(
            _shingle_set_key().alias("key"), "n_rows", "n_links"
        )
        joined_df = skew_aware_lookup(
            self._summaries.drop("sketch", "repeats"),
            _shingle_set_key(),
            lookup_df,
            "linked",
        )
        return joined_df.selectExpr("doc_id", "coalesce(linked.n_links, 0) AS n_links")

    def _all_links(self) -> DataFrame:
        members_df = self._members.withColumns(
            {"component": col("node"), "is_main": lit(False)}
        )
        edges_df, _ = self._links(_assign_tiles(members_df), spanning=False)
        return edges_df.distinct()

    @cached_property
    def _summaries(self) -> DataFrame:
        return materialize(
            self._docs.mapInArrow(partial(_compute_sketches, self._rule), _SUMMARIES)
        )

    @cached_property
    def _sets(self) -> DataFrame:
        """Distinct non-empty shingle sets, each with a node ID and a representative row."""
        representative = F.min(
            struct(isnull("doc_id").alias("is_unnamed"), "doc_id", "row_key")
        )
        return materialize(
            self._summaries.filter("n_shingles > 0")
            .groupBy("tag", "proof", "n_shingles")
            .agg(F.count("*").alias("n_rows"), representative.alias("first"))
            .withColumn("node", monotonically_increasing_id())
        )

    def _tiers(self) -> Broadcast:
        """Broadcast the frequency tiers of the most common shingles, aggregated from per-task repeat counts."""
        counts_df = (
            self._summaries.select(inline("repeats"))
            .groupBy("shingle")
            .agg(F.sum("sets").alias("sets"))
        )
        tiered_df, metrics = measure(
            counts_df.select("shingle", ceil(log10("sets")).alias("tier")),
            from_tier=f"array({', '.join(f'count_if(tier >= {tier})' for tier in range(parity_sketch.NUM_TIERS))})",
        )
        # Truncate only the tier that exceeds the size limit, which avoids sorting the lower tiers.
        cutoff_tier = sum(count > TIERED_SHINGLES for count in metrics["from_tier"]) - 1
        frequent_df = tiered_df.filter(f"tier > {cutoff_tier}").union(
            tiered_df.filter(f"tier = {cutoff_tier}").limit(TIERED_SHINGLES)
        )
        shingles, tiers = (
            column.to_numpy() for column in frequent_df.toArrow().columns
        )
        return self._docs.sparkSession.sparkContext.broadcast(
            parity_sketch.FrequencyTiers(shingles.view(np.uint64), tiers)
        )

    @cached_property
    def _members(self) -> DataFrame:
        """Candidate group memberships: any two sets that share a blocking key have a ``leader`` in common.

        Sets are identified by ``tag``, half of their digest; a tag collision can only add candidates. Sets that share
        a rare-shingle key are shuffled to one task. Common-shingle keys may be hot, so they are only ever aggregated.
        """
        keys_df = self._docs.select("text").mapInArrow(
            partial(_generate_blocking_keys, self._rule, self._tiers()),
            "key bigint, tag bigint, is_common boolean",
        )
        key_window = Window.partitionBy("spread")
        shared_keys_df = materialize_and_release(
            keys_df.selectExpr(
                "if(is_common, key ^ tag, key) AS spread", "tag", "is_common"
            )
            .withColumns(
                {
                    "leader": F.min("tag").over(key_window),
                    "last": F.max("tag").over(key_window),
                }
            )
            .filter("is_common OR leader < last")
            .selectExpr("if(is_common, spread ^ tag, NULL) AS key", "leader", "tag")
        )
        common_keys_df = shared_keys_df.filter("key IS NOT NULL")
        buckets_df = common_keys_df.groupBy("key").agg(
            F.min("tag").alias("leader"),
            F.max("tag").alias("last"),
            F.count("*").alias("n_rows"),
        )
        bucketed_df = skew_aware_lookup(
            common_keys_df,
            col("key"),
            buckets_df.filter("leader < last").drop("last"),
            "bucket",
        )
        rare_key_members_df = shared_keys_df.filter("key IS NULL").select(
            "leader", "tag"
        )
        memberships_df = (
            bucketed_df.filter("bucket IS NOT NULL")
            .select("bucket.leader", "tag")
            .union(rare_key_members_df)
            .distinct()
        )
        members_df = materialize(
            memberships_df.join(self._sets, "tag").select(
                "leader", "node", "n_shingles", "first.row_key"
            )
        )
        groups_df = (
            members_df.groupBy("leader")
            .agg(F.count("*"), _chunk_count())
            .toDF("key", "n_rows", "chunks")
        )
        chunked_df = skew_aware_lookup(
            members_df, col("leader"), groups_df.filter("chunks > 1"), "group"
        )
        return chunked_df.select(
            *members_df.columns, coalesce("group.chunks", lit(1)).alias("chunks")
        )

    def _random_tiles(self) -> DataFrame:
        """Use one tile per small group. Hash each member of a large group to two tiles, so overlaps connect them."""
        chunk_ids = [
            pmod(xxhash64("leader", "node", lit(seed)), 2 * col("chunks") - 1)
            for seed in range(2)
        ]
        chunked_df = self._members.withColumn(
            "chunk", explode(array_distinct(array(*chunk_ids)))
        )
        return chunked_df.selectExpr(
            "*", "chunk AS row_chunk", "chunk AS column_chunk", "node AS component"
        )

    def _links(self, tiles_df: DataFrame, spanning: bool) -> tuple[DataFrame, int]:
        """Return the tiles' similarity edges and their count. If `spanning`, skip edges not needed for connectivity."""
        member_cols = ["node", "component", "chunk", "n_shingles"]
        assignment_cols = [*_TILE, *member_cols, "row_key"]
        sketches_df = self._summaries.select("row_key", "sketch").join(
            as_lookup(tiles_df.select(*assignment_cols)), "row_key"
        )
        grouped_df = _group_by_tile(sketches_df, *assignment_cols, "sketch")
        member_schema = grouped_df.schema["members"].dataType.elementType
        candidates_df = as_lookup(
            grouped_df.mapInArrow(
                partial(_find_candidate_members, self._rule), member_schema
            ).select(*assignment_cols)
        )
        edges_df, metrics = measure(
            _group_by_tile(
                self._docs.join(candidates_df, "row_key"), *member_cols, "text"
            ).mapInArrow(
                partial(_verify_candidate_pairs, self._rule, spanning),
                "one bigint, other bigint, similarity double",
            )
        )
        return edges_df, metrics["rows"]


def _chunk_count(condition: Column | None = None) -> Column:
    """Return an aggregate for the number of chunks needed. Any two members fit in a chunk, regardless of size."""
    member_cost = least(
        col("n_shingles") + _MEMBER_OVERHEAD_SHINGLES, lit(TILE_SHINGLES // 2)
    )
    return ceil(
        F.sum(member_cost if condition is None else member_cost * condition.cast("int"))
        / TILE_SHINGLES
    )


def _compute_components(edges_df: DataFrame, edge_count: int) -> DataFrame:
    labels_df = connected_components(edges_df.select("one", "other"), edge_count)
    return broadcast_if_fits(labels_df, 2 * edge_count * _LABEL_BYTES)


def _with_components(
    nodes_df: DataFrame, components_df: DataFrame, condition: str = "true"
) -> DataFrame:
    labeled_df = nodes_df.join(components_df, "node", "left").filter(condition)
    return labeled_df.withColumn("component", coalesce("component", "node"))


def _flag_main_component(members_df: DataFrame) -> DataFrame:
    sizes_df = members_df.groupBy(col("leader").alias("key"), "component").count()
    largest_df = sizes_df.groupBy("key").agg(
        F.sum("count").alias("n_rows"), max_by("component", "count").alias("component")
    )
    joined_df = skew_aware_lookup(members_df, col("leader"), largest_df, "main")
    return joined_df.withColumn("is_main", col("component") == col("main.component"))


def _assign_tiles(members_df: DataFrame) -> DataFrame:
    """Assign tiles so that every pair in a group shares one, unless both members are in its largest component."""
    counts_df = members_df.groupBy("leader").agg(
        F.count("*"), _chunk_count(~col("is_main")), _chunk_count(col("is_main"))
    )
    groups_df = counts_df.toDF("key", "n_rows", "outer", "inner")
    hash_expr = "xxhash64(leader, node)"
    return (
        skew_aware_lookup(members_df, col("leader"), groups_df, "group")
        .filter("group.outer > 0")
        .withColumn(
            "chunk",
            expr(
                f"if(is_main, group.outer + pmod({hash_expr}, group.inner), pmod({hash_expr}, group.outer))"
            ),
        )
        .withColumn(
            "partner",
            expr("explode(sequence(0, group.outer + if(is_main, 0, group.inner) - 1))"),
        )
        .withColumns(
            {
                "row_chunk": least("chunk", "partner"),
                "column_chunk": greatest("chunk", "partner"),
            }
        )
    )


def _group_by_tile(members_df: DataFrame, *fields: str) -> DataFrame:
    """Collect members into one row per tile, deduplicating rows before the shuffle."""
    grouped_df = members_df.groupBy(*_TILE).agg(
        collect_set(struct(*fields)).alias("members")
    )
    return grouped_df.filter(size("members") > 1).selectExpr(
        "row_chunk = column_chunk AS is_diagonal", "members"
    )


def _compute_sketches(
    rule: _SimilarityRule, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each row's digest and sketch.

    Shingle sets are buffered, and on each flush their repeated-shingle counts are attached to the batch's last row.
    """
    slices, buffered_sets = slice_batches(batches), {}
    batch, buffer_size = next(slices, None), 0
    while batch is not None:
        sets, next_batch = rule.sets(batch["text"]), next(slices, None)
        tags, checksums = parity_sketch.compute_set_digests(sets)
        buffered_sets |= {tag: sets[index] for index, tag in enumerate(tags.tolist())}
        buffer_size += len(sets.values) + len(sets)
        flushed_shingles = np.empty(0, np.uint64)
        if next_batch is None or buffer_size >= _COUNTED_SHINGLES:
            flushed_shingles = np.concatenate(list(buffered_sets.values()))
            buffered_sets = {}
            buffer_size = 0
        repeats = _count_repeated_shingles(flushed_shingles)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "row_key": batch["row_key"],
                "n_shingles": sets.sizes,
                "tag": tags,
                "proof": checksums,
                "sketch": parity_sketch.folded_sketches(sets).to_bytes(),
                "repeats": pa.ListArray.from_arrays(
                    [0] * len(batch) + [len(repeats)], repeats
                ),
            }
        )
        batch = next_batch


def _count_repeated_shingles(shingles: np.ndarray) -> pa.StructArray:
    shingles.sort()
    lag = _LEAST_REPEATS - 1
    repeated = shingles[lag:][shingles[lag:] == shingles[:-lag]]
    starts = run_starts(repeated)
    counts = np.diff(starts, append=len(repeated)) + lag
    return pa.record_batch(
        {"shingle": repeated[starts].view(np.int64), "sets": counts}
    ).to_struct_array()


def _generate_blocking_keys(
    rule: _SimilarityRule, tiers: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each set's blocking keys. Tasks skip recently seen sets so that duplicates do not create hot keys."""
    seen_tags = set()
    for batch in slice_batches(batches):
        sets = rule.sets(batch["text"])
        tags, _ = parity_sketch.compute_set_digests(sets)
        unseen = {
            tag: index
            for index, tag in enumerate(tags.tolist())
            if tag not in seen_tags
        }
        if len(seen_tags) > _REMEMBERED_SETS:
            seen_tags.clear()
        seen_tags.update(unseen)
        unseen_indices = np.fromiter(unseen.values(), np.int64)
        set_indices, keys, key_tiers = parity_sketch.pigeonhole_keys(
            sets.take(unseen_indices), tiers.value, rule.threshold
        )
        yield pa.record_batch(
            {
                "key": keys,
                "tag": tags[unseen_indices[set_indices]],
                "is_common": key_tiers > 0,
            }
        )


class _Tile:
    """The members of one tile. Diagonal tiles compare all pairs; other tiles compare only cross-chunk pairs."""

    def __init__(self, members: pa.StructArray, is_diagonal: bool, threshold: Fraction):
        self.members, self._threshold = members, threshold
        self.components = members.field("component").to_numpy().copy()
        self._sizes = members.field("n_shingles").to_numpy()
        self._sides = (
            np.arange(len(members))
            if is_diagonal
            else members.field("chunk").to_numpy()
        )

    @classmethod
    def all_of(cls, batch: pa.RecordBatch, threshold: Fraction) -> Iterator["_Tile"]:
        for members, is_diagonal in zip(
            batch["members"], batch["is_diagonal"].to_pylist(), strict=True
        ):
            yield cls(members.values, is_diagonal, threshold)

    def plausible_pairs(
        self, sketches: RaggedArray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each member's index with the later members in other components that pass the size and sketch filters."""
        folded = parity_sketch.fold_to_shortest(
            [sketches[index] for index in range(len(sketches))]
        )
        for i in range(len(self.members) - 1):
            remaining = slice(i + 1, None)
            max_distances = parity_sketch.max_symmetric_difference(
                self._sizes[remaining] + self._sizes[i], self._threshold
            )
            is_eligible = (self.components[remaining] != self.components[i]) & (
                self._sides[remaining] != self._sides[i]
            )
            offsets = np.flatnonzero(
                is_eligible
                & (abs(self._sizes[remaining] - self._sizes[i]) <= max_distances)
            )
            distances = np.bitwise_count(folded[remaining][offsets] ^ folded[i]).sum(
                axis=1, dtype=np.int64
            )
            if len(candidates := i + 1 + offsets[distances <= max_distances[offsets]]):
                yield i, candidates


def _find_candidate_members(
    rule: _SimilarityRule, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        masks = []
        for tile in _Tile.all_of(batch, rule.threshold):
            masks.append(is_candidate := np.zeros(len(tile.members), bool))
            for i, candidates in tile.plausible_pairs(
                RaggedArray.from_bytes(tile.members.field("sketch"), np.uint64)
            ):
                is_candidate[i] = is_candidate[candidates] = True
        yield pa.RecordBatch.from_struct_array(
            batch["members"].flatten().filter(np.concatenate(masks))
        )


def _verify_candidate_pairs(
    rule: _SimilarityRule, spanning: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile in _Tile.all_of(batch, rule.threshold):
            sets, nodes, edges = (
                rule.sets(tile.members.field("text")),
                tile.members.field("node").to_numpy(),
                [],
            )
            for i, candidates in tile.plausible_pairs(
                parity_sketch.folded_sketches(sets)
            ):
                probe_set = sets[i]
                candidate_sets = sets.take(candidates)
                overlaps = candidate_sets.with_values(
                    probe_set[np.searchsorted(probe_set[:-1], candidate_sets.values)]
                    == candidate_sets.values
                ).sums()
                union_sizes = len(probe_set) + candidate_sets.sizes - overlaps
                matches = np.flatnonzero(
                    overlaps * rule.threshold.denominator
                    >= union_sizes * rule.threshold.numerator
                )
                if spanning:
                    matched_components, first_indices = np.unique(
                        tile.components[candidates[matches]], return_index=True
                    )
                    tile.components[np.isin(tile.components, matched_components)] = (
                        tile.components[i]
                    )
                    matches = matches[first_indices]
                neighbors = nodes[candidates[matches]]
                edges.append(
                    (
                        np.minimum(neighbors, nodes[i]),
                        np.maximum(neighbors, nodes[i]),
                        (overlaps / union_sizes)[matches],
                    )
                )
            if edges:
                columns = [np.concatenate(parts) for parts in zip(*edges, strict=True)]
                yield pa.record_batch(columns, ["one", "other", "similarity"])
