"""Pack documents into training sequences that each match a target source mixture."""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
    rpad,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from dwellflow.llm.frames import (
    prepare_python_tasks,
    get_shuffle_partitions,
    text_or_empty,
)
from dwellflow.llm.mixture import WINDOWS_PER_SPAN, MixtureSchedule
from dwellflow.llm.ragged import RaggedArray, concat_ranges
from dwellflow.llm.tokens import broadcast_tokenizer
from dwellflow.llm.words import slice_batches
from dwellflow.operators.lineage import materialize
from dwellflow.operators.sizing import as_lookup
from dwellflow.session import create_local_df

_QUEUED_DOCS_SCHEMA = "part int, queue int, start_in_part bigint, doc_id bigint, source string, doc_tokens bigint, ids binary"
PIECES_SCHEMA = (
    "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, ids binary"
)


def pack_by_mixture(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 2048,
    weights: Mapping[str, float] | None = None,
    other_weight: float = 1.0,
    own_queues: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Split documents into pieces that fill sequences of `window` tokens, each with the target source mixture.

    Documents are queued by ``source`` in an order that depends only on `seed` and the rows. Sequences are filled in
    order by deficit round-robin over the queues, so only the last sequence needs padding.

    Without `weights`, each source's target is its share of all tokens, which every sequence can meet. Otherwise,
    targets are proportional to the weights until a source is exhausted, and unlisted sources use `other_weight`.
    Sources in `weights` and the top `own_queues` sources by document count get a dedicated queue; all other sources,
    including null, share one.

    Returns one row per piece with ``doc_id``, ``source``, ``start`` (token offset within the document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` and ``ids`` (little-endian uint32). Every token is in exactly one piece.
    A null or empty text encodes to just `end_id`, duplicate rows are all packed, and long texts span multiple sequences.
    """
    if window < 1 or min([other_weight, *(weights or {}).values()]) <= 0:
        raise ValueError("the window and all weights must be positive")
    spark = docs.sparkSession
    prepare_python_tasks(spark)
    docs = docs.select(
        col("doc_id").cast("bigint"),
        col("source").cast("string"),
        text_or_empty().alias("text"),
    )
    sources = sorted({*(weights or ()), *_largest_sources(docs, own_queues)})
    queued_df = _build_source_queues(
        docs, sources, broadcast_tokenizer(spark, tokenizer_file), end_id, seed
    )

    partition_totals_df = materialize(
        queued_df.groupBy("part", "queue").agg(F.sum("doc_tokens").alias("tokens"))
    )
    queue_sizes = dict(partition_totals_df.groupBy("queue").sum("tokens").collect())
    token_totals = [queue_sizes.get(queue, 0) for queue in range(len(sources) + 1)]
    queue_weights = (
        token_totals
        if weights is None
        else [weights.get(source, other_weight) for source in [*sources, None]]
    )
    partition_offset = F.sum("tokens").over(
        Window.partitionBy("queue").orderBy("part")
    ) - col("tokens")
    return (
        queued_df.join(
            as_lookup(
                partition_totals_df.select(
                    "part", "queue", partition_offset.alias("before")
                )
            ),
            ["part", "queue"],
        )
        .selectExpr(
            "queue",
            "before + start_in_part AS position",
            "doc_id",
            "source",
            "doc_tokens",
            "ids",
        )
        .mapInArrow(
            partial(
                _split_documents, MixtureSchedule(token_totals, queue_weights, window)
            ),
            PIECES_SCHEMA,
        )
    )


def assemble_sequences(
    pieces_df: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ordered ``pieces`` and ``ids`` padded to `window`."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "source", "ids"))
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        pieces_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            "n_tokens",
            transform("parts", lambda piece: piece.dropFields("ids")).alias("pieces"),
            rpad(token_ids, 4 * window, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        )
    )


def _largest_sources(docs: DataFrame, limit: int) -> list[str]:
    counts_df = docs.filter("source IS NOT NULL").groupBy("source").count()
    return [
        row.source for row in counts_df.orderBy(desc("count"), "source").take(limit)
    ]


def _build_source_queues(
    docs: DataFrame, sources: list[str], tokenizer: Broadcast, end_id: int, seed: int
) -> DataFrame:
    """Range-partition by random rank, tokenize and materialize, so each task has a contiguous slice of each queue."""
    queues_df = create_local_df(
        docs.sparkSession, enumerate(sources), "queue int, source string"
    )
    rank = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 32)
    num_partitions = get_shuffle_partitions(docs)
    return materialize(
        docs.join(broadcast(queues_df), "source", "left")
        .withColumns({"queue": coalesce("queue", lit(len(sources))), "rank": rank})
        .repartitionById(
            num_partitions, shiftright(col("rank") * num_partitions, 32).cast("int")
        )
        .sortWithinPartitions("rank", "doc_id", "source", "text")
        .mapInArrow(
            partial(_tokenise, tokenizer, end_id, len(sources) + 1), _QUEUED_DOCS_SCHEMA
        )
    )


def _tokenise(
    tokenizer: Broadcast,
    end_id: int,
    queue_count: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = tokenizer.value.encoder
    queue_offsets = [0] * queue_count
    id_dtype = np.min_scalar_type(max(end_id, encoder.greatest_id))
    for batch in slice_batches(batches):
        ids = encoder.encode(batch["text"], end_id)
        starts = []
        for queue, size in zip(
            batch["queue"].to_numpy().tolist(), ids.sizes.tolist(), strict=True
        ):
            starts.append(queue_offsets[queue])
            queue_offsets[queue] += size
        yield pa.record_batch(
            {
                "part": np.full(len(batch), TaskContext.get().partitionId(), np.int32),
                "queue": batch["queue"],
                "start_in_part": starts,
                "doc_id": batch["doc_id"],
                "source": batch["source"],
                "doc_tokens": ids.sizes,
                "ids": ids.with_values(ids.values.astype(id_dtype)).to_bytes(),
            }
        )


def _split_documents(
    schedule: MixtureSchedule, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split documents at their queue's allocation boundaries. A task computes only the spans its documents overlap."""
    served_before = lru_cache(4096)(schedule.served_before)
    get_span_allocations = lru_cache(256)(schedule.turns)

    def get_queue_allocations(
        queue: int, first_position: int, last_position: int
    ) -> np.ndarray:
        """Return the position, size, offset and window of the queue's allocations in the spans covering the range."""
        first_span, last_span = (
            bisect_right(
                range(schedule.span_count),
                position,
                key=lambda span: served_before(span)[queue],
            )
            - 1
            for position in (first_position, last_position)
        )
        spans = map(get_span_allocations, range(first_span, last_span + 1))
        allocations = np.hstack(
            [
                [span.positions[:, queue], span.sizes[:, queue], span.offsets[:, queue]]
                for span in spans
            ]
        )
        return np.vstack(
            [
                allocations,
                first_span * WINDOWS_PER_SPAN + np.arange(allocations.shape[1]),
            ]
        )[:, allocations[1] > 0]

    for batch in slice_batches(batches, "ids"):
        queues = batch["queue"].to_numpy()
        for queue in np.unique(queues):
            queue_batch = batch.filter(queues == queue)
            starts = queue_batch["position"].to_numpy()
            sizes = queue_batch["doc_tokens"].to_numpy()
            yield _build_piece_batch(
                queue_batch,
                *get_queue_allocations(queue, starts.min(), (starts + sizes).max() - 1),
            )


def _build_piece_batch(
    batch: pa.RecordBatch,
    positions: np.ndarray,
    sizes: np.ndarray,
    offsets: np.ndarray,
    sequence_ids: np.ndarray,
) -> pa.RecordBatch:
    """Intersect one queue's documents with its allocations and return one piece per overlap."""
    doc_starts = batch["position"].to_numpy()
    doc_sizes = batch["doc_tokens"].to_numpy()
    first_alloc_idx = np.searchsorted(positions, doc_starts, "right") - 1
    piece_counts = np.searchsorted(positions, doc_starts + doc_sizes) - first_alloc_idx
    doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
    alloc_idx = concat_ranges(first_alloc_idx, piece_counts)
    starts_in_queue = np.maximum(doc_starts[doc_idx], positions[alloc_idx])
    lengths = (
        np.minimum((doc_starts + doc_sizes)[doc_idx], (positions + sizes)[alloc_idx])
        - starts_in_queue
    )
    starts_in_doc = starts_in_queue - doc_starts[doc_idx]

    doc_token_ids = RaggedArray.from_bytes(
        batch["ids"], f"u{batch['ids'][0].as_buffer().size // doc_sizes[0]}"
    )
    ids = doc_token_ids.cut(doc_token_ids.offsets[doc_idx] + starts_in_doc, lengths)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "source": batch["source"].take(doc_idx),
            "start": starts_in_doc,
            "length": lengths,
            "doc_tokens": doc_sizes[doc_idx],
            "sequence_id": sequence_ids[alloc_idx],
            "offset": offsets[alloc_idx] + starts_in_queue - positions[alloc_idx],
            "ids": ids.with_values(ids.values.astype("<u4")).to_bytes(),
        }
    )
