"""Pack tokenized documents into training sequences using best-two-fit bin packing.

The heuristic is from Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm" (1991).
Pieces are hash-partitioned into shards of a fixed target size, so each shard follows the corpus's
length distribution and leaves about one sequence partly filled. The packer receives only lengths,
never token ids.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from orderlake.llm.encoding import broadcast_tokenizer, encoder_for
from orderlake.llm.rows import unwrap_rows, wrap_rows
from orderlake.llm.runtime import map_groups, map_texts, stored
from orderlake.llm.text_arrays import (
    sizes_to_bounds,
    bounds_to_row_indices,
    to_binary,
    append_to_rows,
)

CONTEXT_TOKENS = 2048


def tokenize_and_split(
    docs: DataFrame,
    capacity: int = CONTEXT_TOKENS,
    end_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian unsigned 32-bit integers). Only a document's first piece can be
    shorter than ``capacity``. A null or empty text yields one piece containing ``end_id``. Rows are
    split independently, even if ``doc_id`` is null or duplicated. Other columns are ignored.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, bounds = append_to_rows(
            *encoder_for(tokenizer_bc.value).encode(batch["text"]), end_id
        )
        piece_bounds = sizes_to_bounds(-(-np.diff(bounds) // capacity))
        doc_indices = bounds_to_row_indices(piece_bounds)
        piece_indices = np.arange(len(doc_indices))
        pieces_after = piece_bounds[doc_indices + 1] - 1 - piece_indices
        split_offsets = np.append(0, bounds[doc_indices + 1] - capacity * pieces_after)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": (piece_indices - piece_bounds[doc_indices]).astype(np.int32),
                "start": split_offsets[:-1] - bounds[doc_indices],
                "length": np.diff(split_offsets),
                "ids": to_binary(ids.astype("<u4"), split_offsets),
            }
        )

    texts = docs.select(col("doc_id").cast("long"), "text")
    return map_texts(
        texts,
        split_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = CONTEXT_TOKENS, shard_size: int = 50_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, with no gaps between pieces.

    Only ``length`` is read. Duplicate rows are placed individually and ties on length follow input
    order, so packing is deterministic for the same input and partitioning. A row whose length is
    null or not between 1 and ``capacity`` gets its own sequence. Existing ``sequence_id`` and
    ``offset`` columns are overwritten and all others are preserved. Empty input returns no rows.
    """
    rows = stored(
        wrap_rows(pieces, "length", monotonically_increasing_id().alias("item"))
    )
    is_packable = coalesce(col("length").between(1, capacity - 1), lit(False))
    packable = rows.filter(is_packable)
    n_shards = max(1, math.ceil(packable.count() / shard_size))
    assignments = map_groups(
        packable.select(
            "item", "length", pmod(xxhash64("item"), lit(n_shards)).alias("shard")
        ),
        ["shard"],
        partial(_pack_shard, capacity=capacity),
        "item long, sequence_id long, offset long",
    )
    standalone = rows.filter(~is_packable).withColumns(
        {"sequence_id": col("item"), "offset": lit(0).cast("long")}
    )
    return unwrap_rows(
        packable.join(assignments, "item").unionByName(standalone),
        "sequence_id",
        "offset",
    )


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum so a data loader can verify each piece's token ids."""
    return pieces.withColumn("ids_crc32", crc32("ids"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list the pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Pack items into bins and yield the item lengths in each bin.

    Each bin is filled greedily with the longest item that fits. Its smallest item is then replaced
    by the best-fitting pair of unpacked items for as long as that improves utilization. The bin's
    first item is never replaced, since it would be the hardest to place later.
    """
    unpacked = _LengthMultiset(lengths)
    while unpacked:
        bin_lengths, free_space = [], capacity
        while length := unpacked.longest_within(free_space):
            unpacked.take(length)
            bin_lengths.append(length)
            free_space -= length
        while free_space and len(bin_lengths) > 1:
            pair = unpacked.best_pair_within(free_space + bin_lengths[-1])
            if sum(pair) <= bin_lengths[-1]:
                break
            for length in pair:
                unpacked.take(length)
            unpacked.put_back(bin_lengths.pop())
            bin_lengths = sorted([*bin_lengths, *pair], reverse=True)
            free_space = capacity - sum(bin_lengths)
        yield bin_lengths


class _LengthMultiset:
    """A multiset of positive lengths."""

    def __init__(self, lengths: Sequence[int]):
        self._counts = np.bincount(lengths)
        self._lengths = np.flatnonzero(self._counts).tolist()

    def __bool__(self) -> bool:
        return bool(self._lengths)

    def take(self, length: int) -> None:
        self._counts[length] -= 1
        if not self._counts[length]:
            del self._lengths[bisect_left(self._lengths, length)]

    def put_back(self, length: int) -> None:
        if not self._counts[length]:
            insort(self._lengths, length)
        self._counts[length] += 1

    def longest_within(self, limit: int) -> int | None:
        index = bisect_right(self._lengths, limit)
        return self._lengths[index - 1] if index else None

    def best_pair_within(self, limit: int) -> tuple[int, ...]:
        """Return the pair with the largest sum up to ``limit``. Ties go to the most balanced."""
        lengths = np.flatnonzero(self._counts[:limit])
        indices = np.arange(len(lengths))
        partner_indices = np.searchsorted(lengths, limit - lengths, side="right") - 1
        is_pair = (partner_indices > indices) | (
            (partner_indices == indices) & (self._counts[lengths] > 1)
        )
        if not is_pair.any():
            return ()
        shorter = lengths[is_pair][::-1]
        longer = lengths[partner_indices[is_pair]][::-1]
        best_index = np.argmax(shorter + longer)
        return int(longer[best_index]), int(shorter[best_index])


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    """Pack one shard. Each sequence uses its first item's id, which is unique across shards."""
    shard = shard.sort_by([("item", "descending")])
    lengths = shard["length"].to_pylist()
    items_by_length = defaultdict(list)
    for item_id, length in zip(shard["item"].to_pylist(), lengths):
        items_by_length[length].append(item_id)
    assignments = []
    for bin_lengths in best_two_fit(lengths, capacity):
        sequence_id = items_by_length[bin_lengths[0]][-1]
        offset = 0
        for length in bin_lengths:
            assignments.append((items_by_length[length].pop(), sequence_id, offset))
            offset += length
    return pa.table(
        list(np.array(assignments, np.int64).T), ["item", "sequence_id", "offset"]
    )
