"""Pack tokenized documents into training sequences using Karmarkar-Karp multiway differencing.

Token ids are stored in ``tokens``, a binary column of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import heapq
import math
from bisect import insort
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from adtally.llm.tasks import unique_column_name, with_arrow_columns
from adtally.llm.token_encoder import get_shared_encoder
from adtally.operators.skew import join_lookup, add_running_sum
from adtally.scratch import materialize, scratch_space
from adtally.shipping import ship_library

TOKEN_BYTES = 4

_PIECE_COLUMNS = ("doc_id", "start", "length")
_PLACEMENT_COLUMNS = ("sequence_id", "offset")
_PLACEMENT_SCHEMA = StructType(
    [
        StructField(name, LongType())
        for name in "piece group window offset skip length".split()
    ]
)
# Keeps rebalancing attempts linear in the number of items when their lengths cannot be balanced.
_TRIALS_PER_ITEM = 8


class ItemSlice(NamedTuple):
    """A slice of ``length`` tokens from an item, starting at offset ``skip``."""

    item: int
    skip: int
    length: int


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize whole texts and return ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``tokens`` per piece.

    Each text is encoded with the given ``tokenizers`` file and terminated with ``end_id``. Documents longer than
    ``capacity`` are split into full-length pieces and a remainder. A null or empty text yields only ``end_id``.
    Every row is treated as a document, including duplicates and rows with a null id. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def split_document(ids: np.ndarray) -> list[tuple]:
        ids = np.append(ids, end_id).astype("<u4")
        pieces = (
            (start, ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        )
        return [
            (start, len(piece), len(ids), piece.tobytes()) for start, piece in pieces
        ]

    def tokenize(texts: pa.Array) -> dict:
        ids, offsets = get_shared_encoder(tokenizer_json).encode(texts)
        return {
            "pieces": [
                split_document(doc_token_ids)
                for doc_token_ids in np.split(ids, offsets[1:-1])
            ]
        }

    schema = "pieces array<struct<start: long, length: long, doc_tokens: long, tokens: binary>>"
    return with_arrow_columns(docs, tokenize, schema, col("text")).select(
        "doc_id", inline("pieces")
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    group_pieces: int = 2_048,
    max_padding: float | None = None,
) -> DataFrame:
    """Assign each piece a ``sequence_id``, numbered consecutively from 0, and an ``offset`` within that sequence.

    Pieces need ``doc_id``, ``start`` and a ``length`` of 1 to ``capacity``. They are hash-partitioned into groups of
    about ``group_pieces``, and ``pack_windows`` packs each group using only the lengths. Pieces are not split unless
    ``max_padding`` is set and a group needs more sequences than that padding ratio allows. In that case
    ``split_items_into_gaps`` splits the pieces of the excess sequences, and ``tokens`` is sliced to match if present.

    Other columns pass through. The layout does not depend on the input partitioning; ties in length are broken by
    ``doc_id``. Empty input produces no sequences.
    """
    spark = pieces.sparkSession
    piece_col = unique_column_name(pieces, "piece")
    slice_col = unique_column_name(pieces, "part")
    ship_library(spark)
    pieces = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            piece_col, monotonically_increasing_id()
        )
    )
    n_groups = max(math.ceil(pieces.count() / group_pieces), 1)
    group_id = pmod(xxhash64(*_PIECE_COLUMNS), lit(n_groups)).alias("group")
    groups = pieces.select(
        col(piece_col).alias("piece"), *_PIECE_COLUMNS, group_id
    ).groupBy("group")
    with scratch_space(spark) as save:
        placements = save(
            groups.applyInArrow(
                lambda rows: _pack_group(rows, capacity, max_padding), _PLACEMENT_SCHEMA
            )
        )
        window_counts = placements.groupBy("group").agg(
            (F.max("window") + 1).alias("n_windows")
        )
        running_totals = add_running_sum(
            window_counts, "so_far", col("n_windows"), [], ["group"]
        )
        numbered = join_lookup(placements, running_totals, "group").withColumn(
            "sequence_id", expr("so_far - n_windows + window")
        )
        layout = materialize(
            numbered.selectExpr(
                f"piece AS {piece_col}",
                f"(skip, length) AS {slice_col}",
                *_PLACEMENT_COLUMNS,
            )
        )

    skip = col(slice_col)["skip"]
    length = col(slice_col)["length"]
    sliced_columns = {
        "start": col("start") + skip,
        "length": length,
        "tokens": _slice_tokens(skip, length),
    }
    updated_columns = {
        name: value for name, value in sliced_columns.items() if name in pieces.columns
    }
    return (
        pieces.join(layout, piece_col)
        .withColumns(updated_columns)
        .drop(piece_col, slice_col)
    )


def build_packing_manifest(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    max_padding: float | None = None,
) -> DataFrame:
    """Tokenize and pack documents, returning an ``ids_crc32`` checksum in place of each piece's ``tokens``.

    Tokens are never persisted. Only documents that are split during packing are tokenized a second time.
    """

    def tokenize_with_origin(df: DataFrame) -> DataFrame:
        origin = struct(*_PIECE_COLUMNS, xxhash64("tokens").alias("hash"))
        return tokenize_into_pieces(df, tokenizer_path, end_id, capacity).withColumn(
            "origin", origin
        )

    checksummed = (
        tokenize_with_origin(docs)
        .withColumn("ids_crc32", crc32("tokens"))
        .drop("tokens")
    )
    packed = materialize(pack_pieces(checksummed, capacity, max_padding=max_padding))
    split_pieces = packed.filter("length < origin.length")
    if not split_pieces.isEmpty():
        split_docs = docs.join(
            split_pieces, docs["doc_id"].eqNullSafe(split_pieces["doc_id"]), "left_semi"
        )
        tokens = (
            tokenize_with_origin(split_docs)
            .groupBy("origin")
            .agg(first("tokens").alias("tokens"))
        )
        checksum = crc32(
            _slice_tokens(col("start") - col("origin.start"), col("length"))
        )
        recomputed = (
            join_lookup(split_pieces, tokens, "origin")
            .withColumn("ids_crc32", checksum)
            .drop("tokens")
        )
        packed = packed.filter("length = origin.length").unionByName(recomputed)
    return packed.select(
        *_PIECE_COLUMNS, "ids_crc32", "doc_tokens", *_PLACEMENT_COLUMNS
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence with its ``tokens``, piece start ``offsets`` and unpadded ``length``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sequences = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "tokens"))).alias("pieces"),
        F.sum("length").alias("length"),
    )
    concatenated = aggregate(
        "pieces.tokens", lit(b""), lambda acc, piece: concat(acc, piece)
    )
    n_bytes = (
        when(bit_count("length") == 1, col("length")).otherwise(capacity).cast("int")
        * TOKEN_BYTES
    )
    padded = rpad(concatenated, n_bytes, lit(pad_id.to_bytes(TOKEN_BYTES, "little")))
    return sequences.select(
        "sequence_id",
        "length",
        col("pieces.offset").alias("offsets"),
        padded.alias("tokens"),
    )


def pack_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack items into balanced windows, starting from a lower bound on the count and adding more on overflow.

    An overflowing window is rebalanced against the others by differencing, least loaded first, until one reduces
    its load. If none does, it is split into two windows.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(
            f"a piece of {max(lengths)} tokens does not fit a sequence of {capacity}"
        )
    full_windows = [[item] for item, length in enumerate(lengths) if length == capacity]
    remaining = {
        item: length for item, length in enumerate(lengths) if length < capacity
    }
    min_windows = max(
        math.ceil(sum(remaining.values()) / capacity),
        sum(2 * length > capacity for length in remaining.values()),
        1,
    )
    windows = partition_by_differencing(remaining, min_windows)
    trials_left = _TRIALS_PER_ITEM * len(remaining)
    while windows and windows[-1][0] > capacity:
        load, items = windows.pop()
        for i, (_, other_items) in enumerate(windows[:trials_left]):
            trials_left -= 1
            rebalanced = partition_by_differencing(
                {item: remaining[item] for item in items + other_items}, 2
            )
            if rebalanced[-1][0] < load:
                del windows[i]
                break
        else:
            rebalanced = partition_by_differencing(
                {item: remaining[item] for item in items}, 2
            )
        for window in rebalanced:
            insort(windows, window)
    return full_windows + [items for _, items in windows]


def split_items_into_gaps(
    windows: Sequence[Sequence[int]],
    lengths: Sequence[int],
    capacity: int,
    n_windows: int,
) -> list[list[ItemSlice]]:
    """Keep the ``n_windows`` fullest windows and split all other items across their gaps, largest gap first.

    Some length distributions leave gaps under any packing, for example when most items are just over half a window.
    ``n_windows`` windows must have enough total capacity for all items.
    """
    loads = [sum(lengths[item] for item in items) for items in windows]
    order = sorted(range(len(windows)), key=lambda window: -loads[window])
    slices_by_window = {
        window: [ItemSlice(item, 0, lengths[item]) for item in windows[window]]
        for window in order[:n_windows]
    }
    open_windows = order[:n_windows]
    for item in (item for window in order[n_windows:] for item in windows[window]):
        skip = 0
        while skip < lengths[item]:
            window = open_windows[-1]
            length = min(lengths[item] - skip, capacity - loads[window])
            slices_by_window[window].append(ItemSlice(item, skip, length))
            skip, loads[window] = skip + length, loads[window] + length
            if loads[window] == capacity:
                open_windows.pop()
    return list(slices_by_window.values())


def partition_by_differencing(
    lengths: dict[int, int], n_windows: int
) -> list[tuple[int, list[int]]]:
    """Partition items into ``n_windows`` by largest differencing and return ``(load, items)`` per non-empty window.

    Each item starts as its own partial partition. The two partitions with the largest spread between maximum and
    minimum load are merged, pairing the fullest window of one with the emptiest of the other, until one remains.
    A partition stores only its non-empty windows, in ascending load order, so merge cost scales with the smaller one.
    """
    heap = [(-length, item, [(length, [item])]) for item, length in lengths.items()]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, larger), (_, _, smaller) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        overlap = max(len(larger) + len(smaller) - n_windows, 0)
        merged = [
            (a[0] + b[0], a[1] + b[1])
            for a, b in zip(larger[:overlap], reversed(smaller[:overlap]))
        ]
        del larger[:overlap]
        for window in merged + smaller[overlap:]:
            insort(larger, window)
        min_load = larger[0][0] if len(larger) == n_windows else 0
        heapq.heappush(heap, (min_load - larger[-1][0], tiebreaker, larger))
    return heap[0][2] if heap else []


def _slice_tokens(skip: Column, length: Column) -> Column:
    return substring(
        "tokens",
        (skip * TOKEN_BYTES + 1).cast("int"),
        (length * TOKEN_BYTES).cast("int"),
    )


def _pack_group(pieces: pa.Table, capacity: int, max_padding: float | None) -> pa.Table:
    pieces = pieces.sort_by([(name, "ascending") for name in _PIECE_COLUMNS])
    lengths = pieces["length"].to_pylist()
    windows = pack_windows(lengths, capacity)
    max_windows = (
        len(windows)
        if max_padding is None
        else math.ceil(sum(lengths) / capacity / (1 - max_padding))
    )
    rows = []
    for window, slices in enumerate(
        split_items_into_gaps(windows, lengths, capacity, max_windows)
    ):
        offset = 0
        for item, skip, length in sorted(slices):
            rows.append((item, window, offset, skip, length))
            offset += length
    items, *placement_arrays = map(pa.array, zip(*rows))
    return pa.table(
        [pieces["piece"].take(items), pieces["group"].take(items), *placement_arrays],
        _PLACEMENT_SCHEMA.names,
    )
