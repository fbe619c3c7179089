"""Pack tokenised documents into training sequences using sum-of-squares bin packing.

Based on Csirik et al., "On the sum-of-squares algorithm for bin packing" (JACM 2006): each chunk
is placed to minimise the sum, over fill levels, of the squared number of partly filled sequences.
This keeps a few sequences open at every level, so that most later chunks find an exact fit.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.llm import batches, bpe
from plumbline.llm.batches import Batches
from plumbline.llm.columns import carried
from plumbline.llm.vocabulary import ID_TYPE
from plumbline.runtime.scratch import materialize

_ID_BYTES = ID_TYPE.itemsize
_LANE_BITS = 32


class SumOfSquaresPacker:
    """An online bin packer that tracks only the count and ids of open sequences per fill level."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._counts = np.zeros(capacity + 1, np.int32)
        self._open: list[list[int]] = [[] for _ in range(capacity)]
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a chunk and return its sequence id and offset. Ties go to the fullest level."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} ids doesn't suit sequences of {self._capacity}"
            )
        max_level = self._capacity - length
        source_counts = self._counts[: max_level + 1]
        target_counts = self._counts[length:]
        cost_delta = np.where(
            source_counts > 0,
            2 * (target_counts - source_counts + 1),
            np.iinfo(np.int32).max,
        )
        # Empty and full sequences are not part of the sum.
        cost_delta[0] = 2 * target_counts[0] + 1
        cost_delta[max_level] -= 1
        level = max_level - int(cost_delta[::-1].argmin())

        if level:
            sequence_id = self._open[level].pop()
            self._counts[level] -= 1
        else:
            sequence_id, self._opened = self._opened, self._opened + 1
        if level < max_level:
            self._open[level + length].append(sequence_id)
            self._counts[level + length] += 1
        return sequence_id, level


def tokenize_and_chunk(
    documents_df: DataFrame, tokenizer_file: str, eos_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenise each text, append ``eos_id``, and split it only if it exceeds ``capacity``.

    Returns one row per chunk, replacing ``text`` with ``start``, ``length``, ``ids`` (as in `bpe`)
    and the document's ``doc_tokens``. A null or empty text yields one chunk containing ``eos_id``.
    Each input row is treated as a separate document, even if its ``doc_id`` is null or duplicated.
    """
    passthrough = carried(documents_df, "text", "start", "length", "ids", "doc_tokens")
    encoded_df = bpe.encode(documents_df.select(passthrough, "text"), tokenizer_file)
    ids = F.col("ids")
    num_tokens = F.col("n_tokens") + 1

    def build_chunk(start: Column) -> Column:
        chunk_ids = F.substring(
            ids, (start * _ID_BYTES + 1).cast("int"), capacity * _ID_BYTES
        )
        eos_suffix = F.when(
            start + capacity >= num_tokens, _token_id_to_bytes(eos_id)
        ).otherwise(F.lit(b""))
        return F.struct(
            start.alias("start"),
            F.least(num_tokens - start, F.lit(capacity)).alias("length"),
            F.concat(chunk_ids, eos_suffix).alias("ids"),
            num_tokens.alias("doc_tokens"),
        )

    starts = F.sequence(F.lit(0), num_tokens - 1, F.lit(capacity))
    return encoded_df.select("carried.*", F.inline(F.transform(starts, build_chunk)))


def place(
    pieces: DataFrame, capacity: int = 4096, lane_pieces: int = 32_768
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it. Sequences have no gaps.

    Chunks are hashed into buckets (``lane``) of about ``lane_pieces`` rows, and each bucket is
    packed independently, longest chunk first. Larger buckets leave less padding. Chunks of equal
    length are ordered by hash, so placement is deterministic across task retries. Empty input
    produces empty output.
    """
    output_cols = ("sequence_id", "offset")
    chunks_df = materialize(
        pieces.select(carried(pieces, *output_cols), "length"), "pieces"
    )
    num_lanes = chunks_df.count() // lane_pieces + 1
    sorted_df = (
        chunks_df.withColumn("ticket", F.xxhash64(F.to_json("carried")))
        .withColumn("lane", F.pmod("ticket", F.lit(num_lanes)))
        .repartition(num_lanes, "lane")
        .sortWithinPartitions("lane", F.desc("length"), "ticket")
    )
    schema = batches.schema_with_carried_column(
        chunks_df, "sequence_id long, offset long"
    )
    placed_df = batches.map_partitions(
        sorted_df, partial(_pack_lanes, capacity=capacity), schema
    )
    return placed_df.select("carried.*", *output_cols)


def assemble_sequences(
    placed_df: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Concatenate placed chunks into sequences with ``ids``, ``n_tokens`` and chunk ``offsets``.

    The ids are padded to ``capacity``, unless the token count is a power of two.
    """
    chunks = F.col("pieces")
    num_tokens = F.col("n_tokens")
    pad_length = (
        F.when(F.bit_count(num_tokens) == 1, 0)
        .otherwise(capacity - num_tokens)
        .cast("int")
    )
    hex_ids = F.concat(
        F.array_join(chunks["digits"], ""),
        F.repeat(F.hex(_token_id_to_bytes(pad_id)), pad_length),
    )
    chunk = F.struct("offset", F.hex("ids").alias("digits"))
    return (
        placed_df.groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(chunk)).alias("pieces"),
            F.sum("length").alias("n_tokens"),
        )
        .select(
            "sequence_id",
            F.unhex(hex_ids).alias("ids"),
            num_tokens,
            chunks["offset"].alias("offsets"),
        )
    )


def _token_id_to_bytes(token_id: int) -> Column:
    return F.lit(token_id.to_bytes(_ID_BYTES, "little"))


def _pack_lanes(pieces: Batches, capacity: int) -> Batches:
    packer, current_lane = None, None
    for batch in pieces:
        placements = np.zeros((2, len(batch)), np.int64)
        chunks = zip(
            batch["lane"].to_pylist(), batch["length"].to_pylist(), strict=True
        )
        for row_idx, (lane, length) in enumerate(chunks):
            if lane != current_lane:
                packer = SumOfSquaresPacker(capacity)
                current_lane = lane
            sequence_id, offset = packer.place(length)
            placements[:, row_idx] = lane << _LANE_BITS | sequence_id, offset
        yield pa.record_batch(
            [batch["carried"], *placements], ["carried", "sequence_id", "offset"]
        )
