"""Pack tokenized documents into fixed-capacity sequences using bounded-space online best-fit bin packing.

Pieces are hash-partitioned, and each partition is packed as a stream (Csirik and Johnson, 2001): a piece goes into
the open sequence with the tightest fit, and the fullest sequence is closed when too many are open.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding

from tallyhouse.llm.batches import (
    SLICE_BYTES,
    iter_slice_ranges,
    sanitize_text,
    with_struct_fields,
)
from tallyhouse.llm.vocabulary import PRE_TOKEN_PATTERN, split_into_chunks
from tallyhouse.operators.salting import with_row_salt

CHUNKS_PER_ENCODE_BATCH = 512
DOCUMENTS_PER_PARTITION = 24_000
PACKING_PASSES = 3
PARTITION_ID_SHIFT = 36
MAX_OPEN_SEQUENCES = 4096
PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


class OpenSequencePool:
    """A pool of at most ``limit`` open sequences. Bit ``n`` of ``spaces`` is set if one has ``n`` free tokens."""

    def __init__(self, capacity: int, limit: int) -> None:
        self.capacity, self.limit = capacity, limit
        self.spaces = self.open = self.started = 0
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting sequence, and return the sequence number and the piece's offset."""
        if fit_mask := self.spaces >> length << length:
            sequence, space = self._take_fullest(fit_mask)
        else:
            if length < self.capacity and self.open == self.limit:
                self._take_fullest(self.spaces)
            sequence, space, self.started = (
                self.started,
                self.capacity,
                self.started + 1,
            )
        if remaining := space - length:
            self.by_space[remaining].append(sequence)
            self.spaces |= 1 << remaining
            self.open += 1
        return sequence, self.capacity - space

    def _take_fullest(self, space_mask: int) -> tuple[int, int]:
        space = (space_mask & -space_mask).bit_length() - 1
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.open -= 1
        return sequence, space


def read_tokenizer(path: str) -> Encoding:
    """Load a byte-level BPE vocabulary from a ``tokenizers`` JSON file into tiktoken, which merges faster.

    Both libraries produce the same ids if tokens are numbered in merge order and the text is split only by the
    standard pre-tokenization pattern. Any other file is rejected.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if config["normalizer"] or not splits_words or pre_tokenizer["add_prefix_space"]:
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merge_ids != sorted(set(merge_ids)) or len(
        split_into_chunks(pa.array([*special_tokens], pa.string())).codes
    ) > len(special_tokens):
        raise ValueError(
            f"{path} has merges out of order, or special tokens of several words"
        )
    # The file stores printable bytes as themselves, and maps space and all other bytes to code points from 256 up.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    vocab = {
        token: rank
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    }
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocab.items()
    }
    return Encoding(
        Path(path).name,
        pat_str=PRE_TOKEN_PATTERN.pattern,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: Encoding,
    capacity: int,
    eos_token_id: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id`` and split into pieces: ``doc_id, piece, start, length, ids``.

    Only documents longer than ``capacity`` are split; the first piece may be shorter and the rest are full.
    ``ids`` holds little-endian unsigned 32-bit integers. A null or empty text yields only ``eos_token_id``. Rows are
    processed independently, including duplicates and rows with a null id. Other columns are ignored.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_slice in (
            batch[rows]
            for batch in batches
            for rows in iter_slice_ranges(batch["text"], SLICE_BYTES)
        ):
            pieces = [
                (doc_id, *piece)
                for doc_id, ids in zip(
                    batch_slice["doc_id"].to_pylist(),
                    _encode_texts(batch_slice["text"], tokenizer),
                )
                for piece in _split_token_ids(
                    np.append(ids.values.to_numpy(), eos_token_id).astype("<u4"),
                    capacity,
                )
            ]
            yield pa.record_batch(list(zip(*pieces)), schema=PIECE_SCHEMA)
            # Arrow's allocator would otherwise retain freed pages, and the Python worker outlives the task.
            pa.default_memory_pool().release_unused()

    texts_df = docs.select(
        F.col(key).cast("long").alias("doc_id"), sanitize_text(text).alias("text")
    )
    return texts_df.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def estimate_packing_partitions(docs: DataFrame) -> int:
    """Choose a partition count that keeps tasks short while wasting little space in each one's last open sequences."""
    return docs.count() // DOCUMENTS_PER_PARTITION + 1


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    num_partitions: int,
    open_sequences: int = MAX_OPEN_SEQUENCES,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces whose ``length`` is between 1 and ``capacity``.

    Sequences are contiguous from offset 0. Each partition is packed in a few passes, longest piece first, so that
    short pieces fill the gaps. The order is stable across task retries, and duplicate rows are spread across partitions
    like any others. Existing output columns are replaced. Only partition ids and lengths are sent to Python workers.
    """
    input_df = pieces.drop("sequence_id", "offset")
    # The two output columns temporarily hold each piece's partition id and its hash, which orders it within a pass.
    partition_col, hash_col = "sequence_id", "offset"
    salted_df = (
        with_row_salt(input_df, partition_col)
        .withColumn(hash_col, F.xxhash64(partition_col))
        .withColumn(partition_col, F.pmod(hash_col, F.lit(num_partitions)))
    )

    def pack_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_partition, pool = None, None
        for partition_ids, lengths in batches:
            placements = np.empty((2, len(lengths)), np.int64)
            for row, (partition_id, length) in enumerate(
                zip(partition_ids.to_pylist(), lengths.to_pylist())
            ):
                if partition_id != current_partition:
                    current_partition = partition_id
                    pool = OpenSequencePool(capacity, open_sequences)
                sequence, placements[1, row] = pool.place(length)
                placements[0, row] = partition_id << PARTITION_ID_SHIFT | sequence
            yield pa.StructArray.from_arrays(
                list(placements), [partition_col, hash_col]
            )

    # Placement depends on earlier rows. Marking the UDF nondeterministic preserves the sort and blocks filter pushdown.
    pack_udf = F.arrow_udf(
        pack_batches, "sequence_id long, offset long"
    ).asNondeterministic()
    partitioned_df = salted_df.repartitionById(
        num_partitions, F.col(partition_col).cast("int")
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        partition_col,
        F.pmod(F.hash(hash_col), F.lit(PACKING_PASSES)),
        F.desc("length"),
        hash_col,
    )
    return with_struct_fields(sorted_df, pack_udf(partition_col, "length"))


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its ordered ``pieces``, for cross-document attention masking."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids"))
    )
    return packed_df.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.transform(pieces, lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _encode_texts(texts: pa.Array, tokenizer: Encoding) -> pa.ListArray:
    """Return the token ids of each text, encoding each distinct chunk only once."""
    chunks = split_into_chunks(texts)
    special_pattern = re.compile("|".join(map(re.escape, tokenizer.special_tokens_set)))
    encoded = (
        (
            tokenizer.encode(chunk, allowed_special="all")
            if special_pattern.search(chunk)
            else tokenizer.encode_ordinary(chunk)
        )
        for chunk in chunks.distinct.to_numpy(zero_copy_only=False)
    )
    arrays = [
        pa.array(batch, pa.list_(pa.uint32()))
        for batch in iter(lambda: [*islice(encoded, CHUNKS_PER_ENCODE_BATCH)], [])
    ]
    return chunks.expand(
        pa.chunked_array(arrays, pa.list_(pa.uint32())).combine_chunks()
    )


def _split_token_ids(
    ids: np.ndarray, capacity: int
) -> Iterator[tuple[int, int, int, bytes]]:
    ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
    for piece_index, end in enumerate(ends):
        start = max(end - capacity, 0)
        yield piece_index, start, end - start, ids[start:end].tobytes()
