"""Pack documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split, into full-length chunks and a remainder. Chunks are hash-partitioned
into groups of a few thousand documents. Within a group they are placed from longest to shortest, each into the open
sequence with the tightest fit. Each group leaves about one sequence unfilled, so packing groups independently wastes
very little space, and the result does not depend on cluster size.
"""

from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from deedworks.functions.expressions import extend, to_aliased_columns, project
from deedworks.llm.support.arrays import ragged_indices
from deedworks.llm.support.tasks import map_chunks, prepare_workers, utf8
from deedworks.llm.support.tokens import TOKEN_DTYPE, encoder_for

SEQUENCE_CAPACITY = 4096
EOS_TOKEN_ID = 2
DOCS_PER_GROUP = 4096


class OpenSequences:
    """The open sequences of one group, indexed by remaining capacity.

    Leaf ``r`` of a segment tree counts the sequences with exactly ``r`` free token slots, and each internal node sums
    its children, so the best fit is found in logarithmic time.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.opened = 0
        self._leaves = 2 ** capacity.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._with_room = defaultdict(list)

    def _count(self, remaining: int, delta: int) -> None:
        node = self._leaves + remaining
        while node:
            self._counts[node] += delta
            node //= 2

    def _tightest_room(self, length: int) -> int | None:
        node = self._leaves + length
        while not self._counts[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        return node - self._leaves

    def place(self, length: int) -> tuple[int, int]:
        """Place a chunk in the best-fitting sequence, or a new one, and return the sequence index and offset."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"A piece of {length} tokens cannot be packed into sequences of {self.capacity}."
            )
        if remaining := self._tightest_room(length):
            sequence = self._with_room[remaining].pop()
            self._count(remaining, -1)
        else:
            sequence, remaining = self.opened, self.capacity
            self.opened += 1
        if remaining > length:
            self._with_room[remaining - length].append(sequence)
            self._count(remaining - length, 1)
        return sequence, self.capacity - remaining


def chunk_documents(
    docs: DataFrame,
    tokenizer_json: str,
    capacity: int = SEQUENCE_CAPACITY,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenise each full text, append ``eos_id``, and split the token ids into full-length chunks and a remainder.

    Returns one row per chunk with ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens`` and
    ``ids`` (little-endian 32-bit values). A null or empty text yields only the EOS token. Each row is treated as a
    separate document, so document ids may be null or duplicated. Other columns are ignored.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def chunk_batch(batch: pa.RecordBatch) -> dict:
        ids, offsets = encoder_for(tokenizer_broadcast.value).encode(
            utf8(batch["text"])
        )
        ids, token_counts = np.insert(ids, offsets[1:], eos_id), np.diff(offsets) + 1
        doc_index, chunk_index = ragged_indices(-(-token_counts // capacity))
        lengths = np.minimum(token_counts[doc_index] - chunk_index * capacity, capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_index),
            "start": chunk_index * capacity,
            "length": lengths,
            "doc_tokens": token_counts[doc_index],
            "ids": [
                chunk.tobytes() for chunk in np.split(ids, np.cumsum(lengths)[:-1])
            ],
        }

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return map_chunks(docs.select("doc_id", "text"), chunk_batch, schema)


def estimate_group_count(docs: DataFrame) -> int:
    """Return the number of groups to partition these documents' chunks into."""
    return max(ceil(docs.count() / DOCS_PER_GROUP), 1)


def pack_chunks(
    chunks: DataFrame, groups: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    Only ``length`` is required. All other columns go through the single shuffle, so drop any you do not need.
    Existing ``sequence_id`` and ``offset`` columns are replaced. Duplicate chunks are each placed separately, and
    chunks of equal length are ordered by a hash of their columns. Empty input produces empty output.
    """
    prepare_workers(chunks.sparkSession)
    chunks = chunks.drop("sequence_id", "offset")
    bucketed = extend(
        project(chunks, piece="struct(*)", draw="xxhash64(*)"),
        group=f"pmod(draw, {groups})",
    )
    ordered = bucketed.repartition("group").sortWithinPartitions(
        "group", F.desc("piece.length"), "draw"
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group, sequences = None, None
        for batch in batches:
            placements = np.zeros((2, len(batch)), np.int64)
            lengths = batch["piece"].field("length").to_pylist()
            for row, (group, length) in enumerate(
                zip(batch["group"].to_pylist(), lengths, strict=True)
            ):
                if group != current_group:
                    current_group = group
                    sequences = OpenSequences(capacity)
                sequence, offset = sequences.place(length)
                placements[:, row] = sequence * groups + group, offset
            packed = pa.RecordBatch.from_struct_array(batch["piece"])
            yield packed.append_column("sequence_id", placements[0]).append_column(
                "offset", placements[1]
            )

    schema = (
        StructType(list(chunks.schema))
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    return ordered.select("group", "piece").mapInArrow(pack_partition, schema)


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    capacity: int = SEQUENCE_CAPACITY,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Return the chunks from ``chunk_documents``, each with its ``sequence_id`` and ``offset``."""
    return pack_chunks(
        chunk_documents(docs, tokenizer_json, capacity, eos_id),
        estimate_group_count(docs),
        capacity,
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per training sequence with ``ids``, ``n_tokens`` (before padding), ``doc_ids`` and ``offsets``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_chunks = "sort_array(collect_list(struct(`offset`, doc_id, ids)))"
    sequences = packed.groupBy("sequence_id").agg(
        *to_aliased_columns(n_tokens="sum(length)", pieces=sorted_chunks)
    )
    pad_length = f"IF(bit_count(n_tokens) = 1, 0, CAST({capacity} - n_tokens AS INT))"
    padding = f"unhex(repeat('{np.array(pad_id, TOKEN_DTYPE).tobytes().hex()}', {pad_length}))"
    ids = f"concat(aggregate(pieces.ids, X'', (joined, more) -> concat(joined, more)), {padding})"
    return project(
        sequences,
        "sequence_id",
        "n_tokens",
        doc_ids="pieces.doc_id",
        offsets="pieces.offset",
        ids=ids,
    )
