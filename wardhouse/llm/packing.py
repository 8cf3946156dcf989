"""Pack tokenized documents into fixed-length sequences using sum-of-squares bin packing.

Let ``n[g]`` be the number of open sequences with room for ``g`` more tokens. Each piece is placed
to minimize the sum of ``n[g] ** 2``. This keeps many gap sizes available, so later pieces tend to
fill one exactly (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006). Since
all pieces are known in advance, they are placed longest first, and a new sequence is opened only
when a piece does not fit in any open one.

Each task tokenizes and packs its own documents in bounded batches. Only pieces from partially
filled sequences are shuffled, to be repacked with those from other tasks.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from wardhouse.llm.arrays import rebatch_by_bytes
from wardhouse.llm.frames import broadcast, text_or_empty, working_space
from wardhouse.llm.tokens import ID_TYPE, Encoder, resolve_tokenizer_path

SEQUENCE_TOKENS = 2048

# Token budget per batch, converted to a piece count by assuming every piece is full length.
BATCH_TOKENS = 1 << 23

_TEXT_BYTES = 1 << 20
_OUTPUT_BATCH_ROWS = 256

# (doc_id, piece, start, ids)
_Piece = tuple[object, int, int, bytes]

_PACKED_SCHEMA = "piece int, start long, ids binary, length long, sequence_id long, offset long, gap long"


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its sequence position.

    Each text is encoded with the ``tokenizer`` file and terminated with ``end_id``. Only documents
    longer than a sequence are split, into full-length pieces and a remainder. The output columns
    are ``doc_id``, ``piece`` (zero-based), ``start`` (within the document), ``ids`` (32-bit
    little-endian), ``length``, ``sequence_id`` and ``offset`` (within the sequence, contiguous
    from 0). Which pieces share a sequence depends on how ``docs`` is partitioned.

    Null or empty text produces only ``end_id``. Duplicate rows and rows with a null ID are packed
    normally. Pieces of equal length are packed in input order. Other columns are ignored.
    """
    if sequence_tokens < 1:
        raise ValueError("a sequence holds at least one token")
    batch_size = max(batch_tokens // sequence_tokens, 1)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    schema = StructType(
        [
            StructField("doc_id", texts.schema[0].dataType),
            *StructType.fromDDL(_PACKED_SCHEMA),
        ]
    )
    # Each worker deserializes a broadcast once, so the encoder's word cache is reused across tasks.
    encoder = broadcast(
        docs.sparkSession, Encoder(resolve_tokenizer_path(tokenizer).read_text("utf-8"))
    )
    tokenize = partial(_tokenize_and_split, encoder, end_id, sequence_tokens)
    pack = partial(_pack_pieces, to_arrow_schema(schema), sequence_tokens, batch_size)

    with working_space(docs.sparkSession) as persist:
        packed = persist(
            texts.mapInArrow(lambda batches: pack(0, tokenize(batches)), schema)
        )
    underfilled = packed.where(F.col("gap") > 0).select(
        "doc_id", "piece", "start", "ids", "sequence_id"
    )
    shuffle_key = F.xxhash64("sequence_id")
    repacked = (
        underfilled.repartition(
            max(-(-underfilled.count() // batch_size), 1), shuffle_key
        )
        .sortWithinPartitions(shuffle_key, "doc_id", "piece")
        .drop("sequence_id")
        .mapInArrow(lambda batches: pack(1, _iter_stored_pieces(batches)), schema)
    )
    return packed.where(F.col("gap") == 0).union(repacked).drop("gap")


def pack_sum_of_squares(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack ``lengths`` (each 1 to ``capacity``) into bins and return the item indices per bin."""
    bins: list[list[int]] = []
    bins_by_gap: dict[int, list[list[int]]] = {}
    gap_counts = np.zeros(capacity, np.int64)
    for index in sorted(range(len(lengths)), key=lambda index: -lengths[index]):
        length = lengths[index]
        candidate_gaps = np.flatnonzero(gap_counts[length:])
        if len(candidate_gaps):
            # The old gap's count drops by one and the new gap's rises by one, unless the bin is full.
            cost_deltas = (2 * gap_counts[candidate_gaps] + (candidate_gaps > 0)) - (
                2 * gap_counts[candidate_gaps + length] - 1
            )
            new_gap = int(candidate_gaps[cost_deltas.argmin()])
            target_bin = bins_by_gap[new_gap + length].pop()
            gap_counts[new_gap + length] -= 1
        else:
            new_gap, target_bin = capacity - length, []
            bins.append(target_bin)
        target_bin.append(index)
        if new_gap:
            bins_by_gap.setdefault(new_gap, []).append(target_bin)
            gap_counts[new_gap] += 1
    return bins


def _tokenize_and_split(
    encoder: Broadcast, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[_Piece]:
    end_bytes = np.array(end_id, ID_TYPE).tobytes()
    id_size = ID_TYPE.itemsize
    for batch in rebatch_by_bytes(batches, _TEXT_BYTES):
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.value.encode(batch["text"])
        ):
            ids += end_bytes
            for piece_index, start in enumerate(
                range(0, len(ids) // id_size, capacity)
            ):
                yield doc_id, piece_index, start, ids[
                    start * id_size : (start + capacity) * id_size
                ]


def _iter_stored_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[_Piece]:
    return (piece for batch in batches for piece in zip(*batch.to_pydict().values()))


def _pack_pieces(
    schema: pa.Schema,
    capacity: int,
    batch_size: int,
    sweep: int,
    pieces: Iterator[_Piece],
) -> Iterator[pa.RecordBatch]:
    """Pack pieces into sequences whose IDs encode the partition ID and pass (``sweep``, low bit)."""
    sequence_ids = count(TaskContext.get().partitionId() << 32 | sweep, 2)

    def iter_packed_rows() -> Iterator[tuple]:
        for batch in _batched(pieces, batch_size):
            lengths = [len(ids) // ID_TYPE.itemsize for *_, ids in batch]
            for indices, sequence_id in zip(
                pack_sum_of_squares(lengths, capacity), sequence_ids
            ):
                offset = 0
                gap = capacity - sum(lengths[index] for index in indices)
                for index in indices:
                    yield *batch[index], lengths[index], sequence_id, offset, gap
                    offset += lengths[index]
            batch.clear()

    for rows in _batched(iter_packed_rows(), _OUTPUT_BATCH_ROWS):
        yield pa.record_batch([list(column) for column in zip(*rows)], schema=schema)


def _batched(items: Iterable, size: int) -> Iterator[list]:
    items = iter(items)
    while batch := list(islice(items, size)):
        yield batch
