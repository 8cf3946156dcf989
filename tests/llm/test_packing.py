import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import in_order, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text
from wardhouse.llm.jobs import PACKING_TOKENIZER, packed_pieces, read_table
from wardhouse.llm.packing import pack_documents, pack_sum_of_squares
from wardhouse.llm.tokens import Encoder, resolve_tokenizer_path

# Unusual whitespace, letters with special lowercase mappings, and a combining accent.
EDGE_CASE_CHARS = "aZ's 1.\n\t\x1c\x85\xa0İΣé\u0301𠮷"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(resolve_tokenizer_path(PACKING_TOKENIZER)))


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = resolve_tokenizer_path(request.param).read_text()
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_pieces(tokenizer, docs, capacity, eos_id=0):
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, start, np.array(
                ids[start : start + capacity], "<u4"
            ).tobytes()


def check_and_count_excess_sequences(pieces, capacity) -> int:
    """Assert that sequences have no gaps or overflow; return their count minus the lower bound."""
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert max(seq_lengths.values()) <= capacity
    return len(seq_lengths) + sum(seq_lengths.values()) // -capacity


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    lengths.sort(reverse=True)
    bins = pack_sum_of_squares(lengths, 20)
    bin_by_position = {
        position: bin_id for bin_id, items in enumerate(bins) for position in items
    }
    gaps = {}

    def placement_cost(target_bin, length):
        counts = Counter(
            gap - length * (bin_id == target_bin) for bin_id, gap in gaps.items()
        )
        return sum(count**2 for gap, count in counts.items() if gap)

    assert sorted(sum(bins, [])) == list(range(len(lengths)))
    for position, length in enumerate(lengths):
        costs = {
            n: placement_cost(n, length) for n, gap in gaps.items() if gap >= length
        }
        chosen_bin = bin_by_position[position]
        assert (
            costs[chosen_bin] == min(costs.values())
            if costs
            else chosen_bin not in gaps
        )
        gaps[chosen_bin] = gaps.get(chosen_bin, 20) - length


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text(st.sampled_from(EDGE_CASE_CHARS) | st.characters(codec="utf-8")),
        min_size=1,
    )
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, reference = encoders
    actual = [
        np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(texts))
    ]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_job_packs_all_tokens_near_optimally(spark, sample_source, tokenizer):
    docs = collect_sorted_rows(
        read_table(spark, sample_source, "documents"), "doc_id", "text"
    )
    pieces = packed_pieces(spark, sample_source).collect()
    assert in_order(piece[:5] for piece in pieces) == [
        (*key, len(ids) // 4, zlib.crc32(ids))
        for *key, ids in reference_pieces(tokenizer, docs, 2048)
    ]
    assert check_and_count_excess_sequences(pieces, 2048) <= 2


def test_packs_long_and_short_documents_across_partitions(spark):
    texts = ["a " * 39] * 50 + ["a " * 23] * 50
    docs = documents(spark, enumerate(texts)).repartitionByRange(2, "doc_id")
    assert (
        check_and_count_excess_sequences(
            pack_documents(docs, PACKING_TOKENIZER, 0, 64).collect(), 64
        )
        == 0
    )


def test_small_batches_preserve_all_pieces(spark, tokenizer):
    rows = [(n, generate_text(n, random.Random(n).randrange(40))) for n in range(200)]
    pieces = pack_documents(
        documents(spark, rows), PACKING_TOKENIZER, 7, 32, 640
    ).collect()
    assert in_order(piece[:4] for piece in pieces) == list(
        reference_pieces(tokenizer, rows, 32, 7)
    )
    assert check_and_count_excess_sequences(pieces, 32) < 30


def test_packs_edge_case_documents(odd_docs, tokenizer):
    pieces = pack_documents(odd_docs, PACKING_TOKENIZER, 0).collect()
    expected = in_order(reference_pieces(tokenizer, EDGE_CASE_DOCUMENTS, 2048))
    assert in_order(piece[:4] for piece in pieces) == expected
    assert check_and_count_excess_sequences(pieces, 2048) <= 1


def test_handles_empty_input(no_docs):
    assert pack_documents(no_docs, PACKING_TOKENIZER, 0).isEmpty()
