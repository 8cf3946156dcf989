import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    tokenize_words,
)
from wardhouse.definitions import load_job_sql
from wardhouse.llm.jobs import SCORING_VOCABULARY, document_likelihoods
from wardhouse.llm.lattice import BAND_BYTES, Lattice, Vocabulary
from wardhouse.llm.lm_scoring import score_documents

PIECES = ("a", "b", " ", "é", " a", "ab", "ba", "aba", " abé")
SMALL_VOCABULARY = Vocabulary.of(
    {piece.encode(): -rank / 2 for rank, piece in enumerate(PIECES)}
)
PIECE_PROBABILITIES = dict(
    zip(SMALL_VOCABULARY.pieces, np.exp(SMALL_VOCABULARY.scores))
)


def enumerate_segmentations(data: bytes) -> list[list[bytes]]:
    heads = [
        data[:end]
        for end in range(1, len(data) + 1)
        if data[:end] in PIECE_PROBABILITIES
    ]
    return [
        [head, *tail]
        for head in heads
        for tail in enumerate_segmentations(data[len(head) :])
    ] or [[]]


def weighted_segmentations(word: str) -> list[tuple[list[bytes], float]]:
    paths = enumerate_segmentations(f" {word}".encode() if word else b"\xff")
    return [(path, math.prod(map(PIECE_PROBABILITIES.get, path))) for path in paths]


def marginal_probability(word: str) -> float:
    return sum(weight for _, weight in weighted_segmentations(word))


@pytest.mark.parametrize("band_bytes", [1, 3, BAND_BYTES])
@pytest.mark.parametrize("copies", [1, 20])
@settings(deadline=None, max_examples=50, database=None)
@given(words=st.lists(st.text("abéc", max_size=8), min_size=1, max_size=6))
def test_lattice_marginalizes_over_all_segmentations(band_bytes, copies, words):
    words = words * copies
    lattice = Lattice(SMALL_VOCABULARY, pa.array(words), band_bytes)
    assert np.allclose(
        lattice.log_probabilities(),
        np.log([marginal_probability(word) for word in words]),
    )
    expected = Counter()
    for count, word in enumerate(words, 1):
        total = marginal_probability(word)
        for path, weight in weighted_segmentations(word):
            for piece in path:
                expected[piece] += count * weight / total
    actual = lattice.expected_counts(np.arange(1, len(words) + 1))
    assert np.allclose(actual, [expected[piece] for piece in SMALL_VOCABULARY.pieces])


def test_long_text_without_spaces_is_fully_scored_in_bounded_memory():
    # No piece spans the "c", so each repetition is segmented independently.
    unit, repeats = "ababac", 20_000
    paths = [
        (path, math.prod(map(PIECE_PROBABILITIES.get, path)))
        for path in enumerate_segmentations(unit.encode())
    ]
    total = sum(weight for _, weight in paths)
    words = pa.array(["ab", "c" + unit * repeats])
    tracemalloc.start()
    lattice = Lattice(SMALL_VOCABULARY, words, band_bytes=1_000)
    piece_counts = dict(
        zip(SMALL_VOCABULARY.pieces, lattice.expected_counts(np.array([0, 1])))
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 40 * len(unit) * repeats
    assert lattice.log_probabilities() == pytest.approx(
        [
            math.log(marginal_probability("ab")),
            math.log(marginal_probability("c")) + repeats * math.log(total),
        ]
    )
    count_per_repeat = (
        sum(path.count(b"aba") * weight for path, weight in paths) / total
    )
    assert piece_counts[b"aba"] == pytest.approx(repeats * count_per_repeat)


@pytest.mark.parametrize("common_words", [0, 2, 100])
def test_document_score_is_sum_of_token_scores(spark, common_words):
    texts = ["ABA abé\nab aba", "ba c", None]
    docs = documents(spark, enumerate(texts))
    scored_df = score_documents(
        docs, SMALL_VOCABULARY, F.col("doc_id") == 0, 0, common_words
    )
    assert collect_sorted_rows(scored_df) == [
        pytest.approx(
            (
                doc_id,
                len(counts),
                np.count_nonzero(counts),
                5,
                sum(math.log10((count + 1) / 10) for count in counts),
                sum(
                    math.log10(marginal_probability(token))
                    for token in [*tokenize_words(texts[doc_id]), ""]
                ),
            )
        )
        for doc_id, counts in enumerate([(2, 1, 1, 2, 1), (0, 0, 1), (1,)])
    ]


def test_fitting_improves_held_out_likelihood_and_ranks_text_above_noise(spark):
    reversed_text = generate_text(0, 200)[::-1]
    docs = documents(
        spark, [(-1, reversed_text), *((n, generate_text(n, 200)) for n in range(200))]
    )
    vocabulary = Vocabulary.from_sentencepiece(SCORING_VOCABULARY)
    assert np.exp(vocabulary.scores).sum() == pytest.approx(1)
    initial_scores, fitted_scores = (
        dict(
            collect_sorted_rows(
                score_documents(docs, vocabulary, docs.doc_id > 0, passes),
                "doc_id",
                "score",
            )
        )
        for passes in (0, 2)
    )
    assert (
        fitted_scores[0] > initial_scores[0]
        and fitted_scores[0] > fitted_scores[-1] / 2
    )


def test_job_matches_reference_sql(spark, sample_source):
    scored_df = document_likelihoods(spark, sample_source)
    assert assert_matches_sql(
        scored_df.drop("score"), sample_source, load_job_sql("word_unigram_scores")
    )
    assert all(
        -math.inf < score < 0 for (score,) in collect_sorted_rows(scored_df, "score")
    )


def test_edge_case_documents(odd_docs):
    scored_rows = score_documents(
        odd_docs, SMALL_VOCABULARY, F.col("doc_id") != 7, fitting_passes=1
    ).collect()
    token_counts = [
        (doc_id, len(tokenize_words(text)) + 1) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert Counter((doc.doc_id, doc.n_tokens) for doc in scored_rows) == Counter(
        token_counts
    )
    train_tokens = sum(
        count for doc_id, count in token_counts if doc_id not in (7, None)
    )
    for doc in scored_rows:
        assert (doc.train_tokens, doc["row"], doc["with.dot"]) == (
            train_tokens,
            "row",
            "with.dot",
        )
        assert -math.inf < doc.score < 0 and "Score" not in doc


def test_empty_input_or_training_set(spark, no_docs):
    assert score_documents(no_docs, SMALL_VOCABULARY).isEmpty()
    untrained_df = score_documents(
        documents(spark, [(1, "ab")]), SMALL_VOCABULARY, F.lit(False)
    )
    expected = (
        1,
        2,
        0,
        0,
        0,
        math.log10(marginal_probability("ab") * marginal_probability("")),
    )
    assert tuple(untrained_df.first()) == pytest.approx(expected)
