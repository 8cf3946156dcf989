import math

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    make_dataframe,
    jaccard,
    generate_text,
    windows,
    tokenize_words,
)
from wardhouse.llm.fingerprints import (
    SKETCH_SIZE,
    sketch_to_hex,
    estimate_containment,
    estimate_distinct_shingles,
    merge_sketches,
    union_sketches,
    estimate_jaccard,
    sketch,
)


def collect_sketch_estimates(spark, pairs):
    sketches_df = make_dataframe(spark, pairs, "a string, b string").select(
        sketch("a").alias("a"), sketch("b").alias("b")
    )
    columns = (
        estimate_jaccard("a", "b"),
        estimate_containment("a", "b"),
        estimate_distinct_shingles("a"),
    )
    return sketches_df.select(*columns).collect()


def compute_exact_metrics(left, right):
    left = windows(tokenize_words(left), 5)
    right = windows(tokenize_words(right), 5)
    return jaccard(left, right), len(left & right) / len(left), len(left)


def make_overlapping_texts(n_words, shift):
    words = generate_text(shift, n_words + shift).split(" ")
    return " ".join(words[:n_words]), " ".join(words[shift:])


def test_estimates_for_short_texts_are_exact(spark):
    pairs = [make_overlapping_texts(50, shift) for shift in (0, 3, 20, 50)] + [
        ("A b", "a\tB\n")
    ]
    assert collect_sketch_estimates(spark, pairs) == [
        pytest.approx(compute_exact_metrics(*pair)) for pair in pairs
    ]


def test_estimates_for_long_texts_are_unbiased_and_within_tolerance(spark):
    pairs = [make_overlapping_texts(3_000, shift) for shift in range(0, 3_000, 25)]
    errors = [
        (estimate[0] - exact[0], estimate[1] - exact[1], estimate[2] / exact[2] - 1)
        for estimate, exact in zip(
            collect_sketch_estimates(spark, pairs),
            (compute_exact_metrics(*pair) for pair in pairs),
        )
    ]
    for metric_errors, standard_error in zip(zip(*errors), (0.045, 0.045, 0.09)):
        assert (
            math.hypot(*metric_errors) / math.sqrt(len(metric_errors))
            < 1.25 * standard_error
        )
        assert abs(sum(metric_errors)) / len(metric_errors) < standard_error / 2


def test_excerpt_has_full_containment_but_low_jaccard(spark):
    full_text = generate_text("whole", 5_000)
    ((similarity, containment, _),) = collect_sketch_estimates(
        spark, [(" ".join(full_text.split(" ")[:500]), full_text)]
    )
    assert similarity < 0.2 and containment == 1


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    words = generate_text("book", 2_000).split(" ")
    chunks = [" ".join(words[start : start + 104]) for start in range(0, 2_000, 100)]
    rows = [("book", text) for text in chunks * 2] + [(None, None)]
    chunks_df = make_dataframe(spark, rows, "hash string, text string").withColumn(
        "sketch", sketch("text")
    )
    texts = [(" ".join(words), " ".join(words[:704]), " ".join(words[700:]))]
    full_sketch, union_sketch = (
        make_dataframe(spark, texts, "whole string, head string, tail string")
        .select(sketch("whole"), union_sketches(sketch("head"), sketch("tail")))
        .first()
    )
    assert union_sketch == full_sketch and len(full_sketch) == SKETCH_SIZE
    assert collect_sorted_rows(merge_sketches(chunks_df, "hash")) == [
        (None, []),
        ("book", full_sketch),
    ]


def test_null_and_blank_texts_are_similar_only_to_each_other(spark):
    pairs = [(None, " \n"), ("", "word"), ("word", None)]
    assert collect_sketch_estimates(spark, pairs) == [(1, 1, 0), (0, 1, 0), (0, 0, 1)]


def test_edge_case_documents_and_empty_input(odd_docs, no_docs):
    columns = (
        "doc_id",
        sketch_to_hex(sketch("text")),
        estimate_distinct_shingles(sketch("text")),
    )
    actual = {doc_id: values for doc_id, *values in odd_docs.select(*columns).collect()}
    assert actual[1] == actual[2] == actual[3] == ["", 0]
    assert actual[4] == actual[5] and len(actual[4][0]) == 16
    assert actual[7][1] == pytest.approx(len(tokenize_words(LONG_TEXT)), rel=0.3)
    assert merge_sketches(
        no_docs.withColumn("sketch", sketch("text")), "doc_id"
    ).isEmpty()


def test_invalid_utf8_is_sketched_as_replacement_character(spark):
    invalid = F.unhex(F.lit("61FF62")).cast("string")
    sanitized = F.lit("a�b")
    assert spark.range(1).select(sketch(invalid) == sketch(sanitized)).first()[0]
