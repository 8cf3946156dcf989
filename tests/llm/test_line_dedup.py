import random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    jaccard,
    brute_force_components,
    generate_text,
    windows,
    replace_random_words,
)
from wardhouse.llm.jobs import documents_without_repeated_lines, read_table
from wardhouse.llm.line_dedup import dedup_lines
from wardhouse.llm.minhash import Banding


def similarity(first: str, second: str) -> float:
    return jaccard(*(windows(line.strip().lower(), 5) for line in (first, second)))


@pytest.mark.parametrize("block_weight", [1 << 21, 8_000])
def test_keeps_first_line_of_each_component(spark, block_weight):
    lines = [
        replace_random_words(generate_text("banner", 30), n % 7, n) for n in range(120)
    ]
    lines += [
        replace_random_words(generate_text(n // 3, 25), n % 3, n) for n in range(120)
    ]
    random.Random(0).shuffle(lines)
    shingles = [windows(line.lower(), 5) for line in lines]
    labels = brute_force_components(
        len(lines), lambda a, b: jaccard(shingles[a], shingles[b]) >= 0.8
    )
    line_ranges = [range(start, start + 6) for start in range(0, len(lines), 6)]
    docs = documents(
        spark,
        enumerate(
            "\n".join(lines[n] for n in line_range) for line_range in line_ranges
        ),
    )
    assert 45 < len(set(labels)) < 150
    assert collect_sorted_rows(dedup_lines(docs, block_weight=block_weight)) == [
        (
            doc_id,
            "\n".join(lines[n] for n in line_range if labels[n] == n),
            [n - line_range.start for n in line_range if labels[n] < n],
        )
        for doc_id, line_range in enumerate(line_ranges)
    ]


def test_keeps_blank_lines_and_removes_duplicates_within_a_document(spark):
    docs = documents(spark, [(1, "\nHome\n\n home\r\nNews\n \nHome\n"), (None, "News")])
    assert collect_sorted_rows(dedup_lines(docs)) == [
        (None, "News", []),
        (1, "\nHome\n\n \n", [3, 4, 6]),
    ]


def test_edge_case_documents(odd_docs):
    deduped_df = dedup_lines(odd_docs)
    assert collect_sorted_rows(
        deduped_df.filter("size(removed_lines) > 0"), "doc_id", "text"
    ) == [(5, "")]
    before_df, after_df = (
        df.filter("doc_id IS DISTINCT FROM 5").drop("removed_lines")
        for df in (odd_docs, deduped_df)
    )
    assert collect_sorted_rows(after_df) == collect_sorted_rows(before_df)


def test_empty_input(no_docs):
    assert dedup_lines(no_docs).isEmpty()


def test_job_removes_duplicate_lines_and_preserves_other_content(spark, data_dir):
    sf_dir = str(data_dir / "sf0.001")
    originals = dict(
        collect_sorted_rows(read_table(spark, sf_dir, "documents"), "doc_id", "text")
    )
    nonblank_lines = []
    for doc in documents_without_repeated_lines(spark, sf_dir).collect():
        lines = originals.pop(doc.doc_id).split("\n")
        retained_lines = [
            line for n, line in enumerate(lines) if n not in doc.removed_lines
        ]
        assert doc.text == "\n".join(retained_lines)
        nonblank_lines += filter(str.strip, retained_lines)
    assert not originals and len(nonblank_lines) == len(set(nonblank_lines)) > 0


@pytest.mark.parametrize("words", [6, 20, 200])
def test_lsh_bands_collide_at_expected_rate(words):
    banding = Banding()
    originals = [generate_text(n, words) for n in range(1_000)]
    truncated = [line[: len(line) * 82 // 100] for line in originals]
    similarities = np.array(list(map(similarity, originals, truncated)))
    signatures = [
        banding.signatures(pa.array(lines)) for lines in (originals, truncated)
    ]
    keys = [
        banding.keys(pa.array(lines))[0].reshape(1_000, -1)
        for lines in (originals, truncated)
    ]
    assert np.equal(*signatures).mean() == pytest.approx(similarities.mean(), abs=0.01)
    assert np.equal(*keys).any(axis=1)[similarities >= 0.8].mean() >= 0.99
    assert banding.recall(0.8) > 0.997
