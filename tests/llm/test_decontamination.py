import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import query, collect_sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    make_dataframe,
    generate_text,
    with_clashing_columns,
)
from wardhouse.llm.decontamination import (
    PieceIndex,
    decontaminate,
    find_benchmark_items,
    min_substring_edit_distance,
    with_long_lines,
)
from wardhouse.llm.jobs import benchmark_contamination

QUESTION = "Which river runs through the made-up town of Kalomi, and how long is it?"


def benchmark(spark, rows):
    return make_dataframe(spark, rows, "item_id long, text string")


def reference_edit_distance(pattern: str, text: str) -> int:
    prev_row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        curr_row = [i]
        for j, text_char in enumerate(text):
            substitution_cost = prev_row[j] + (pattern_char != text_char)
            curr_row.append(
                min(substitution_cost, prev_row[j + 1] + 1, curr_row[-1] + 1)
            )
        prev_row = curr_row
    return min(prev_row)


def add_typos(text: str, n_typos: int, rng: random.Random) -> str:
    for _ in range(n_typos):
        index = rng.randrange(len(text))
        text = (
            text[:index] + rng.choice(["", "c", "b" + text[index]]) + text[index + 1 :]
        )
    return text


@settings(deadline=None, database=None)
@given(st.text("abé", min_size=1, max_size=90), st.text("abé", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert min_substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize("percent", [0, 10, 25])
def test_index_finds_exactly_the_items_within_max_edit_distance(percent):
    rng = random.Random(percent)
    items = ["".join(rng.choices("abc", k=rng.randint(12, 50))) for _ in range(8)]
    index = PieceIndex(list(enumerate(items)), percent / 100)
    n_matches = 0
    for _ in range(150):
        prefix, suffix = (
            "".join(rng.choices("abc", k=rng.choice((0, 30)))) for _ in range(2)
        )
        text = prefix + add_typos(rng.choice(items), rng.randrange(8), rng) + suffix
        distances = [reference_edit_distance(item, text) for item in items]
        expected = [
            (n, d)
            for n, d in enumerate(distances)
            if 100 * d <= percent * len(items[n])
        ]
        assert sorted(index.matches(text)) == expected
        n_matches += len(expected)
    assert n_matches > 10


@pytest.mark.parametrize("automaton_chars", [1_000, 60])
def test_finds_edited_and_reformatted_items(spark, automaton_chars):
    other_item = generate_text("other", 12)
    texts = [
        f"Quiz: {QUESTION} Next up: {other_item}",
        QUESTION.upper().replace(" ", " **\n"),
        QUESTION.replace("river", "rivr").replace("Kalomi", "Kallomy"),
        QUESTION[:40],
    ]
    items = benchmark(spark, [(1, QUESTION), (1, QUESTION), (2, other_item)])
    matches_df = find_benchmark_items(
        documents(spark, enumerate(texts)), items, 0.1, automaton_chars
    )
    assert collect_sorted_rows(matches_df, "doc_id", "matches") == [
        (0, [(1, 0), (2, 0)]),
        (1, [(1, 0)]),
        (2, [(1, 3)]),
        (3, []),
    ]


def test_long_line_match_detects_partially_quoted_item(spark):
    items = benchmark(
        spark, [(1, f"{QUESTION}\n{generate_text('answer', 20)}\nTrue or false?")]
    )
    docs = documents(spark, [(1, f"{QUESTION}\nTrue or false?"), (2, "True or false?")])
    assert collect_sorted_rows(decontaminate(docs, items), "doc_id") == [(1,), (2,)]
    assert collect_sorted_rows(
        decontaminate(docs, with_long_lines(items)), "doc_id"
    ) == [(2,)]


def test_edge_case_documents_and_items(spark, odd_docs):
    rows = [
        (None, LONG_TEXT[-200:]),
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, generate_text("repeated", 20)),
    ]
    items = with_clashing_columns(benchmark(spark, rows))
    matches_df = find_benchmark_items(odd_docs, items).filter("size(matches) > 0")
    assert collect_sorted_rows(matches_df, "doc_id", "matches") == [
        (7, [(None, 0)]),
        (8, [(4, 0)]),
        (8, [(4, 0)]),
    ]
    clean_df = odd_docs.join(matches_df, "text", "left_anti").to(odd_docs.schema)
    assert collect_sorted_rows(decontaminate(odd_docs, items)) == collect_sorted_rows(
        clean_df
    )


def test_empty_input_or_benchmark(spark, odd_docs, no_docs):
    assert decontaminate(no_docs, benchmark(spark, [(1, QUESTION)])).isEmpty()
    assert decontaminate(odd_docs, benchmark(spark, [])).count() == odd_docs.count()


def test_job_flags_only_documents_containing_a_benchmark_item(spark, sample_source):
    expected = query(
        sample_source,
        "SELECT DISTINCT doc_id FROM documents AS d, benchmark AS b "
        "WHERE contains(upper(d.text), upper(b.text)) ORDER BY doc_id",
    )
    flagged_df = benchmark_contamination(spark, sample_source).filter("contaminated")
    assert expected and collect_sorted_rows(flagged_df, "doc_id") == expected
