import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_dataframe,
    jaccard,
    brute_force_components,
    generate_text,
    windows,
    replace_random_words,
    tokenize_words,
)
from wardhouse.definitions import load_job_sql
from wardhouse.llm.count_tree import CountTree
from wardhouse.llm.jaccard_join import drop_near_duplicates, jaccard_components
from wardhouse.llm.jobs import near_duplicate_components
from wardhouse.llm.union_find import union_find


def make_near_duplicate_corpus() -> list[str]:
    """Build a shuffled corpus for near-duplicate detection.

    Includes a large group of variants on both sides of the similarity threshold, a chain of
    overlapping texts, and texts that share boilerplate.
    """
    variants = [
        replace_random_words(generate_text("family", 120), n % 5, n) for n in range(150)
    ]
    chain_words = generate_text("chain", 400).split(" ")
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    boilerplate = [
        f"{generate_text('footer', 60)} {generate_text(n, n)}" for n in range(1, 40)
    ]
    texts = [*variants, *chain, *boilerplate, *(generate_text(n, 3) for n in range(20))]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "similarity", "block_weight"),
    [(5, 0.8, 1 << 21), (5, 0.8, 12_000), (2, 0.9, 5_000)],
)
def test_components_match_brute_force(spark, width, similarity, block_weight):
    texts = make_near_duplicate_corpus()
    shingles = [windows(tokenize_words(text), width) for text in texts]
    labels = brute_force_components(
        len(shingles), lambda a, b: jaccard(shingles[a], shingles[b]) >= similarity
    )
    sizes = Counter(labels)
    assert max(sizes.values()) > 50 and len(sizes) > 50
    components_df = jaccard_components(
        documents(spark, enumerate(texts)), width, similarity, block_weight
    )
    assert collect_sorted_rows(components_df) == [
        (n, len(shingles[n]), label, sizes[label]) for n, label in enumerate(labels)
    ]


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{name}{word}" for word in range(length))
        for name, lengths in {"on": (100, 85), "below": (100, 84)}.items()
        for length in lengths
    ]
    components_df = jaccard_components(documents(spark, enumerate(texts)), 1, 0.85)
    assert collect_sorted_rows(components_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_job_matches_reference_sql(spark, sample_source):
    components_df = near_duplicate_components(spark, sample_source)
    assert (
        assert_matches_sql(
            components_df, sample_source, load_job_sql("near_duplicate_components")
        )
        > 0
    )


def test_edge_case_documents(odd_docs):
    actual = collect_sorted_rows(jaccard_components(odd_docs))
    assert len(actual) == len(EDGE_CASE_DOCUMENTS)
    assert actual[0] == (None, 26, None, 1)
    assert actual[2:7] == [
        (1, 0, 1, 1),
        (2, 0, 2, 1),
        (3, 0, 3, 1),
        (4, 1, 4, 2),
        (5, 1, 4, 2),
    ]
    assert actual[-3:] == [(8, 26, 8, 1), (8, 26, 8, 2), (8, 26, 8, 2)]
    deduped_df = drop_near_duplicates(odd_docs)
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(
        odd_docs.filter("doc_id IS DISTINCT FROM 5").distinct()
    )


def test_empty_input(no_docs):
    assert jaccard_components(no_docs).isEmpty()


@pytest.mark.parametrize("similarity", [0, 1.1])
def test_rejects_out_of_range_threshold(no_docs, similarity):
    with pytest.raises(ValueError):
        jaccard_components(no_docs, similarity=similarity)


@settings(deadline=None, max_examples=40, database=None)
@given(
    st.lists(st.sets(st.integers(0, 40), min_size=1), min_size=1, max_size=60),
    st.fractions(Fraction(1, 10), 1, max_denominator=20),
)
def test_count_tree_has_no_false_negatives(sets, threshold):
    tree = CountTree([np.array(sorted(items), np.uint64) for items in sets], threshold)
    for position, items in enumerate(sets):
        earlier = set(range(position))
        similar = {
            n
            for n in earlier
            if len(items & sets[n]) >= threshold * len(items | sets[n])
        }
        assert similar <= set(tree.earlier_candidates(position)) <= earlier


def test_deep_count_tree_finds_duplicates_and_prunes_unrelated_sets():
    sets = list(np.random.default_rng(0).integers(0, 1 << 63, (400, 200), np.uint64))
    tree = CountTree(sets + sets, Fraction(85, 100))
    candidates = [tree.earlier_candidates(position).tolist() for position in range(800)]
    assert candidates == [[]] * 400 + [[position] for position in range(400)]


@pytest.mark.parametrize("links_per_task", [1_000, 25])
def test_union_find_merges_components_across_tasks(spark, links_per_task):
    rng = random.Random(1)
    edges = {tuple(sorted(rng.sample(range(120), 2))) for _ in range(90)}
    labels = brute_force_components(120, lambda a, b: (a, b) in edges)
    components_df = union_find(
        make_dataframe(spark, [*edges, (7, 7)], "a long, b long"), links_per_task
    )
    assert collect_sorted_rows(components_df) == [
        (node, label) for node, label in enumerate(labels) if label < node
    ]
