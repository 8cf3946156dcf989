"""Test each operator against a brute-force reference, on data spread over many partitions."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql import functions as F

from tests.comparing import in_order, collect_sorted_rows
from wardhouse.operators import graphs, ordered
from wardhouse.operators.constraints import UniqueKey, count_repeated_ids, count_repeats
from wardhouse.operators.intervals import with_follow_up
from wardhouse.operators.itemsets import frequent_itemsets
from wardhouse.operators.joins import semi_join, lacking_key, lookup, unseen
from wardhouse.operators.keys import first_per_key, last_per_key
from wardhouse.operators.pairs import (
    TILE_SIZE,
    add_counts,
    build_baskets,
    count_pair_changes,
    count_pairs,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def draw() -> random.Random:
    return random.Random(1)


def skewed_key(rng: random.Random) -> int | None:
    return rng.choice([5, 5, 5, None, None, rng.randrange(40)])


def test_null_join_keys_never_match(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k long, v string")
    lookup_df = spark.createDataFrame([(1, "x"), (None, "y")], "k int, w string")
    assert collect_sorted_rows(lookup(df, lookup_df, "k", "left")) == [
        (None, "c", None),
        (1, "a", "x"),
        (2, "b", None),
    ]
    assert collect_sorted_rows(semi_join(df, lookup_df.select("k"))) == [(1, "a")]
    for anti_join in (lacking_key, unseen):
        assert collect_sorted_rows(anti_join(df, lookup_df.select("k"))) == [
            (None, "c"),
            (2, "b"),
        ]


def test_deduplication_sorts_nulls_first(spark):
    df = spark.createDataFrame(
        [("a", 1, 2), ("b", 1, None), ("c", 1, 9), ("d", 2, 1)],
        "v string, k int, rank int",
    )
    assert collect_sorted_rows(first_per_key(df, ["k"], ["rank"])) == [
        ("b", 1, None),
        ("d", 2, 1),
    ]
    assert collect_sorted_rows(last_per_key(df, ["k"], ["rank"])) == [
        ("c", 1, 9),
        ("d", 2, 1),
    ]


def test_bitmasks_count_duplicate_ids_exactly(spark, draw):
    ids = [
        draw.choice([None, 2**63 - 1, -(2**63), *range(-200, 200)])
        for _ in range(2_000)
    ]
    tables = {"t": spark.createDataFrame([(id_,) for id_ in ids], "id long")}
    non_null_ids = [id_ for id_ in ids if id_ is not None]
    for count_duplicates in (count_repeats, count_repeated_ids):
        result = count_duplicates(tables, [UniqueKey("t", ("id",))])
        assert collect_sorted_rows(result, "violation_count") == [
            (len(non_null_ids) - len(set(non_null_ids)),)
        ]


@pytest.mark.parametrize("keys", [["k"], []])
def test_running_aggregates_span_partitions(spark, draw, keys):
    rows = [
        (skewed_key(draw), t, draw.randrange(-9, 9) if draw.random() < 0.03 else None)
        for t in range(600)
    ]
    result = ordered.with_running(
        spark.createDataFrame(rows, "k int, t int, v int"),
        keys,
        ["t"],
        before=ordered.sum_before("v"),
        after=ordered.sum_after("v"),
        least=ordered.min_before("v"),
        greatest=ordered.max_before("v"),
        previous=ordered.last_before("v"),
        following=ordered.first_after("v"),
    )

    def build_expected_row(key, time, value):
        group = [(t, v) for k, t, v in rows if v is not None and (k == key or not keys)]
        before = [v for t, v in group if t < time]
        after = [v for t, v in group if t > time]
        min_max = min(before, default=None), max(before, default=None)
        nearest = before[-1] if before else None, after[0] if after else None
        return key, time, value, sum(before), sum(after), *min_max, *nearest

    assert collect_sorted_rows(result) == in_order(
        build_expected_row(*row) for row in rows
    )


def test_tied_scores_get_same_rank(spark, draw):
    rows = [
        (i, skewed_key(draw), draw.choice([0, 0, 0, draw.randrange(20)]))
        for i in range(300)
    ]
    df = spark.createDataFrame(rows, "id int, k int, score int")
    assert collect_sorted_rows(ordered.with_rank(df, ["k"], "score", "id")) == [
        (i, key, score, 1 + sum(k == key and s > score for _, k, s in rows))
        for i, key, score in rows
    ]


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join(spark, draw, forward):
    rows = [(i, skewed_key(draw), draw.choice([None, *range(30)])) for i in range(300)]
    events = sorted({(skewed_key(draw) or 0, draw.randrange(30)) for _ in range(40)})
    result = ordered.asof_join(
        spark.createDataFrame(rows, "id int, k int, t int"),
        spark.createDataFrame([*events, (None, 3), (5, None)], "k int, at int"),
        "k",
        "t",
        "at",
        forward=forward,
    )

    def find_nearest_time(key, time):
        times = [
            at
            for k, at in events
            if k == key and time is not None and (at > time) == forward
        ]
        return (min if forward else max)(times, default=None)

    assert collect_sorted_rows(result) == [
        (i, key, time, find_nearest_time(key, time)) for i, key, time in rows
    ]


def test_follow_up_window_has_microsecond_precision(spark, draw):
    def random_timestamp():
        jitter = timedelta(microseconds=draw.choice([-1, 0, 1]))
        return datetime(1969, 11, 2) + timedelta(days=15 * draw.randrange(10)) + jitter

    rows = [
        (i, draw.choice([None, *range(30)]), random_timestamp()) for i in range(600)
    ]
    events = [
        (draw.choice([None, *range(30)]), random_timestamp(), i) for i in range(100)
    ]
    result = with_follow_up(
        spark.createDataFrame(rows, "id int, k int, t timestamp_ntz"),
        spark.createDataFrame(events, "k int, at timestamp_ntz, event int"),
        "k",
        "t",
        "at",
        days=30,
    ).collect()
    assert len(result) == len(rows)
    for _, key, time, *follow_up in result:
        candidates = [
            [at, event]
            for k, at, event in events
            if key is not None and k == key and time < at <= time + timedelta(days=30)
        ]
        assert follow_up in (candidates or [[None, None]])


def test_count_pairs_handles_basket_larger_than_tile_size(spark, draw):
    def make_links():
        small_basket_links = [
            (skewed_key(draw), draw.choice([None, *range(9)])) for _ in range(400)
        ]
        return small_basket_links + [(99, item) for item in range(2 * TILE_SIZE + 1)]

    left, right = make_links(), make_links()
    baskets_df = build_baskets(
        spark.createDataFrame(left, "g int, a int"),
        spark.createDataFrame(right, "g int, b int"),
        "g",
    )
    expected = Counter(
        (a, b)
        for (g, a), (h, b) in product(set(left), set(right))
        if g == h and None not in (g, a, b)
    )
    assert {
        (a, b): n for a, b, n in count_pairs(baskets_df, "g", "n").collect()
    } == expected


def test_incremental_pair_counts_match_full_recompute(spark, draw):
    def make_links(item_col):
        rows = [(skewed_key(draw), draw.randrange(12)) for _ in range(150)]
        return spark.createDataFrame(rows, f"g int, {item_col} int")

    before = (make_links("a"), make_links("b"))
    after = (make_links("a"), make_links("b"))
    old_df, new_df = (
        count_pairs(build_baskets(*state, "g"), "g", "n") for state in (before, after)
    )
    deltas_df = count_pair_changes(before, after, "g", "n")
    assert (
        collect_sorted_rows(add_counts([old_df, deltas_df], "n"))
        == collect_sorted_rows(new_df)
        != collect_sorted_rows(old_df)
    )


def test_frequent_itemsets_respect_max_size(spark, draw):
    rows = [sorted(draw.sample(range(12), draw.randrange(7))) for _ in range(150)]
    rows += [list(range(8, 30))] * 5
    counts = Counter(
        s for row in rows for size in (2, 3, 4) for s in combinations(row, size)
    )
    df = spark.createDataFrame([(row,) for row in rows], "items array<long>")
    actual = [(tuple(items), n) for items, n in frequent_itemsets(df, 5, 4).collect()]
    assert sorted(actual) == sorted((items, n) for items, n in counts.items() if n >= 5)


def test_connected_components_of_long_chain_star_and_cycle(spark, draw):
    chain = draw.sample(range(100, 220), 120)
    star = [(50, leaf) for leaf in range(20, 50)]
    edges = [*pairwise(chain), *star, (1, 2), (2, 3), (3, 1), (7, 7)]
    result = graphs.connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert collect_sorted_rows(result) == [
        (2, 1),
        (3, 1),
        *((node, 20) for node in range(21, 51)),
        *((node, 100) for node in range(101, 220)),
    ]


def test_terminal_nodes_of_long_and_merging_chains(spark, draw):
    successor = {n: n + 1 for n in range(64)} | {
        n: draw.randrange(65) for n in range(100, 130)
    }

    def traverse_chain(node):
        steps = 0
        while node in successor:
            node, steps = successor[node], steps + 1
        return node, steps

    result = graphs.find_terminal_nodes(
        spark.createDataFrame(successor.items(), "a long, b long")
    )
    assert collect_sorted_rows(result) == [
        (node, *traverse_chain(node)) for node in successor
    ]


def test_page_rank_redistributes_dangling_node_scores(spark):
    edges_df = spark.createDataFrame(
        [(0, 1, 3), (0, 2, 1)], "a long, b long, weight long"
    )
    scores_df = graphs.page_rank(spark.range(4), edges_df, iterations=1, damping=0.8)
    base_score = 0.2 / 4 + 0.8 * 0.75 / 4
    assert [
        score for (score,) in scores_df.orderBy("node").select(F.col("score")).collect()
    ] == (pytest.approx([base_score, base_score + 0.15, base_score + 0.05, base_score]))
