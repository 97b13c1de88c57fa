"""Test generic operators against brute-force results on random data with one hot key."""

import math
import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.brute_force import least_reachable, reference_pagerank
from tests.support import row_multiset, frame
from turnstile.operators import overlap
from turnstile.operators.as_of import as_of_join
from turnstile.operators.copies import (
    count_row_occurrences,
    deduplicate_by_key,
    repeat_rows,
)
from turnstile.operators.graphs import connected_components, find_roots, page_rank
from turnstile.operators.joins import (
    distinct_except,
    covering_range_predicate,
    filter_new_keys,
)
from turnstile.operators.ordered import OrderedGroups
from turnstile.operators.overlap import find_overlapping_sets
from turnstile.operators.quantiles import exact_quantiles
from turnstile.operators.subtotals import group_by_grain

SKEWED_KEYS = [1] * 20 + [None] * 6 + list(range(2, 36))


@pytest.fixture
def chance():
    return random.Random(11)


def test_rows_are_repeated_and_numbered_across_chunks(spark):
    df = frame(spark, "times bigint", (1,), (3,), (65_536,), (150_000,))
    summary = (
        repeat_rows(df, F.col("times"), number="n")
        .groupBy("times")
        .agg(F.count("*"), F.count_distinct("n"), F.min("n"), F.max("n"))
    )
    assert row_multiset(summary) == row_multiset(
        (n, n, n, 1, n) for n in (1, 3, 65_536, 150_000)
    )


def test_repeat_rows_distributes_single_row_across_partitions(spark):
    repeated = repeat_rows(
        frame(spark, "times bigint", (200_000,)), F.col("times"), spread=True
    )
    partition_sizes = [
        size for _, size in repeated.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 200_000 and max(partition_sizes) < 60_000


def test_outlier_ids_do_not_widen_range_predicate(spark):
    recent_ids = range(90_000, 90_500, 2)
    batch = frame(spark, "id bigint", *zip([None, 7, 40_000, *recent_ids]))
    matched_ids = {
        row_id
        for (row_id,) in spark.range(100_000)
        .where(covering_range_predicate(batch, "id"))
        .collect()
    }
    assert (
        {7, 40_000, *recent_ids} <= matched_ids <= {7, 40_000, *range(90_000, 90_500)}
    )
    assert (
        spark.range(9).where(covering_range_predicate(batch.limit(0), "id")).isEmpty()
    )


def test_filter_new_keys_handles_extreme_and_sparse_ids(spark, chance):
    ids = [
        -(2**63),
        2**63 - 1,
        *range(-70, 70),
        *(chance.getrandbits(62) for _ in range(100)),
    ]
    new_rows = filter_new_keys(
        *(frame(spark, "id bigint", *zip(keys)) for keys in (ids, ids[2::3])), "id"
    )
    assert row_multiset(new_rows) == row_multiset(zip(set(ids) - set(ids[2::3])))


def test_distinct_except_equals_subtract(spark, chance):
    def make_random_df(count):
        rows = [
            (chance.choice(SKEWED_KEYS), chance.choice([None, "", "a"]))
            for _ in range(count)
        ]
        return frame(spark, "key int, text string", *rows)

    source = make_random_df(200)
    existing = make_random_df(30)
    assert row_multiset(distinct_except(source, existing)) == row_multiset(
        source.subtract(existing)
    )


@pytest.mark.parametrize("held", [[], [5], [None, 1, 1, 9], [1, 5, 9], [None, 1, 5, 9]])
def test_filter_new_keys_returns_all_rows_for_each_new_key(spark, held):
    rows = [(None, "a"), (1, "b"), (5, "c"), (5, "c"), (5, "d"), (9, None)]
    source = frame(spark, "id bigint, text string", *rows)
    new_rows = filter_new_keys(source, frame(spark, "id bigint", *zip(held)), "id")
    assert row_multiset(new_rows) == row_multiset(
        row for row in rows if row[0] not in held
    )


def test_deduplicate_by_key_keeps_first_whole_row_with_nulls_last(spark):
    rows = [(1, None, 1), (1, "b", 2), (1, "B", None), (1, "B", 9), (2, None, None)]
    deduplicated = deduplicate_by_key(
        frame(spark, "id int, name string, size int", *rows), "id"
    )
    assert row_multiset(deduplicated) == row_multiset([(1, "B", 9), (2, None, None)])


def test_sliced_windows_match_native_windows(spark, chance, hot_groups):
    values = [None, None, -2, 1, 5]
    rows = [
        (chance.choice(SKEWED_KEYS), position, chance.choice(values))
        for position in range(300)
    ]
    source = frame(spark, "key int, place int, value int", *rows)
    groups = OrderedGroups.of(source, ["key"], ["place"])
    predicate = F.col("previous").eqNullSafe(5)
    sliced = (
        groups.with_previous("previous", F.col("value"))
        .with_total("total", F.col("value"))
        .where(predicate)
        .with_sum_before("before", F.col("value"))
        .with_next("next", F.col("place"))
    )

    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected = (
        source.withColumn(
            "previous", F.last("value", ignorenulls=True).over(preceding_window)
        )
        .withColumn("total", F.sum("value").over(key_window))
        .where(predicate)
        .withColumn("before", F.zeroifnull(F.sum("value").over(preceding_window)))
        .withColumn("next", F.lead("place").over(key_window.orderBy("place")))
    )
    assert groups.sliced
    assert row_multiset(sliced.rows()) == row_multiset(expected)


def test_many_small_hot_groups_are_all_sliced(spark, hot_groups):
    id_col = F.col("id")
    key = F.when(id_col < 1200 * 12, id_col % 1200).otherwise(id_col).alias("key")
    groups = OrderedGroups.of(spark.range(300_000).select(key, id_col), ["key"], ["id"])
    assert (
        groups.frame.where("_slice >= 0").agg(F.count_distinct("key")).first()[0]
        == 1200
    )


def test_running_balance_is_clamped_at_zero(spark, chance, hot_groups):
    rows = [
        (chance.choice(SKEWED_KEYS), position, chance.randint(-5, 4))
        for position in range(300)
    ]
    balances, expected = defaultdict(lambda: 3), []
    for key, position, change in rows:
        expected.append((key, position, change, balances[key]))
        balances[key] = max(balances[key] + change, 0)
    groups = OrderedGroups.of(
        frame(spark, "key int, place int, change int", *rows), ["key"], ["place"]
    )
    assert row_multiset(
        groups.with_balance_before("held", F.col("change"), F.lit(3)).rows()
    ) == row_multiset(expected)


def test_hot_group_of_duplicate_rows_is_split_across_slices(spark, hot_groups):
    duplicates = spark.range(4000).select(
        F.lit(1).alias("key"), F.lit(1).alias("place")
    )
    slice_sizes = (
        OrderedGroups.of(duplicates, ["key"], ["place"]).frame.groupBy("_slice").count()
    )
    assert max(size for _, size in slice_sizes.collect()) < 2000


@pytest.mark.parametrize("inclusive", [True, False])
def test_as_of_join_matches_latest_record(spark, chance, hot_groups, inclusive):
    left_rows = [(chance.choice(SKEWED_KEYS), chance.randrange(12)) for _ in range(250)]
    right_rows = [
        (chance.choice(SKEWED_KEYS), chance.randrange(12), n) for n in range(60)
    ] * 2

    def get_latest_note(key, time):
        candidates = [
            (right_time, note)
            for right_key, right_time, note in right_rows
            if key is not None and right_key == key and right_time < time + inclusive
        ]
        return max(candidates)[1] if candidates else None

    joined = as_of_join(
        frame(spark, "key int, time int", *left_rows),
        frame(spark, "key int, time int, note int", *right_rows),
        ["key"],
        "time",
        inclusive,
    )
    expected = [(key, time, get_latest_note(key, time)) for key, time in left_rows]
    assert row_multiset(joined.select("key", "time", "latest.note")) == row_multiset(
        expected
    )


def test_exact_quantiles_are_order_statistics(spark, chance, hot_groups):
    rows = [(chance.choice(SKEWED_KEYS), chance.randrange(-40, 40)) for _ in range(400)]
    fractions = {"low": Fraction(1, 5), "median": Fraction(1, 2), "top": Fraction(1)}
    groups = defaultdict(list)
    for key, value in sorted(rows, key=lambda row: row[1]):
        groups[key].append(value)
    expected = [
        (
            key,
            len(values),
            *[values[math.ceil(len(values) * f) - 1] for f in fractions.values()],
        )
        for key, values in groups.items()
    ]
    source = frame(spark, "key int, value int", *rows, (1, None))
    assert row_multiset(
        exact_quantiles(source, ["key"], "value", fractions)
    ) == row_multiset(expected)


def test_subtotals_distinguish_null_keys_and_always_include_grand_total(spark):
    df = frame(spark, "key string, n int", ("a", 1), (None, 2))

    def compute_totals(source):
        return row_multiset(
            group_by_grain(source, ["key"], ["all", "each"]).agg(F.sum("n"))
        )

    assert compute_totals(df) == row_multiset(
        [("all", None, 3), ("each", "a", 1), ("each", None, 2)]
    )
    assert compute_totals(df.where(F.lit(False))) == row_multiset([("all", None, None)])


def test_find_roots_resolves_chains_of_any_length(spark):
    chain = [(node, node - 1) for node in range(1, 70)]
    star = [(node, 100) for node in range(101, 140)]
    roots = find_roots(frame(spark, "node bigint, parent bigint", *chain, *star))
    expected = [(node, 0, node) for node, _ in chain] + [
        (node, 100, 1) for node, _ in star
    ]
    assert row_multiset(roots) == row_multiset(expected)


def test_connected_components_on_path_star_and_random_graphs(spark, chance):
    path = list(pairwise(chance.sample(range(60), 60)))
    star = [(199, node) for node in range(100, 140)]
    random_edges = [
        (chance.randrange(200, 300), chance.randrange(200, 300)) for _ in range(60)
    ]
    edges = [*path, *star, *random_edges, *random_edges[:5], (500, 500)]
    expected = [
        (node, root) for node, root in least_reachable(edges).items() if node != root
    ]
    assert row_multiset(
        connected_components(frame(spark, "a bigint, b bigint", *edges))
    ) == row_multiset(expected)


@pytest.mark.parametrize("iterations", [0, 7])
def test_page_rank_equals_power_iteration(spark, chance, iterations):
    links = [
        (chance.randrange(15), chance.choice([0, 0, *range(25)])) for _ in range(120)
    ]
    edges = count_row_occurrences(
        frame(spark, "source bigint, target bigint", *links), "weight"
    )
    scores = dict(page_rank(edges, iterations, damping=0.85).collect())
    assert scores == pytest.approx(reference_pagerank(links, iterations), rel=1e-10)


@pytest.mark.parametrize(
    ("min_shared", "block_size", "masked"),
    [(1, 4, 2), (3, 4, 0), (3, 4, 63), (5, 2, 3), (3, 64, 63)],
)
def test_overlaps_are_exact_with_and_without_frequent_members(
    spark, chance, monkeypatch, min_shared, block_size, masked
):
    monkeypatch.setattr(overlap, "_MASKED_MEMBERS", masked)
    frequencies = [30, 29, 20, 12, 12, 9, *[chance.randrange(1, 6) for _ in range(40)]]
    sets = defaultdict(set)
    for member, count in enumerate(frequencies):
        for set_id in chance.sample(range(30), count):
            sets[set_id].add(member)
    overlap_counts = [
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    ]
    rows = [(set_id, member) for set_id, members in sets.items() for member in members]
    memberships = frame(spark, "set_id bigint, member bigint", *rows)
    actual = find_overlapping_sets(memberships, min_shared, block_size)
    assert row_multiset(actual) == row_multiset(
        pair for pair in overlap_counts if pair[2] >= min_shared
    )


def test_many_frequent_members_generate_only_qualifying_candidate_pairs(
    spark, chance, monkeypatch
):
    sets = {set_id: set(chance.sample(range(30), 8)) for set_id in range(120)}
    rows = [(set_id, member) for set_id, members in sets.items() for member in members]
    candidate_dfs = []
    generate_candidates = overlap._meetings

    def record_candidates(*args):
        candidate_dfs.append(generate_candidates(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(overlap, "_meetings", record_candidates)
    actual = find_overlapping_sets(
        frame(spark, "set_id bigint, member bigint", *rows), 5, block_size=8
    )
    expected = [
        (a, b, n)
        for a, b in combinations(sets, 2)
        if (n := len(sets[a] & sets[b])) >= 5
    ]
    assert row_multiset(actual) == row_multiset(expected)
    assert candidate_dfs[0].count() == len(expected) > 0
