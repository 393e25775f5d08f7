"""Compare operators with brute-force implementations, using thresholds low enough to cover every code path."""

import math
import random
import statistics
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import groupby, pairwise

import numpy as np
import pytest

from orgweave.operators import comparison, profiling
from orgweave.operators.components import connected_components
from orgweave.operators.joins import fan_out_joins, skew_join, tiled_join
from orgweave.operators.medians import lower_medians
from orgweave.operators.minhash import find_similar_texts
from orgweave.operators.neighbours import find_nearest_neighbours
from orgweave.operators.periods import validity_periods
from orgweave.operators.ranking import add_row_numbers
from orgweave.operators.text_matching import prefix_join, substring_join
from orgweave.session import create_local_df
from tests.helpers import (
    assert_same_rows,
    configured,
    trigram_similarity,
    collect_sorted_tuples,
)


@pytest.fixture
def chance():
    return random.Random(7)


def column(spark, name, values):
    return create_local_df(spark, [(value,) for value in values], f"{name} string")


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(
                min(row[j] + 1, previous_row[j + 1] + 1, previous_row[j] + (a != b))
            )
    return row[-1]


def mutate_text(rng, text, num_edits, alphabet="abœ\U00020000"):
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        skew_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id")


def test_salted_join_matches_plain_join(spark):
    left = create_local_df(
        spark,
        list(enumerate(["hot", "hot", "copies", "rare", "alone", None])),
        "id int, key string",
    )
    right_rows = [
        *(("hot", n) for n in range(50)),
        *[("copies", 0)] * 30,
        ("rare", 1),
        *[(None, 2)] * 9,
    ]
    right = create_local_df(spark, right_rows, "key string, value int")
    assert collect_sorted_tuples(
        fan_out_joins(left, {"key": right}, rows_per_shard=2)
    ) == collect_sorted_tuples(left.join(right, "key", "left"))


def test_tiled_join_matches_plain_join(spark):
    keys = ["hot"] * 9 + ["copies", "rare", "alone", None]
    left = create_local_df(spark, list(enumerate(keys)) * 2, "id int, key string")
    right_rows = [
        *(("hot", n) for n in range(50)),
        *[("copies", 0)] * 30,
        ("rare", 1),
        *[(None, 2)] * 9,
    ]
    right = create_local_df(spark, right_rows, "key string, value int")
    assert collect_sorted_tuples(
        tiled_join(left, right, ["key"], pairs_per_tile=10)
    ) == collect_sorted_tuples(left.join(right, "key"))


def test_row_numbers_continue_across_range_partitions(spark):
    df = spark.range(1_000).selectExpr(
        "if(id < 900, 0, id DIV 10) AS key", "-id AS turn"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = collect_sorted_tuples(add_row_numbers(df, "key", ["turn"], "position"))
    assert actual == collect_sorted_tuples(
        df.selectExpr("*", "row_number() OVER (PARTITION BY key ORDER BY turn)")
    )


def test_connected_components(spark, chance):
    nodes = [f"n{number:03d}" for number in range(400)]
    chance.shuffle(nodes)
    groups = [
        nodes[:200],
        nodes[200:350],
        *(nodes[start : start + 2] for start in range(350, 390, 2)),
    ]
    chain = [
        (node, f"{src}-{dst}")
        for src, dst in pairwise(groups[0])
        for node in (src, dst)
    ]
    stars = [(node, f"star {group[0]}") for group in groups[1:] for node in group * 2]
    memberships = chain + stars + [(node, None) for node in nodes[380:]]
    groups += [[node] for node in nodes[390:]]
    result_df = connected_components(
        create_local_df(spark, memberships, "node string, key string")
    )
    assert collect_sorted_tuples(result_df) == sorted(
        ((node, min(group), len(group)) for group in groups for node in group), key=repr
    )


def test_lower_medians(spark, chance):
    value_pools = [
        [0.0, -0.0, 1e-45, -1e-45, 3e38, -3e38],
        [45.76, 45.76001, 45.76002, 45.77],
        [-1.0, 1.0, 2.0, None],
    ]
    rows = [
        (key, chance.choice(value_pools[key % 3]), chance.uniform(-180, 180))
        for key in range(30)
        for _ in range(1 + key**2)
    ]
    expected = []
    for key in range(30):
        series = (
            [float(np.float32(r[i])) for r in rows if r[0] == key and r[i] is not None]
            for i in (1, 2)
        )
        expected.append(
            dict(zip(("key", "a", "b"), (key, *map(statistics.median_low, series))))
        )
    df = create_local_df(spark, rows, "key int, a float, b float")
    assert_same_rows(lower_medians(df, ["key"], ["a", "b"]), expected)


@pytest.mark.parametrize("entry_cost", [0, 1_000])
def test_find_similar_texts_has_exact_scores_and_high_recall(spark, chance, entry_cost):
    alphabet = "abcdefghijklmnop"
    left = [
        "association sportive de " + "".join(chance.choices(alphabet, k=12))
        for _ in range(300)
    ] + ["abc", "ab"]
    right = [
        mutate_text(chance, text, chance.randint(0, 2), alphabet) for text in left
    ] + ["abc", "ab"]
    result_df = find_similar_texts(
        column(spark, "text", left),
        column(spark, "text", right),
        0.8,
        entry_cost=entry_cost,
    )
    similarities = {(a, b): trigram_similarity(a, b) for a in left for b in right}
    expected = {
        (*pair, similarity)
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }
    rows = collect_sorted_tuples(result_df)
    assert len(rows) == len(set(rows))
    assert {row for row in expected if row[0] == row[1]} <= set(rows) <= expected
    assert len(expected - set(rows)) <= 0.05 * sum(a != b for a, b, _ in expected)


def test_prefix_join(spark):
    terms = ["a", "ab", "abc", "b", "x" * 16, "x" * 20, "x" * 18 + "y"]
    words = ["a", "abc", "abcd", "c", "x" * 16, "x" * 19]
    result_df = prefix_join(
        column(spark, "word", words), column(spark, "term", terms)
    ).select("word", "term")
    assert set(collect_sorted_tuples(result_df)) == {
        (word, term) for word in words for term in terms if term.startswith(word)
    }


@pytest.mark.parametrize("anchor, required", [(".", ""), ("-", "-")])
def test_substring_join_finds_every_occurrence(spark, chance, anchor, required):
    def make_random_string(max_length):
        return "".join(
            chance.choices("ab-\n\U00020000", k=chance.randint(1, max_length))
        )

    texts = {make_random_string(14) for _ in range(150)}
    needles = {n for n in (make_random_string(7) for _ in range(400)) if required in n}
    result_df = substring_join(
        column(spark, "needle", needles), column(spark, "text", texts), anchor
    )
    expected = [
        (t, n)
        for t in texts
        for n in needles
        for start in range(len(t))
        if t.startswith(n, start)
    ]
    assert Counter(
        collect_sorted_tuples(result_df.select("text", "needle"))
    ) == Counter(expected)


def test_substring_join_rejects_needle_without_anchor(spark):
    with pytest.raises(Exception, match="without an anchor"):
        substring_join(
            column(spark, "needle", ["ab"]), column(spark, "text", ["ab-"]), "-"
        ).collect()


def haversine(origin, destination):
    sin_half_dlat, sin_half_dlon = (
        math.sin(math.radians(b - a) / 2) for a, b in zip(origin, destination)
    )
    half_chord = math.sqrt(
        sin_half_dlat**2
        + math.cos(math.radians(origin[0]))
        * math.cos(math.radians(destination[0]))
        * sin_half_dlon**2
    )
    return 2 * 6_371_000 * math.asin(min(half_chord, 1))


def test_nearest_neighbours_handle_varying_density_pole_and_antimeridian(spark, chance):
    def sample_points(lat, lon, spread, count):
        return [
            (lat + chance.uniform(-1, 1) * spread, lon + chance.uniform(-1, 1) * spread)
            for _ in range(count)
        ]

    points = [
        point
        for spread in (0.03, 0.003, 0.0002, 0.00001, 0)
        for point in sample_points(45.76, 4.83, spread, 50)
    ]
    points += [
        (chance.uniform(89.99, 90), chance.uniform(-180, 180)) for _ in range(30)
    ]
    points += [
        (lat, (lon + 180) % 360 - 180) for lat, lon in sample_points(0, 180, 0.01, 30)
    ] + sample_points(0, 0, 0.004, 9)
    candidates = {
        point_id: tuple(float(np.float32(degrees)) for degrees in point)
        for point_id, point in enumerate(points)
    }
    origins = {
        point_id: point for point_id, point in candidates.items() if point_id % 3
    } | {-1: (45.75, 4.8125), -2: (9.0, 9.0)}
    expected = []
    for origin_id, point in origins.items():
        distances = (
            (haversine(point, candidate), point_id)
            for point_id, candidate in candidates.items()
            if point_id != origin_id
        )
        within_radius = sorted(
            (pair for pair in distances if pair[0] <= 1000),
            key=lambda pair: (round(pair[0], 2), pair[1]),
        )
        expected += [
            {
                "id": origin_id,
                "rank": rank,
                "neighbour": point_id,
                "distance_m": distance,
            }
            for rank, (distance, point_id) in enumerate(within_radius[:5], 1)
        ]
    schema = "id int, latitude float, longitude float"
    dfs = (
        create_local_df(
            spark, [(point_id, *point) for point_id, point in side.items()], schema
        )
        for side in (origins, candidates)
    )
    assert_same_rows(find_nearest_neighbours(*dfs, count=5, radius_m=1000), expected)


@pytest.mark.parametrize("slice_seconds", [1, 5, 10_000])
def test_validity_periods_are_independent_of_slice_duration(
    spark, chance, slice_seconds
):
    start = datetime(1969, 12, 31, 23, 59, 40, tzinfo=UTC)
    events, expected = [], []
    for key in range(40):
        timestamps = [
            start + timedelta(seconds=second)
            for second in sorted(chance.sample(range(60), key))
        ]
        change_log = [
            (ts, chance.choice([None, "a", "a", "a", "b"]))
            for ts in [None] * (key % 2) + timestamps
        ]
        events += [(key, *event) for event in change_log]
        run_starts = [
            next(run) for _, run in groupby(change_log, lambda event: event[1])
        ] + [(None, None)]
        periods = [
            (valid_from, valid_to, state)
            for (valid_from, state), (valid_to, _) in pairwise(run_starts)
            if state
        ]
        columns = ("key", "version", "valid_from", "valid_to", "state")
        expected += [
            dict(zip(columns, (key, version, *period)))
            for version, period in enumerate(periods, 1)
        ]
    df = create_local_df(spark, events, "key int, at timestamp, state string")
    assert_same_rows(validity_periods(df, "key", slice_seconds), expected)


def test_fingerprint_detects_changes_and_ignores_order_and_partitioning(spark):
    def compute_fingerprint(rows, num_partitions=1):
        df = create_local_df(spark, rows, "a string, b string").repartition(
            num_partitions
        )
        return comparison.fingerprint(df).first().fingerprint

    rows = [("x", None), ("ab", "c")]
    variants = [
        rows,
        [],
        [("x", ""), rows[1]],
        [(None, "x"), rows[1]],
        [rows[0], ("a", "bc")],
        [("x", "c"), ("ab", None)],
        rows + [rows[0]] * 2,
        rows + [rows[1]] * 2,
    ]
    assert len(set(map(compute_fingerprint, variants)) - {None}) == len(variants)
    assert compute_fingerprint(rows[::-1], num_partitions=3) == compute_fingerprint(
        rows
    )


def test_diff_detects_values_swapped_between_rows(spark):
    old = [
        (1, "a", 1),
        (1, "b", 2),
        (2, None, 1),
        (2, None, 1),
        (3, None, 1),
        (4, "a", 1),
    ]
    new = [(1, "a", 2), (1, "b", 1), (2, None, 1), (3, "", 1), (5, "a", 1)]
    result_df = comparison.diff(
        *(
            create_local_df(spark, rows, "id int, x string, y int")
            for rows in (old, new)
        ),
        "id",
    )
    assert collect_sorted_tuples(result_df) == [
        (1, "changed", []),
        (3, "changed", ["x"]),
        (4, "removed", []),
        (5, "added", []),
    ]


def test_heavy_hitters_stay_within_error_bounds(spark, chance):
    true_counts = {
        "huge": 6_000,
        "just enough": 200,
        "between": 150,
        "too few": 99,
        None: 500,
    }
    values = [value for value, count in true_counts.items() for _ in range(count)]
    values += [str(number) for number in range(20_000 - len(values))]
    chance.shuffle(values)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "700"}):
        rows = profiling.heavy_hitters(
            column(spark, "key", values).repartition(3), ["key"], one_in=100
        ).collect()
    approx_counts = {row.key_value: row.approx_rows for row in rows}
    assert (
        {"huge", "just enough"}
        <= set(approx_counts)
        <= {"huge", "just enough", "between"}
    )
    assert all(
        0 <= true_counts[value] - count <= 50 for value, count in approx_counts.items()
    )


def test_profile_columns_handles_empty_table(spark):
    profile_df = profiling.profile_columns(
        {"empty": create_local_df(spark, [], "name string, size int")}
    )
    assert collect_sorted_tuples(profile_df) == [
        ("empty", "name", 0, 0, 0, 0, None, None, None)
    ]
