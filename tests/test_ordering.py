"""Tests comparing sequence, quantile, ranking and graph operators with plain Python on inputs with a skewed key."""

import random
from collections import defaultdict
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from tests.building import frame
from tests.comparing import assert_same_rows
from yieldmap.operators.components import connected_components
from yieldmap.operators.quantiles import exact_quantiles
from yieldmap.operators.ranking import descending_order, rank_all, pareto_frontier
from yieldmap.operators.sequences import (
    RANGE_ID_COLUMN,
    with_range_id,
    latest_per_key,
    collapse_to_periods,
    with_lag,
    with_running_max,
    with_running_sum,
)
from yieldmap.operators.spreading import propagate_values

pytestmark = pytest.mark.usefixtures("many_partitions")

EVENTS_SCHEMA = "key string, time bigint, value bigint"


@pytest.fixture(scope="module")
def sequences():
    rng = random.Random(1)
    sizes = {"hot": 400, "single": 1, "sparse": 6, None: 30}
    return {
        key: [
            (time, rng.choice([1, 1, 1, 2, 3]))
            for time in sorted(rng.sample(range(-100, 500), size))
        ]
        for key, size in sizes.items()
    }


@pytest.fixture
def events(spark, sequences):
    return frame(
        spark,
        [(key, *event) for key, sequence in sequences.items() for event in sequence],
        EVENTS_SCHEMA,
    )


def block(width):
    return floor(col("time") / width)


@pytest.mark.parametrize("width", [1, 7, 10_000])
def test_lag_crosses_block_boundaries(events, sequences, width):
    expected = [
        (key, *event, previous_event[1])
        for key, sequence in sequences.items()
        for previous_event, event in pairwise([(None, None), *sequence])
    ]
    assert_same_rows(
        with_lag(events, ["key"], "time", block(width), "value", "before").collect(),
        expected,
    )


@pytest.mark.parametrize("width", [1, 7, 10_000])
def test_periods_cross_block_boundaries(events, sequences, width):
    expected = []
    for key, sequence in sequences.items():
        runs = [
            (value, [time for time, _ in run])
            for value, run in groupby(sequence, lambda event: event[1])
        ]
        sentinel = (None, [None])
        for previous_run, (value, times), next_run in zip(
            [sentinel, *runs], runs, [*runs[1:], sentinel], strict=False
        ):
            expected.append(
                (key, times[0], next_run[1][0], value, previous_run[0], len(times))
            )
    assert_same_rows(
        collapse_to_periods(events, ["key"], "time", block(width), "value").collect(),
        expected,
    )


def test_skewed_key_is_split_into_balanced_ordered_ranges(spark, many_partitions):
    skewed_df = spark.range(7000).select(
        lit("hot").alias("key"), (100 + col("id") / 1e9).alias("value")
    )
    range_stats = (
        with_range_id(skewed_df, ["key"], ["value"])
        .groupBy(RANGE_ID_COLUMN)
        .agg(F.count("*"), F.min("value"), F.max("value"))
    )
    range_stats = sorted(map(tuple, range_stats.collect()))
    assert max(count for _, count, _, _ in range_stats) < 2000
    assert all(earlier[3] < later[2] for earlier, later in pairwise(range_stats))


def test_running_aggregates_cross_block_boundaries(events, sequences):
    running_sum_df = with_running_sum(
        events, ["key"], ["time"], block(7), {"sum": "value"}
    )
    result_df = with_running_max(
        running_sum_df, ["key"], ["time"], block(7), {"max": "value"}
    )
    expected = []
    for key, sequence in sequences.items():
        values = [value for _, value in sequence]
        expected += [
            (
                key,
                *event,
                sum(values[:index]),
                sum(values),
                max(values[:index], default=None),
            )
            for index, event in enumerate(sequence)
        ]
    assert_same_rows(result_df.collect(), expected)


def test_latest_per_key_returns_entire_row_and_treats_null_as_oldest(spark):
    df = frame(spark, [("a", None, 9), ("a", 1, None), ("b", None, 2)], EVENTS_SCHEMA)
    assert_same_rows(
        latest_per_key(df, ["key"], ["time"]).collect(),
        [("a", 1, None), ("b", None, 2)],
    )


def test_quantiles_are_exact(spark):
    rng = random.Random(2)
    groups = {
        "hot": [round(rng.gauss(0, 500), 1) for _ in range(1500)] + [42.0] * 700,
        "one": [5.0],
        "two": [-1e12, 3.0],
        None: [0.0, 0.0, 1e-9, 7.0],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("none", None)]
    probabilities = {"low": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "high": 1.0}
    quantiles_df = exact_quantiles(
        frame(spark, rows, "key string, value double"), ["key"], "value", probabilities
    )
    expected = [
        (
            key,
            len(values),
            np.mean(values),
            *np.quantile(values, list(probabilities.values())),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(quantiles_df.collect(), expected)


def test_ranks_are_globally_ordered_across_partitions(spark):
    rng = random.Random(3)
    rows = [
        (f"{code:04d}AA", rng.choice([None, 1.0, 1.0, rng.random()]))
        for code in rng.sample(range(9999), 500)
    ]
    ranked_df = rank_all(
        frame(spark, rows, "postal_code string, income double"),
        descending_order("income"),
    )
    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[0]))
    assert ranked_df.rdd.getNumPartitions() > 1
    assert [tuple(row) for row in ranked_df.collect()] == [
        (rank, *row) for rank, row in enumerate(sorted_rows, 1)
    ]


def test_rank_all_handles_empty_input(spark):
    assert (
        rank_all(
            frame(spark, [], "postal_code string, income double"),
            descending_order("income"),
        ).count()
        == 0
    )


def test_pareto_frontier_keeps_duplicate_points(spark):
    rng = random.Random(4)
    points = [
        (float(x), float(rng.randint(0, 9) - x // 3))
        for x in (rng.randint(-50, 300) for _ in range(400))
    ] * 2
    rows = [(row_id, *point) for row_id, point in enumerate(points)]
    expected = [
        row
        for row in rows
        if not any(p != row[1:] and p[0] >= row[1] and p[1] >= row[2] for p in points)
    ]
    assert_same_rows(
        pareto_frontier(
            frame(spark, rows, "id bigint, x double, y double"), "x", "y"
        ).collect(),
        expected,
    )


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    rng = random.Random(5)
    chains = [
        [f"ordered {n:04d}" for n in range(300)],
        rng.sample([f"shuffled {n}" for n in range(200)], 200),
        ["", " ", "É", "e"],
    ]
    edges = [edge for chain in chains for edge in pairwise(chain)]
    spokes = [f"spoke {n}" for n in range(400)]
    edges += [("the hub", spoke) for spoke in spokes] * 2 + [
        ("e", ""),
        ("alone", "alone"),
        ("alone", None),
    ]
    expected = [
        (node, min(component), len(component))
        for component in [*chains, [*spokes, "the hub"]]
        for node in component
    ]
    assert_same_rows(
        connected_components(frame(spark, edges, "a string, b string")).collect(),
        expected,
    )


def test_connected_components_converges_when_chain_exceeds_chunk_size(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr("yieldmap.operators.components._LINKS_PER_CHUNK", 10)
    components_df = connected_components(
        frame(spark, list(pairwise(range(300))), "a bigint, b bigint")
    )
    assert_same_rows(components_df.collect(), [(node, 0, 300) for node in range(300)])


def test_connected_components_handles_empty_input(spark):
    assert connected_components(frame(spark, [], "a bigint, b bigint")).count() == 0


def test_values_propagate_breadth_first(spark):
    edges = [
        *pairwise(range(7)),
        (1, 10),
        (10, 3),
        (10, 2),
        (20, 3),
        (21, 20),
        (0, 21),
        (30, 31),
    ]
    seed_values = {0: 10.0, 21: 50.0, 40: 1.0}
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)

    expected, frontier, hops = {}, seed_values, 0
    while frontier:
        expected |= {node: (hops, value) for node, value in frontier.items()}
        next_nodes = {
            neighbour for node in frontier for neighbour in neighbours[node]
        } - expected.keys()
        frontier = {
            node: np.mean(
                [
                    frontier[neighbour]
                    for neighbour in neighbours[node]
                    if neighbour in frontier
                ]
            )
            for node in next_nodes
        }
        hops += 1

    propagated_df = propagate_values(
        frame(spark, list(seed_values.items()), "node bigint, value double"),
        frame(spark, edges, "a bigint, b bigint"),
    )
    assert_same_rows(
        propagated_df.collect(),
        [(node, *estimate) for node, estimate in expected.items()],
    )


def test_propagation_along_long_chain_keeps_query_plan_small(spark):
    seeds_df = frame(spark, [(0, 7.0)], "node bigint, value double")
    propagated_df = propagate_values(
        seeds_df, frame(spark, list(pairwise(range(19))), "a bigint, b bigint")
    )
    assert_same_rows(propagated_df.collect(), [(node, node, 7.0) for node in range(19)])
    assert (
        propagated_df._jdf.queryExecution().optimizedPlan().collectLeaves().size() < 10
    )
