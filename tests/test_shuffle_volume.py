"""Iterative algorithms and table builds are correct and shuffle a small multiple of their input.

Automatic broadcast joins are disabled to simulate large tables. Shuffle write metrics come from
the Spark event log.
"""

import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, sequence, when

from clickstrata.models import embeddings
from clickstrata.operators import graph
from clickstrata.operators.ordered import LARGE_GROUP_ROWS
from clickstrata.plans.silver import build_silver, to_silver
from clickstrata.session import settings
from tests.builders import make_event_fields, make_raw_events, table
from tests.compare import assert_rows_equal, collect_rows

PAIRS_SCHEMA = "src bigint, dst bigint"


@pytest.fixture(scope="module")
def spark_options(tmp_path_factory):
    return {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.default.parallelism": "2",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("event-log")),
    }


@pytest.fixture
def shuffled_rows(spark):
    """Return a function that counts the shuffle records written so far by the current test."""
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")

    def count_shuffle_records():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        task_end_lines = [
            line
            for line in log_path.read_bytes().splitlines()
            if b"ListenerTaskEnd" in line
        ]
        metrics = filter(
            None, (json.loads(line).get("Task Metrics") for line in task_end_lines)
        )
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in metrics
        )

    initial_count = count_shuffle_records()
    return lambda: count_shuffle_records() - initial_count


def generate_unit_vectors(count, dimensions):
    points = (
        np.random.default_rng(0).normal(size=(count, dimensions)).astype(np.float32)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def make_vectors_df(spark, points):
    return table(spark, "node bigint, vector array<float>", enumerate(points.tolist()))


def run_reference_nn_descent(points, candidate_edges, k):
    """Run NN-descent in memory from the given edges and return (src, rank, dst, similarity) rows."""
    similarity = sum(np.outer(values, values) for values in points.T.astype(np.float64))

    def get_top_k_neighbours(node, edges):
        neighbours = (dst for src, dst in edges if src == node != dst)
        return sorted(
            neighbours, key=lambda neighbour: (-similarity[node, neighbour], neighbour)
        )[:k]

    def reverse_edges(edges):
        return {(dst, src) for src, dst in edges}

    def select_knn_edges(edges):
        return {
            (node, dst) for node in nodes for dst in get_top_k_neighbours(node, edges)
        }

    nodes = range(len(points))
    knn_edges = new_edges = select_knn_edges(
        candidate_edges | reverse_edges(candidate_edges)
    )
    while new_edges:
        candidate_edges, reverse_knn_edges = set(knn_edges), reverse_edges(knn_edges)
        for pivot in nodes:
            neighbourhood = [
                (node, (pivot, node) in new_edges)
                for node in get_top_k_neighbours(pivot, knn_edges)
            ]
            neighbourhood += [
                (node, (node, pivot) in new_edges)
                for node in get_top_k_neighbours(pivot, reverse_knn_edges)
            ]
            candidate_edges |= {
                (src, dst)
                for src, src_is_new in neighbourhood
                for dst, dst_is_new in neighbourhood
                if src_is_new or dst_is_new
            }
        knn_edges, new_edges = (
            select_knn_edges(candidate_edges),
            select_knn_edges(candidate_edges) - knn_edges,
        )
    return [
        (node, rank, dst, similarity[node, dst])
        for node in nodes
        for rank, dst in enumerate(get_top_k_neighbours(node, knn_edges), 1)
    ]


def test_neighbour_search_does_not_shuffle_candidate_pairs(spark, shuffled_rows):
    vectors_df = make_vectors_df(spark, generate_unit_vectors(500, 8))
    assert (
        embeddings.nearest_neighbours(
            vectors_df, table(spark, PAIRS_SCHEMA, []), 10, 8
        ).count()
        == 5000
    )
    assert shuffled_rows() < 300 * 500


def test_neighbour_search_matches_reference_with_small_cells_and_duplicate_vectors(
    spark,
):
    points = generate_unit_vectors(200, 4)
    points[::5], points[1::40] = points[0], 0
    vectors_df = make_vectors_df(spark, points)
    seed_edges = [(7, node) for node in range(0, 200, 3)]
    initial_edges = {
        *seed_edges,
        *collect_rows(embeddings._random_links(vectors_df, 4).dropna()),
    }
    neighbours_df = embeddings.nearest_neighbours(
        vectors_df, table(spark, PAIRS_SCHEMA, seed_edges), 4, 4, cell_nodes=40
    )
    assert sorted(collect_rows(neighbours_df)) == run_reference_nn_descent(
        points, initial_edges, 4
    )


def test_hot_and_regular_users_are_sessionized_identically(spark):
    events_df = make_raw_events(
        spark,
        *(
            make_event_fields(time, user_id=user)
            for user in "12"
            for time in (0, 1800, 3601)
        ),
    )
    copy_ids = sequence(
        lit(1), when(col("user_id") == "1", LARGE_GROUP_ROWS).otherwise(2)
    )
    silver_df = to_silver(events_df.withColumn("copy", explode(copy_ids)).drop("copy"))
    expected = [(f"{user}_{number}",) for user in "12" for number in (1, 1, 2)]
    assert_rows_equal(silver_df.select("session_id"), expected)


def test_pagerank_does_not_shuffle_edges_every_iteration(spark, shuffled_rows):
    nodes_df = spark.range(100).toDF("node")
    edges_df = (
        nodes_df.toDF("src")
        .crossJoin(nodes_df.toDF("dst"))
        .withColumn("weight", lit(1))
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        scores = [row.score for row in graph.pagerank(nodes_df, edges_df).collect()]
    assert scores == pytest.approx([0.01] * 100)
    assert shuffled_rows() < 1.6 * 100 * 100


def test_pagerank_propagates_hub_score_to_all_leaves(spark):
    n_leaves = 25_000
    edges_df = spark.range(1, n_leaves + 1).selectExpr(
        "0L AS src", "id AS dst", "1L AS weight"
    )
    hub_row, *leaf_rows = sorted(
        collect_rows(graph.pagerank(spark.range(n_leaves + 1).toDF("node"), edges_df))
    )
    relative_gains = [score / hub_row[-1] - 1 for *_, score in leaf_rows]
    assert relative_gains == pytest.approx([0.85 / n_leaves] * n_leaves)
