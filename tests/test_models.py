"""Test models against brute-force references and holdout data, and check for data leakage."""

import random
from collections import Counter
from datetime import timedelta
from itertools import groupby, pairwise, product

import numpy as np
import pandas as pd
import pytest

from clickstrata.models import patterns, queries
from clickstrata.models.conversion_chain import conversion_chain
from clickstrata.models.demand import sales_forecast
from clickstrata.models.embeddings import nearest_neighbours
from clickstrata.models.propensity import cart_propensity, return_prediction
from clickstrata.models.recommendations import recommend
from clickstrata.models.segments import FEATURE_COLUMNS
from tests.builders import at, table
from tests.compare import assert_rows_equal, collect_rows

SESSION_KEYS = ["user_id", "session_id"]
SESSION_EVENTS_SCHEMA = (
    "user_id bigint, session_id string, event_time timestamp, event_type string"
)


def read_events(data_dir):
    return pd.read_parquet(
        f"{data_dir}/silver_events.parquet", dtype_backend="numpy_nullable"
    )


@pytest.fixture(scope="module")
def events(large_sample_dir):
    return read_events(large_sample_dir)


def compute_roc_auc(labels, scores):
    n_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2
    return u_statistic / (n_positives * (~labels).sum())


def get_holdout_start_date(events, days=14):
    return events.event_date.max() - timedelta(days=days - 1)


def extract_departments(events):
    return events.category_code.map(lambda code: code.split(".")[0])


def split_interactions(events):
    """Return distinct (user, product) interactions for training and for the 14-day holdout."""
    interactions = events[events.event_type.isin(["view", "cart", "purchase"])]
    is_holdout = interactions.event_date >= get_holdout_start_date(events)
    pairs = interactions[["user_id", "product_id"]]
    return (
        pairs[~is_holdout].dropna().drop_duplicates(),
        pairs[is_holdout].dropna().drop_duplicates(),
    )


def solve_markov_removal_effects(events):
    """Re-solve the Markov chain with each category in turn as a non-converting absorbing state."""
    transition_counts = Counter()
    for _, session in events.groupby(SESSION_KEYS):
        purchase_times = session.event_time[session.event_type == "purchase"]
        views = session[session.event_type == "view"]
        views = (
            views[views.event_time <= purchase_times.min()]
            if len(purchase_times)
            else views
        )
        sorted_views = sorted(zip(views.event_time, views.category_code, strict=True))
        if path := [code for code, _ in groupby(code for _, code in sorted_views)]:
            transition_counts.update(
                pairwise(
                    ["<start>", *path, "<bought>" if len(purchase_times) else "<left>"]
                )
            )
    count_matrix = pd.Series(transition_counts).unstack(fill_value=0)
    transition_probs = count_matrix.div(count_matrix.sum(axis=1), axis=0)

    def solve_conversion_probs(removed_state=None):
        states = [state for state in transition_probs.index if state != removed_state]
        transient_matrix = transition_probs.reindex(
            index=states, columns=states, fill_value=0
        ).to_numpy()
        conversion_probs = np.linalg.solve(
            np.eye(len(states)) - transient_matrix, transition_probs["<bought>"][states]
        )
        return dict(zip(states, conversion_probs.tolist(), strict=True))

    baseline_probs = solve_conversion_probs()
    return [
        (
            code,
            int(visits),
            baseline_probs[code],
            solve_conversion_probs(removed_state=code)["<start>"]
            / baseline_probs["<start>"],
        )
        for code, visits in count_matrix.sum(axis=1).drop("<start>").items()
    ]


def test_impossible_conversions_have_exactly_zero_probability(spark):
    visits = [
        (1, 0, "view", "gate"),
        (1, 1, "purchase", "gate"),
        (2, 0, "view", "gate"),
    ]
    visits += [(2, 1, "view", "exit"), (3, 0, "view", "gate")]
    rows = [
        (user, "s", at(second), event_type, code)
        for user, second, event_type, code in visits
    ]
    chain_df = conversion_chain(
        table(spark, f"{SESSION_EVENTS_SCHEMA}, category_code string", rows)
    )
    assert sorted(collect_rows(chain_df)) == [
        ("exit", 1, 0.0, 1.0),
        ("gate", 3, 1 / 3, 0.0),
    ]


def test_large_basket_counts_towards_itemset_support(spark):
    baskets = [
        range(5000),
        [1, 2],
        [1, 2, 3],
        *([n] for n in range(3, 300) for _ in range(2)),
    ]
    rows = [
        (user, "s", at(0), "purchase", item)
        for user, items in enumerate(baskets)
        for item in items
    ]
    itemsets_df = patterns.frequent_baskets(
        table(spark, f"{SESSION_EVENTS_SCHEMA}, product_id bigint", rows)
    )
    expected = {str(item): 3 for item in range(1, 300)} | {"3": 4, "1,2": 3}
    assert_rows_equal(itemsets_df.select("products", "baskets"), expected.items())


def test_large_baskets_of_frequent_products_yield_no_spurious_itemsets(spark):
    grids = np.arange(2 * 70 * 70).reshape(2, 70, 70)
    baskets = [basket for grid in grids for basket in (*grid, *grid.T, grid.ravel())]
    rows = [
        (user, "s", at(0), "purchase", item)
        for user, items in enumerate(baskets)
        for item in items
    ]
    itemsets_df = patterns.frequent_baskets(
        table(spark, f"{SESSION_EVENTS_SCHEMA}, product_id bigint", rows)
    )
    assert_rows_equal(
        itemsets_df.select("products", "baskets"),
        [(str(item), 3) for item in grids.ravel()],
    )


def test_frequent_sequences_match_brute_force_on_long_sessions_with_few_categories(
    spark,
):
    rng = random.Random(0)
    sessions = ["xyyxyxyxyyx"] * 5
    sessions += [
        rng.choices("abcd"[: rng.randint(2, 4)], k=rng.randint(1, 25))
        for _ in range(60)
    ]
    rows = [
        (user, "s", at(9000 * position), "view", code)
        for user, codes in enumerate(sessions)
        for position, code in enumerate(codes)
    ]

    def contains_subsequence(codes, pattern):
        collapsed_codes = (code for code, _ in groupby(codes))
        return all(code in collapsed_codes for code in pattern)

    pattern_counts = [
        (
            *pattern,
            *[None] * (4 - length),
            sum(contains_subsequence(codes, pattern) for codes in sessions),
        )
        for length in (2, 3, 4)
        for pattern in product("abcdxy", repeat=length)
    ]
    expected = [row for row in pattern_counts if row[-1] >= 5]
    assert sum(row[0] in "xy" for row in expected) == 28
    sequences_df = patterns.frequent_sequences(
        table(spark, f"{SESSION_EVENTS_SCHEMA}, category_code string", rows)
    )
    assert_rows_equal(sequences_df.drop("support"), expected)


def test_neighbour_search_has_high_recall(spark):
    points = np.random.default_rng(0).normal(size=(1500, 8)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors_df = table(
        spark, "node bigint, vector array<float>", enumerate(points.tolist())
    )
    neighbours_df = nearest_neighbours(
        vectors_df, table(spark, "src bigint, dst bigint", []), 10, 8
    )
    exact_neighbours = np.argsort(-points @ points.T)[:, 1:11]
    hits = sum(
        dst in exact_neighbours[src]
        for src, dst in collect_rows(neighbours_df.select("src", "dst"))
    )
    assert hits >= 0.95 * exact_neighbours.size


def test_community_modularity_is_comparable_to_category_baseline(
    spark, large_sample_dir, events
):
    views = events[events.event_type == "view"].dropna(subset="product_id")
    views = views.sort_values(["event_time", "product_id"])
    transitions = views.assign(
        to=views.groupby(SESSION_KEYS).product_id.shift(-1)
    ).dropna(subset="to")
    transitions = transitions[transitions.to != transitions.product_id]

    def compute_modularity(labels):
        src_labels = transitions.product_id.map(labels)
        dst_labels = transitions.to.map(labels)
        return (src_labels == dst_labels).mean() - (
            pd.concat([src_labels, dst_labels]).value_counts(True) ** 2
        ).sum()

    communities = queries.product_communities(spark, large_sample_dir).toPandas()
    members = communities.groupby("community_id").product_id
    assert sorted(communities.product_id) == sorted(views.product_id.unique())
    assert communities.degree.sum() == 2 * len(transitions)
    assert (members.transform("min") == communities.community_id).all()
    assert (members.transform("size") == communities.community_size).all()
    category_by_product = events.groupby("product_id").category_id.min().fillna(0)
    assert compute_modularity(
        communities.set_index("product_id").community_id
    ) >= 0.8 * compute_modularity(category_by_product)


def test_cart_propensity_meets_min_auc_and_is_calibrated(spark, large_sample_dir):
    carts = queries.cart_purchase_propensity(spark, large_sample_dir).toPandas()
    assert compute_roc_auc(carts.bought, carts.probability) >= 0.58
    assert carts.probability.mean() == pytest.approx(carts.bought.mean(), abs=0.07)


def test_return_prediction_meets_min_auc(spark, large_sample_dir):
    users = queries.user_return_prediction(spark, large_sample_dir).toPandas()
    assert compute_roc_auc(users.returned, users.probability) >= 0.67


def test_forecast_beats_seasonal_naive_baseline(spark, large_sample_dir):
    hourly_sales = queries.sales_forecast(spark, large_sample_dir).toPandas()
    assert (hourly_sales.groupby("department").size() == 168).all() and (
        hourly_sales.forecast >= 0
    ).all()
    naive_error = np.linalg.norm(hourly_sales.week_before - hourly_sales.actual)
    assert (
        np.linalg.norm(hourly_sales.forecast - hourly_sales.actual) <= 0.9 * naive_error
    )


def test_forecast_reports_actuals_for_holdout_and_previous_week(
    spark, large_sample_dir, events
):
    purchases = events[events.event_type == "purchase"]
    hours = purchases.event_time.dt.tz_localize(None).dt.floor("h")
    counts = Counter(zip(extract_departments(purchases), hours, strict=True))
    holdout_start = get_holdout_start_date(events, days=7)
    assert sorted(
        collect_rows(queries.sales_forecast(spark, large_sample_dir).drop("forecast"))
    ) == [
        (
            department,
            hour,
            counts[department, hour],
            counts[department, hour - timedelta(days=7)],
        )
        for department in sorted(
            set(extract_departments(purchases[purchases.event_date < holdout_start]))
        )
        for hour in pd.date_range(holdout_start, periods=168, freq="h")
    ]


def test_recommendations_beat_popularity_baseline(spark, large_sample_dir, events):
    train, holdout = split_interactions(events)
    popularity = (
        train.groupby("product_id").size().sort_values(ascending=False, kind="stable")
    )
    popular_items = list(popularity.index)
    holdout_pairs = set(holdout.itertuples(index=False))
    baseline_hits = 0
    for user, seen in train.groupby("user_id").product_id.agg(set).items():
        unseen = [item for item in popular_items[: len(seen) + 10] if item not in seen]
        baseline_hits += sum((user, item) in holdout_pairs for item in unseen[:10])
    recommendations = queries.product_recommendations(
        spark, large_sample_dir
    ).toPandas()
    assert len(recommendations.merge(holdout)) >= 1.1 * baseline_hits


def test_segment_inertia_is_comparable_to_k_means_with_restarts(
    spark, large_sample_dir, events
):
    users = (
        queries.user_segments(spark, large_sample_dir).toPandas().set_index("user_id")
    )
    distinct_counts = events.groupby("user_id")[["session_id", "event_date"]].nunique()
    event_counts = pd.crosstab(events.user_id, events.event_type)[
        ["view", "cart", "purchase"]
    ]
    assert np.array_equal(
        users.sort_index()[list(FEATURE_COLUMNS)], distinct_counts.join(event_counts)
    )
    log_features = np.log1p(users[list(FEATURE_COLUMNS)].to_numpy())
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)

    def compute_squared_distances(centroids):
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_centroids(labels):
        return pd.DataFrame(points).groupby(labels).mean().to_numpy()

    def compute_k_means_inertia(seed):
        centroids = np.random.default_rng(seed).choice(
            np.unique(points, axis=0), 5, replace=False
        )
        for _ in range(60):
            centroids = compute_centroids(
                compute_squared_distances(centroids).argmin(axis=1)
            )
        return compute_squared_distances(centroids).min(axis=1).sum()

    segments = users.segment.to_numpy()
    squared_distances = compute_squared_distances(compute_centroids(segments))
    assert list(users.segment.value_counts().index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    inertia = squared_distances[np.arange(len(points)), segments].sum()
    assert inertia <= 1.25 * min(map(compute_k_means_inertia, range(10)))


def test_category_inference_meets_min_holdout_accuracy(spark, large_sample_dir):
    products = queries.category_inference(spark, large_sample_dir).toPandas()
    holdout = products.dropna(subset="known_department")
    assert (holdout.product_id % 5 == 0).all() and products.confidence.between(
        0, 1
    ).all()
    assert (holdout.predicted_department == holdout.known_department).mean() >= 0.6


def test_similar_products_share_a_category_far_more_often_than_by_chance(
    spark, large_sample_dir, events
):
    pairs = queries.product_embeddings(spark, large_sample_dir).toPandas()
    category_by_product = events.groupby("product_id").category_id.min().dropna()
    is_same_category = pairs.product_id.map(
        category_by_product
    ) == pairs.similar_product_id.map(category_by_product)
    assert (
        is_same_category.mean()
        >= 5 * (category_by_product.value_counts(normalize=True) ** 2).sum()
    )
    assert (
        pairs.product_id.nunique()
        == events[events.event_type == "view"].product_id.nunique()
    )
