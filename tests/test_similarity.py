"""Tests for co-movement groups, nearest neighbours and clustering against brute-force results."""

import random

import numpy as np
import pytest

from tests.support import bars, make_df, run_sql, collect_sorted_tuples
from trendmill.models import comovement
from trendmill.models.clusters import FEATURE_COLUMNS, cluster_symbols
from trendmill.models.comovement import find_comovement_groups
from trendmill.models.components import connected_components
from trendmill.models.patterns import find_nearest_patterns
from trendmill.queries import models, sql_parts
from trendmill.schemas import TEXT, schema_of
from trendmill.sources.tables import read_table


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(members), len(members)) for node, members in components.items()
    )


def brute_force_groups(history_df):
    prices_pdf = history_df.toPandas().sort_values("trade_date")
    close = prices_pdf.close_price.astype(float).where(lambda values: values > 0)
    prices_pdf["change"] = close / close.groupby(prices_pdf.stock_code).shift() - 1
    returns = prices_pdf.pivot(
        index="trade_date", columns="stock_code", values="change"
    )
    edge_indices = np.argwhere(returns.corr(min_periods=120).to_numpy() >= 0.8)
    return reference_connected_components(
        returns.columns, returns.columns.to_numpy()[edge_indices]
    )


def prices_by_symbol(data_dir):
    prices_pdf = run_sql(
        f"FROM {sql_parts.PRICES} WHERE ma20 IS NOT NULL", data_dir
    ).to_pandas()
    numeric_pdf = prices_pdf.astype({"close_price": float, "ma20": float})
    return numeric_pdf.sort_values("trade_date").groupby("stock_code")


def neighbour_recall(neighbours_df, patterns):
    hits = []
    for code, rows in (
        neighbours_df.toPandas().sort_values("place").groupby("stock_code")
    ):
        distances = {
            other: np.linalg.norm(patterns[code] - patterns[other])
            for other in patterns
        }
        del distances[code]
        k = min(5, len(distances))
        assert (
            list(rows.place) == list(range(1, k + 1)) and rows.neighbour_code.is_unique
        )
        assert list(rows.distance) == pytest.approx(
            [distances[other] for other in rows.neighbour_code]
        )
        assert rows.distance.is_monotonic_increasing
        hits.extend(rows.distance <= sorted(distances.values())[k - 1] + 1e-9)
    assert len(hits) == len(patterns) * min(5, len(patterns) - 1)
    return np.mean(hits)


def make_patterns_df(spark, patterns):
    rows = [(code, pattern.tolist()) for code, pattern in patterns.items()]
    return spark.createDataFrame(rows, "stock_code string, pattern array<double>")


@pytest.mark.parametrize(
    ("tables", "block_size"),
    [("sample_dir", 1000), ("sample_dir", 3), ("awkward_dir", 2)],
)
def test_comovement_groups_match_brute_force(
    spark, request, monkeypatch, tables, block_size
):
    monkeypatch.setattr(comovement, "_SYMBOLS_PER_STRIP", 2)
    history_df = read_table(spark, request.getfixturevalue(tables), "daily_price")
    groups_df = find_comovement_groups(history_df, block_size=block_size)
    assert collect_sorted_tuples(groups_df) == brute_force_groups(history_df)


def test_constant_or_short_series_are_not_grouped(spark):
    cyclic = [10 + n % 3 for n in range(8)]
    geometric = [3**7 * (4 / 3) ** n for n in range(8)]
    history_df = bars(
        spark,
        A=cyclic,
        B=cyclic,
        short=cyclic[:7],
        C=geometric,
        D=geometric,
        flat=[5] * 8,
        level=[5] * 8,
    )
    groups_df = find_comovement_groups(history_df, min_days=7).where("group_size > 1")
    assert collect_sorted_tuples(groups_df) == [("A", "A", 2), ("B", "A", 2)]


def test_connected_components_merges_long_chains_across_arrow_batches(spark):
    nodes = [f"{i:02d}" for i in range(60)]
    random.Random(1).shuffle(nodes)
    edges = [
        edge for chain in (nodes[:45], nodes[45:]) for edge in zip(chain, chain[1:])
    ]
    rows = [{"member": max(edge), "root": min(edge)} for edge in edges]
    edges_df = make_df(spark, rows, schema_of(member=TEXT, root=TEXT))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        actual = collect_sorted_tuples(connected_components(edges_df))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = [
        (node, root)
        for node, root, _ in reference_connected_components(nodes, edges)
        if node != root
    ]
    assert actual == expected


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_similar_chart_patterns_meets_recall_threshold(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    deviations = {
        code: (rows.close_price / rows.ma20 - 1)[
            (rows.close_price > 0) & (rows.ma20 > 0)
        ]
        for code, rows in prices_by_symbol(data_dir)
    }
    patterns = {
        code: series.to_numpy()[-20:]
        for code, series in deviations.items()
        if len(series) >= 20
    }
    assert (
        neighbour_recall(models.similar_chart_patterns(spark, data_dir), patterns)
        >= 0.9
    )


@pytest.mark.parametrize(("reach", "least_share"), [(0.5, 0.95), (1, 1)])
def test_neighbour_recall_with_sharded_cells_and_duplicate_patterns(
    spark, reach, least_share
):
    random_walks = np.random.default_rng(3).normal(size=(600, 20)).cumsum(axis=1)
    random_walks[:200] = 0
    patterns = {f"S{i}": walk for i, walk in enumerate(random_walks)}
    result_df = find_nearest_patterns(
        make_patterns_df(spark, patterns), reach=reach, shard_size=25
    )
    assert neighbour_recall(result_df, patterns) >= least_share


@pytest.mark.parametrize("count", [0, 1])
def test_fewer_than_two_patterns_returns_no_neighbours(spark, count):
    patterns = {f"S{i}": np.zeros(20) for i in range(count)}
    assert find_nearest_patterns(make_patterns_df(spark, patterns)).isEmpty()


def test_symbol_clusters_have_expected_features_and_low_inertia(spark, sample_dir):
    clusters_pdf = (
        models.symbol_clusters(spark, sample_dir).toPandas().set_index("stock_code")
    )
    expected = {}
    for code, rows in prices_by_symbol(sample_dir):
        above = (rows.close_price > rows.ma20).to_numpy()
        if len(rows) >= 60:
            expected[code] = [
                above.mean(),
                np.diff(above).mean(),
                (np.diff(rows.ma20) > 0).mean(),
            ]
    features = clusters_pdf[list(FEATURE_COLUMNS)].sort_index()
    assert list(features.index) == list(expected)
    np.testing.assert_allclose(features, list(expected.values()))

    centroids = features.groupby(clusters_pdf.cluster_id).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    sq_dists = centroids.apply(
        lambda centroid: ((features - centroid) ** 2).sum(axis=1), axis=1
    ).T
    assert (
        sq_dists.idxmin(axis=1) == clusters_pdf.cluster_id.sort_index()
    ).mean() >= 0.98
    assert (
        sq_dists.min(axis=1).sum()
        <= ((features - features.mean()) ** 2).to_numpy().sum() / 2
    )


@pytest.mark.parametrize("distinct_points", [0, 1, 3])
def test_one_cluster_per_distinct_point_when_fewer_than_k(spark, distinct_points):
    features_df = spark.range(3 * distinct_points).selectExpr(
        "string(id) AS stock_code",
        *(f"(id DIV 3) / 4 AS {name}" for name in FEATURE_COLUMNS),
    )
    sizes_df = cluster_symbols(features_df).groupBy("cluster_id").count()
    assert collect_sorted_tuples(sizes_df) == [(i, 3) for i in range(distinct_points)]
