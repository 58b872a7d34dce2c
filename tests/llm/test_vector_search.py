"""Test vector search against brute force: recall for nearest neighbours, exact results for top-k inner products."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from hazecast.llm.nearest import BitIndex, Quantizer
from hazecast.llm.queries import nearest_embeddings, top_scoring_embeddings
from hazecast.llm.queries_sql import TOP_SCORING_EMBEDDINGS
from hazecast.llm.top_k import SortedLists, top_inner_products
from tests.llm.corpora import embeddings, run_corpus_sql, invalid_vectors
from tests.support import assert_same_rows, load_table


def exact_top_k(costs: np.ndarray, query_id: int, k: int = 10) -> list[int]:
    return [
        int(vec_id) for vec_id in np.argsort(costs, kind="stable") if vec_id != query_id
    ][:k]


def recall(results, vectors: np.ndarray, query_ids: range) -> float:
    distances = {
        query_id: np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        for query_id in query_ids
    }
    assert len(results) == 10 * len(query_ids)
    assert all(
        row.score == pytest.approx(distances[row.query_id][row.vec_id], rel=1e-12)
        for row in results
    )
    true_neighbours = {
        query_id: exact_top_k(query_distances, query_id)
        for query_id, query_distances in distances.items()
    }
    return np.mean([row.vec_id in true_neighbours[row.query_id] for row in results])


def test_bit_index_meets_recall_target_on_clustered_data_with_edge_cases(spark):
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(3000, 70))
        + 3 * rng.normal(size=(6, 70))[rng.integers(6, size=3000)]
    ).astype(np.float32)
    input_rows = [
        *enumerate(vectors),
        (0, vectors[0]),
        (200_000, [0.0] * 70),
        *invalid_vectors(70),
    ]
    vectors_df = embeddings(spark, input_rows)
    actual = (
        BitIndex.build(vectors_df)
        .search(vectors_df.filter(col("vec_id") % 20 == 0), tile=(1000, 64))
        .collect()
    )
    assert recall(actual, vectors, range(0, 3000, 20)) >= 0.97


def test_nearest_embeddings_query_meets_recall_target(spark, sample_dir):
    vectors = np.float32(
        [row["embedding"] for row in load_table(sample_dir, "embeddings")]
    )
    assert (
        recall(
            nearest_embeddings(spark, sample_dir).collect(),
            vectors,
            range(0, len(vectors), 100),
        )
        >= 0.9
    )


def test_search_breaks_ties_by_smaller_id_and_returns_all_rows_when_fewer_than_k(spark):
    vectors_df = embeddings(spark, [(vec_id, [1.0, 2.0]) for vec_id in range(200)])
    actual = (
        BitIndex.build(vectors_df)
        .search(vectors_df.filter("vec_id = 1"), k=3)
        .collect()
    )
    assert sorted(map(tuple, actual)) == [
        (1, 1, 0, 0.0),
        (1, 2, 2, 0.0),
        (1, 3, 3, 0.0),
    ]
    pair_df = embeddings(spark, [(0, [1.0, 0.0]), (1, [4.0, 4.0])])
    assert sorted(map(tuple, BitIndex.build(pair_df).search(pair_df).collect())) == [
        (0, 1, 1, 5.0),
        (1, 1, 0, 5.0),
    ]


def test_cosine_estimates_are_unbiased_and_mostly_within_error_bounds():
    vectors = np.random.default_rng(2).normal(size=(4000, 128))
    quantizer = Quantizer.around(np.zeros(128), seed=0)
    codes, (directions, _) = quantizer.encode(vectors), quantizer.directions(vectors)
    errors = codes.cosines(directions[0]) - directions @ directions[0]
    assert codes.bits.nbytes == 4000 * 16
    assert abs(errors.mean()) < 0.005
    assert np.mean(np.abs(errors) <= 2.2 * codes.standard_errors()) > 0.95


def test_top_inner_products_are_exact_with_ties_negative_weights_and_edge_cases(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.integers(-3, 4, size=(900, 6)) / 3).astype(np.float32)
    vectors[::3], vectors[20] = vectors[0], 0
    vectors_df = embeddings(
        spark, [*enumerate(vectors), (40, vectors[40]), *invalid_vectors(6)]
    )
    actual = top_inner_products(
        vectors_df, vectors_df.filter(col("vec_id") % 20 == 0), tile=(200, 16)
    ).collect()
    quantized = np.floor(1024 * vectors.astype(float)).astype(int)
    expected = [
        (query_id, rank, vec_id, int(quantized[vec_id] @ quantized[query_id]))
        for query_id in range(0, 900, 20)
        for rank, vec_id in enumerate(
            exact_top_k(-quantized @ quantized[query_id], query_id), 1
        )
    ]
    assert sorted(map(tuple, actual)) == expected


def test_scan_stops_early_when_top_rows_dominate_every_sorted_list():
    matrix = np.random.default_rng(4).integers(10, size=(6400, 8)).astype(float)
    matrix[:5] += 100
    (candidates,), (depth,) = SortedLists(matrix).read_until_settled(
        np.ones((1, 8)), np.zeros((1, 6400), bool), k=5
    )
    assert (list(candidates), depth) == ([0, 1, 2, 3, 4], 100)


def test_scores_beyond_double_precision_are_exact_or_raise_overflow_error():
    sorted_lists = SortedLists(np.array([[2.0**30, 1], [2.0**30, 2], [0, 3]]))
    query = np.array([2.0**30, 1])
    (candidates,), _ = sorted_lists.read_until_settled(
        query[None], np.zeros((1, 3), bool), k=1
    )
    assert [list(values) for values in sorted_lists.resolve(candidates, query, 1)] == [
        [1],
        [2**60 + 2],
    ]
    with pytest.raises(OverflowError):
        sorted_lists.resolve(candidates, query * 16, 1)


def test_top_scoring_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        top_scoring_embeddings(spark, sample_dir),
        run_corpus_sql(sample_dir, TOP_SCORING_EMBEDDINGS),
    )


@pytest.mark.parametrize("given", [[], [(0, [1.0])]])
def test_returns_no_results_for_empty_or_single_row_input(spark, given):
    vectors_df = embeddings(spark, given)
    assert (
        top_inner_products(vectors_df, vectors_df).count()
        == BitIndex.build(vectors_df).search(vectors_df).count()
        == 0
    )
