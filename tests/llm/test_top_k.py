import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

from tests.llm.corpus import run_reference_sql, make_table, with_extra_columns
from tests.support import assert_same_rows, data_dir
from tillscope.llm import queries
from tillscope.llm.top_k import CandidateBlock, quantise, top_inner_products


def brute_force_top_k(query_vectors, vectors, k):
    for query_id, query in query_vectors.items():
        scores = {
            vec_id: sum(a * b for a, b in zip(query, vector))
            for vec_id, vector in vectors.items()
        }
        top_k = sorted(
            (-score, vec_id) for vec_id, score in scores.items() if vec_id != query_id
        )[:k]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, start=1)
        )


def make_vector_table(spark, vectors):
    ids = pa.array(vectors, pa.int64())
    values = pa.array(vectors.values(), pa.list_(pa.int64()))
    return make_table(spark, vec_id=ids, vector=values)


@pytest.mark.parametrize("spread", [2, 10**8])
def test_block_search_matches_brute_force_with_ties_duplicates_and_zero_vectors(
    spark, spread
):
    rng = np.random.default_rng(spread)
    matrix = rng.integers(-spread, spread, (600, 6)) * rng.integers(1, 6, (600, 1))
    matrix[::3], matrix[::20] = matrix[1], 0
    vectors = dict(enumerate(matrix.tolist(), start=-100))
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 2 == 0
    }
    result = top_inner_products(
        make_vector_table(spark, query_vectors),
        make_vector_table(spark, vectors),
        5,
        block_values=1000,
    )
    assert_same_rows(result, brute_force_top_k(query_vectors, vectors, 5))


def test_bounds_prune_most_full_inner_products():
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(5000, 32)) * 200 * rng.uniform(0.2, 1, (5000, 1))
    ).astype(np.int64)
    block = CandidateBlock(
        np.arange(5000), vectors, np.linalg.svd(vectors.T @ vectors)[0], head=24, k=5
    )
    query_ids, _, scores = block.search(np.arange(50), vectors[:50], skip_own_id=False)
    assert (
        scores.reshape(50, 5).tolist()
        == (-np.sort(-vectors[:50] @ vectors.T)[:, :5]).tolist()
    )
    assert query_ids.tolist() == np.repeat(np.arange(50), 5).tolist()
    assert block.full_products < 0.05 * 50 * 5000


def test_handles_edge_case_embeddings(spark):
    valid_rows = [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (2, []),
        (3, [-1.0, 2.0, 9.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [float("nan")]),
        (7, [float("-inf")]),
        (None, [1.0]),
    ]
    embeddings = spark.createDataFrame(
        valid_rows + invalid_rows, "vec_id long, embedding array<float>"
    )
    vectors = with_extra_columns(
        quantise(with_extra_columns(embeddings, "vector")),
        "cell",
        "score",
        "rank",
        "other",
    )
    expected_vectors = {0: [256, -1], 1: [128], 2: [], 3: [-256, 512, 2304]}
    assert_same_rows(
        top_inner_products(vectors, vectors, 5),
        brute_force_top_k(expected_vectors, expected_vectors, 5),
    )


def test_large_magnitude_vectors_are_searched_and_only_returned_scores_can_overflow(
    spark,
):
    def search(query, *candidates, k=1):
        rows = enumerate([query, *candidates])
        vectors = quantise(
            spark.createDataFrame(rows, "vec_id long, embedding array<float>")
        )
        return top_inner_products(vectors.filter("vec_id = 0"), vectors, k).collect()

    assert_same_rows(
        search([1.0, 0.0], [2.0, 0.0], [2e7, 0.0]), [(0, 1, 2, 256 * 256 * 20_000_000)]
    )
    large_vectors = [1e9, 1e9], [-1e9, 0.0], [1e9, -1e9]
    assert_same_rows(search(*large_vectors), [(0, 1, 2, 0)])
    with pytest.raises(SparkRuntimeException, match="score of 0 and 1 does not fit"):
        search(*large_vectors, k=2)
    with pytest.raises(SparkRuntimeException, match="smaller scale"):
        search([1.0], [1e30])


def test_empty_inputs_or_single_vector_return_no_matches(spark):
    empty_df = make_vector_table(spark, {})
    single_vector_df = make_vector_table(spark, {0: [1]})
    for queries_df, candidates_df in [
        (empty_df, single_vector_df),
        (single_vector_df, empty_df),
        (single_vector_df, single_vector_df),
    ]:
        result = top_inner_products(queries_df, candidates_df, 5)
        assert result.collect() == [] and result.columns == [
            "query_id",
            "rank",
            "vec_id",
            "score",
        ]


def test_sample_embeddings_match_reference_sql(spark):
    expected = run_reference_sql("nearest_vectors", "embeddings", data_dir("sf0.1"))
    assert_same_rows(queries.nearest_vectors(spark, data_dir("sf0.1")), expected)
