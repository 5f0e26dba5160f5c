import numpy as np
import pytest

from starwright.llm import queries
from starwright.llm.search import SearchConfig, quantize, top_inner_products
from starwright.sql_files import load_sql
from tests.helpers import (
    assert_matches_sql,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"
SMALL_TASK_LAYOUT = SearchConfig(band_rows=100, query_rows=30)


def brute_force_top_k(
    query_rows: list[tuple], candidate_rows: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return sorted(results)


def sample(kind: str) -> np.ndarray:
    rng = np.random.default_rng(5)
    if kind == "many_ties":
        return rng.integers(-1, 2, (450, 3))
    vectors = (
        rng.normal(size=(450, 12)) * 0.7 ** np.arange(12) @ rng.normal(size=(12, 12))
    )
    if kind == "one_hot_vector":
        vectors[::3] = vectors[0]
        return (100 * vectors).astype(int)
    return (100 * vectors * rng.lognormal(0, 1.5, (450, 1))).astype(int)


@pytest.mark.parametrize("kind", ["varied_lengths", "many_ties", "one_hot_vector"])
def test_pruned_search_across_bands_matches_brute_force(spark, kind):
    rows = list(enumerate(sample(kind).tolist()))
    vectors_df = create_df(spark, VECTOR_SCHEMA, rows)
    top_k_df = top_inner_products(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, 5, SMALL_TASK_LAYOUT
    )
    assert collect_sorted_rows(top_k_df) == brute_force_top_k(rows[::5], rows, 5)
    assert "Cartesian" not in get_physical_plan(
        top_k_df
    ) and "NestedLoop" not in get_physical_plan(top_k_df)


def test_smallest_norm_vectors_rank_first_when_all_scores_are_negative(spark):
    candidate_rows = [(n, [n, n]) for n in range(1, 300)]
    query_rows = [(0, [-1, -2])]
    top_k_df = top_inner_products(
        create_df(spark, VECTOR_SCHEMA, query_rows),
        create_df(spark, VECTOR_SCHEMA, candidate_rows),
        2,
        SMALL_TASK_LAYOUT,
    )
    assert collect_sorted_rows(top_k_df) == [(0, 1, 1, -3), (0, 2, 2, -6)]


def test_handles_ragged_duplicate_and_null_rows_with_fewer_than_k_candidates(spark):
    valid_rows = [(1, [1, 2, 3]), (2, [5]), (3, []), (4, [0, -1]), (4, [0, -1])]
    vectors_df = with_conflicting_columns(
        create_df(
            spark, VECTOR_SCHEMA, [*valid_rows, (5, None), (6, [9, None]), (None, [9])]
        )
    )
    top_k_df = top_inner_products(vectors_df, vectors_df, 9, SearchConfig(band_rows=2))
    assert collect_sorted_rows(top_k_df) == brute_force_top_k(
        valid_rows[:4], valid_rows, 9
    )


def test_scores_are_exact_beyond_double_precision_and_clamped_beyond_64_bits(spark):
    large_value = 1 << 31
    candidates_df = create_df(
        spark,
        VECTOR_SCHEMA,
        [
            (1, [large_value, 0]),
            (2, [large_value, 1]),
            (3, [large_value << 9, 0]),
            (4, [-large_value << 9, 0]),
        ],
    )
    top_k_df = top_inner_products(
        create_df(spark, VECTOR_SCHEMA, [(0, [large_value, 1, 7])]), candidates_df, 4
    )
    assert [row[2:] for row in collect_sorted_rows(top_k_df)] == [
        (3, 2**63 - 1),
        (2, 2**62 + 1),
        (1, 2**62),
        (4, -(2**63)),
    ]


def test_empty_queries_or_candidates_return_no_rows(spark):
    empty_df = create_df(spark, VECTOR_SCHEMA, [])
    single_row_df = create_df(spark, VECTOR_SCHEMA, [(1, [1])])
    assert (
        top_inner_products(empty_df, single_row_df, 5).collect()
        == top_inner_products(single_row_df, empty_df, 5).collect()
        == []
    )


def test_only_finite_vectors_are_quantized(spark):
    embeddings = [[0.5, -0.001], [], [float("nan")], [1.0, float("-inf")], [None], None]
    quantized_df = create_df(
        spark, "n int, embedding array<float>", enumerate(embeddings)
    ).select("n", quantize("embedding", 256))
    assert [vector for _, vector in collect_sorted_rows(quantized_df)] == [
        [128, -1],
        [],
        None,
        None,
        None,
        None,
    ]


def test_query_matches_reference_sql(spark, data_dir):
    top_k_df = queries.nearest_embeddings(spark, str(data_dir))
    assert_matches_sql(
        top_k_df, data_dir, load_sql("starwright.llm", "nearest_embeddings")
    )
