"""Test that results are unchanged when part of every shuffle is lost and recomputed, as after an executor failure."""

import pytest

from starwright.llm.packing import EvolutionConfig, pack_pieces
from starwright.llm.search import SearchConfig, top_inner_products
from starwright.llm.simhash import drop_near_duplicates
from tests.helpers import collect_sorted_rows
from tests.test_recovery import unregister_first_map_outputs

OPERATIONS = {
    "packing": lambda df: pack_pieces(
        df, 1000, EvolutionConfig(shard_pieces=100, births=20)
    ),
    "search": lambda df: top_inner_products(
        df, df, 3, SearchConfig(100, 100), vec_id="doc_id"
    ),
    "deduplication": drop_near_duplicates,
}


@pytest.mark.parametrize("operation", OPERATIONS)
def test_recomputing_lost_shuffle_outputs_returns_same_rows(
    spark, as_if_large, operation
):
    columns = [
        "id AS doc_id",
        "string(id % 70) AS text",
        "250 + id * 37 % 250 AS length",
        "array(id % 7, 1) AS vector",
    ]
    result_df = OPERATIONS[operation](
        spark.range(300).selectExpr(*columns).repartition(4, "doc_id")
    )
    original_rows = collect_sorted_rows(result_df)
    assert unregister_first_map_outputs(spark) > 0
    assert collect_sorted_rows(result_df) == original_rows
