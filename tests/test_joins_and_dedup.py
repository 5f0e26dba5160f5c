import pytest
from pyspark.sql.functions import lit, spark_partition_id

from starwright.operators.dedup import summarize_duplicates, keep_first, later_copies
from starwright.operators.joins import (
    enrich,
    join_fanout,
    lookup_join,
    orphan_keys,
    with_match_flags,
)
from tests.helpers import create_df, get_physical_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows have key 7, a third a null key, and the rest unique keys."""
    return spark.range(0, 24_000, numPartitions=8).selectExpr(
        "id", "elt(id % 3 + 1, 7, NULL, id)::bigint AS key"
    )


def max_partition_size(df) -> int:
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(5_000).selectExpr("id AS key", "-id AS value")
    assert collect_sorted_rows(
        lookup_join(skewed, lookup_df, ["key"], how)
    ) == collect_sorted_rows(skewed.join(lookup_df, "key", how))


def test_salt_column_does_not_collide_with_input_columns(spark, skewed, as_if_large):
    df = skewed.withColumn("_salt", lit("coarse"))
    lookup_df = spark.range(5_000).selectExpr("id AS key", "-id AS __SALT")
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, ["key"])
    ) == collect_sorted_rows(df.join(lookup_df, "key", "left"))


def test_lookup_join_matches_keys_of_different_integer_types(
    spark, skewed, as_if_large
):
    lookup_df = spark.range(5_000).selectExpr("int(id) AS key")
    assert (
        lookup_join(skewed, lookup_df, ["key"], "inner").count()
        == skewed.join(lookup_df, "key").count()
    )


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_salting_splits_hot_key_from_single_input_partition(
    spark, skewed, as_if_large, key_type
):
    lookup_df = spark.range(5_000).selectExpr(f"{key_type}(id) AS key", "-id AS value")
    assert (
        max_partition_size(
            lookup_join(skewed.repartition("key"), lookup_df, ["key"], row_key=["id"])
        )
        < 6_000
    )


def test_enrich_detects_hot_keys_for_all_lookups_in_one_pass(
    spark, skewed, as_if_large, monkeypatch
):
    calls = []
    original_freq_items = type(skewed).freqItems
    monkeypatch.setattr(
        type(skewed),
        "freqItems",
        lambda *args: calls.append(args) or original_freq_items(*args),
    )
    lookups = {
        key: spark.range(9).selectExpr(f"id AS {key}", f"-id AS of_{key}")
        for key in ("id", "key")
    }
    assert collect_sorted_rows(enrich(skewed, lookups).filter("id < 2")) == [
        (0, 7, 0, -7),
        (1, None, -1, None),
    ]
    assert len(calls) == 1


def test_salting_spreads_hot_and_null_keys(spark, skewed, as_if_large):
    lookup_df = spark.range(5_000).selectExpr("id AS key", "-id AS value")
    assert max_partition_size(skewed.join(lookup_df, "key", "left")) > 8_000
    assert max_partition_size(lookup_join(skewed, lookup_df, ["key"])) < 6_000


def test_lookup_table_is_broadcast_only_within_threshold(spark, skewed, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": 10_000})
    small_df, large_df = (spark.range(size).toDF("key") for size in (10, 100_000))
    assert "Broadcast" in get_physical_plan(lookup_join(skewed, small_df, ["key"]))
    assert "Broadcast" not in get_physical_plan(lookup_join(skewed, large_df, ["key"]))


@pytest.fixture
def tightly_packed(spark, tmp_path):
    """Return a highly compressed Parquet table: 50 MB in memory but under 3 MB on disk."""
    spark.range(5_000).selectExpr(
        "id AS key", "rpad(string(id), 10000, 'x') AS note"
    ).write.parquet(f"{tmp_path}/rows")
    return spark.read.parquet(f"{tmp_path}/rows")


@pytest.mark.parametrize("size", [10_000, 2_000_000])
def test_highly_compressed_lookup_table_is_not_broadcast(spark, tightly_packed, size):
    joined_df = lookup_join(spark.range(size).toDF("key"), tightly_packed, ["key"])
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df.selectExpr("count(*)", "count(note)")) == [
        (size, 5_000)
    ]


def test_highly_compressed_join_keys_are_not_broadcast(spark, tightly_packed):
    large_df = spark.range(2_000_000).selectExpr("string(id) AS note")
    assert "Broadcast" not in get_physical_plan(
        lookup_join(tightly_packed, large_df, ["note"])
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_small_input_prefilters_large_lookup_before_shuffle(spark, settings, how):
    settings({"spark.sql.autoBroadcastJoinThreshold": 10_000})
    small_df = create_df(spark, "key bigint", [(1,), (1,), (-5,), (None,)])
    large_df = spark.range(100_000).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(small_df, large_df, ["key"], how)
    assert "LeftSemi" in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        small_df.join(large_df, "key", how)
    )


def test_lookup_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        lookup_join(skewed, skewed, ["key"], "full")


def test_enrichment_keeps_every_row_and_flags_matches(spark):
    df = create_df(spark, "n int, key int", [(1, 10), (2, 99), (3, None)])
    parent_df = create_df(spark, "key int, name string", [(10, "ten")])
    assert collect_sorted_rows(enrich(df, {"key": parent_df})) == [
        (1, 10, "ten"),
        (2, 99, None),
        (3, None, None),
    ]
    assert collect_sorted_rows(
        with_match_flags(df, {"found": (parent_df, "key")}), "n", "found"
    ) == [(1, True), (2, False), (3, False)]


def test_finds_orphan_keys_and_join_fanout(spark):
    fact_df = create_df(
        spark,
        "key int, amount int",
        [(1, 5), (2, 6), (2, 1), (3, 4), (None, 9), (None, 1)],
    )
    dimension_df = create_df(spark, "key int", [(1,), (2,), (2,), (4,), (4,)])
    assert collect_sorted_rows(orphan_keys(fact_df, dimension_df, "key")) == [
        (None, 2),
        (3, 1),
    ]
    fanout_df = join_fanout(fact_df, dimension_df, "key", {"amount": "sum(amount)"})
    assert collect_sorted_rows(fanout_df, "key", "matches", "amount_shift") == [
        (None, 0, -10),
        (2, 2, 7),
        (3, 0, -4),
    ]


def test_deduplication_keeps_first_row_intact_and_groups_null_keys(spark):
    df = create_df(
        spark,
        "pos int, key int, value string",
        [(4, 1, "b"), (2, 1, None), (9, None, "y"), (3, None, "x"), (5, 1, "b")],
    )
    assert collect_sorted_rows(keep_first(df, ["key"], "pos")) == [
        (2, 1, None),
        (3, None, "x"),
    ]
    assert collect_sorted_rows(later_copies(df, ["key"], "pos"), "pos", "kept_pos") == [
        (4, 2),
        (5, 2),
        (9, 3),
    ]
    assert collect_sorted_rows(summarize_duplicates(df, ["key"], ["value"], "pos")) == [
        (None, 2, 2, 3, 9),
        (1, 3, 2, 2, 5),
    ]


def test_finds_hot_key_duplicates_without_partition_skew(skewed, as_if_large):
    duplicates_df = later_copies(skewed, ["key"], "id")
    assert collect_sorted_rows(duplicates_df.groupBy("key", "kept_pos").count()) == [
        (None, 1, 7_999),
        (7, 0, 7_999),
    ]
    assert max_partition_size(duplicates_df) < 6_000
