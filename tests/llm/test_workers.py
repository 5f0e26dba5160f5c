import pyarrow as pa

from starwright.functions.columns import make_unique_column_name
from starwright.llm.workers import TokenCache, map_text_batches, iter_text_batches
from tests.helpers import create_df, collect_sorted_rows


def test_batches_keep_texts_intact_and_isolate_oversized_text():
    texts = [b"ab", b"", b"x" * 50, b"c", b"d", b"efgh"]
    batches = list(iter_text_batches(pa.array(texts), size=5))
    assert [batch for _, batch in batches] == [
        [b"ab", b""],
        [b"x" * 50],
        [b"c", b"d"],
        [b"efgh"],
    ]
    assert all(texts[row_slice] == batch for row_slice, batch in batches)


def test_token_cache_clears_when_full_and_skips_long_words(monkeypatch):
    monkeypatch.setattr(TokenCache, "MOST_WORDS", 2)
    cache = TokenCache(bytes.upper)
    words = [b"a", b"b", b"a", b"c", b"x" * 99]
    assert cache.joined(words) == b"".join(words).upper()
    assert list(cache) == [b"c"]


def test_unique_column_name_avoids_case_insensitive_collisions(spark):
    assert (
        make_unique_column_name(create_df(spark, "KEY int, _key int", []), "key")
        == "__key"
    )


def test_supports_multiple_and_nested_udfs_in_one_select(spark):
    def repeat_twice(text_col):
        return map_text_batches(
            spark,
            lambda texts: pa.array([2 * text for text in texts]),
            text_col,
            "binary",
            slice_bytes=4,
        )

    df = spark.range(50).selectExpr("id", "string(id) AS text")
    result_df = df.select(
        "id",
        repeat_twice("text"),
        repeat_twice(repeat_twice("text")),
        repeat_twice("id + 1"),
    )
    assert collect_sorted_rows(result_df) == [
        (n, b"%d" % n * 2, b"%d" % n * 4, b"%d" % (n + 1) * 2) for n in range(50)
    ]
