import base64
import hashlib
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, strategies
from hypothesis import settings as search

from starwright.errors import SourceError
from starwright.llm import queries
from starwright.llm.bpe import GPT2_PATTERN, BytePairEncoding, merge_piece
from starwright.llm.settings import get_tokenizer_path
from tests.helpers import create_df, collect_sorted_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def build_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(get_tokenizer_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=GPT2_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_bpe_merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while pairs := [
        (ranks[pair], i)
        for i in range(len(parts) - 1)
        if (pair := parts[i] + parts[i + 1]) in ranks
    ]:
        i = min(pairs)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@search(max_examples=300, deadline=None, database=None)
@given(
    strategies.lists(strategies.text("ab", min_size=2, max_size=5), unique=True),
    strategies.text("ab", max_size=70),
)
def test_merge_piece_matches_reference_for_arbitrary_ranks(tokens, piece):
    ranks = {token.encode(): rank for rank, token in enumerate(["a", "b", *tokens])}
    assert merge_piece(piece.encode(), ranks) == reference_bpe_merge(
        piece.encode(), ranks
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    unicode_text = "".join(
        chr(code_point) + " x"[code_point % 2] for code_point in range(1, 0x800)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        unicode_text,
        "a" * 60_001,
        "=" * 999 + " " * 999,
        generate_text(1, 200_000),
    ]
    encoding = BytePairEncoding(get_tokenizer_path(name))
    tiktoken_encoding = build_tiktoken_encoding(name)
    rows = encoding.decode(
        encoding.encode(with_conflicting_columns(documents(spark, texts)))
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == tiktoken_encoding.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_pretokenization_matches_tiktoken_across_code_points(spark):
    characters = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    # After a letter or a digit the apostrophe starts a contraction; otherwise it is grouped with the punctuation.
    texts = [
        "'s".join(characters[start : start + 4096]) + "'s"
        for start in range(0, len(characters), 4096)
    ]
    name = "byte_bpe_50k.tiktoken"
    rows = (
        BytePairEncoding(get_tokenizer_path(name))
        .encode(documents(spark, texts))
        .collect()
    )
    tiktoken_encoding = build_tiktoken_encoding(name)
    assert len(rows) == len(texts)
    assert [
        row.doc_id
        for row in rows
        if row.ids != tiktoken_encoding.encode_ordinary(row.text)
    ] == []


def test_unknown_ids_decode_to_null_and_empty_input_returns_no_rows(spark):
    encoding = BytePairEncoding(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    df = create_df(
        spark,
        "n int, ids array<bigint>",
        enumerate([None, [64, 65], [64, None], [], [-1], [64, 1 << 40]]),
    )
    assert [
        text for _, text in collect_sorted_rows(encoding.decode(df), "n", "decoded")
    ] == [None, b"ab", None, b"", None, None]
    assert encoding.round_trip(documents(spark, [])).collect() == []


def test_vocabulary_must_cover_all_bytes(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(SourceError, match="256 bytes"):
        BytePairEncoding(str(tmp_path / "ranks"))


def test_round_trip_query_digests_match_tiktoken(spark, data_dir):
    tiktoken_encoding = build_tiktoken_encoding("byte_bpe_50k.tiktoken")
    expected = []
    for doc_id, text in run_sql(
        data_dir, "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY 1"
    )[1]:
        ids = tiktoken_encoding.encode_ordinary(text)
        digests = [
            hashlib.sha256(content.encode()).hexdigest()
            for content in (" ".join(map(str, ids)), text)
        ]
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(queries.bpe_round_trip(spark, str(data_dir))) == expected
