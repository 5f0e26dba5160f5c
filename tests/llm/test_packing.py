import random
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import Whitespace

from starwright.errors import UsageError
from starwright.llm import queries
from starwright.llm.genetic import Island
from starwright.llm.packing import EvolutionConfig, assemble_sequences, pack_pieces
from starwright.llm.pieces import tokenize_into_pieces
from starwright.llm.settings import get_tokenizer_path
from tests.helpers import create_df, collect_sorted_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

TOKENIZER = "word_bpe_49k.json"


def reference_pieces(
    docs: list[tuple[int, str | None]], max_length: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    pieces = []
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), max_length):
            chunk = ids[start : start + max_length]
            pieces.append(
                (
                    doc_id,
                    start // max_length,
                    start,
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )
    return pieces


def count_contiguous_sequences(packed_df, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length or 0
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def generate_exact_fit_triples(num_bins: int) -> np.ndarray:
    """Generate triples of lengths that exactly fill bins of 1000, a case where best-fit-decreasing is suboptimal."""
    length_pairs = np.random.default_rng(1).integers(
        (380, 250), (490, 300), (num_bins, 2)
    )
    return np.sort(np.append(length_pairs, 1000 - length_pairs.sum(axis=1)))[::-1]


@pytest.mark.parametrize("word_by_word", [False, True])
def test_pieces_match_full_text_tokenization(spark, word_by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(1, 40_000),
        "x" * 5000,
    ]
    texts.append(
        "".join(
            random.Random(1).choices(
                ["The", "cat", "s", "É", "7", " ", " ", *".,'!<|>-_"], k=20_000
            )
        )
    )
    docs_df = with_conflicting_columns(documents(spark, texts))
    pieces_df = tokenize_into_pieces(
        docs_df, get_tokenizer_path(TOKENIZER), 64, 1, word_by_word=word_by_word
    )
    assert collect_sorted_rows(pieces_df) == reference_pieces(
        list(enumerate(texts)), 64
    )


def test_case_sensitive_tokenizer_skips_fast_path(spark, tmp_path):
    cased_tokenizer = Tokenizer(
        WordLevel({"?": 0, "the": 2, "The": 3, ".": 4}, unk_token="?")
    )
    cased_tokenizer.pre_tokenizer = Whitespace()
    cased_tokenizer.save(str(tmp_path / "cased.json"))
    pieces_df = tokenize_into_pieces(
        documents(spark, ["The the."]),
        str(tmp_path / "cased.json"),
        9,
        1,
        word_by_word=True,
    )
    assert collect_sorted_rows(pieces_df, "ids") == [(struct.pack("<4I", 3, 2, 4, 1),)]


def test_crossover_packs_each_item_once_within_capacity():
    island = Island(generate_exact_fit_triples(20), 1000, np.random.default_rng(0))
    individual, donor = island.founders(2)
    for _ in range(200):
        individual, donor = island.cross(individual, donor), individual
        bin_loads = island.loads(individual)
        assert (
            len(individual) == 60
            and bin_loads.sum() == 20_000
            and 0 < bin_loads.min()
            and bin_loads.max() <= 1000
        )


def test_genetic_packing_beats_best_fit_decreasing_and_is_deterministic(spark):
    lengths = generate_exact_fit_triples(40)
    island = Island(lengths, 1000, np.random.default_rng(0))
    pieces_df = create_df(spark, "n int, length int", enumerate(lengths.tolist()))
    packed_df = pack_pieces(pieces_df, 1000)
    assert (
        40
        <= count_contiguous_sequences(packed_df, 1000)
        < island.cost(island.founders(1)[0])[0]
    )
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack_pieces(pieces_df, 1000)
    )


def test_packing_preserves_duplicate_and_null_rows_across_shards(spark):
    rows = [(7, 25)] * 400 + [(None, 100), (None, None), (1, 0)]
    pieces_df = with_conflicting_columns(
        create_df(spark, "doc_id bigint, length int", rows)
    ).selectExpr("*", "'old' AS offset")
    packed_df = pack_pieces(pieces_df, 100, EvolutionConfig(shard_pieces=110, epochs=2))
    assert collect_sorted_rows(
        packed_df.drop("sequence_id", "offset")
    ) == collect_sorted_rows(pieces_df.drop("offset"))
    assert count_contiguous_sequences(packed_df, 100) <= 101 + 4


def test_out_of_range_lengths_raise_and_empty_input_returns_no_sequences(spark):
    with pytest.raises(UsageError, match="2 pieces"):
        pack_pieces(create_df(spark, "length int", [(11,), (-1,), (10,)]), 10)
    assert (
        pack_pieces(
            tokenize_into_pieces(
                documents(spark, []), get_tokenizer_path(TOKENIZER), 10, 1
            ),
            10,
        ).collect()
        == []
    )


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    pieces_df = tokenize_into_pieces(
        documents(spark, [generate_text(n, 3 * n) for n in range(20)]),
        get_tokenizer_path(TOKENIZER),
        50,
        1,
    )
    packed_df = pack_pieces(pieces_df, 50, EvolutionConfig(epochs=1))
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert (
            piece.offset in sequence.offsets
            and len(sequence.ids) == 4 * sequence.length
        )
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)


def test_query_packs_all_tokens_with_near_optimal_sequence_count(spark, data_dir):
    expected = reference_pieces(
        run_sql(data_dir, "SELECT doc_id, text FROM documents ORDER BY 1")[1], 4096
    )
    packed_df = queries.packed_pieces(spark, str(data_dir))
    assert collect_sorted_rows(packed_df.drop("sequence_id", "offset")) == [
        (*piece, zlib.crc32(ids)) for *piece, ids in expected
    ]
    assert (
        count_contiguous_sequences(packed_df, 4096)
        < sum(piece[3] for piece in expected) / 4096 + 2
    )
