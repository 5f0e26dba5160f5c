"""End-to-end corpus pipeline tests with injected bad records. The credential and corrupted text are synthetic."""

import struct

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starwright.llm.settings import get_tokenizer_path
from starwright.sources.store import Store
from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpus import (
    create_labelled_documents,
    generate_text,
    with_conflicting_columns,
)

LONG_TEXT = generate_text(40, 30_000)
CLEAN_DOCUMENTS = [(n, generate_text(n, 200), "aa" if n else None) for n in range(30)]
DIRTY_DOCUMENTS = [
    (40, LONG_TEXT, "aa"),
    (41, LONG_TEXT + " karo", "aa"),
    (42, generate_text(5, 200), "aa"),
    (43, generate_text(43, 200).upper().replace(" ", "%%% "), "aa"),
    (44, (generate_text(44, 30) + " ") * 9, "aa"),
    (
        45,
        generate_text(45, 600) + " password=madeup12345 " + generate_text(46, 600),
        "aa",
    ),
    (46, None, None),
    (47, "", "aa"),
    (None, generate_text(48, 200), "aa"),
    CLEAN_DOCUMENTS[7],
]


def write_tables(spark, corpus_dir, rows) -> str:
    docs_df = create_labelled_documents(spark, rows).selectExpr(
        "*", "string(NULL) AS source", "bigint(length(text)) AS n_chars"
    )
    with_conflicting_columns(docs_df).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(n, 1, 0) for n in range(20)] + [(43, 0, 0), (44, None, None)]
    create_df(spark, "doc_id bigint, quality int, toxic int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = write_tables(
        spark, tmp_path_factory.mktemp("corpus"), CLEAN_DOCUMENTS + DIRTY_DOCUMENTS
    )
    corpus_pipeline.run(spark, corpus_dir, f"{corpus_dir}/work")
    return corpus_dir


@pytest.fixture
def stages(spark, folder):
    version = Store(spark, f"{folder}/work").current()
    return [
        spark.read.parquet(f"{folder}/documents.parquet"),
        *(version[name] for name, _ in corpus_pipeline.STAGES),
    ]


def test_each_stage_drops_only_expected_documents(stages):
    stage_pairs = list(zip(stages[:4], stages[1:5], strict=True))
    dropped_ids = [
        collect_sorted_rows(
            input_df.select("doc_id").exceptAll(output_df.select("doc_id"))
        )
        for input_df, output_df in stage_pairs
    ]
    assert dropped_ids == [[(43,), (46,), (47,)], [(44,)], [(7,), (41,), (42,)], []]
    assert all(
        input_df.dtypes == output_df.dtypes for input_df, output_df in stage_pairs
    )


def test_masking_changes_only_the_document_with_a_secret(stages):
    (masked_row,) = set(stages[4].collect()) - set(stages[3].collect())
    assert masked_row.doc_id == 45 and masked_row.n_chars == len(masked_row.text)
    assert masked_row.text == DIRTY_DOCUMENTS[5][1].replace("madeup12345", "[SECRET]")


def test_packed_pieces_contain_all_token_ids_of_masked_texts(stages):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    pieces = collect_sorted_rows(stages[5], "doc_id", "piece", "ids")
    for doc_id, text in collect_sorted_rows(stages[4], "doc_id", "text"):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert b"".join(
            piece[2] for piece in pieces if piece[0] == doc_id
        ) == struct.pack(f"<{len(ids)}I", *ids)
    assert (
        stages[5].filter("offset + length > 4096 OR ids_crc32 <> crc32(ids)").isEmpty()
    )


def test_rerun_skips_completed_stages(spark, folder, stages):
    assert (
        corpus_pipeline.run(spark, folder, f"{folder}/work").inputFiles()
        == stages[5].inputFiles()
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
