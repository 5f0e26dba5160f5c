import random
import re
from itertools import combinations

import pytest
import xxhash

from starwright.llm import queries
from starwright.llm.components import find_connected_components
from starwright.llm.hamming import covering_masks, find_spanning_edges
from starwright.llm.simhash import drop_near_duplicates, cluster_near_duplicates
from tests.helpers import create_df, get_physical_plan, collect_sorted_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_labelled_documents,
    generate_text,
    with_conflicting_columns,
)

UINT64_MASK = (1 << 64) - 1


def fingerprint_directly(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_clusters(
    fingerprints: dict[int, int], radius: int = 3
) -> dict[int, int]:
    root_by_node = {}
    for root in sorted(fingerprints):
        stack = [] if root in root_by_node else [root]
        while stack:
            current = fingerprints[stack.pop()]
            neighbours = [
                node
                for node, fingerprint in fingerprints.items()
                if ((current ^ fingerprint) & UINT64_MASK).bit_count() <= radius
            ]
            stack += [node for node in neighbours if node not in root_by_node]
            root_by_node |= dict.fromkeys(neighbours, root)
    return root_by_node


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_hamming_radius(radius):
    masks = covering_masks(radius)
    assert min((mask & UINT64_MASK).bit_count() for mask in masks) >= 32
    for bits in combinations([1 << bit for bit in range(64)], radius):
        assert any(mask & sum(bits) == 0 for mask in masks)


@pytest.mark.parametrize(
    "bucket_rows", [4096, 20], ids=["whole_buckets", "split_buckets"]
)
def test_dense_clusters_from_spanning_edges_match_brute_force(
    spark, settings, bucket_rows
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(4)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(40, 64), rng.randrange(7)))
        for _ in range(600)
    ]
    fingerprints = {(rng.choice(centres) ^ mask) - (1 << 63) for mask in flip_masks}
    edges_df = find_spanning_edges(
        create_df(spark, "fingerprint bigint", [(value,) for value in fingerprints]),
        3,
        bucket_rows,
    )
    expected = brute_force_clusters({value: value for value in fingerprints})
    assert collect_sorted_rows(find_connected_components(edges_df)) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
    assert 4 < len(set(expected.values())) < len(fingerprints) / 2


def test_finds_connected_components_of_path_and_star_graphs(spark, as_if_large):
    path_nodes = random.Random(3).sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:], strict=False),
        *((5000, leaf) for leaf in range(100, 3000)),
        (70, 70),
        (71, None),
    ]
    components_df = find_connected_components(
        create_df(spark, "a bigint, b bigint", edges * 2)
    )
    assert collect_sorted_rows(components_df.groupBy("root").count()) == [
        (0, 59),
        (100, 2900),
    ]


def test_clusters_match_brute_force_for_edge_case_long_and_near_duplicate_texts(spark):
    long_text = generate_text(1, 70_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        long_text,
        long_text + " more",
        long_text.upper(),
        generate_text(2),
    ]
    expected = dict(enumerate(map(fingerprint_directly, texts)))
    clustered_rows = cluster_near_duplicates(
        with_conflicting_columns(documents(spark, texts))
    ).collect()
    assert {
        row.doc_id: row.fingerprint & UINT64_MASK for row in clustered_rows
    } == expected
    assert {
        row.doc_id: row.component_id for row in clustered_rows
    } == brute_force_clusters(expected)
    assert [row.component_id for row in sorted(clustered_rows)] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        4,
        8,
        8,
        8,
        11,
    ]


def test_keeps_one_row_per_cluster_with_duplicate_and_null_ids(spark, as_if_large):
    rows = [(5, generate_text(1), None)] * 3 + [
        (None, generate_text(1), None),
        (9, generate_text(1), None),
        (5, generate_text(2), None),
    ]
    docs_df = with_conflicting_columns(
        create_labelled_documents(
            spark, [*rows, (None, generate_text(3), None), (1, None, None)]
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert (
        deduplicated_df.columns == docs_df.columns
        and get_physical_plan(deduplicated_df).count(
            "Exchange hashpartitioning(_identity"
        )
        == 2
    )
    assert set(collect_sorted_rows(deduplicated_df, "doc_id", "text")) == {
        (5, generate_text(1)),
        (5, generate_text(2)),
        (None, generate_text(3)),
        (1, None),
    }
    assert deduplicated_df.count() == 4


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.001"
    _, rows = run_sql(data_dir, "SELECT doc_id, text FROM documents")
    fingerprints = {doc_id: fingerprint_directly(text) for doc_id, text in rows}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in sorted(brute_force_clusters(fingerprints).items())
    ]
    assert (
        collect_sorted_rows(queries.simhash_clusters(spark, str(data_dir))) == expected
    )
