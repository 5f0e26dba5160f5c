"""Tests for secret scanning. All credentials are fake and grant no access."""

import hashlib
import random
import re

import pytest

from starwright.llm import queries
from starwright.llm.secret_scan import BASE_RULES, SCANS, SecretScanStore, SecretRule
from starwright.sources.store import Draft
from starwright.sql_files import load_sql
from tests.helpers import (
    assert_matches_sql,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_labelled_documents,
    with_conflicting_columns,
)

HEX = "0123456789abcdef" * 2
HISTORY = "path string, revision int, text string"
KEYS = ["path", "revision"]
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def reference_spans(
    text: str | None, whole_match: bool = False
) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span(0 if whole_match else group))
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def count_scanned_pairs(scan_store: SecretScanStore) -> int:
    return (
        scan_store.store.current()[SCANS]
        .selectExpr("sum(size(rule_versions))")
        .first()[0]
    )


def test_base_rule_spans_match_reference_code_point_offsets(
    spark, tmp_path, as_if_large
):
    rng = random.Random(8)
    parts = [
        "Token",
        "secret",
        "api_key",
        "=",
        " : ",
        '"',
        "AKIA",
        "ABCDEF12",
        HEX[:16],
        HEX,
        "🙂",
        "é",
        " ",
        "\n",
    ]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=secret:abcdefghij",
        HEX,
        HEX,
        f"é {HEX} " * 30_000,
    ]
    findings_df = SecretScanStore(spark, tmp_path, BASE_RULES).scan(
        with_conflicting_columns(documents(spark, texts))
    )
    assert [
        spans for _, spans in collect_sorted_rows(findings_df, "doc_id", "spans")
    ] == [reference_spans(text) for text in texts]
    assert not re.search("Python|Cartesian|NestedLoop", get_physical_plan(findings_df))


def test_detects_credentials_by_format(spark, tmp_path):
    secrets = {
        "private_key": "-----BEGIN TEST PRIVATE KEY-----\nbWFkZSB1cA==\n-----END TEST PRIVATE KEY-----",
        "github_token": "ghp_" + "x" * 36,
        "slack_token": "xoxb-" + "y" * 12,
        "web_token": "eyJ" + "h" * 9 + ".eyJ" + "p" * 9 + "." + "s" * 9,
        "url_password": "not-real",
    }
    text = "{} ñ {} {} {} db://user:{}@host.test:80/ and mail@host.test".format(
        *secrets.values()
    )
    (row,) = SecretScanStore(spark, tmp_path).scan(documents(spark, [text])).collect()
    assert [(span.kind, text[span.start : span.end]) for span in row.spans] == list(
        secrets.items()
    )
    assert row.blob_id == hashlib.sha256(text.encode()).hexdigest()


def test_incremental_scan_processes_only_new_content_rule_pairs(spark, tmp_path):
    history = [("a", 1, f"key {HEX}"), ("a", 2, "key removed"), ("b", 1, f"key {HEX}")]
    scan_store = SecretScanStore(spark, tmp_path, BASE_RULES)
    scan_store.scan(create_df(spark, HISTORY, history * 2), KEYS)
    assert count_scanned_pairs(scan_store) == 2 * 3

    history += [("moved", None, f"key {HEX}"), ("c", 1, "pin 1234")]
    findings_df = scan_store.scan(create_df(spark, HISTORY, history), KEYS)
    assert collect_sorted_rows(findings_df.filter("size(spans) = 1"), *KEYS) == [
        ("a", 1),
        ("b", 1),
        ("moved", None),
    ]
    assert count_scanned_pairs(scan_store) == 3 * 3

    new_rules_store = SecretScanStore(
        spark, tmp_path, [*BASE_RULES[:2], SecretRule("pin", "pin ([0-9]+)", 1, 4)]
    )
    for _ in range(2):
        findings_df = new_rules_store.scan(create_df(spark, HISTORY, history), KEYS)
        assert collect_sorted_rows(
            findings_df.filter("size(spans) > 0"), "path", "spans"
        ) == [("c", [("pin", 4, 8)])]
        assert (
            count_scanned_pairs(new_rules_store),
            new_rules_store.store.current().number,
        ) == (3 * 3 + 3, 3)


def test_interrupted_scan_commits_no_partial_state(spark, tmp_path, monkeypatch):
    scan_store = SecretScanStore(spark, tmp_path)
    docs_df = documents(spark, [HEX])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Draft, "publish", lambda draft: 1 / 0)
        scan_store.scan(docs_df)
    assert collect_sorted_rows(scan_store.scan(docs_df), "spans") == [
        ([("hex", 0, 32)],)
    ]


def test_redaction_masks_overlapping_spans_once_and_preserves_other_text(
    spark, tmp_path
):
    expected = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        HEX: "*",
        f'🙂 token = "x{HEX}-{HEX}y" é {HEX}.': '🙂 token = "*" é *.',
        f"AKIA{'Z' * 16}{HEX} end": "* end",
        f"🙂\n{HEX} " * 40_000: "🙂\n* " * 40_000,
        "🙂" * 2_016 + HEX: "🙂" * 2_016 + "*",
    }
    docs_df = with_conflicting_columns(
        create_labelled_documents(spark, [(None, text, text) for text in expected] * 2)
    )
    redacted_df = SecretScanStore(spark, tmp_path).redact(docs_df, mask="*")
    assert redacted_df.columns == docs_df.columns and redacted_df.count() == 2 * len(
        expected
    )
    assert set(collect_sorted_rows(redacted_df, "lang", "text")) == set(
        expected.items()
    )


def test_empty_input_returns_no_findings(spark, tmp_path):
    assert SecretScanStore(spark, tmp_path).scan(documents(spark, [])).collect() == []


def test_query_matches_reference_sql_and_regex_search(spark, data_dir):
    findings_df = queries.secret_spans(spark, str(data_dir))
    assert_matches_sql(
        findings_df.drop("base_sha256", "spans"),
        data_dir,
        load_sql("starwright.llm", "secret_counts"),
    )
    text_by_id = dict(run_sql(data_dir, "SELECT doc_id, text FROM documents")[1])
    for row in findings_df.collect():
        serialized_spans = ",".join(
            "{}:{}:{}".format(*span)
            for span in reference_spans(text_by_id[row.doc_id], whole_match=True)
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert not serialized_spans or set(serialized_spans.split(",")) <= set(
            row.spans.split(",")
        )


def test_query_reports_full_assignment_span_and_filters_by_value_length(
    spark, tmp_path
):
    rng = random.Random(3)
    names = [
        "PASSWORD",
        "passwd",
        "Secret",
        "token",
        "apiKey",
        "API_KEY",
        "to\u212aen",
        "\u017fecret",
    ]
    values = [
        "AKIA",
        "AKIA" + "Z" * 11,
        "Q",
        "1234567",
        HEX[:31],
        HEX,
        HEX.upper(),
        "ghp_" + "x" * 36,
        "://u:",
        "@",
    ]
    parts = [
        *names,
        *values,
        *["=", ":", " = ", '": "', "='"] * 2,
        *" \t\r\n\0\x85\u2028\u0301\ufeff🙂",
    ]
    texts = [f'🙂 token = "{HEX}" password=1234567', None, ""]
    texts += ["".join(rng.choices(parts, k=60)) for _ in range(500)] * 2
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    findings = sorted(queries.secret_spans(spark, str(tmp_path)).collect())
    expected_spans = [reference_spans(text, whole_match=True) for text in texts]
    expected_counts = [
        tuple(sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_RULES)
        for spans in expected_spans
    ]
    assert [
        (row.n_assign, row.n_access, row.n_hex) for row in findings
    ] == expected_counts
    assert findings[0].spans == "assign:2:43,hex:11:43"
    serialized_spans = [
        ",".join("{}:{}:{}".format(*span) for span in spans) for spans in expected_spans
    ]
    assert [row.base_sha256 for row in findings] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in serialized_spans
    ]
