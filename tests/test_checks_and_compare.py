import uuid
from itertools import product

import pytest

from starwright.errors import DataQualityError
from starwright.operators import checks
from starwright.operators.compare import (
    fingerprint,
    keyed_diff,
    multiset_diff,
    row_counts,
)
from starwright.operators.rules import count_violations, violations
from starwright.plans.data_tests import run_suite
from starwright.sources.store import Store
from tests.helpers import create_df, get_physical_plan, collect_sorted_rows


def test_multiset_diff_reports_duplicate_count_differences(spark):
    source_df = create_df(
        spark, "a int, b string", [(1, None), (1, None), (2, "x"), (3, "y")]
    )
    target_df = create_df(
        spark, "b string, a int", [(None, 1), ("x", 2), ("x", 2), ("x", 2), ("y", 3)]
    )
    assert collect_sorted_rows(multiset_diff(source_df, target_df)) == [
        ("copy_only", 2, "x", 2),
        ("source_only", 1, None, 1),
    ]


def test_keyed_diff_reports_changed_columns_and_matches_null_keys(spark):
    schema = "k int, a string, b string"
    expected_df = create_df(
        spark, schema, [(None, "x", None), (1, "x", "y"), (2, None, None)]
    )
    actual_df = create_df(
        spark, schema, [(None, "x", None), (1, "x ", None), (3, None, None)]
    )
    assert collect_sorted_rows(
        keyed_diff(expected_df, actual_df, ["k"]), "k", "problem", "changed_columns"
    ) == [
        (1, "changed", "a,b"),
        (2, "missing", None),
        (3, "unexpected", None),
    ]


def test_row_counts_include_empty_tables(spark):
    counts_df = row_counts(
        {"three": spark.range(3), "none": spark.range(0)}, "name", "size"
    )
    assert collect_sorted_rows(counts_df) == [("none", 0), ("three", 3)]


def test_fingerprint_depends_on_content_but_not_row_order(spark):
    def compute_fingerprint(rows):
        return (
            create_df(spark, "a string, b string", rows)
            .agg(fingerprint(["a", "b"]))
            .first()[0]
        )

    rows = [("x", None), ("ab", "c")]
    variants = [
        [(None, "x"), ("ab", "c")],
        [("x", ""), ("ab", "c")],
        [("x", None), ("a", "bc")],
        rows + [("p", "q")] * 2,
        [],
    ]
    assert compute_fingerprint(rows) == compute_fingerprint(rows[::-1])
    assert len({compute_fingerprint(variant) for variant in [rows, *variants]}) == 6


def test_null_predicate_violates_rule_but_passes_constraint(spark):
    df = create_df(spark, "pos int, x int", [(1, 5), (2, None), (3, -1)])
    rules = {"positive": "x > 0", "small": "x < 9"}
    assert collect_sorted_rows(violations(df, rules), "pos", "rule_name") == [
        (2, "positive"),
        (2, "small"),
        (3, "positive"),
    ]
    assert collect_sorted_rows(
        count_violations(df, rules, "pos", unknown_passes=True)
    ) == [
        ("positive", 3, 1, 3),
        ("small", 3, 0, None),
    ]


def test_each_check_type_detects_injected_violations(spark, tmp_path):
    tables = {
        "child": create_df(
            spark,
            "id int, p int, name string",
            [(1, 1, "a"), (1, 2, "wrong"), (None, 9, None), (None, None, None)],
        ),
        "origin": create_df(spark, "id int, p int", [(1, 1), (1, 2), (None, 9)]),
        "parent": create_df(spark, "p int, label string", [(1, "a"), (2, "b")]),
    }
    expected = {
        checks.not_null("child", "id"): 2,
        checks.unique("child", "id"): 1,
        checks.unique("parent", "p"): 0,
        checks.relationship("child", "p", "parent"): 1,
        checks.same_rows("child", "origin"): 1,
        checks.same_totals("child", "origin", "count(*)", "sum(p)"): 1,
        checks.agrees_with("child", "parent", "p", {"name": "label"}): 1,
        checks.joins_once("child", "parent", "p"): 2,
        checks.has_rows("parent", 3): 1,
        checks.Check("child", "format", "name", "name RLIKE '^.$'"): 1,
    }
    store = Store(spark, tmp_path)
    suite = run_suite(store, tables, list(expected))
    assert collect_sorted_rows(suite.results) == sorted(
        (c.source, c.test_name, c.subject, n, n == 0) for c, n in expected.items()
    )
    assert collect_sorted_rows(
        suite.violations.filter("test_name = 'format'"), "row"
    ) == [('{"id":1,"p":2,"name":"wrong"}',)]
    assert not suite.passed()
    with pytest.raises(DataQualityError, match=r"(?s)9 failed.*agrees_with.*unique"):
        checks.require_passed(suite.results, "tests")
    rerun = run_suite(store, tables, [checks.unique("parent", "p")])
    assert rerun.passed() and rerun.violations.isEmpty()


def test_prescreen_never_skips_a_failing_check(spark):
    rows_by_table = {
        "sound": [(1, "a"), (2, None)],
        "repeated": [(1, "a"), (1, "b"), (2, None)],
        "null_key": [(1, "a"), (2, None), (None, "c")],
        "changed": [(1, None), (2, "a")],
        "empty": [],
    }
    tables = {
        name: create_df(spark, "k int, v string", rows)
        for name, rows in rows_by_table.items()
    }
    all_checks = [checks.unique(name, "k") for name in tables]
    for name, other in product(tables, repeat=2):
        all_checks += [
            checks.same_rows(name, other),
            checks.same_count(name, other),
            checks.joins_once(name, other, "k"),
            checks.relationship(name, "k", other, subject=other),
            checks.agrees_with(name, other, "k", {"v": "v"}),
        ]
    flagged_checks = checks.prescreen_checks(tables, all_checks)
    assert (
        checks.find_violations(
            tables, [check for check in all_checks if check not in flagged_checks]
        ).collect()
        == []
    )
    assert not [
        check
        for check in flagged_checks
        if check.source == "sound" and check.subject in ("sound", "k")
    ]


def count_shuffled_rows(spark, action) -> int:
    """Run ``action`` and return the total shuffle records written by its Spark jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


def test_prescreen_shuffles_each_key_once_and_compares_tables_without_shuffle(spark):
    df = spark.range(0, 10_000, numPartitions=2).selectExpr("id", "string(id) AS name")
    tables = {"rows": df, "view": df.select("id"), "copy": df.filter("id >= 0")}
    all_checks = [
        *(checks.unique(name, "id") for name in tables),
        *(checks.relationship(name, "id", "copy") for name in ("rows", "view")),
        checks.joins_once("view", "copy", "id"),
        checks.same_rows("copy", "rows"),
    ]
    flagged_checks = []
    assert (
        20_000
        <= count_shuffled_rows(
            spark,
            lambda: flagged_checks.extend(checks.prescreen_checks(tables, all_checks)),
        )
        < 21_000
    )
    assert flagged_checks == []


def test_matches_parent_finds_same_violations_with_and_without_broadcast(
    spark, settings
):
    child_rows = [
        (1, "a"),
        (1, "x"),
        (1, "x"),
        (1, None),
        (2, "b"),
        (9, None),
        (9, "z"),
        (None, None),
        (None, "n"),
    ]
    tables = {
        "child": create_df(
            spark, "n int, p int, name string", [(0, *row) for row in child_rows]
        ),
        "parent": create_df(
            spark,
            "p int, label string",
            [(1, "a"), (2, "b"), (2, "c"), (2, "c"), (None, "n")],
        ),
    }
    all_checks = [checks.agrees_with("child", "parent", "p", {"name": "label"})]
    broadcast_violations = collect_sorted_rows(
        checks.find_violations(tables, all_checks)
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert (
        collect_sorted_rows(checks.find_violations(tables, all_checks))
        == broadcast_violations
        and len(broadcast_violations) == 7
    )


def test_row_level_checks_use_predicate_pushdown(spark, tmp_path):
    create_df(spark, "id int", [(1,), (None,)]).write.parquet(f"{tmp_path}/rows")
    violations_df = checks.find_violations(
        {"rows": spark.read.parquet(f"{tmp_path}/rows")},
        [checks.not_null("rows", "id")],
    )
    assert (
        "PushedFilters: [IsNull(id)]" in get_physical_plan(violations_df)
        and violations_df.count() == 1
    )
