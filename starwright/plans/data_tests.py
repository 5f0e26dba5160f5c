"""Run a suite of declarative data tests and persist the results."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starwright.operators.checks import (
    Check,
    Tables,
    find_violations,
    prescreen_checks,
    summarize_checks,
)
from starwright.plans.concurrency import map_concurrently, run_concurrently
from starwright.sources.store import Store


@dataclass(frozen=True)
class SuiteResult:
    """``results`` has one row per test; ``violations`` has one row per test and violating row."""

    results: DataFrame
    violations: DataFrame

    def passed(self) -> bool:
        """Return whether every test passed."""
        return self.results.filter("NOT passed").isEmpty()


def run_suite(store: Store, tables: Tables, checks: Sequence[Check]) -> SuiteResult:
    """Run every test, even if some fail, and publish ``results`` and ``violations`` to the store.

    Row-level rules share one scan per table, and prechecks share a scan when they count the same columns. Only tests
    that fail a precheck, or have neither a row-level rule nor a precheck, run their own query.
    """
    draft = store.draft()
    draft.unlist("violations")

    def run_batch(batch: Sequence[Check]) -> None:
        draft.append("violations", find_violations(tables, batch))

    def run_individually(batch: Sequence[Check]) -> None:
        map_concurrently(store.spark, batch, lambda check: run_batch([check]))

    row_rules = [check for check in checks if isinstance(check.demand, str)]
    run_concurrently(
        store.spark,
        lambda: run_batch(row_rules),
        lambda: run_individually(
            [check for check in checks if callable(check.demand) and not check.screens]
        ),
        lambda: run_individually(
            prescreen_checks(tables, [check for check in checks if check.screens])
        ),
    )
    draft.replace("results", summarize_checks(checks, draft["violations"]))
    published = draft.publish()
    return SuiteResult(published["results"], published["violations"])
