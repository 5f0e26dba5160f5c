"""Resumable jobs: each stage publishes its outputs, so a rerun continues where the last run stopped."""

import logging
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from starwright.errors import UsageError
from starwright.plans.concurrency import map_concurrently
from starwright.sources.store import Draft, Store, Version

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A job stage. ``build`` reads upstream outputs from the given draft and writes ``outputs`` to it."""

    name: str
    outputs: tuple[str, ...]
    build: Callable[[Draft], None]


def run_stages(
    store: Store,
    steps: Sequence[Stage | Sequence[Stage]],
    *,
    only: str | None = None,
    force: bool = False,
) -> Version:
    """Run the steps in order, or ``only`` one stage. A step is a stage, or independent stages to run concurrently.

    Unless ``force`` is set, existing outputs are kept and stages whose outputs all exist are skipped. Replacing an
    output invalidates its downstream dependents, from this job or any other; they are rebuilt when their stages run.
    """
    groups = [[step] if isinstance(step, Stage) else step for step in steps]
    stage_names = [stage.name for group in groups for stage in group]
    if only is not None and only not in stage_names:
        raise UsageError(f"no stage {only!r}; choose from {', '.join(stage_names)}")
    publish_lock = threading.Lock()

    def run_stage(stage: Stage) -> None:
        stage_draft = store.draft()
        pending_outputs = [
            output for output in stage.outputs if force or output not in stage_draft
        ]
        if not pending_outputs:
            logger.info(
                "stage %s is finished; keeping %s", stage.name, ", ".join(stage.outputs)
            )
            return
        stage.build(stage_draft)
        with publish_lock:
            latest_draft = store.draft()
            _invalidate_dependents(latest_draft, pending_outputs)
            latest_draft.entries.update(
                {output: stage_draft.entries[output] for output in pending_outputs}
            )
            lineage = dict.fromkeys(
                pending_outputs, sorted(stage_draft.consulted.difference(stage.outputs))
            )
            latest_draft.publish(
                built_from=latest_draft.properties.get("built_from", {}) | lineage
            )

    for group in groups:
        map_concurrently(
            store.spark,
            [stage for stage in group if only in (None, stage.name)],
            run_stage,
        )
    return store.current()


def _invalidate_dependents(draft: Draft, stale_outputs: Sequence[str]) -> None:
    lineage = draft.properties.get("built_from", {})
    while stale_outputs:
        stale_outputs = [
            name
            for name in draft
            if not set(stale_outputs).isdisjoint(lineage.get(name, ()))
        ]
        for name in stale_outputs:
            draft.unlist(name)
