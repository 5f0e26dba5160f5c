"""An append-only audit log of load runs, stored separately from the data so that it survives a failed run."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starwright.errors import ConcurrentWriteError
from starwright.sources.files import Folder

MAX_ERROR_DETAIL = 1900

_RUN_START_SCHEMA = "run_id int, source string, started_at timestamp"
_RUN_END_SCHEMA = (
    "run_id int, state string, phase string, finished_at timestamp, extracted bigint, transformed bigint, "
    "rejected bigint, loaded bigint, error_type string, message string"
)


class RunState(StrEnum):
    """The status of a run, as recorded in the audit log."""

    STARTED = "INICIADO"
    SUCCEEDED = "EXITOSO"
    FAILED = "ERROR"


class RunPhase(StrEnum):
    """The ETL phase in which a run failed, as recorded in the audit log."""

    EXTRACT = "EXTRACCION"
    TRANSFORM = "TRANSFORMACION"
    LOAD = "CARGA"


@dataclass
class Run:
    """A run in progress. The job updates the phase and row counts as it executes."""

    run_id: int
    phase: RunPhase = RunPhase.EXTRACT
    extracted: int = 0
    transformed: int = 0
    rejected: int = 0
    loaded: int = 0


class AuditLog:
    """Writes one small JSON file when a run starts and another when it ends."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    @contextmanager
    def run(self, source: str) -> Iterator[Run]:
        """Record the start of a run, then its success or failure. Exceptions are re-raised."""
        run = Run(self._start(source))
        try:
            yield run
        except BaseException as error:
            self._end(
                run,
                state=RunState.FAILED,
                error_type=type(error).__name__,
                message=str(error)[:MAX_ERROR_DETAIL],
            )
            raise
        self._end(
            run,
            state=RunState.SUCCEEDED,
            phase=None,
            message=f"loaded {run.loaded} of {run.extracted} rows",
        )

    def runs(self) -> DataFrame:
        """Return one row per run. Runs that are in progress or were killed remain in the started state."""
        runs_df = self._events("start", _RUN_START_SCHEMA).join(
            self._events("end", _RUN_END_SCHEMA), "run_id", "left"
        )
        return runs_df.fillna({"state": RunState.STARTED.value})

    def errors(self) -> DataFrame:
        """Return one row per failed run, with its phase, error type and error detail."""
        failed_df = self._events("end", _RUN_END_SCHEMA).filter(
            col("state") == RunState.FAILED.value
        )
        return failed_df.select(
            "run_id",
            "finished_at",
            "phase",
            "error_type",
            col("message").alias("detail"),
        )

    def state(self, run_id: int) -> RunState:
        """Return the state of the given run."""
        end_file = f"{run_id:08d}.end.json"
        return (
            RunState(json.loads(self._folder.read_text(end_file))["state"])
            if self._folder.exists(end_file)
            else RunState.STARTED
        )

    def last_success(self) -> int | None:
        """Return the ID of the latest successful run, if any."""
        for end_file in reversed(self._folder.names("*.end.json")):
            end_event = json.loads(self._folder.read_text(end_file))
            if end_event["state"] == RunState.SUCCEEDED:
                return end_event["run_id"]
        return None

    def _start(self, source: str) -> int:
        latest_file = self._folder.last_name("*.start.json")
        run_id = int(latest_file.partition(".")[0]) + 1 if latest_file else 1
        self._record(run_id, "start", {"source": source, "started_at": _now()})
        return run_id

    def _end(self, run: Run, **outcome: str | None) -> None:
        self._record(
            run.run_id, "end", {**asdict(run), **outcome, "finished_at": _now()}
        )

    def _record(self, run_id: int, event: str, fields: dict) -> None:
        if not self._folder.create_text(
            f"{run_id:08d}.{event}.json", json.dumps({"run_id": run_id, **fields})
        ):
            raise ConcurrentWriteError(
                f"another process is writing run {run_id} to {self._folder.path}"
            )

    def _events(self, event: str, schema: str) -> DataFrame:
        paths = [self._folder.path] if self._folder.exists() else []
        return self._folder.spark.read.json(
            paths, schema=schema, pathGlobFilter=f"*.{event}.json"
        )


def _now() -> str:
    return datetime.now(UTC).isoformat()
