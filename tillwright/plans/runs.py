"""Quality gate enforcement and the persisted history of task outcomes for each run."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline
from pyspark.sql.types import ArrayType, BooleanType, MapType, TimestampType

from tillwright.plans.tasks import BuildResult
from tillwright.quality.rules import Finding, failed_rules
from tillwright.session import create_literal_df
from tillwright.sources.schemas import LONG, STRING, build_schema
from tillwright.warehouse.store import Warehouse
from tillwright.warehouse.tables import Table

log = logging.getLogger(__name__)

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"

FINDING_SCHEMA = build_schema(
    {
        "rule": STRING,
        "observed": LONG,
        "passed": BooleanType(),
        "blocking": BooleanType(),
    }
)
TASK_RUNS = Table(
    "ops",
    "task_runs",
    build_schema(
        {
            "run": LONG,
            "task": STRING,
            "status": STRING,
            "findings": ArrayType(FINDING_SCHEMA),
            "row_counts": MapType(STRING, LONG),
            "finished_at": TimestampType(),
            "input": STRING,
        }
    ),
    partition_by=("run", "task"),
)


@dataclass(frozen=True)
class TaskOutcome:
    """A task's final status, data quality findings and row count per output table."""

    task: str
    status: str
    findings: list[Finding] = field(default_factory=list)
    row_counts: dict[str, int] = field(default_factory=dict)

    @property
    def failed_rules(self) -> list[str]:
        """The sorted names of the blocking rules that failed."""
        return failed_rules(self.findings)


def read_findings(warehouse: Warehouse) -> DataFrame:
    """Return the evaluated rules and observed values of all runs, for tracking data quality over time."""
    return warehouse.read_or_empty(TASK_RUNS).select("run", "task", inline("findings"))


class Run:
    """One numbered run of tasks against a warehouse, recorded in ``ops.task_runs``.

    ``source`` identifies the run's input, if known.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        run_number: int,
        outcomes: dict[str, TaskOutcome] | None = None,
        source: str | None = None,
    ) -> None:
        self.warehouse = warehouse
        self.number = run_number
        self.outcomes = outcomes or {}
        self.source = source
        self._recording = threading.Lock()

    @classmethod
    def latest(cls, warehouse: Warehouse) -> Run:
        """Load the most recent recorded run, or return run 0 with no outcomes for a new warehouse."""
        if not warehouse.exists(TASK_RUNS):
            return cls(warehouse, 0)
        task_runs_df = warehouse.read(TASK_RUNS)
        run_number = task_runs_df.agg(F.max("run")).first()[0] or 0
        rows = task_runs_df.filter(col("run") == run_number).collect()
        outcomes = {
            row.task: TaskOutcome(
                row.task,
                row.status,
                [Finding(*finding) for finding in row.findings],
                row.row_counts,
            )
            for row in rows
        }
        return cls(warehouse, run_number, outcomes, rows[0].input if rows else None)

    def following(self, source: str | None = None) -> Run:
        """Create a new run with the next run number."""
        return Run(self.warehouse, self.number + 1, source=source)

    def has_passed(self, task: str) -> bool:
        """Return whether the task finished in this run and passed all its blocking rules."""
        return task in self.outcomes and self.outcomes[task].status == PASSED

    def conclude(
        self,
        task: str,
        build: BuildResult,
        *,
        enforce: bool = True,
        on_publish: Callable[[Table], None] | None = None,
    ) -> TaskOutcome:
        """Publish a build unless a blocking rule failed, and record the outcome.

        With ``enforce=False``, a failure is recorded but the tables are still published.
        ``on_publish`` is called with each table as soon as it is published.
        """
        findings = list(build.findings)
        if not (enforce and failed_rules(findings)):
            for draft in build.drafts:
                self.warehouse.publish(draft)
                if on_publish:
                    on_publish(draft.table)
            missing_count = sum(
                not self.warehouse.is_in_catalog(draft.table) for draft in build.drafts
            )
            findings.append(
                Finding("missing_table", missing_count, missing_count == 0, True)
            )
        if failures := failed_rules(findings):
            log.warning("Task %s broke these rules: %s", task, ", ".join(failures))
        row_counts = {str(draft.table): draft.row_count for draft in build.drafts}
        outcome = TaskOutcome(
            task, FAILED if failures else PASSED, findings, row_counts
        )
        self.record(outcome)
        return outcome

    def record(self, *outcomes: TaskOutcome) -> None:
        """Persist outcomes, overwriting those from earlier attempts at the same tasks in this run."""
        now = datetime.now(UTC)
        rows = [
            (
                self.number,
                outcome.task,
                outcome.status,
                outcome.findings,
                outcome.row_counts,
                now,
                self.source,
            )
            for outcome in outcomes
        ]
        with self._recording:
            self.warehouse.replace_partitions(
                TASK_RUNS,
                create_literal_df(self.warehouse.spark, rows, TASK_RUNS.schema),
            )
        self.outcomes.update((outcome.task, outcome) for outcome in outcomes)
