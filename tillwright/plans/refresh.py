"""The full refresh: eight quality-gated tasks that rebuild the ten core tables and the standard reports.

::

    bronze_orders ---------------------------+
    bronze_customers -> silver_dim_customer -+-> gold_fact_order -> gold_aggregate_profit -> insights
    bronze_products  -> silver_dim_product --+

Tasks share data only through stored tables. A task that fails its quality gate publishes nothing, and its
downstream tasks are skipped; all others still run.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tillwright.model.products import PriceOrder
from tillwright.plans import tasks
from tillwright.plans.runs import FAILED, PASSED, SKIPPED, TaskOutcome, Run
from tillwright.plans.tasks import BuildResult
from tillwright.session import run_concurrently
from tillwright.sources import landing
from tillwright.warehouse import tables
from tillwright.warehouse.store import Warehouse
from tillwright.warehouse.tables import Table

TASK_DEPENDENCIES = {
    "bronze_orders": (),
    "bronze_customers": (),
    "bronze_products": (),
    "silver_dim_customer": ("bronze_customers",),
    "silver_dim_product": ("bronze_products",),
    "gold_fact_order": ("bronze_orders", "silver_dim_customer", "silver_dim_product"),
    "gold_aggregate_profit": ("gold_fact_order",),
    "insights": ("gold_aggregate_profit",),
}


class RefreshFailed(Exception):
    """Raised when at least one refresh task has failed its quality gate."""


@dataclass(frozen=True)
class RefreshResult:
    """The outcomes of the eight tasks in a run."""

    run: int
    outcomes: list[TaskOutcome]

    @property
    def succeeded(self) -> bool:
        """Whether every task passed."""
        return all(outcome.status == PASSED for outcome in self.outcomes)

    @property
    def published(self) -> list[Table]:
        """The core tables that this run replaced."""
        table_names = {
            name
            for outcome in self.outcomes
            if outcome.status == PASSED
            for name in outcome.row_counts
        }
        return [table for table in tables.CORE_TABLES if str(table) in table_names]

    def raise_on_failure(self) -> None:
        """Raise :class:`RefreshFailed` if any task failed, listing the failed tasks and rules."""
        failures = [
            f"{outcome.task} ({', '.join(outcome.failed_rules)})"
            for outcome in self.outcomes
            if outcome.status == FAILED
        ]
        if failures:
            raise RefreshFailed(f"Run {self.run} failed in {'; '.join(failures)}")


def refresh(
    warehouse: Warehouse,
    sources: str | Mapping[str, DataFrame],
    *,
    price_order: PriceOrder = "value",
    resume: bool = True,
    on_publish: Callable[[Table], None] | None = None,
) -> RefreshResult:
    """Rebuild the warehouse. Idempotent: rerunning on the same input produces the same tables.

    ``sources`` is a landing folder with JSON orders, XLSX customers and CSV products, or a mapping
    from ``orders``, ``customers`` and ``products`` to DataFrames.

    If the previous run was interrupted and had the same folder, files and ``price_order``, it is resumed and
    only tasks that have not passed are run. DataFrames cannot be fingerprinted, so a run on them always starts
    from scratch, as does one with ``resume=False``. ``on_publish`` is called with each published table.
    """
    fingerprint, inputs = None, sources
    if isinstance(sources, str):
        inputs = landing.list_folder(warehouse.spark, sources)
        fingerprint = f"{landing.fingerprint(inputs)}, prices by {price_order}"
    run = Run.latest(warehouse)
    was_interrupted = run.outcomes and run.outcomes.keys() < TASK_DEPENDENCIES.keys()
    if not (
        resume
        and was_interrupted
        and fingerprint is not None
        and run.source == fingerprint
    ):
        run = run.following(fingerprint)
    builders = _task_builders(warehouse, inputs, price_order)

    def run_tasks(*task_names: str) -> None:
        for task in task_names:
            if not run.has_passed(task) and all(
                map(run.has_passed, TASK_DEPENDENCIES[task])
            ):
                run.conclude(task, builders[task](), on_publish=on_publish)

    run_concurrently(
        warehouse.spark,
        partial(run_tasks, "bronze_orders"),
        partial(run_tasks, "bronze_customers", "silver_dim_customer"),
        partial(run_tasks, "bronze_products", "silver_dim_product"),
    )
    run_tasks("gold_fact_order", "gold_aggregate_profit", "insights")
    if skipped := [
        TaskOutcome(task, SKIPPED)
        for task in TASK_DEPENDENCIES
        if task not in run.outcomes
    ]:
        run.record(*skipped)
    return RefreshResult(run.number, [run.outcomes[task] for task in TASK_DEPENDENCIES])


def _task_builders(
    warehouse: Warehouse,
    sources: landing.FileListing | Mapping[str, DataFrame],
    price_order: PriceOrder,
) -> dict[str, Callable[[], BuildResult]]:
    def build_bronze(source: landing.Source) -> BuildResult:
        if isinstance(sources, landing.FileListing):
            return tasks.build_bronze_from_files(warehouse, source, sources)
        return tasks.build_bronze_from_rows(warehouse, source, sources[source.name])

    read = warehouse.read
    return {
        "bronze_orders": lambda: build_bronze(landing.ORDERS),
        "bronze_customers": lambda: build_bronze(landing.CUSTOMERS),
        "bronze_products": lambda: build_bronze(landing.PRODUCTS),
        "silver_dim_customer": lambda: tasks.build_customer_dimension(
            warehouse, read(tables.BRONZE_CUSTOMERS)
        ),
        "silver_dim_product": lambda: tasks.build_product_dimension(
            warehouse, read(tables.BRONZE_PRODUCTS), price_order
        ),
        "gold_fact_order": lambda: tasks.build_order_fact(
            warehouse, read(tables.BRONZE_ORDERS, in_portions=True)
        ),
        "gold_aggregate_profit": lambda: tasks.build_profit_aggregate(warehouse),
        "insights": lambda: tasks.insights(warehouse),
    }
