"""Kinds of quality rules, and their evaluation.

A rule is an aggregate expression, so all rules of a table are evaluated in one pass over it. Each gives
a row ``(rule, observed, passed, blocking)``. A condition that is null for a row counts nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from tillwright.functions.text import is_snake_case
from tillwright.operators.joins import anti_join
from tillwright.warehouse.tables import Table


class Finding(NamedTuple):
    """The outcome of one rule. A blocking rule that did not pass keeps its table from being published."""

    rule: str
    observed: int
    passed: bool
    blocking: bool


@dataclass(frozen=True)
class Rule:
    """A count that must be zero or, with ``wants_some``, above zero."""

    name: str
    count: Column
    wants_some: bool = False
    blocking: bool = True


def expect_rows(name: str = "has_rows", *, blocking: bool = True) -> Rule:
    """The table is not empty."""
    return Rule(name, F.count("*"), wants_some=True, blocking=blocking)


def expect_any(name: str, condition: Column, *, blocking: bool = True) -> Rule:
    """At least one row meets the condition."""
    return Rule(name, count_if(condition), wants_some=True, blocking=blocking)


def expect_none(name: str, condition: Column) -> Rule:
    """No row meets the condition."""
    return Rule(name, count_if(condition))


def expect_unique(name: str, *columns: str) -> Rule:
    """No two rows agree in ``columns``, null being a value. Observes the number of surplus rows."""
    return Rule(name, F.count("*") - count_distinct(struct(*columns)))


def expect_derived(name: str, column: str, expression: Column) -> Rule:
    """A stored column agrees with the expression it was derived from."""
    return expect_none(name, col(column) != expression)


def expect_canonical(
    name: str, column: str, canonical: Callable[[str], Column]
) -> Rule:
    """Applying ``canonical``, such as trimming, does not change a column."""
    return expect_derived(name, column, canonical(column))


def evaluate_rules(rows: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """One finding per rule, also for an empty table."""
    findings = [
        struct(
            lit(rule.name).alias("rule"),
            rule.count.alias("observed"),
            (rule.count > 0 if rule.wants_some else rule.count == 0).alias("passed"),
            lit(rule.blocking).alias("blocking"),
        )
        for rule in rules
    ]
    return rows.agg(array(*findings).alias("findings")).select(inline("findings"))


def evaluate_referential_integrity(
    name: str, child: DataFrame, parent: DataFrame, key: str
) -> DataFrame:
    """One finding that observes how many of the child's distinct keys the parent lacks."""
    orphans = anti_join(child.select(key).distinct(), parent, key)
    return evaluate_rules(orphans, [Rule(name, F.count("*"))])


def collect_findings(findings: DataFrame) -> list[Finding]:
    """Run the rules and fetch their outcomes, one per rule."""
    return [Finding(*row) for row in findings.select(*Finding._fields).collect()]


def check_schema(rows: DataFrame, table: Table) -> list[Finding]:
    """Whether ``rows`` has the table's columns and types and, beyond bronze, snake_case names.

    Further columns are allowed. Only the schema is looked at, so no job runs.
    """
    actual = dict(rows.dtypes)
    declared = {field.name: field.dataType.simpleString() for field in table.schema}
    counts = {
        "missing_column": sum(name not in actual for name in declared),
        "wrong_type": sum(
            actual.get(name, data_type) != data_type
            for name, data_type in declared.items()
        ),
    }
    if table.layer != "bronze":
        counts["not_snake_case"] = sum(not is_snake_case(name) for name in actual)
    return [Finding(rule, count, count == 0, True) for rule, count in counts.items()]


def failed_rules(findings: Iterable[Finding]) -> list[str]:
    """The sorted names of the blocking rules that did not pass."""
    return sorted(
        finding.rule for finding in findings if finding.blocking and not finding.passed
    )


def require_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Return ``rows``, or raise if they break a rule of :func:`layout_findings`."""
    if failed := failed_rules(check_schema(rows, table)):
        raise ValueError(
            f"Not the layout of {table} ({', '.join(failed)}): {rows.schema.simpleString()}"
        )
    return rows
