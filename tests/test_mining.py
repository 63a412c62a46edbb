"""Tests comparing the data mining queries with brute-force reference implementations."""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import pytest

from tests import brute_force
from tests.support import read_extract_rows, run_sql, values
from tillwright.mining import queries


def test_basket_rank(spark, data_dir):
    edges = [
        tuple(row.values())[:3]
        for row in run_sql(data_dir, "product_pair_affinity").to_pylist()
    ]
    ranked_rows = queries.product_basket_rank(spark, data_dir).collect()
    assert {row.product_id: row.score for row in ranked_rows} == pytest.approx(
        brute_force.page_rank(edges, 20), rel=1e-11
    )
    assert {row.product_id: row.partner_count for row in ranked_rows} == Counter(
        node for edge in edges for node in edge[:2]
    )


def test_similar_customer_names(spark, data_dir):
    accounts_by_area = defaultdict(list)
    for row in run_sql(data_dir, "dim_customer").to_pylist():
        if all(
            row[column]
            for column in ("customer_id", "customer_name", "country", "postal_code")
        ):
            accounts_by_area[row["country"], row["postal_code"]].append(
                (row["customer_id"], row["customer_name"])
            )
    expected = [
        (left_id, right_id, left_name, right_name, distance)
        for accounts in accounts_by_area.values()
        for (left_id, left_name), (right_id, right_name) in combinations(
            sorted(accounts), 2
        )
        if (
            distance := brute_force.edit_distance(left_name.lower(), right_name.lower())
        )
        <= 2
    ]
    assert values(queries.similar_customer_names(spark, data_dir)) == sorted(expected)


def test_customer_identity_groups(spark, data_dir):
    accounts = [
        row
        for row in run_sql(data_dir, "dim_customer").to_pylist()
        if row["customer_id"] is not None
    ]
    ids_by_key = defaultdict(list)
    for row in accounts:
        ids_by_key["id", row["customer_id"]].append(row["customer_id"])
        if row["email"]:
            ids_by_key["email", row["email"].lower()].append(row["customer_id"])
        if sum(character in "0123456789" for character in row["phone"] or "") >= 7:
            ids_by_key["phone", row["phone"]].append(row["customer_id"])
    group_by_id = brute_force.connected_components(
        (ids[0], other_id)
        for ids in ids_by_key.values()
        if len(ids) <= 20
        for other_id in ids
    )

    group_sizes = Counter(group_by_id.values())
    profit_totals = defaultdict(Decimal)
    for row in read_extract_rows(data_dir, "raw_orders"):
        if row["customer_id"] in group_by_id and row["profit"] is not None:
            profit_totals[group_by_id[row["customer_id"]]] += round(
                Decimal(repr(row["profit"])), 4
            )
    rounded_profits = {
        group: float(total.quantize(Decimal("0.01"), ROUND_HALF_UP))
        for group, total in profit_totals.items()
    }
    expected = sorted(
        (customer_id, group, group_sizes[group], rounded_profits.get(group))
        for customer_id, group in group_by_id.items()
    )
    assert (
        max(group_sizes.values()) > 1
        and values(queries.customer_identity_groups(spark, data_dir)) == expected
    )
