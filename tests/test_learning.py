"""Tests for the ML models: holdout accuracy, data leakage and edge cases."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, expr, lit, struct

from tests.support import customer, create_df, product, run_sql, values
from tillwright.learning import linkage, queries
from tillwright.learning.categories import suggest_sub_categories
from tillwright.learning.forecast import forecast_year
from tillwright.learning.linkage import link_accounts
from tillwright.learning.loss_risk import score_lines
from tillwright.learning.match_model import estimate_match_probabilities
from tillwright.model.shop import Shop
from tillwright.session import create_literal_df
from tillwright.sources.schemas import CUSTOMER_SCHEMA, PRODUCT_SCHEMA


def with_perturbed_profits_from_2024(lines_df):
    return lines_df.withColumn("profit", expr("if(year >= 2024, -3 * profit, profit)"))


def test_loss_risk_has_no_target_leakage(spark, awkward_dir):
    lines_df = Shop(spark, awkward_dir).product_lines
    scored_rows = values(score_lines(lines_df, 2024).drop("is_loss"))
    assert scored_rows and all(0 <= row[-1] <= 1 for row in scored_rows)
    assert scored_rows == values(
        score_lines(with_perturbed_profits_from_2024(lines_df), 2024).drop("is_loss")
    )
    assert set(values(score_lines(lines_df, 1900), "loss_probability")) == {(0.5,)}


def test_sub_category_suggestions_meet_holdout_accuracy_threshold(spark, sample_dir):
    rows = queries.product_category_suggestions(spark, sample_dir).collect()
    named_products = [
        row
        for row in run_sql(sample_dir, "dim_product").to_pylist()
        if row["product_id"] and row["product_name"]
    ]
    expected_ids = [
        row["product_id"]
        for row in named_products
        if row["product_id"][-1] in "05" or not row["sub_category"]
    ]
    assert sorted(row.product_id for row in rows) == sorted(expected_ids)
    assert (
        np.mean(
            [
                row.suggested_sub_category == row.sub_category
                for row in rows
                if row.sub_category
            ]
        )
        >= 0.8
    )


def test_suggestions_use_only_training_names(spark):
    listings = [
        ("T-1", "quiet mower", "Mowers"),
        ("T-2", "green awning", "Shade"),
        ("T-3", "quiet awning", "Shade"),
        ("H-1", "BIG MOWER", "Held-out label"),
        ("U-1", "big mower", ""),
        ("U-2", "???", None),
    ]
    dim_product = create_df(
        spark,
        PRODUCT_SCHEMA,
        *(
            product(product_id=i, product_name=n, sub_category=s)
            for i, n, s in listings
        ),
    )
    suggestions_df = suggest_sub_categories(
        dim_product, col("product_id").startswith("H")
    )
    assert [row[-1] for row in values(suggestions_df)] == ["Mowers", "Mowers", "Shade"]
    assert [
        row[-1] for row in values(suggest_sub_categories(dim_product, lit(True)))
    ] == [None] * 6


def test_suggestions_do_not_cap_labels_per_token(spark):
    listings = [("widget", f"Kind {number}") for number in (*range(200), 7)] + [
        ("gadget", "Common")
    ] * 9
    rows = [
        product(product_id=f"T-{i}", product_name=n, sub_category=s)
        for i, (n, s) in enumerate(listings)
    ]
    dim_product = create_df(
        spark, PRODUCT_SCHEMA, *rows, product(product_name="widget", sub_category=None)
    )
    assert values(
        suggest_sub_categories(dim_product, lit(False)), "suggested_sub_category"
    ) == [("Kind 7",)]


def test_five_clusters_explain_half_of_the_variance(spark, sample_dir):
    result = np.array(
        values(
            queries.customer_behaviour_clusters(spark, sample_dir).drop("customer_id")
        )
    )
    features, labels = np.hstack([np.log1p(result[:, :2]), result[:, 2:4]]), result[
        :, 4
    ].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    assert ((features - centroids[labels]) ** 2).sum() <= 0.5 * (features**2).sum()
    assert (
        np.mean(
            ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
        )
        >= 0.9
    )


def test_forecast_uses_older_history_and_is_robust_to_outlier_dates(spark):
    baseline_months = [
        (year, month) for year in range(2015, 2020) for month in range(1, 13)
    ] * 4
    rows = [
        ("Yard", year, date(year, month, 1), 25.0)
        for year, month in [*baseline_months, *((1900 + n, 1) for n in range(9))]
    ]
    lines_df = create_literal_df(
        spark, rows, "category string, year int, order_date date, profit double"
    )
    assert values(forecast_year(lines_df, 2024), "forecast_profit") == [(100.0,)] * 12


def test_forecast_has_no_leakage_from_target_year(spark, awkward_dir):
    lines_df = Shop(spark, awkward_dir).product_lines
    variants = (
        lines_df,
        with_perturbed_profits_from_2024(lines_df),
        lines_df.filter("year < 2024"),
    )
    baseline, *other_forecasts = (
        values(forecast_year(variant, 2024).drop("actual_profit"))
        for variant in variants
    )
    assert other_forecasts == [baseline, baseline]


def test_linkage_matches_duplicate_accounts_but_not_on_address_or_name_alone(spark):
    # All names and contact details are synthetic. The account ID prefix identifies the true person.
    rng = random.Random(4)

    def random_word() -> str:
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)).title()

    def make_random_customer(customer_id: str) -> dict:
        return customer(
            customer_id=customer_id,
            customer_name=f"{random_word()} {random_word()}",
            email=rng.choice(
                [f"{random_word()}@example.com"] * 9 + ["none@example.com"]
            ),
            phone=str(rng.randrange(10**9, 10**10)),
            address=f"{rng.randrange(99)} {random_word()} Lane",
            postal_code=f"{rng.randrange(1, 300):05}",
        )

    people = [make_random_customer(f"{i}-a") for i in range(1200)]
    accounts = list(people)
    for i, person in enumerate(people[:150]):
        changed_contacts = {
            field: make_random_customer("")[field]
            for field in rng.sample(["email", "phone", "address"], 1 + i % 2)
        }
        name = person["customer_name"]
        name_variant = rng.choice([name, name.upper(), name[:3] + name[4:]])
        accounts.append(
            person
            | changed_contacts
            | {"customer_id": f"{i}-b", "customer_name": name_variant}
        )
    for i, person in enumerate(people[200:240]):
        accounts.append(
            make_random_customer(f"{2000 + i}-a")
            | {field: person[field] for field in ("address", "postal_code")}
        )
        accounts.append(
            make_random_customer(f"{3000 + i}-a")
            | {"customer_name": person["customer_name"]}
        )
    accounts.append(people[300] | {"customer_id": "300-b", "email": None})
    accounts.append(
        people[300]
        | {"customer_id": "300-0", "customer_name": people[300]["customer_name"][1:]}
    )

    linked_rows = link_accounts(create_df(spark, CUSTOMER_SCHEMA, *accounts)).collect()
    clusters = defaultdict(list)
    for row in linked_rows:
        clusters[row.person_id].append(row.customer_id.split("-")[0])
    match_counts = Counter(
        left == right
        for true_ids in clusters.values()
        for left, right in combinations(true_ids, 2)
    )
    assert (
        len(linked_rows) == len(accounts)
        and match_counts[True] >= 145
        and match_counts[False] == 0
    )
    golden_records = {
        (row.account_count, row.customer_name, row.phone)
        for row in linked_rows
        if row.person_id == "300-0"
    }
    assert golden_records == {(3, people[300]["customer_name"], people[300]["phone"])}


def test_linkage_matches_accounts_when_another_person_ranks_first_in_every_block(spark):
    # All names and contact details are synthetic.
    rng = random.Random(7)

    def random_word() -> str:
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8))

    def make_account(customer_id: str, name: str, phone: int) -> dict:
        address_fields = {
            "address": f"{random_word()} Lane",
            "postal_code": str(rng.randrange(10_000, 99_999)),
        }
        return customer(
            customer_id=customer_id,
            customer_name=name,
            email=f"{random_word()}@a.example",
            phone=str(phone),
            **address_fields,
        )

    names = [f"{random_word()} {random_word()}" for _ in range(900)]
    accounts = [
        make_account(f"a{n}", name, 5550200000 + n) for n, name in enumerate(names)
    ]
    accounts += [
        make_account(f"b{n}", name[1:], 5550200000 + n)
        for n, name in enumerate(names[:200])
    ]
    accounts += [
        make_account(f"c{n}", f"{random_word()} Smith", 5550300000 + n)
        for n in range(300)
    ]
    accounts += [
        make_account(f"s{n}", f"{name} Smith", 5550100000)
        for n, name in enumerate(["Mary", "John", "Jon"])
    ]
    family_df = link_accounts(create_df(spark, CUSTOMER_SCHEMA, *accounts)).filter(
        "customer_id LIKE 's%'"
    )
    assert values(family_df, "customer_id", "person_id") == [
        ("s0", "s0"),
        ("s1", "s1"),
        ("s2", "s1"),
    ]


def test_tiling_generates_all_cross_group_candidate_pairs(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(linkage, "TILE_SIDE", 3)
    # The profiles are synthetic. Emails serve only as unique row identifiers.
    choice = random.Random(3).choice
    similar_names = ["jon lee", "john lee", "joan lee"]
    rows = [
        (
            choice("aaaabcdef"),
            choice([*similar_names, "mary roe", None]),
            f"{n:03}",
            choice([*"12", None]),
            None,
            choice([*"78", None]),
        )
        for n in range(120)
    ]
    schema = ", ".join(
        f"{name} string"
        for name in ("customer_id", "name", *linkage.CONTACT_FIELDS, "area")
    )
    profiles_df = create_literal_df(spark, rows, schema).select(
        struct("*").alias("profile")
    )
    pairs_df = linkage._generate_cross_group_pairs(
        profiles_df, linkage._find_similar_names(profiles_df)
    )

    def is_candidate_pair(left: tuple, right: tuple) -> bool:
        _, same_name, _, same_phone, _, same_area = (
            a is not None and a == b for a, b in zip(left, right, strict=True)
        )
        return same_phone or (
            same_area and (same_name or {left[1], right[1]} <= set(similar_names))
        )

    expected = {
        (a[2], b[2])
        for a, b in combinations(rows, 2)
        if a[0] != b[0] and is_candidate_pair(a, b)
    }
    assert {
        tuple(sorted(pair))
        for pair in pairs_df.select("first.email", "second.email").collect()
    } == expected


def test_match_model_scores_unseen_patterns():
    probabilities = estimate_match_probabilities(
        {"4414": 50, "3141": 50, "1114": 20}, {"1111": 3000}, 1200
    )
    assert probabilities["4444"] > 0.99 and probabilities["1111"] < 0.01


def test_linkage_does_not_merge_placeholder_guest_accounts(spark):
    guest_df = create_df(
        spark,
        CUSTOMER_SCHEMA,
        customer(customer_name="Guest", email="none@example.com", postal_code="11111"),
    )
    accounts_df = guest_df.withColumn(
        "customer_id", explode(expr("CAST(sequence(1, 30000) AS array<string>)"))
    )
    assert values(
        link_accounts(accounts_df).groupBy("account_count", "email").count()
    ) == [(1, None, 30000)]


def test_linkage_merges_all_exact_duplicates_and_ignores_phone_shared_by_unrelated_accounts(
    spark,
):
    # All names and contact details are synthetic.
    ann = customer(
        customer_name="Ann Lee",
        email="ann@example.com",
        phone="5550100001",
        address="1 Elm Lane",
    )
    bo = customer(customer_name="Bo Ray", email="bo@example.com", phone="5550100002")
    unrelated_accounts = [
        customer(customer_name=letter * 5, phone="5550000000") for letter in "abcdefgh"
    ]
    accounts = [
        row | {"customer_id": str(n)}
        for n, row in enumerate([*[ann] * 21, *[bo] * 5000, *unrelated_accounts])
    ]
    counts_df = (
        link_accounts(create_df(spark, CUSTOMER_SCHEMA, *accounts))
        .groupBy("account_count", "email", "phone")
        .count()
    )
    assert values(counts_df) == [
        (1, None, None, 8),
        (21, ann["email"], ann["phone"], 21),
        (5000, bo["email"], bo["phone"], 5000),
    ]


def test_linkage_preserves_all_current_accounts(spark, data_dir):
    linked_rows = queries.customer_record_linkage(spark, data_dir).collect()
    expected_ids = set(
        run_sql(data_dir, "dim_customer_upsert")["customer_id"].to_pylist()
    ) - {None}
    assert sorted(row.customer_id for row in linked_rows) == sorted(expected_ids)
    cluster_sizes = Counter(row.person_id for row in linked_rows)
    assert all(
        row.account_count == cluster_sizes[row.person_id]
        and row.person_id <= row.customer_id
        for row in linked_rows
    )
