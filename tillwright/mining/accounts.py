"""Entity resolution for accounts that may belong to the same customer, which deduplication by id misses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    length,
    lower,
    posexplode,
    struct,
    when,
)

from tillwright import scratch
from tillwright.functions.money import exact_sum, round_money
from tillwright.functions.text import extract_digits
from tillwright.operators.graphs import with_components
from tillwright.operators.joins import lookup_join
from tillwright.operators.similarity import find_similar_pairs

MIN_PHONE_DIGITS = 7
# An email or phone shared by more accounts than this is treated as a placeholder value.
MAX_ACCOUNTS_PER_CONTACT = 20


def find_similar_names(dim_customer: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find customer pairs in the same postal area whose names are within ``max_edits`` edits, ignoring case."""
    valid_df = dim_customer.filter(
        "customer_id != '' AND customer_name != '' AND country != '' AND postal_code != ''"
    )
    account = struct("customer_id", "customer_name")
    pairs = find_similar_pairs(
        valid_df, ["country", "postal_code"], account, lower("customer_name"), max_edits
    )
    return pairs.selectExpr(
        "first.customer_id AS customer_a",
        "second.customer_id AS customer_b",
        "first.customer_name AS name_a",
        "second.customer_name AS name_b",
        "distance",
    )


def resolve_identity_groups(
    dim_customer: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Assign customers to connected components by shared email or phone, with each group's size and profit."""
    accounts = scratch.checkpoint(
        dim_customer.select("customer_id", "email", "phone").dropna(
            subset="customer_id"
        )
    )
    customer_profit = order_lines.groupBy("customer_id").agg(
        exact_sum("profit").alias("profit")
    )
    components = with_components(
        accounts.select("customer_id"),
        "customer_id",
        _shared_contact_edges(accounts),
        "group_id",
    )
    members = scratch.checkpoint(
        components.join(customer_profit, "customer_id", "left")
    )
    group_totals = members.groupBy("group_id").agg(
        count("*").alias("group_size"),
        round_money(F.sum("profit")).alias("group_profit"),
    )
    return lookup_join(members.drop("profit"), group_totals, "group_id")


def _shared_contact_edges(accounts: DataFrame) -> DataFrame:
    """Link accounts to the lowest id sharing their email or phone, giving the same components as all pairs."""
    email = when(col("email") != "", lower("email"))
    phone = when(length(extract_digits(col("phone"))) >= MIN_PHONE_DIGITS, col("phone"))
    contacts = accounts.select(
        "customer_id", posexplode(array(email, phone)).alias("kind", "contact")
    ).dropna()
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(F.min("customer_id").alias("first"), count("*").alias("holders"))
        .filter(col("holders").between(2, MAX_ACCOUNTS_PER_CONTACT))
    )
    edges = lookup_join(
        contacts, shared_contacts, ["kind", "contact"], "inner"
    ).selectExpr("first", "customer_id AS second")
    return edges.filter("first != second")
