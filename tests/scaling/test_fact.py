"""Scaling tests for building the fact table when dimensions are too large to broadcast in full."""

from __future__ import annotations

import random

import pytest

from tests.support import values
from tillwright.operators.popular import select_hot_key_rows
from tillwright.session import settings_changed


def test_hot_key_rows_fit_broadcast_threshold_when_frequencies_tie(spark):
    lookup_df = spark.range(10_000).selectExpr("id", "sha2(string(id), 256) AS value")
    fact_keys_df = spark.range(10_000).union(spark.range(3))
    with settings_changed(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        hot_keys = values(select_hot_key_rows(lookup_df, fact_keys_df), "id")
    assert hot_keys[:3] == [(0,), (1,), (2,)] and 700 < len(hot_keys) < 1100
