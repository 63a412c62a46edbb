"""URL allowlist and blocklist matching, using an equi-join so the rule set can be as large as the crawl.

Each URL is expanded into candidate *expressions*: a host suffix followed by a path prefix. Expressions are
joined to rules on the first four bytes of their SHA-256 digests. Matches are then verified against the full
digest, and the longest matching rule takes precedence. Only built-in Spark functions are used.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    count_if,
    explode,
    expr,
    left,
    lit,
    posexplode_outer,
    regexp_extract,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    translate,
    when,
)

from tillwright import scratch
from tillwright.operators.joins import lookup_join
from tillwright.session import create_literal_df

VERDICTS = ("allow", "block")
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create the rules DataFrame for :func:`classify_urls` from a small set of (verdict, host, path) tuples."""
    return create_literal_df(spark, rules, "verdict string, host string, path string")


def classify_urls(
    pages: DataFrame, rules: DataFrame, *, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matched ``rule`` and the ``verdict`` for each page.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path
    runs from there to ``?`` or ``#``. A rule matches its ``host`` and all subdomains if the URL path starts
    with the rule's ``path``. The longest rule takes precedence; ties prefer block over allow, then the longer
    host. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A null URL or one without ``://`` has an empty host and path, and matches no rule. Duplicate pages are
    preserved. Rules without a host or a valid verdict are ignored, and a null rule path matches every path.
    """
    rules = scratch.checkpoint(
        rules.select(
            _ascii_lower(col("host")).alias("host"),
            coalesce("path", lit("")).alias("path"),
            "verdict",
        )
        .filter((col("host") != "") & col("verdict").isin(*VERDICTS))
        .withColumn("digest", _digest("host", "path"))
    )
    rule = concat("host", "path")
    priority = struct(
        F.length(rule).alias("size"),
        "verdict",
        F.length("host").alias("depth"),
        rule.alias("rule"),
    )
    join_key = (
        conv(substring("digest", 1, 2 * prefix_bytes), 16, -10)
        .cast("long")
        .alias("prefix")
    )
    index = rules.groupBy(join_key).agg(
        collect_set(struct(priority.alias("ranked"), "digest")).alias("listed")
    )

    url_parts = [
        coalesce(regexp_extract("url", _HOST_AND_PATH, group), lit(""))
        for group in (1, 2)
    ]
    urls = pages.select(
        "page_id", _ascii_lower(url_parts[0]).alias("host"), url_parts[1].alias("path")
    )
    joined_df = lookup_join(
        _explode_url_expressions(urls, rules).select("*", join_key), index, "prefix"
    )
    matched_rule = array_max(
        F.filter("listed", lambda entry: entry["digest"] == col("digest"))
    )["ranked"]
    best_matches = joined_df.groupBy(*urls.columns).agg(
        F.max(matched_rule).alias("best"), count_if("is_first").alias("copies")
    )
    return best_matches.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        *urls.columns,
        "best.rule",
        coalesce("best.verdict", lit(default)).alias("verdict"),
    )


def _explode_url_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode URLs into one row per expression ``digest`` (null if none). ``is_first`` flags one row per URL.

    Expressions are only generated for host label counts and path lengths that occur in the rules. A path is
    truncated mid-segment only at lengths where a rule's path also ends mid-segment.
    """
    host_depths, path_lengths, mid_segment_lengths = rules.agg(
        collect_set(size(split("host", r"\."))),
        collect_set(F.length("path")),
        collect_set(when(~col("path").endswith("/"), F.length("path"))),
    ).first()

    def is_valid_length(length: Column) -> Column:
        ends_at_slash = substring("path", length, lit(1)) == "/"
        return (length <= F.length("path")) & (
            ends_at_slash
            | array_contains(_sorted_int_array(mid_segment_lengths), length)
        )

    host_labels = split("host", r"\.")
    valid_depths = F.filter(
        _sorted_int_array(host_depths), lambda depth: depth <= size(host_labels)
    )
    exploded_df = urls.select(
        "*", posexplode_outer(valid_depths).alias("host_number", "depth")
    )
    exploded_df = exploded_df.select(
        "*",
        posexplode_outer(
            F.filter(_sorted_int_array(path_lengths), is_valid_length)
        ).alias("number", "size"),
    )
    host_suffix = array_join(F.slice(host_labels, -col("depth"), col("depth")), ".")
    return exploded_df.select(
        *urls.columns,
        _digest(host_suffix, left("path", "size")).alias("digest"),
        expr("coalesce(host_number, 0) + coalesce(number, 0) = 0").alias("is_first"),
    )


def _digest(host: Column | str, path: Column | str) -> Column:
    # "#" is a safe delimiter because it cannot appear in a URL's host or path.
    return sha2(concat(host, lit("#"), path), 256)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _sorted_int_array(values: list[int]) -> Column:
    return lit(sorted(values)).cast("array<int>")
