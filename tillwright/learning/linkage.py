"""Link accounts that belong to the same person by probabilistic matching on name, email, phone and address.

No single field is decisive: households share an address, different people share a name, and one person may use
several emails. Accounts with identical profiles are deduplicated first, however many there are. Matching pairs of
distinct profiles are then clustered into persons by connected components, and each person gets one golden record.

Two profiles are a candidate pair if they share a contact or have similar names in the same postal area. The first
pass compares each profile with the leaders of its blocks, which links one person's many profiles in linear time.
The second pass compares all candidate pairs still in different groups, so no likely match is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    length,
    levenshtein,
    lit,
    lower,
    ltrim,
    max_by,
    min_by,
    nullif,
    pmod,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
)

from tillwright import scratch
from tillwright.functions.text import extract_digits
from tillwright.learning.match_model import (
    CLOSE,
    DIFFERENT,
    EQUAL,
    LOOSE,
    UNKNOWN,
    estimate_match_probabilities,
)
from tillwright.mining.accounts import MIN_PHONE_DIGITS
from tillwright.model.customers import ATTRIBUTES
from tillwright.operators.graphs import connected_components, with_components
from tillwright.operators.joins import lookup_join
from tillwright.operators.pairs import bundle, pairs_across, pairs_between, pairs_inside
from tillwright.operators.sieve import find_duplicate_candidates
from tillwright.operators.similarity import find_similar_pairs

MAX_EDIT_DISTANCE = 2
RANDOM_GROUP_SIZE = 6
# Approximate number of profiles on each side of a comparison tile.
TILE_SIDE = 64
# A contact is a placeholder if no name token occurs in at least this fraction of the distinct profiles that use it.
MIN_AGREEMENT = 0.25
# Known placeholder names and email local parts.
PLACEHOLDER_VALUES = (
    "guest",
    "anonymous",
    "unknown",
    "none",
    "nobody",
    "noemail",
    "no-email",
    "noreply",
    "no-reply",
    "n/a",
)

CONTACT_FIELDS = ("email", "phone", "address")
# Field groups of a golden record. Each group comes from a single account, so an address never mixes sources.
SURVIVORSHIP_GROUPS = (
    ("customer_name",),
    ("email",),
    ("phone",),
    ("segment",),
    ("address", "city", "state", "postal_code", "region", "country"),
)


def link_accounts(dim_customer: DataFrame, min_probability: float = 0.9) -> DataFrame:
    """Return each account with its ``person_id`` and that person's ``account_count`` and golden record."""
    valid_accounts = dim_customer.select("customer_id", *ATTRIBUTES).dropna(
        subset="customer_id"
    )
    accounts = scratch.checkpoint(_with_profiles(scratch.checkpoint(valid_accounts)))
    # Identical profiles with no contact details are not evidence of a match, so those accounts are not deduplicated.
    has_contact = coalesce(
        *(col("profile")[field] for field in CONTACT_FIELDS)
    ).isNotNull()
    accounts = accounts.withColumn(
        "likeness", struct("profile", when(~has_contact, col("customer_id")))
    )
    deduplicated, metrics = scratch.checkpoint_and_measure(
        accounts.groupBy("likeness").agg(F.min("customer_id").alias("customer_id")),
        rows=count("*"),
    )
    profiles = deduplicated.select(
        struct("customer_id", "likeness.profile.*").alias("profile")
    )
    similar_names = scratch.checkpoint(_find_similar_names(profiles))
    candidate_pairs = scratch.checkpoint(
        _compare_pairs(_generate_leader_pairs(profiles).union(similar_names)).distinct()
    )
    hash_bucket = pmod(
        xxhash64("profile.customer_id"), lit(metrics["rows"] // RANDOM_GROUP_SIZE + 1)
    )
    random_pairs = _compare_pairs(_self_join_on(profiles, hash_bucket))

    pattern_counts = (
        dict(pairs.groupBy("pattern").count().collect())
        for pairs in (candidate_pairs, random_pairs)
    )
    probabilities = estimate_match_probabilities(*pattern_counts, metrics["rows"])
    match_patterns = [
        pattern
        for pattern, probability in probabilities.items()
        if probability >= min_probability
    ]
    is_match = col("pattern").isin(match_patterns)
    groups = scratch.checkpoint(
        with_components(
            deduplicated, "customer_id", candidate_pairs.filter(is_match), "group"
        )
    )

    # From here on, each profile is identified by its group id, so an edge connects two groups.
    grouped_profiles = groups.select(
        struct(col("group").alias("customer_id"), "likeness.profile.*").alias("profile")
    )
    edges = (
        _compare_pairs(_generate_cross_group_pairs(grouped_profiles, similar_names))
        .filter(is_match)
        .drop("pattern")
        .distinct()
    )
    merged = lookup_join(
        groups, connected_components(edges).toDF("group", "person_id"), "group"
    )
    persons = merged.select(
        "likeness", coalesce("person_id", "group").alias("person_id")
    )
    linked_accounts = scratch.checkpoint(
        lookup_join(accounts, persons, "likeness").drop("profile", "likeness")
    )
    return lookup_join(
        linked_accounts.select("customer_id", "person_id"),
        _build_golden_records(linked_accounts),
        "person_id",
    )


def _with_profiles(accounts: DataFrame) -> DataFrame:
    """Add a ``profile`` struct of normalised match fields, and null out invalid or placeholder emails and phones."""
    name = lower("customer_name")
    email = lower("email")
    digits = extract_digits(col("phone"))
    profile = struct(
        when(~name.isin("", *PLACEHOLDER_VALUES), name).alias("name"),
        when(
            email.contains("@")
            & ~substring_index(email, "@", 1).isin(*PLACEHOLDER_VALUES),
            email,
        ).alias("email"),
        when(length(digits) >= MIN_PHONE_DIGITS, digits).alias("phone"),
        _null_if_empty(regexp_replace(lower("address"), r"[^\p{L}\p{N}]", "")).alias(
            "address"
        ),
        _null_if_empty(ltrim("postal_code", lit("0"))).alias("area"),
    )
    cleaned = accounts.withColumn("profile", profile)
    placeholders = scratch.checkpoint(
        _find_placeholder_contacts(cleaned.select("profile").distinct())
    )
    for field in CONTACT_FIELDS:
        flagged = lookup_join(
            cleaned.withColumn("contact", _blocking_key(field)), placeholders, "contact"
        )
        value = when(col("holders").isNull(), col("profile")[field])
        cleaned = flagged.select(
            *accounts.columns, col("profile").withField(field, value).alias("profile")
        )
    valid_contacts = {
        field: when(col("profile")[field].isNotNull(), col(field))
        for field in ("email", "phone")
    }
    return cleaned.withColumns(valid_contacts)


def _find_placeholder_contacts(profiles: DataFrame) -> DataFrame:
    """Return each ``contact`` whose ``holders`` have unrelated names. High frequency alone does not make a placeholder."""
    words = _prefilter_shared_contacts(profiles).select(
        "contact", explode(array_append(_name_words(), "")).alias("word")
    )
    word_counts = words.groupBy("contact", "word").count().groupBy("contact")
    top_word_count = F.max(when(col("word") != "", col("count")).otherwise(1))
    contact_stats = word_counts.agg(
        F.max("count").alias("holders"), top_word_count.alias("agreeing")
    )
    return contact_stats.filter(col("agreeing") < MIN_AGREEMENT * col("holders")).drop(
        "agreeing"
    )


def _generate_leader_pairs(profiles: DataFrame) -> DataFrame:
    """Pair each profile with the leader of each of its blocks, avoiding an all-pairs comparison.

    The blocking key is a contact, a contact plus one other attribute, or a name within a postal area. The leader
    is the block's first profile. If the block is one person, this gives the same connectivity as all pairs.
    """
    secondary_keys = concat(
        array_compact(array(*map(_blocking_key, ("name", *CONTACT_FIELDS, "area")))),
        _name_words(),
    )
    by_contact = _prefilter_shared_contacts(profiles).select(
        "profile", "contact", explode(secondary_keys)
    )
    by_name = scratch.checkpoint(
        find_duplicate_candidates(_select_area_and_name(profiles), ["area", "name"])
    )
    members = by_contact.union(by_name).toDF("second", "block", "trait")
    blocks = members.groupBy("block", "trait").agg(
        F.min("second").alias("first"), count("*").alias("members")
    )
    leader_pairs = lookup_join(
        members, blocks.filter("members > 1"), ["block", "trait"], "inner", sparse=True
    )
    return leader_pairs.filter("first != second").select("first", "second")


def _find_similar_names(profiles: DataFrame) -> DataFrame:
    """Find pairs of similar names within a postal area, representing each name by its first profile."""
    names = scratch.checkpoint(
        _select_area_and_name(profiles)
        .groupBy("area", "name")
        .agg(F.min("profile").alias("profile"))
    )
    return find_similar_pairs(
        names, "area", col("profile"), col("name"), MAX_EDIT_DISTANCE
    ).drop("distance")


def _generate_cross_group_pairs(
    profiles: DataFrame, similar_names: DataFrame
) -> DataFrame:
    """Generate all candidate pairs that span two groups, in tiles of bounded size. ``customer_id`` holds the group id.

    The blocking key is a contact or a name within a postal area. Each block splits into at most two sub-blocks
    (``camp``): its largest group, whose internal pairs are never generated, and the remainder. Each sub-block
    is paired with the other one in its block and with the sub-blocks of all similar names.
    """

    def name_block_key(profile_col: str) -> Column:
        return array(f"{profile_col}.area", f"{profile_col}.name")

    by_contact = _explode_contacts(profiles).select(
        "profile", array("contact").alias("block")
    )
    all_members = by_contact.union(
        _select_area_and_name(profiles).select("profile", name_block_key("profile"))
    )
    # A singleton block produces no pairs unless another block has a similar name.
    similar_blocks = similar_names.select(
        lit(None), explode(array(name_block_key("first"), name_block_key("second")))
    )
    members = scratch.checkpoint(
        find_duplicate_candidates(all_members.union(similar_blocks), ["block"]).filter(
            "profile IS NOT NULL"
        )
    )
    group_id = col("profile.customer_id")
    group_sizes = members.groupBy("block", group_id.alias("group")).count()
    largest_groups = group_sizes.groupBy("block").agg(
        max_by("group", struct("count", "group")).alias("largest")
    )
    sub_block = struct(
        "block", when(group_id == col("largest"), group_id).alias("group")
    )
    bundles = bundle(
        lookup_join(members, largest_groups, "block").withColumn("camp", sub_block),
        "camp",
        "profile",
        TILE_SIDE,
    )
    remainder = bundles.filter("camp.group IS NULL")

    sub_blocks = bundles.selectExpr(
        "camp.block", "camp AS rival", "parts AS rival_parts"
    ).distinct()
    mixed_blocks = sub_blocks.filter("rival.group IS NULL").selectExpr(
        "block AS home", "block"
    )
    targets = (
        mixed_blocks.union(
            similar_names.select(name_block_key("first"), name_block_key("second"))
        )
        .join(sub_blocks, "block")
        .drop("block")
    )
    tiles = (
        lookup_join(
            bundles.withColumn("home", col("camp.block")), targets, "home", "inner"
        )
        .filter("home != rival.block OR rival.group IS NOT NULL")
        .filter("(camp.group = rival.group) IS NOT TRUE")
        .selectExpr("items", "rival", "explode(sequence(0, rival_parts - 1)) AS part")
        .join(
            bundles.selectExpr("camp AS rival", "part", "items AS others"),
            ["rival", "part"],
        )
    )
    pairs = (
        pairs_inside(remainder)
        .union(pairs_across(remainder, "camp"))
        .union(pairs_between(tiles))
    )
    return pairs.filter("first.customer_id != second.customer_id")


def _select_area_and_name(profiles: DataFrame) -> DataFrame:
    return profiles.select("profile", "profile.area", "profile.name").dropna()


def _explode_contacts(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn(
        "contact", explode(array_compact(array(*map(_blocking_key, CONTACT_FIELDS))))
    )


def _prefilter_shared_contacts(profiles: DataFrame) -> DataFrame:
    """Return one row per profile and contact, dropping nearly all contacts used by only one profile."""
    return scratch.checkpoint(
        find_duplicate_candidates(_explode_contacts(profiles), ["contact"])
    )


def _blocking_key(field: str) -> Column:
    return concat(lit(f"{field}:"), col("profile")[field])


def _name_words() -> Column:
    return array_except(split(coalesce("profile.name", lit("")), " "), array(lit("")))


def _self_join_on(profiles: DataFrame, join_key: Column) -> DataFrame:
    """Return pairs of profiles with the same ``join_key``. Use only when each key is known to have few rows."""
    grouped = profiles.select(join_key.alias("value"), "profile").groupBy("value")
    return pairs_inside(grouped.agg(sort_array(collect_list("profile")).alias("items")))


def _compare_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair's ids and its agreement pattern over name, email, phone and address."""
    first, second = col("first"), col("second")

    def compare_field(
        field: str, *, allow_typos: bool = False, loose_match: Column | None = None
    ) -> Column:
        level = when(first[field] == second[field], EQUAL)
        if allow_typos:
            level = level.when(
                levenshtein(first[field], second[field], MAX_EDIT_DISTANCE) >= 0, CLOSE
            )
        if loose_match is not None:
            level = level.when(loose_match, LOOSE)
        return (
            level.when(first[field] != second[field], DIFFERENT)
            .otherwise(UNKNOWN)
            .cast("string")
        )

    pattern = concat(
        compare_field(
            "name",
            allow_typos=True,
            loose_match=arrays_overlap(
                split(first["name"], " "), split(second["name"], " ")
            ),
        ),
        compare_field("email"),
        compare_field("phone"),
        compare_field(
            "address", allow_typos=True, loose_match=first["area"] == second["area"]
        ),
    )
    return pairs.select(first["customer_id"], second["customer_id"], pattern).toDF(
        "first", "second", "pattern"
    )


def _build_golden_records(linked_accounts: DataFrame) -> DataFrame:
    """Select the surviving values per person and field group by completeness, then frequency, then lowest account id."""
    field_groups = array(
        *(
            array(*(_null_if_empty(col(name)) for name in fields))
            for fields in SURVIVORSHIP_GROUPS
        )
    )
    versions = (
        linked_accounts.select(
            "person_id", "customer_id", posexplode(field_groups).alias("part", "values")
        )
        .groupBy("person_id", "part", "values")
        .agg(count("*").alias("accounts"), F.min("customer_id").alias("first_account"))
    )
    sort_key = struct(-size(array_compact("values")), -col("accounts"), "first_account")
    surviving_values = {
        name: min_by("values", when(col("part") == group_index, sort_key))[
            field_index
        ].alias(name)
        for group_index, fields in enumerate(SURVIVORSHIP_GROUPS)
        for field_index, name in enumerate(fields)
    }
    account_count = F.sum(when(col("part") == 0, col("accounts"))).alias(
        "account_count"
    )
    return versions.groupBy("person_id").agg(
        account_count, *(surviving_values[name] for name in ATTRIBUTES)
    )


def _null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))
