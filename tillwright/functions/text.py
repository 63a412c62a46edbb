"""Cleaning functions for headers, ids, names, addresses and phone numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    lit,
    lower,
    regexp_replace,
    replace,
    split,
    translate,
    trim,
    upper,
    when,
)

# Invalid customer data: name characters other than letters, whitespace, apostrophes and
# hyphens, and the two ways in which spreadsheets corrupt a phone number.
INVALID_NAME_CHAR_PATTERN = r"[^\p{L}\s'\-]"
PHONE_ERROR = "#ERROR!"
NEGATIVE_PHONE_PATTERN = r"\A-\d+\z"

_SEPARATORS_TO_UNDERSCORE = str.maketrans(" -", "__")


def snake_case(header: str) -> str:
    """The column name for a source header: ``Sub-Category`` becomes ``sub_category``."""
    return header.strip().lower().translate(_SEPARATORS_TO_UNDERSCORE)


def snake_case_of(header: Column) -> Column:
    """Apply the :func:`snake_case` conversion to the values of a column."""
    stripped = regexp_replace(header, r"(?U)\A\s+|\s+\z", "")
    return translate(lower(stripped), " -", "__")


def is_snake_case(name: str) -> bool:
    """Return whether a column name is lowercase and contains no spaces or hyphens."""
    return name == name.lower().translate(_SEPARATORS_TO_UNDERSCORE)


def is_blank(text: Column) -> Column:
    """Return whether a string is null or empty. The result is never null."""
    return text.isNull() | (text == "")


def normalize_key(key: Column) -> Column:
    """Trim surrounding spaces from a key and convert it to uppercase."""
    return upper(trim(key))


def flatten_lines(text: Column) -> Column:
    """Replace each line feed with a space. Carriage returns are preserved."""
    return replace(text, lit("\n"), lit(" "))


def extract_digits(text: Column) -> Column:
    """Remove all characters except the digits 0-9."""
    return regexp_replace(text, r"\D", "")


def clean_name(name: Column) -> Column:
    """Remove invalid characters, leading and trailing hyphens, and extra whitespace from a person's name.

    Hyphens are trimmed before whitespace, so ``7 -Ann`` becomes ``-Ann`` and fails the quality gate.
    """
    stripped = btrim(regexp_replace(name, INVALID_NAME_CHAR_PATTERN, ""), lit("-"))
    return array_join(array_remove(split(stripped, r"\s"), ""), " ")


def clean_phone(phone: Column) -> Column:
    """Replace corrupt phone numbers with null and leave other values unchanged."""
    return when((phone != PHONE_ERROR) & ~phone.rlike(NEGATIVE_PHONE_PATTERN), phone)
