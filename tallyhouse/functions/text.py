"""String expressions for data cleaning and feature preparation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import as_column


def first_word(text: Column | str) -> Column:
    """Return the lowercased text before the first space, or an empty string if the text starts with a space."""
    return F.lower(F.substring_index(text, " ", 1))


def map_values(value: Column | str, mapping: Mapping) -> Column:
    """Look up a value in a literal mapping. Unmapped values become null."""
    lookup = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(lookup, as_column(value))


def has_digit(text: Column | str) -> Column:
    """Return true if the text contains an ASCII digit."""
    return as_column(text).rlike("[0-9]")


def blank_if_no_digits(text: Column | str) -> Column:
    """Replace text that contains no digits with an empty string."""
    return F.when(~has_digit(text), "").otherwise(as_column(text))
