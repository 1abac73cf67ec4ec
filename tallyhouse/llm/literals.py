"""Bounded-size lookup tables embedded as query plan literals, for use inside higher-order functions."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import nested_literal


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``. Spark does not eliminate common subexpressions in lambdas.

    Aggregating an empty array passes the initial value straight to the finish function, without allocating an array.
    """
    return F.aggregate(
        F.array().cast("array<int>"),
        value,
        lambda acc, _: acc,
        lambda bound: body(bound),
    )


@dataclass(frozen=True)
class LiteralMap:
    """A literal map with string keys, split into hash buckets because Spark map lookups are linear scans."""

    buckets: Column
    size: int

    @classmethod
    def of(cls, entries: Mapping[str, Any], value_type: str) -> LiteralMap:
        """Build a map from ``entries``, whose values have the Spark type ``value_type``."""
        buckets = [{} for _ in range(1 << (len(entries) // 2).bit_length())]
        for key, value in entries.items():
            buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
        return cls(
            nested_literal(buckets, f"array<map<string, {value_type}>>"), len(buckets)
        )

    def get(self, key: Column) -> Column:
        """Look up a string or binary key, returning null if it is missing."""
        bucket = F.crc32(key.cast("binary")).bitwiseAND(self.size - 1)
        return self.buckets[bucket][key.cast("string")]

    def shared(self, body: Callable[[LiteralMap], Column]) -> Column:
        """Bind the map once so that all lookups in ``body`` share a single copy in the query plan."""
        return let(self.buckets, lambda buckets: body(replace(self, buckets=buckets)))
