"""Deterministic, content-based identifiers that are stable across reruns."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlake.functions.expressions import column


def uuid5(namespace: uuid.UUID, name: Column | str) -> Column:
    """Return the lowercase, hyphenated RFC 4122 UUIDv5 (SHA-1), or null if ``name`` is null."""
    digest = F.sha1(
        F.concat(F.unhex(F.lit(namespace.hex)), column(name).cast("binary"))
    )
    return F.concat(
        digest.substr(1, 8),
        F.lit("-"),
        digest.substr(9, 4),
        F.lit("-5"),
        digest.substr(14, 3),
        F.lit("-"),
        F.translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4),
        digest.substr(18, 3),
        F.lit("-"),
        digest.substr(21, 12),
    )
