"""Run identifiers.

A run ID is a name-based UUID (version 5, RFC 4122) of the submission ID under a
namespace UUID drawn once per job on the driver. Every task that recomputes a
row, after an executor loss for instance, derives the same ID, while each new
job still hands out new IDs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F


def new_namespace() -> str:
    """A fresh random namespace for one job."""
    return str(uuid.uuid4())


def run_id(namespace: str, key: Column) -> Column:
    """uuid5(namespace, str(key)) computed as a native expression."""
    ns_hex = uuid.UUID(namespace).hex
    digest = F.sha1(F.concat(F.unhex(F.lit(ns_hex)), F.encode(key.cast("string"), "UTF-8")))
    variant = F.lower(F.hex(F.conv(digest.substr(17, 1), 16, 10).cast("int").bitwiseAND(3).bitwiseOR(8)))
    return F.concat(
        digest.substr(1, 8), F.lit("-"),
        digest.substr(9, 4), F.lit("-5"),
        digest.substr(14, 3), F.lit("-"),
        variant, digest.substr(18, 3), F.lit("-"),
        digest.substr(21, 12),
    )
