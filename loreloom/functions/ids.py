"""Deterministic, content-based identifiers that are stable across reruns and task retries."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from loreloom.functions.core import ColumnOrName, let


def uuid5(name: ColumnOrName, namespace: uuid.UUID = uuid.NAMESPACE_URL) -> Column:
    """Generate a name-based UUID (RFC 4122, version 5)."""

    def format_uuid(digest: Column) -> Column:
        variant = F.translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
        groups = (
            digest.substr(1, 8),
            digest.substr(9, 4),
            digest.substr(14, 3),
            variant,
            digest.substr(18, 3),
        )
        return F.format_string("%s-%s-5%s-%s%s-%s", *groups, digest.substr(21, 12))

    return let(
        F.sha1(F.concat(F.lit(namespace.bytes), F.encode(name, "UTF-8"))), format_uuid
    )


def point_id(*key_parts: ColumnOrName) -> Column:
    """Generate a stored chunk's id: the UUIDv5 of its key parts joined by '::'."""
    return uuid5(F.concat_ws("::", *key_parts))


def fingerprint(*values: ColumnOrName) -> Column:
    """Compute a SHA-1 hash of the values for change detection."""
    return F.sha1(F.to_json(F.struct(*values)))
