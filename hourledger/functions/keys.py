"""Business keys: source ids stored as strings in the destination, where users can mistype them.

The sync matches keys by exact string equality. The lenient normalizers here are for audits only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ID_PATTERN = r"0|-?[1-9][0-9]{0,18}"


def id_to_key(source_id: Column | str) -> Column:
    """Cast a source id to its string key. Never cast the other way: '007' must not match 7."""
    source_id = F.col(source_id) if isinstance(source_id, str) else source_id
    return source_id.cast("string")


def numeric_key_to_string(key: Column) -> Column:
    """Convert a key stored in a numeric field to a string, so that 7.0 becomes '7'."""
    long_key = key.try_cast("long")
    return F.when(long_key == key, id_to_key(long_key)).otherwise(id_to_key(key))


def is_canonical_id(key: Column) -> Column:
    """Return whether the key is the canonical decimal string of a signed 64-bit integer."""
    return key.rlike(rf"\A(?:{_ID_PATTERN})\z") & key.try_cast("long").isNotNull()


def normalize_key(key: Column) -> Column:
    """Strip surrounding spaces, leading zeros and a trailing '.0'; null if the key is not an id."""
    return F.nullif(
        F.regexp_extract(key, rf"\A *0*({_ID_PATTERN})(?:\.0)? *\z", 1), F.lit("")
    )


def normalize_key_digits(key: Column) -> Column:
    """Like ``normalize_key``, but for unsigned digits of any length; null if all are zeros."""
    return F.nullif(
        F.regexp_extract(key, r"\A *0*([1-9][0-9]*)(?:\.0)? *\z", 1), F.lit("")
    )


def link_list(record_id: Column | str) -> Column:
    """Wrap a record id in an array, the record store's link format; ``[null]`` if unresolved."""
    return F.array(record_id)


def new_record_id(entity_name: str, key: Column, scan_pos: Column) -> Column:
    """Generate a deterministic id for a new table record.

    A retried task derives the same id. The hash includes the scan position, so a key that is
    recreated after a user hid its record gets a different id.
    """
    digest = F.sha2(
        F.concat_ws(":", F.lit(entity_name), key, scan_pos.cast("string")), 256
    )
    return F.concat(F.lit("rec"), F.substring(digest, 1, 28))
