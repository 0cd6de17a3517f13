"""Column expressions for checking and normalizing user-entered names."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(name: Column) -> Column:
    """Return whether a name is null, empty or only spaces."""
    return name.isNull() | (F.trim(name) == "")


def normalize_name(name: Column) -> Column:
    """Lowercase ASCII letters, trim and collapse repeated spaces; null if the name is blank."""
    lowercased = F.translate(name, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(~is_blank(name), F.regexp_replace(F.trim(lowercased), " {2,}", " "))
