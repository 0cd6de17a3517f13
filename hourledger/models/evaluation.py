"""Model evaluation helpers: a deterministic train/test split and reproducible rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLDOUT_MODULUS = 5
TRAIN = "train"
TEST = "test"


def assign_split(id_col: str, label: Column, unlabelled_split: str) -> Column:
    """Assign ``train`` or ``test`` by a stable row id, or ``unlabelled_split`` for a null label."""
    is_held_out = F.col(id_col) % HOLDOUT_MODULUS == 0
    return (
        F.when(label.isNull(), unlabelled_split)
        .when(is_held_out, TEST)
        .otherwise(TRAIN)
    )


def round_estimate(estimate: Column, places: int) -> Column:
    """Round a model's output to remove floating-point noise that depends on summation order."""
    return F.rint(estimate * 10**places) / 10**places
