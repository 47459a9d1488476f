"""Expressions over logit vectors: arg-max label and cross-entropy loss."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def predicted_label(logits) -> Column:
    """0-based index of the largest logit; the first maximum wins."""
    z = F.col(logits) if isinstance(logits, str) else logits
    return (F.array_position(z, F.array_max(z)) - 1).cast("int")


def cross_entropy(logits, label) -> Column:
    """``log(sum_j exp(z_j)) - z_label`` computed in double without overflow.

    The maximum is subtracted before exponentiating, so logits near 1000 stay
    finite; a label outside the vector gives null.
    """
    z = (F.col(logits) if isinstance(logits, str) else logits).cast("array<double>")
    y = F.col(label) if isinstance(label, str) else label
    m = F.array_max(z)
    total = F.aggregate(z, F.lit(0.0), lambda acc, x: acc + F.exp(x - m))
    return m + F.log(total) - F.get(z, y)
