"""Pick one row per key: the greatest by an ordering, NULL lowest.

Written as a grouped ``max`` over a struct of (ordering..., payload...) rather
than a ``row_number`` window. The aggregate runs a partial step before the
shuffle, so a key that holds a third of all rows is reduced on every map task
instead of being sent whole to one task, as a window would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PICK = "_picked"


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row greatest in ``order`` (then in the payload).

    NULLs compare lowest in every ordering field. ``columns`` lists the output
    columns (default: all of ``df``), keys first as in ``df``.
    """
    columns = list(columns or df.columns)
    payload = [c for c in columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in payload])
    picked = df.groupBy(*keys).agg(F.max(packed).alias(_PICK))
    fields = {c: F.col(f"{_PICK}.{c}") for c in payload}
    fields.update({c: F.col(f"{_PICK}._o{i}") for i, c in enumerate(order)})
    return picked.select(*[F.col(c) if c in keys else fields[c].alias(c) for c in columns])


def first_seen(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per key, the smallest ``order`` tuple as a struct column ``first_seen``."""
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)])
    return df.groupBy(*keys).agg(F.min(packed).alias("first_seen"))
