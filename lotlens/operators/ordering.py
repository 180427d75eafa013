"""Total orders over several columns, usable both as window orderings and as comparable structs.

Plant records are ordered by several keys with NULLs placed explicitly, and ``row_id`` last so
that no two records tie.  The same order is needed in two shapes: as window ``orderBy`` columns
and as a single struct that ``max`` can compare, which turns "latest row per group"
into an aggregation with map-side partial results instead of a window over the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Key:
    """One sort key: ascending with NULLs last, or ``nulls_high`` for the same meaning spelled
    "NULL counts as the highest value"."""

    name: str
    nullable: bool = True


def window_order(keys: Sequence[Key], descending: bool = False) -> list[Column]:
    """Window ordering: NULL is the highest value, so last ascending and first descending."""
    if descending:
        return [F.col(k.name).desc_nulls_first() for k in keys]
    return [F.col(k.name).asc_nulls_last() for k in keys]


def order_struct(keys: Sequence[Key]) -> Column:
    """A struct whose natural order equals ``window_order(keys)`` ascending.

    A nullable key contributes ``(is_null, value)``: non-NULL values sort first by value, then
    NULLs, which is "NULL highest" under ``max``.
    """
    parts: list[Column] = []
    for i, k in enumerate(keys):
        if k.nullable:
            parts.append(F.col(k.name).isNull().alias(f"n{i}"))
        parts.append(F.col(k.name).alias(f"v{i}"))
    return F.struct(*parts)


# Order of visits within a process: start, then the record's update time and the source's two
# extra sort keys, NULLs last, then row_id so that no two records tie.
VISIT_SEQUENCE = (
    Key("start_ts", nullable=False),
    Key("recency_key"),
    Key("order_key3"),
    Key("order_key4"),
    Key("row_id", nullable=False),
)

# Order that picks the latest visit of a step: update time with NULL highest, then row_id.
VISIT_RECENCY = (Key("recency_key"), Key("row_id", nullable=False))
