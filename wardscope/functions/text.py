"""Text items and ordered text lists for report columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def labelled_item(title: str | Column, code: str | Column) -> Column:
    """``'TITLE (CODE)'``, the form in which diagnoses are listed."""
    return F.concat(F.col(title) if isinstance(title, str) else title, F.lit(" ("),
                    F.col(code) if isinstance(code, str) else code, F.lit(")"))


def ward_item(ward: str | Column, unit: str | Column) -> Column:
    """``'WARD (UNIT)'``, or ``'WARD '`` with a trailing space when the unit is null."""
    ward = F.col(ward) if isinstance(ward, str) else ward
    unit = F.col(unit) if isinstance(unit, str) else unit
    return F.concat(ward.cast("string"), F.lit(" "),
                    F.coalesce(F.concat(F.lit("("), unit, F.lit(")")), F.lit("")))


def nulls_last(col: str | Column) -> list[Column]:
    """Sort keys that put nulls after every value, ascending."""
    col = F.col(col) if isinstance(col, str) else col
    return [col.isNull(), col]


def ordered_list(item: Column, order: Sequence[Column], sep: str) -> Column:
    """Aggregate: the group's non-null items joined by ``sep`` in ``order``.

    Repeated items are kept.  Ties on ``order`` are broken by the item text, so
    the result does not depend on partitioning.  The list of one group is the
    result itself, so it is gathered in one task; callers group by an entity
    (an admission or a stay), never by a value that can hold a share of the data.
    """
    keyed = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(order)], item.alias("item"))
    collected = F.sort_array(F.collect_list(F.when(item.isNotNull(), keyed)))
    return F.array_join(F.transform(collected, lambda s: s["item"]), sep)


def sorted_distinct_list(item: Column, sep: str) -> Column:
    """Aggregate: distinct non-null texts in ascending byte order joined by ``sep``."""
    return F.array_join(F.sort_array(F.collect_set(item)), sep)
