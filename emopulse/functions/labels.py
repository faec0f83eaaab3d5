"""Label taxonomy expressions: fine-to-coarse remapping, names, multi-hot targets.

The taxonomy is a small fixed reference table (44 fine labels, 8 classes); it
is inlined into the plan as a literal map so every lookup stays inside
whole-stage code generation, with no join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..runtime import bounded_rows

MAX_TAXONOMY_ROWS = 10_000


def literal_map(pairs: Mapping, key_type: str, value_type: str) -> Column:
    """A literal ``map<key_type, value_type>``; an empty mapping gives an empty map."""
    if not pairs:
        return F.create_map().cast(f"map<{key_type},{value_type}>")
    items = []
    for k, v in pairs.items():
        items += [F.lit(k).cast(key_type), F.lit(v).cast(value_type)]
    return F.create_map(*items)


def fine_to_coarse(fine_labels: DataFrame) -> dict[int, int | None]:
    rows = bounded_rows(fine_labels.select("fine_id", "coarse_id"), MAX_TAXONOMY_ROWS, "fine_labels")
    return {r.fine_id: r.coarse_id for r in rows}


def fine_names(fine_labels: DataFrame) -> dict[int, str]:
    rows = bounded_rows(fine_labels.select("fine_id", "fine_name"), MAX_TAXONOMY_ROWS, "fine_labels")
    return {r.fine_id: r.fine_name for r in rows}


def class_names(emotion_classes: DataFrame, column: str = "class_name") -> dict[int, str]:
    return class_name_maps(emotion_classes, (column,))[0]


def class_name_maps(emotion_classes: DataFrame, columns: tuple[str, ...]) -> list[dict[int, str]]:
    """One ``class_id -> name`` map per column, from a single bounded read."""
    rows = bounded_rows(emotion_classes.select("class_id", *columns), MAX_TAXONOMY_ROWS, "emotion_classes")
    return [{r.class_id: r[c] for r in rows} for c in columns]


def coarse_classes(labels: Column, mapping: Mapping[int, int | None]) -> Column:
    """Distinct coarse class ids, ascending, of a fine label list.

    Ids mapped to -1 (no emotion), to null (unmapped) or absent from the map
    are left out.  A null list gives null.
    """
    m = literal_map(mapping, "int", "int")
    mapped = F.transform(labels, lambda x: F.try_element_at(m, x))
    kept = F.filter(mapped, lambda c: c.isNotNull() & (c >= 0))
    return F.array_sort(F.array_distinct(kept))


def decode(ids: Column, names: Mapping[int, str]) -> Column:
    """Names of ``ids`` in order; an unknown id gives a null element."""
    m = literal_map(names, "int", "string")
    return F.transform(ids, lambda x: F.try_element_at(m, x))


def multi_hot(ids: Column, n: int = 8) -> Column:
    """``array<float>`` of length ``n``: 1.0 where the id is present, else 0.0."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)),
        lambda c: F.when(F.array_contains(ids, c), F.lit(1.0)).otherwise(F.lit(0.0)).cast("float"),
    )


def list_length(labels: Column) -> Column:
    """Number of elements, repeats counted; a null list counts as empty."""
    return F.size(F.coalesce(labels, F.array().cast("array<int>")))
