"""Column shaping, unions and joins with explicit name handling."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the named columns in the given order."""
    return df.select(*[F.col(n) for n in names])


def drop_columns_strict(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns; raise if one is absent (Spark's drop ignores unknown names)."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise KeyError(f"cannot drop absent columns: {missing}")
    return df.select(*[F.col(c) for c in df.columns if c not in set(names)])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns; names that are absent are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def move_column_first(df: DataFrame, name: str) -> DataFrame:
    """Put ``name`` first, the other columns after it in their order."""
    return df.select(F.col(name), *[F.col(c) for c in df.columns if c != name])


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Remove rows in which every value is null (NaN counts as missing)."""
    present = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() in ("double", "float"):
            present.append(c.isNotNull() & ~F.isnan(c))
        else:
            present.append(c.isNotNull())
    cond = present[0]
    for p in present[1:]:
        cond = cond | p
    return df.where(cond)


def join_with_suffixes(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner", suffixes=("_x", "_y")
) -> DataFrame:
    """Join on ``on``; other names present on both sides take the suffixes."""
    on = list(on)
    clash = (set(left.columns) & set(right.columns)) - set(on)
    lx = left.withColumnsRenamed({c: c + suffixes[0] for c in clash})
    ry = right.withColumnsRenamed({c: c + suffixes[1] for c in clash})
    return lx.join(ry, on, how)


def column_names(labels: Sequence[str], taken: Sequence[str] = ()) -> list[str]:
    """A snake-case column name for each label, no two alike.

    Signs between letters and digits of any script become ``_``; a label of
    signs alone is ``unnamed``.  A name already given, or in ``taken``, gets the
    next free number: ``cash``, ``cash_2``.
    """
    given = set(taken)
    names = []
    for label in labels:
        name = stem = "_".join(re.findall(r"[^\W_]+", label)).lower() or "unnamed"
        n = 1
        while name in given:
            n += 1
            name = f"{stem}_{n}"
        given.add(name)
        names.append(name)
    return names


def union_drifting(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name, filling absent columns with nulls.

    Columns keep the order in which they are first seen across the frames.
    """
    if not frames:
        raise ValueError("nothing to union")
    seen: list[str] = []
    for f in frames:
        seen += [c for c in f.columns if c not in seen]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.select(*seen)
