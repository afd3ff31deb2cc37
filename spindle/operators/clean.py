"""Projection, filtering and cleaning operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def resolve_columns(df: DataFrame, candidates: Mapping[str, Sequence[str]]) -> DataFrame:
    """Give a canonical name to the first candidate column that exists.

    Sibling datasets name the same field differently (``tpep_pickup_datetime``
    vs ``lpep_pickup_datetime``); this looks the names up in the schema, so no
    analysis error is needed to find the right one.
    """
    present = set(df.columns)
    renames = {}
    for canonical, names in candidates.items():
        found = next((n for n in names if n in present), None)
        if found is None:
            raise ValueError(f"none of {list(names)} found for {canonical!r}; columns: {df.columns}")
        renames[found] = canonical
    return df.withColumnsRenamed(renames)


def conform_schema(df: DataFrame, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """Order columns as given, add absent ones as typed nulls, drop extras."""
    present = set(df.columns)
    cols = [
        (F.col(name).cast(dtype) if name in present else F.lit(None).cast(dtype)).alias(name)
        for name, dtype in fields
    ]
    return df.select(*cols)


def recode_values(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Map listed values to replacements; unlisted values pass through."""
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for old, new in mapping.items():
        expr = (F.when(col == old, F.lit(new)) if expr is None else expr.when(col == old, F.lit(new)))
    return col if expr is None else expr.otherwise(col)


def iqr_bounds(df: DataFrame, column: str, k: float = 1.5) -> tuple[float | None, float | None]:
    """Tukey fences from exact quartiles (linear interpolation between order statistics).

    ``percentile`` aggregates partially per partition (a count per distinct
    value), so memory follows the number of distinct values, not rows.
    """
    q = df.agg(F.percentile(F.col(column), [0.25, 0.75]).alias("q")).first()["q"]
    if q is None or q[0] is None:
        return None, None
    q1, q3 = q
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr


def iqr_filter(df: DataFrame, columns: Sequence[str], k: float = 1.5, sequential: bool = True) -> DataFrame:
    """Drop rows strictly outside [Q1 - k*IQR, Q3 + k*IQR]; nulls stay.

    With ``sequential`` the quartiles of each column are computed on the rows
    kept after the previous columns; otherwise all fences come from the input.
    """
    base = df
    out = df
    for column in columns:
        lo, hi = iqr_bounds(out if sequential else base, column, k)
        if lo is None:
            continue
        c = F.col(column)
        out = out.where(c.isNull() | c.between(F.lit(lo), F.lit(hi)))
    return out


def select_columns(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
                   dtypes: Sequence[str] | None = None) -> DataFrame:
    """Keep listed columns (or those of the listed types), then drop listed ones."""
    cols = list(keep) if keep is not None else list(df.columns)
    if dtypes is not None:
        wanted = set(dtypes)
        cols = [c for c in cols if df.schema[c].dataType.simpleString() in wanted]
    return df.select(*[c for c in cols if c not in set(drop)])


def _snake(name: str) -> str:
    import re

    s = re.sub(r"[^0-9A-Za-z]+", "_", name)
    s = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", s)
    return s.strip("_").lower()


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | None = None, style: str | None = None) -> DataFrame:
    """Rename by a mapping, or every column to 'upper' or 'snake' case."""
    if mapping:
        return df.withColumnsRenamed(dict(mapping))
    if style == "upper":
        return df.withColumnsRenamed({c: c.upper() for c in df.columns})
    if style == "snake":
        return df.withColumnsRenamed({c: _snake(c) for c in df.columns})
    return df


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None, min_non_null: int | None = None) -> DataFrame:
    """Drop rows with a null (in ``subset``), or with fewer than ``min_non_null`` values."""
    if min_non_null is not None:
        return df.na.drop(thresh=min_non_null, subset=list(subset) if subset else None)
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def fill_missing(df: DataFrame, columns: Sequence[str], value, sentinels: Sequence[str] = ()) -> DataFrame:
    """Replace nulls and marker values (such as '?' or '') with a constant."""
    out = {}
    for c in columns:
        col = F.col(c)
        for s in sentinels:
            col = F.when(col == F.lit(s), F.lit(None)).otherwise(col)
        out[c] = F.coalesce(col, F.lit(value))
    return df.withColumns(out)


def drop_marked_rows(df: DataFrame, columns: Sequence[str], marker: str) -> DataFrame:
    """Drop rows whose listed columns contain a marker substring; true nulls stay."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.coalesce(F.col(c).contains(marker), F.lit(False))
    return df.where(~cond)


def label_by_membership(c: str | Column, members: Sequence, yes, no) -> Column:
    """``yes`` for values in the list, ``no`` otherwise."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isin(list(members)), F.lit(yes)).otherwise(F.lit(no))


def clip_to_valid_span(df: DataFrame, key: str, time: str, anchor: str) -> DataFrame:
    """Limit every series to the first..last period in which ``anchor`` is non-null."""
    span = df.where(F.col(anchor).isNotNull()).groupBy(key).agg(F.min(time).alias("__lo"), F.max(time).alias("__hi"))
    return df.join(span, key).where(F.col(time).between(F.col("__lo"), F.col("__hi"))).drop("__lo", "__hi")


def sample_holdout(df: DataFrame, id_col: str, modulus: int = 20, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """A seeded 1/modulus sample (md5 of seed and id) and its complement."""
    from spindle.functions.columns import hash_mod

    held = hash_mod(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), modulus) == 0
    return df.where(held), df.where(~held)
