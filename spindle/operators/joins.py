"""Join operators.

Small dimensions are broadcast by the planner itself: static statistics of a
small file, or adaptive execution measuring the shuffled side at run time,
turn a sort-merge join into a broadcast join only when the side is below
``spark.sql.autoBroadcastJoinThreshold``. Beyond it the join stays a shuffle
join, so nothing here can broadcast an input of unchecked size.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_roles(
    df: DataFrame,
    dim: DataFrame,
    dim_key: str,
    roles: Mapping[str, str],
    columns: Mapping[str, str],
) -> DataFrame:
    """Left-join one dimension once per role (e.g. pickup and dropoff zone).

    ``roles`` maps an output prefix to the foreign-key column of ``df``;
    ``columns`` maps dimension columns to output suffixes. Unmatched keys give
    nulls, and rows are never dropped or multiplied when the key is unique.
    """
    out = df
    for prefix, fk in roles.items():
        proj = dim.select(
            F.col(dim_key).alias(f"__{prefix}_key"),
            *[F.col(src).alias(f"{prefix}_{suffix}") for src, suffix in columns.items()],
        )
        out = out.join(proj, out[fk] == proj[f"__{prefix}_key"], "left").drop(f"__{prefix}_key")
    return out
