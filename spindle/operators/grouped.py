"""Per-group pandas work without a pandas frame per group.

``apply_sorted_groups`` hash-partitions rows by a key, sorts each partition
by it, and streams Arrow batches through one Python function call per
partition; groups are cut out of each batch by key boundaries (a group that
spans two batches is carried over). This keeps ``groupBy().applyInPandas``
semantics - each call of ``fn`` sees one whole group - while avoiding its
per-group conversion cost, which dominates when groups are small and many.
Every group must fit in a task's memory; the partition count follows
``spark.sql.shuffle.partitions`` so it grows with the cluster.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def apply_sorted_groups(df: DataFrame, key: str, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartition(n, key).sortWithinPartitions(key)

    def groups(pdf: pd.DataFrame):
        keys = pdf[key].to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        starts = np.concatenate([[0], cuts])
        ends = np.concatenate([cuts, [len(pdf)]])
        for a, b in zip(starts, ends):
            yield pdf.iloc[a:b].reset_index(drop=True)

    def run(batches):
        carry = None
        for pdf in batches:
            if carry is not None and len(carry):
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            keys = pdf[key].to_numpy()
            cut = int(np.flatnonzero(keys != keys[-1])[-1] + 1) if (keys != keys[-1]).any() else 0
            done, carry = pdf.iloc[:cut], pdf.iloc[cut:].reset_index(drop=True)
            if len(done):
                outs = [fn(g) for g in groups(done.reset_index(drop=True))]
                if outs:
                    yield pd.concat(outs, ignore_index=True)
        if carry is not None and len(carry):
            yield pd.concat([fn(g) for g in groups(carry)], ignore_index=True)

    return ordered.mapInPandas(run, schema)
