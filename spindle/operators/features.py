"""Feature preparation: scaling, hashing splits, folds and global ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindle.session import checkpointed


def scaling_stats(df: DataFrame, columns: Sequence[str], population: bool = True) -> dict[str, tuple[float, float]]:
    """Mean and standard deviation of each column, from one aggregation."""
    sd = F.stddev_pop if population else F.stddev_samp
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"m_{c}"), sd(c).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in columns}


def standardized(c: str, stats: dict[str, tuple[float, float]]) -> Column:
    """(x - mean) / sd; 0 when the deviation is 0 or undefined."""
    mean, sd = stats[c]
    if mean is None or not sd:
        return F.when(F.col(c).isNotNull(), F.lit(0.0))
    return (F.col(c) - F.lit(mean)) / F.lit(sd)


def standardize(df: DataFrame, columns: Sequence[str], fit_on: DataFrame | None = None, population: bool = True,
                suffix: str = "") -> DataFrame:
    """Replace (or add, with ``suffix``) z-scores of columns, fitted on ``fit_on`` rows."""
    stats = scaling_stats(fit_on if fit_on is not None else df, columns, population)
    return df.withColumns({f"{c}{suffix}": standardized(c, stats) for c in columns})


#: Rows that one task sorts when a whole table is put in order.
RANGE_ROWS = 1_000_000


def range_count(rows: int) -> int:
    """Number of value ranges for a table of ``rows`` rows; two at least."""
    return max(2, -(-rows // RANGE_ROWS))


def range_splits(df: DataFrame, column: str, ranges: int) -> list[float]:
    """Boundaries that cut a column into about equally many rows, open at both ends."""
    cuts = df.approxQuantile(column, [i / ranges for i in range(1, ranges)], 0.1 / ranges)
    return [float("-inf"), *(sorted(set(map(float, cuts))) or [0.0]), float("inf")]


def global_positions(df: DataFrame, order: str, ties: Sequence[str] = (), position: str = "position") -> DataFrame:
    """0-based position of each row in ``order`` (ascending, equal values by the columns
    ``ties``), computed without a single-partition window.

    Rows are cut into value ranges by approximate quantiles (a bounded list of
    boundaries), counted per range, and each range adds the counts of the
    ranges before it (a table with one row per range) to its own row numbers.
    """
    splits = range_splits(df, order, range_count(df.count()))
    b = Bucketizer(splits=splits, inputCol="__ord", outputCol="__bucket")
    tagged = b.transform(df.withColumn("__ord", F.col(order).cast("double")))
    sizes = tagged.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.withColumn(
        "__offset", F.sum("__size").over(Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1))
    ).select("__bucket", F.coalesce("__offset", F.lit(0)).alias("__offset"))
    within = F.row_number().over(Window.partitionBy("__bucket").orderBy(order, *ties)) - 1
    out = tagged.join(offsets, "__bucket").withColumn(position, F.col("__offset") + within)
    return out.drop("__ord", "__bucket", "__offset")


def consecutive_folds(df: DataFrame, order: str, k: int, fold: str = "fold") -> DataFrame:
    """Cut rows in ``order`` into k consecutive folds of near-equal size, larger first."""
    n = df.count()
    q, r = divmod(n, k)
    pos = global_positions(df, order)
    big = r * (q + 1)
    f = F.when(F.col("position") < big, F.floor(F.col("position") / (q + 1))).otherwise(
        F.lit(r) + F.floor((F.col("position") - big) / max(q, 1))
    )
    return pos.withColumn(fold, f.cast("int")).drop("position")


def one_hot(df: DataFrame, columns: Sequence[str], drop_first: bool = True, limit: int = 10_000) -> DataFrame:
    """Indicator columns '<col>_<value>' in sorted value order, without the first level."""
    from spindle.operators.aggregate import distinct_values

    out = {}
    for c in columns:
        values = distinct_values(df, c, limit)
        for v in values[1:] if drop_first else values:
            out[f"{c}_{v}"] = (F.col(c) == F.lit(v)).cast("int")
    return df.withColumns(out)


def value_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Number the distinct non-null values of each column from 0 in order of code points.

    Returns ``column``, ``value`` (as text) and ``code``. Values are sorted in ranges and
    each range starts after the ones before it, so there may be any number of them.
    """
    listed = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns]))
    values = df.select(listed.alias("v")).select("v.*").where("value IS NOT NULL").distinct()
    ranged = checkpointed(values.repartitionByRange("column", "value").withColumn("__range", F.spark_partition_id()))
    before = Window.partitionBy("column").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("column", "__range").agg(F.count("*").alias("__n"))
    starts = starts.select("column", "__range", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    place = F.row_number().over(Window.partitionBy("column", "__range").orderBy("value")) - 1
    numbered = ranged.join(starts, ["column", "__range"])
    return numbered.select("column", "value", (F.col("__start") + place).cast("int").alias("code"))


def sparse_vector(size: int):
    """A function of two array columns, ascending positions and their values, that gives a sparse vector."""
    @F.udf(VectorUDT())
    def made(positions, values):
        return Vectors.sparse(size, positions, values)

    return made


def label_encode(df: DataFrame, columns: Sequence[str], codes: DataFrame | None = None) -> DataFrame:
    """Replace the values of ``columns`` by their codes, by default those of ``value_codes``.

    Null and values that ``codes`` lacks become null.
    """
    codes = value_codes(df, columns) if codes is None else codes
    out = df
    for c in columns:
        known = codes.where(F.col("column") == c).select(F.col("value").alias("__value"), F.col("code").alias("__code"))
        out = out.join(known, F.col(c).cast("string") == F.col("__value"), "left").withColumn(c, F.col("__code")).drop("__value", "__code")
    return out


def minmax_scale(df: DataFrame, column: str, lo: float = 0.0, hi: float = 1.0, name: str | None = None) -> DataFrame:
    """Linear rescale to [lo, hi]; a constant column gives lo."""
    b = df.agg(F.min(column).alias("a"), F.max(column).alias("b")).first()
    a, bmax = b["a"], b["b"]
    if a is None or a == bmax:
        expr = F.when(F.col(column).isNotNull(), F.lit(float(lo)))
    else:
        expr = F.lit(float(lo)) + (F.col(column) - F.lit(a)) * F.lit((hi - lo) / (bmax - a))
    return df.withColumn(name or column, expr)


def l2_normalize(columns: Sequence[str]) -> list[Column]:
    """Each row scaled to unit length over the columns; an all-zero row stays zero."""
    norm = F.sqrt(sum((F.coalesce(F.col(c), F.lit(0.0)) ** 2 for c in columns), F.lit(0.0)))
    return [F.when(norm > 0, F.col(c) / norm).otherwise(F.lit(0.0)).alias(c) for c in columns]


def label_binarize(df: DataFrame, column: str, prefix: str = "is_", limit: int = 10_000) -> DataFrame:
    """One 0/1 column per class in sorted order; a single column for two classes."""
    from spindle.operators.aggregate import distinct_values

    classes = distinct_values(df, column, limit)
    chosen = classes[1:] if len(classes) == 2 else classes
    return df.withColumns({f"{prefix}{c}": (F.col(column) == F.lit(c)).cast("int") for c in chosen})


def cube_to_pixels(df: DataFrame, row: str, spectra: str, labels: str) -> DataFrame:
    """Scan-line rows (row index, array of per-pixel spectra, array of labels) to one
    labelled spectrum per pixel, in row-major order: (row, col, spectrum, label)."""
    z = df.select(row, F.posexplode(F.arrays_zip(F.col(spectra).alias("s"), F.col(labels).alias("l"))).alias("col", "p"))
    return z.select(row, F.col("col").cast("int"), F.col("p.s").alias("spectrum"), F.col("p.l").alias("label"))


def flatten_samples(df: DataFrame, tensor: str, attributes: str, name: str, id_col: str = "id") -> DataFrame:
    """Flatten each sample's nested array (e.g. height x width x channel) and take one
    boolean attribute as a 0/1 label."""
    flat = F.col(tensor)
    dtype = df.schema[tensor].dataType
    while hasattr(dtype, "elementType") and hasattr(dtype.elementType, "elementType"):
        flat = F.flatten(flat)
        dtype = dtype.elementType
    return df.select(id_col, flat.alias("features"), F.col(f"{attributes}.{name}").cast("int").alias("label"))
