"""Column expressions used across jobs. All run inside the JVM (codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_mod(c: str | Column, modulus: int) -> Column:
    """md5 of the value's decimal text, read as a 128-bit number, modulo ``modulus``.

    The 32 hex digits are read as four 8-digit words w0..w3, and the residue is
    sum((w_i mod m) * (16^(8*(3-i)) mod m)) mod m, which is exact for any
    modulus below 2^31. The result depends only on the value, so splits and
    folds are stable across runs, partitionings and engines.
    """
    m = int(modulus)
    h = F.md5(col_of(c).cast("string"))
    total = F.lit(0).cast("long")
    for i in range(4):
        word = F.conv(F.substring(h, 8 * i + 1, 8), 16, 10).cast("long")
        total = total + (word % m) * F.lit(pow(16, 8 * (3 - i), m)).cast("long")
    return (total % m).cast("int")


def utc_day(epoch_seconds: str | Column) -> Column:
    """Calendar day (UTC) of an epoch-seconds value, independent of the session zone."""
    return F.date_from_unix_date(F.floor(col_of(epoch_seconds) / 86400).cast("int"))


def epoch_to_ntz(epoch_seconds: str | Column) -> Column:
    """Epoch seconds as a zone-less timestamp that reads as UTC wall time."""
    return F.timestamp_add("SECOND", col_of(epoch_seconds), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def utc_hour_start(epoch_seconds: str | Column) -> Column:
    """Start of the UTC hour containing an epoch-seconds value, as timestamp_ntz."""
    s = col_of(epoch_seconds)
    return epoch_to_ntz(s - F.pmod(s, F.lit(3600)))


def duration_minutes(start: str | Column, end: str | Column) -> Column:
    """Elapsed minutes between two timestamps; negative when end precedes start."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end)) / F.lit(60_000_000.0)


def to_cents(c: str | Column) -> Column:
    """Money as decimal(18,2), so sums are exact and independent of row order."""
    return col_of(c).cast("decimal(18,2)")


def safe_ratio(num: str | Column, den: str | Column, scale: int = 5) -> Column:
    """num / den rounded half-to-even; null when den is 0 or null."""
    return F.bround(F.try_divide(col_of(num), col_of(den)), scale)


def closed_higher(open_: str | Column, close: str | Column) -> Column:
    """1 when the session closed above its open; ties and nulls give 0."""
    return F.when(col_of(close) > col_of(open_), 1).otherwise(0).cast("int")


def repair_coordinate(c: str | Column, int_digits: int = 2) -> Column:
    """Coordinate text to double.

    Trimmed; null or the marker 'NULL' (any case) gives null; an all-digit text
    lost its decimal point and gets one after ``int_digits`` digits
    ('410422' -> 41.0422); anything else is cast, null when it does not parse.
    """
    t = F.trim(col_of(c))
    fixed = F.when(
        t.rlike(r"^[0-9]+$"),
        F.regexp_replace(t, rf"^([0-9]{{{int_digits}}})", "$1."),
    ).otherwise(t)
    return F.when(t.isNull() | (F.upper(t) == "NULL"), F.lit(None).cast("double")).otherwise(
        fixed.try_cast("double")
    )


def parse_grouped_number(c: str | Column, sep: str = ".") -> Column:
    """Text with a thousands separator ('26.879') to a whole number (26879)."""
    return F.replace(F.trim(col_of(c)), F.lit(sep), F.lit("")).try_cast("long")


def normalise_code(c: str | Column) -> Column:
    """Trim and upper-case a code such as a rail line."""
    return F.upper(F.trim(col_of(c)))


def is_ascii(c: str | Column) -> Column:
    """True when every code point of the text is in 0..127."""
    return ~col_of(c).rlike(r"[^\x00-\x7F]")


def split_route(c: str | Column, sep: str = "-") -> Column:
    """Route text 'A - B - C' to its stops, spaces removed."""
    return F.split(F.regexp_replace(col_of(c), r"\s+", ""), sep)


def parse_date(c: str | Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Text date in a given pattern (e.g. 'dd/MM/yyyy'); null when it does not parse."""
    return F.try_to_date(col_of(c), fmt)


def row_sum(columns) -> Column:
    """Sum across columns, nulls counted as 0."""
    total = F.lit(0)
    for c in columns:
        total = total + F.coalesce(col_of(c), F.lit(0))
    return total


def text_lengths(c: str | Column) -> Column:
    """struct(chars, words, spaces_plus_one) of a text."""
    t = col_of(c)
    words = F.size(F.filter(F.split(F.trim(t), r"\s+"), lambda w: w != ""))
    return F.struct(
        F.length(t).alias("chars"), words.alias("words"),
        (F.length(t) - F.length(F.regexp_replace(t, " ", "")) + 1).alias("spaces_plus_one"),
    )
