"""Format-preserving pseudonyms for personal data, in DataFrame functions only.

Validated numbers and dates are numbered within their format, permuted by a keyed
Feistel network and written back in the same format: card numbers keep a right
check digit, dates stay dates, separators stay in place. Equal values get equal
pseudonyms in every document, different values different ones, and the key's
holder can undo the permutation. The name part of an e-mail address has no fixed
format and becomes a keyed hash; its domain stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: Days in a block of dates; dates are permuted within their block from 1900-01-01 on.
DATE_BLOCK = (250, 292)
#: As many of the days after the 12th of their month, in 199 years.
LATE_BLOCK = (210, 210)
#: All days from 1950 to 2049, and those after the 12th, for years of two figures.
SHORT_BLOCK, SHORT_LATE_BLOCK = (75, 487), (125, 177)

MONTHS = "January February March April May June July August September October November December".split()
MONTH = "(?:" + "|".join(f"{m[:3]}(?:{m[3:]})?" if m[3:] else m for m in MONTHS) + ")"
#: Country codes of telephone numbers.
COUNTRY = "^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"

#: Each pattern starts only where a run starts, so matching takes linear time.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?![0-9]|\.[0-9])",
    "iso_date": r"(?<![0-9-])[1-9][0-9]{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])(?![0-9-])",
    "date": (
        r"(?<![0-9]|[0-9][./-])(?:(?:0?[1-9]|[12][0-9]|3[01])(?<mark>[./-])(?:0?[1-9]|[12][0-9]|3[01])\k<mark>[1-9][0-9]{3}"
        r"|(?:0[1-9]|[12][0-9]|3[01])(?<sign>[./-])(?:0[1-9]|[12][0-9]|3[01])\k<sign>[0-9]{2})(?![0-9]|[./-][0-9])"
    ),
    "named_date": (
        rf"(?<![0-9A-Za-z])(?:(?:0?[1-9]|[12][0-9]|3[01]) {MONTH},? [1-9][0-9]{{3}}|{MONTH} (?:0?[1-9]|[12][0-9]|3[01]),? [1-9][0-9]{{3}})(?![0-9])"
    ),
    "ssn": r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
    "phone": r"(?<![0-9])(?:\+?1[ .-]?)?\(?[0-9]{3}\)?[ .-]?[2-9][0-9]{2}[ .-]?[0-9]{4}(?![0-9])",
    "foreign_phone": r"(?<![0-9+])(?:\+|00(?=[1-9][0-9]{0,2}[ ./-]))[1-9][0-9]{0,2}(?:[ ./-]?\(0\))?(?:[ ./-]?\(?[0-9]\)?){6,12}(?![0-9])",
    # All groups in a row; a group that begins a date, an address or another number is none of them.
    "card": (
        r"(?<![0-9])[0-9](?:[0-9]|[ -](?![0-9]++[./][0-9]|[0-9]{1,4}-[0-9]{1,2}-[0-9]{2,4}(?![0-9-])|[0-9]{3}[ -][0-9]{3}[ -][0-9]{4}(?![0-9])"
        r"|[0-9]{1,2} [A-Z][a-z]{2})[0-9]){12,}+"
    ),
}


def permuted(rank: Column, left: Column | int, right: Column | int, key: Column | str) -> Column:
    """A keyed permutation of the numbers from 0 to ``left * right - 1``."""
    left, right = (F.lit(x).cast("long") if isinstance(x, int) else x for x in (left, right))
    key = F.lit(key) if isinstance(key, str) else key

    def turn(state: Column, i: Column) -> Column:
        even = i % 2 == 0
        from_ = F.when(even, state["r"]).otherwise(state["l"])
        mixed = F.sha2(F.concat_ws(":", key, i.cast("string"), from_.cast("string")), 256)
        add = F.conv(F.substring(mixed, 1, 12), 16, 10).cast("long")
        return F.struct(
            F.when(even, (state["l"] + add) % left).otherwise(state["l"]).alias("l"),
            F.when(even, state["r"]).otherwise((state["r"] + add) % right).alias("r"),
        )

    start = F.struct(F.call_function("div", rank, right).alias("l"), (rank % right).alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: s["l"] * right + s["r"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced by ``digits``, one by one."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def put(s: Column, char: Column) -> Column:
        is_digit = char.between("0", "9")
        return F.struct(
            F.concat(s["text"], F.when(is_digit, F.substr(digits, s["next"], F.lit(1))).otherwise(char)).alias("text"),
            (s["next"] + is_digit.cast("int")).alias("next"),
        )

    return F.aggregate(F.split(value, ""), start, put, lambda s: s["text"])


def _luhn_sum(digits: Column) -> Column:
    """Luhn sum of a number without its check digit."""

    def add(s: Column, char: Column) -> Column:
        twice = char.cast("int") * 2
        return F.struct(
            (s["sum"] + F.when(s["double"], twice - F.when(twice > 9, 9).otherwise(0)).otherwise(char.cast("int"))).alias("sum"),
            (~s["double"]).alias("double"),
        )

    start = F.struct(F.lit(0).alias("sum"), F.lit(True).alias("double"))
    return F.aggregate(F.filter(F.split(F.reverse(digits), ""), lambda c: c != ""), start, add, lambda s: s["sum"])


def _permuted_digits(digits: Column, key: Column | str) -> Column:
    """As many digits, up to 18, from a permutation of all numbers of that length."""
    size = F.length(digits)
    right = F.pow(F.lit(10.0), F.floor(size / 2)).cast("long")
    left = F.pow(F.lit(10.0), size - F.floor(size / 2)).cast("long")
    return F.lpad(permuted(digits.cast("long"), left, right, key).cast("string"), size, "0")


def _is_card(digits: Column) -> Column:
    size = F.length(digits)
    return size.between(13, 19) & ((_luhn_sum(F.substr(digits, F.lit(1), size - 1)) + F.substr(digits, size, F.lit(1)).cast("int")) % 10 == 0)


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    new = _permuted_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key + ":card")
    return _refill(value, F.concat(new, ((10 - _luhn_sum(new) % 10) % 10).cast("string")))


def _cards(value: Column, key: str) -> Column:
    """``new`` and ``n``: groups of digits with their card numbers replaced, and how many.

    If the whole isn't a card number, those made of some of its groups count: other
    numbers may stand before and behind. Such groups have three digits or more. Of two
    that overlap the longer one counts, then the first.
    """

    def some(groups: Column) -> Column:
        def longest(_: Column, i: Column) -> Column:
            def fits(n: Column) -> Column:
                part = F.slice(groups, i + 1, n)
                return (i + n <= F.size(groups)) & F.forall(part, lambda g: g.rlike("^[0-9]{3}")) & _is_card(_digits(F.array_join(part, "")))

            n = F.coalesce(F.get(F.filter(F.sequence(F.lit(6), F.lit(1)), fits), F.lit(0)), F.lit(0))
            return _let(n, lambda n: F.struct(n.alias("n"), F.length(_digits(F.array_join(F.slice(groups, i + 1, n), ""))).alias("digits")))

        def pick(found: Column) -> Column:
            def step(s: Column, i: Column) -> Column:
                here = F.get(found, i)
                longer = F.exists(F.slice(found, i + 2, F.greatest(here["n"] - 1, F.lit(0))), lambda x: x["digits"] > here["digits"])
                taken = (i >= s["next"]) & (here["n"] > 0) & ~longer
                new = F.struct(s["next"].alias("gap"), i.alias("at"), here["n"].alias("n"))
                return F.struct(
                    F.when(taken, i + here["n"]).otherwise(s["next"]).alias("next"),
                    F.when(taken, F.concat(s["picks"], F.array(new))).otherwise(s["picks"]).alias("picks"),
                )

            start = F.struct(F.lit(0).alias("next"), F.array().cast("array<struct<gap:int,at:int,n:int>>").alias("picks"))

            def joined(s: Column) -> Column:
                parts = F.transform(
                    s["picks"],
                    lambda p: F.concat(
                        F.array_join(F.slice(groups, p["gap"] + 1, p["at"] - p["gap"]), ""),
                        _card(F.array_join(F.slice(groups, p["at"] + 1, p["n"]), ""), key),
                    ),
                )
                rest = F.array_join(F.slice(groups, s["next"] + 1, F.size(groups)), "")
                return F.when(F.size(s["picks"]) > 0, F.struct(F.concat(F.array_join(parts, ""), rest).alias("new"), F.size(s["picks"]).alias("n")))

            return F.aggregate(F.sequence(F.lit(0), F.size(groups) - 1), start, step, joined)

        return _let(F.transform(groups, longest), pick)

    whole = F.struct(_card(value, key).alias("new"), F.lit(1).alias("n"))
    return F.when(_is_card(_digits(value)), whole).otherwise(_let(F.split(value, "(?<=[ -])"), some))


def _phone(value: Column, key: str) -> Column:
    digits = _digits(value)
    local = F.substring(digits, -10, 10)
    area, office, line = (F.substring(local, a, n).cast("long") for a, n in ((1, 3), (4, 3), (7, 4)))
    # Area codes below 200 aren't in use and stay below 200.
    low = area < 200
    first = F.when(low, 0).otherwise(200)
    new = permuted(
        ((area - first) * 800 + office - 200) * 10_000 + line, F.when(low, 160_000).otherwise(640_000).cast("long"), F.lit(10_000).cast("long"), key + ":phone"
    )
    fields = F.format_string("%03d%03d%04d", _div(new, 8_000_000) + first, _div(new, 10_000) % 800 + 200, new % 10_000)
    return _refill(value, F.concat(F.substr(digits, F.lit(1), F.length(digits) - 10), fields))


def _foreign_phone(value: Column, key: str) -> Column:
    """The country code and a "(0)" behind it stay."""
    digits = _digits(value)
    zeros = F.when(value.startswith("00"), 2).otherwise(0)
    country = F.regexp_extract(F.substr(digits, zeros + 1), COUNTRY, 0)
    kept = zeros + F.length(country) + value.rlike(r"^(?:\+|00)[0-9]{1,3}[ ./-]?\(0\)").cast("int")
    local = _permuted_digits(F.substr(digits, kept + 1), F.concat(F.lit(key + ":phone:"), country))
    return _refill(value, F.concat(F.substr(digits, F.lit(1), kept), local))


def _div(value: Column, by: int) -> Column:
    return F.call_function("div", value, F.lit(by).cast("long"))


def _ssn(value: Column, key: str) -> Column:
    area, group, serial = (F.substring(value, a, n).cast("long") for a, n in ((1, 3), (5, 2), (8, 4)))
    area = area - 1 - (area > 666).cast("long")
    new = permuted((area * 99 + group - 1) * 9_999 + serial - 1, 898 * 99, 9_999, key + ":ssn")
    first = _div(new, 99 * 9_999) + 1
    return F.format_string("%03d-%02d-%04d", first + (first >= 666).cast("long"), _div(new, 9_999) % 99 + 1, new % 9_999 + 1)


def _ip(value: Column, key: str) -> Column:
    rank = F.aggregate(F.split(value, r"\."), F.lit(0).cast("long"), lambda s, part: s * 256 + part.cast("long"))
    new = permuted(rank, 65_536, 65_536, key + ":ip")
    return F.format_string("%d.%d.%d.%d", *[_div(new, 256**i) % 256 for i in (3, 2, 1, 0)])


def _day(year: Column, month: Column, day: Column) -> Column:
    """Null unless the calendar has the day."""
    return F.try_to_timestamp(F.format_string("%04d-%02d-%02d", year, month, day), F.lit("yyyy-MM-dd")).cast("date")


def _moved(date: Column, key: str, first: int = 1900, block: tuple[int, int] = DATE_BLOCK) -> Column:
    """Another date from the same block of dates; blocks are counted from the year ``first``."""
    start = F.lit(f"{first}-01-01").cast("date")
    number = F.datediff(date, start).cast("long")
    place = F.pmod(number, F.lit(block[0] * block[1]).cast("long"))
    return F.date_add(start, (number - place + permuted(place, *block, key + ":date")).cast("int"))


def _moved_late(date: Column, key: str, first: int = 1900, block: tuple[int, int] = LATE_BLOCK) -> Column:
    """As ``_moved``, from and to days after the 12th of their month only."""
    start = F.lit(f"{first}-01-01").cast("date")

    def before(months: Column) -> Column:
        return F.datediff(F.add_months(start, months.cast("int")), start) - months * 12

    number = (before((F.year(date) - first) * 12 + F.month(date) - 1) + F.dayofmonth(date) - 13).cast("long")
    place = F.pmod(number, F.lit(block[0] * block[1]).cast("long"))

    def at(new: Column) -> Column:
        guess = F.floor(new / (146_097 / 4_800 - 12)) + 1
        months = guess - (before(guess) > new).cast("int") - (before(guess - 1) > new).cast("int")
        return F.date_add(F.add_months(start, months.cast("int")), (new - before(months) + 12).cast("int"))

    return _let(number - place + permuted(place, *block, key + ":late"), at)


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _iso_date(value: Column, key: str) -> Column:
    """Null unless the calendar has the day."""
    return F.date_format(_moved(F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).cast("date"), key), "yyyy-MM-dd")


def _date(value: Column, key: str) -> Column:
    """A date in figures, the day first or, where only that gives a date, the month.

    Dates with the month first become dates that can't be read with the day first, so
    the two orders never share a pseudonym. Years of two figures are 1950 to 2049.
    """
    one, two, last = (F.get(F.split(value, "[./-]"), F.lit(i)) for i in range(3))
    one, two, year = (x.try_cast("int") for x in (one, two, last))
    mark = F.regexp_extract(value, "[./-]", 0)
    padded = ~value.rlike("^[0-9][./-]|[./-][0-9][./-]")

    def written(date: Column, order: str, years: str) -> Column:
        day, month = (F.when(padded, F.date_format(date, x * 2)).otherwise(F.date_format(date, x)) for x in order)
        return F.concat(day, mark, month, mark, F.date_format(date, years))

    def either(year: Column, years: str, first: int, block: tuple[int, int], late: tuple[int, int]) -> Column:
        return F.coalesce(
            _let(_moved(_day(year, two, one), key, first, block), lambda d: written(d, "dM", years)),
            _let(_moved_late(_day(year, one, two), key, first, late), lambda d: written(d, "Md", years)),
        )

    century = F.when(year < 50, 2000).otherwise(1900)
    return F.when(F.length(last) == 2, either(year + century, "yy", 1950, SHORT_BLOCK, SHORT_LATE_BLOCK)).otherwise(
        either(year, "yyyy", 1900, DATE_BLOCK, LATE_BLOCK)
    )


def _named_date(value: Column, key: str) -> Column:
    """A date with the month's name, whole or short. Null unless the calendar has the day."""
    name, day = F.regexp_extract(value, "[A-Za-z]+", 0), F.regexp_extract(value, "[0-9]+", 0)
    month = F.array_position(F.array(*[F.lit(m[:3]) for m in MONTHS]), F.substring(name, 1, 3)).cast("int")
    comma = F.when(value.contains(","), ", ").otherwise(" ")

    def written(date: Column) -> Column:
        new_name = F.get(F.array(*map(F.lit, MONTHS)), F.month(date) - 1)
        new_name = F.when(F.length(name) == 3, F.substring(new_name, 1, 3)).otherwise(new_name)
        new_day = F.when(day.startswith("0"), F.date_format(date, "dd")).otherwise(F.date_format(date, "d"))
        by_day = value.rlike("^[0-9]")
        return F.concat(
            F.when(by_day, new_day).otherwise(new_name), F.lit(" "), F.when(by_day, new_name).otherwise(new_day), comma, F.date_format(date, "yyyy")
        )

    return _let(_moved(_day(F.substring(value, -4, 4).try_cast("int"), month, day.try_cast("int")), key), written)


def _email(value: Column, key: str) -> Column:
    name = F.sha2(F.concat(F.lit(key + ":email:"), F.lower(F.substring_index(value, "@", 1))), 256)
    return F.concat(F.translate(F.substring(name, 1, 12), "0123456789", "ghijklmnop"), F.lit("@"), F.substring_index(value, "@", -1))


REPLACE = {
    "email": _email, "ip": _ip, "iso_date": _iso_date, "date": _date, "named_date": _named_date, "ssn": _ssn, "phone": _phone,
    "foreign_phone": _foreign_phone,
}


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_replaced`` per row.

    Values that fail validation (a wrong check digit, 30 February) stay. Null texts
    stay null with count 0. An existing column ``n_replaced`` is replaced.
    """
    any_of = "|".join(f"(?:{p})" for p in PATTERNS.values())
    found = F.coalesce(F.regexp_extract_all(F.col(text), F.lit(any_of), F.lit(0)), F.array().cast("array<string>"))

    def replace(value: Column) -> Column:
        new = _cards(value, key)
        for kind, replacement in reversed(REPLACE.items()):
            one = F.struct(replacement(value, key).alias("new"), F.lit(1).alias("n"))
            new = F.when(value.rlike(f"^(?:{PATTERNS[kind]})$"), one).otherwise(new)
        return _let(new, lambda x: F.struct(value.alias("old"), x["new"].alias("new"), F.when(x["new"].isNotNull(), x["n"]).otherwise(0).alias("n")))

    columns = [c for c in docs.columns if c not in (text, "n_replaced")]
    marked = docs.select(*columns, F.col(text).alias("__text"), found.alias("__found"))
    marked = marked.select(*columns, "__text", F.when(F.size("__found") > 0, F.transform("__found", replace)).alias("__pairs"))
    joined = F.array_join(
        F.zip_with(
            F.split("__text", any_of, -1), "__pairs",
            lambda gap, pair: F.concat(gap, F.coalesce(pair["new"], pair["old"], F.lit(""))),
        ),
        "",
    )
    replaced = F.when(F.col("__pairs").isNull(), F.col("__text")).otherwise(joined).alias(text)
    count = F.aggregate("__pairs", F.lit(0), lambda n, p: n + p["n"])
    made = marked.select(*columns, replaced, F.when(F.col("__pairs").isNull(), 0).otherwise(count).alias("n_replaced"))
    return made.select(*[c for c in docs.columns if c != "n_replaced"], "n_replaced")
