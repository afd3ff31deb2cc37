"""Text operators built from JVM string and array functions.

Texts stay whole: sentences and tokens come from regular expressions over
the full text, and per-token work uses higher-order array functions, so no
row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

LETTER_RUNS = r"\p{L}+"
WORD_RUNS = r"[\p{L}\p{N}]{2,}"
#: White space of any script.
WHITE_SPACE = r"(?U)\s+"
# A sentence ends after '.', '!' or '?' followed by white space or the end of the text.
SENTENCE_PIECES = r"(?s).*?[.!?](?=\s|\z)|.+"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: str | Column, pattern: str = WORD_RUNS) -> Column:
    """Ordered lower-case tokens: every match of ``pattern``, repeats kept."""
    found = F.regexp_extract_all(F.coalesce(_c(text), F.lit("")), F.lit(pattern), 0)
    return F.transform(found, lambda t: F.lower(t))


def sentences(text: str | Column) -> Column:
    """Sentences in text order, trimmed, empty pieces dropped."""
    pieces = F.regexp_extract_all(F.coalesce(_c(text), F.lit("")), F.lit(SENTENCE_PIECES), 0)
    return F.filter(F.transform(pieces, lambda s: F.regexp_replace(s, r"^\s+|\s+$", "")), lambda s: s != "")


def letters_only(text: str | Column) -> Column:
    """Every character outside A-Z and a-z becomes one space (runs kept), then lower case."""
    return F.lower(F.regexp_replace(_c(text), r"[^A-Za-z]", " "))


def without_punctuation(text: str | Column) -> Column:
    """Lower case, without any character but letters, digits, underscores and white space;
    what stood around a removed character joins ("it's" becomes "its")."""
    return F.regexp_replace(F.lower(_c(text)), r"(?U)[^\p{L}\p{N}_\s]", "")


def without_stopwords(tokens_col: Column, stop: Iterable[str]) -> Column:
    """Drop listed words, keeping order and repeats."""
    stop_arr = F.array(*[F.lit(w) for w in sorted(set(stop))])
    return F.filter(tokens_col, lambda t: ~F.array_contains(stop_arr, t))


def lexicon_scores(tokens_col: Column, lexicon: Mapping[str, float]) -> Column:
    """Lexicon sentiment of a token list as struct(neg, neu, pos, compound).

    s sums the valences of lexicon tokens (repeats counted); compound =
    s / sqrt(s^2 + 15), 0 when s = 0. P and N sum positive and absolute
    negative valences, U counts other tokens; pos = P/(P+N+U), neg =
    N/(P+N+U), neu = U/(P+N+U), all 0 without tokens.
    """
    lex = F.create_map(*[x for k, v in sorted(lexicon.items()) for x in (F.lit(k), F.lit(float(v)))])
    zero = F.lit(0.0)
    start = F.struct(zero.alias("s"), zero.alias("p"), zero.alias("n"), zero.alias("u"))

    def step(acc: Column, t: Column) -> Column:
        v = F.try_element_at(lex, t)
        return F.struct(
            (acc["s"] + F.coalesce(v, zero)).alias("s"),
            (acc["p"] + F.when(v > 0, v).otherwise(zero)).alias("p"),
            (acc["n"] + F.when(v < 0, -v).otherwise(zero)).alias("n"),
            (acc["u"] + F.when(v.isNull(), F.lit(1.0)).otherwise(zero)).alias("u"),
        )

    acc = F.aggregate(tokens_col, start, step)
    s, p, n, u = acc["s"], acc["p"], acc["n"], acc["u"]
    total = p + n + u

    def share(part: Column) -> Column:
        return F.when(total > 0, part / total).otherwise(zero)

    compound = F.when(s == 0, zero).otherwise(s / F.sqrt(s * s + F.lit(15.0)))
    return F.struct(share(n).alias("neg"), share(u).alias("neu"), share(p).alias("pos"), compound.alias("compound"))
