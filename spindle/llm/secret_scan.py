"""Secret scanning with a trigram inverted index, in DataFrame functions only.

Each rule's regular expression is read for strings that every match must contain;
their trigrams form a Boolean query. The index holds postings (trigram, document)
for the trigrams that some query needs. Intersected postings give the candidates
of each rule, and only those are searched with the expression itself. Rules whose
matches need no trigram are searched in every document.
"""

from __future__ import annotations

from itertools import product
from re import _constants as codes  # node names of parsed expressions
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: name -> (expression, group whose length counts, least length), the basic kinds first.
BASE_RULES = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: From the first line of a private key to its last; of a key without a last line, all lines of base64.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
    r"(?:[^-]*+(?:-{1,4}(?!-)[^-]*+)*+-----END [A-Z ]{0,20}PRIVATE KEY-----|(?:(?:\s|\\[rn])*+[A-Za-z0-9+/=]{16,}+)++)?"
)
MORE_RULES = {
    "private_key": (PRIVATE_KEY, 0, 1),
    "github": (r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 1),
    "slack": (r"xox[abprs]-[A-Za-z0-9-]{10,}", 0, 1),
    "stripe": (r"sk_live_[A-Za-z0-9]{16,}", 0, 1),
    "google": (r"AIza[A-Za-z0-9_-]{35}", 0, 1),
    "web_token": (r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", 0, 1),
}
RULES = BASE_RULES | MORE_RULES
MANY = 32
SPAN = "array<struct<start:bigint,rank:int,kind:string,stop:bigint>>"


def _strings(node) -> tuple[set[str] | None, list[set[str]]]:
    """All strings that a parsed expression matches (None if too many to list), and
    sets of which each match contains one string."""
    exact: set[str] | None = {""}
    whole, needed = True, []
    for op, value in node:
        if op is codes.LITERAL:
            part, inner = {chr(value).lower()}, []
        elif op is codes.SUBPATTERN:
            part, inner = _strings(value[3])
        elif op is codes.BRANCH:
            found = [_strings(x)[0] for x in value[1]]
            part, inner = (None if None in found else set().union(*found)), []
        elif op is codes.MAX_REPEAT and value[1] == 1:
            part, inner = _strings(value[2])
            part, inner = (None if part is None else part | {""}) if value[0] == 0 else part, inner if value[0] else []
        elif op is codes.IN and all(o is codes.LITERAL for o, _ in value) and len(value) <= 8:
            part, inner = {chr(v).lower() for _, v in value}, []
        else:
            part, inner = None, []
        needed += inner
        if part is None or len(exact) * len(part) > MANY:
            needed.append(exact)
            exact, whole = (part or {""}), False
        else:
            exact = {a + b for a, b in product(exact, part)}
    return (exact, needed) if whole else (None, [*needed, exact])


def trigram_query(expression: str) -> list[list[list[str]]]:
    """The trigrams that a lower-cased match must contain: all groups; in a group
    one alternative; of an alternative every trigram. Empty if nothing is certain."""
    exact, needed = _strings(parser.parse(expression))
    groups = needed if exact is None else [exact]
    return [
        [sorted({s[i : i + 3] for i in range(len(s) - 2)}) for s in sorted(group)]
        for group in groups
        if min(map(len, group)) >= 3
    ]


def postings(docs: DataFrame, trigrams: list[str], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Inverted index: one row for each of ``trigrams`` that a document contains in any case."""
    lowered = docs.select(F.col(doc_id).alias("doc_id"), F.lower(F.col(text)).alias("low"))
    held = F.array_compact(F.array(*[F.when(F.col("low").contains(t), F.lit(t)) for t in trigrams]))
    return lowered.select("doc_id", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: dict, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``rules``, the names of the rules whose trigram query it meets."""
    queries = {name: trigram_query(rule[0]) for name, rule in rules.items()}
    terms = [
        (name, g, a, t, len(alternative), len(query))
        for name, query in queries.items() for g, group in enumerate(query)
        for a, alternative in enumerate(group) for t in alternative
    ]
    spark = docs.sparkSession
    if not terms:
        return docs.select(F.col(doc_id).alias("doc_id"), F.array().cast("array<string>").alias("rules")).limit(0)
    wanted = spark.createDataFrame(terms, "rule string, part int, choice int, trigram string, size int, parts int")
    index = postings(docs, sorted({t[3] for t in terms}), doc_id, text)
    met = (
        index.join(F.broadcast(wanted), "trigram")  # as many rows as the rules have trigrams
        .groupBy("doc_id", "rule", "part", "choice", "size", "parts").agg(F.count_distinct("trigram").alias("n"))
        .where("n = size")
        .groupBy("doc_id", "rule", "parts").agg(F.count_distinct("part").alias("n"))
        .where("n = parts")
    )
    return met.groupBy("doc_id").agg(F.collect_set("rule").alias("rules"))


def _spans(text: Column, kind: str, rank: int, rule: tuple) -> Column:
    """Spans of all matches of a rule: code points, end exclusive."""
    expression, group, least = rule
    pattern = F.lit(expression)
    parts = F.arrays_zip(
        F.split(text, expression, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(group)).alias("value"),
    )
    none = F.array().cast(SPAN)
    start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("found"))

    def add(state: Column, x: Column) -> Column:
        first = state["at"] + F.length(x["gap"])
        stop = first + F.length(x["match"])
        span = F.array(F.struct(first.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), stop.alias("stop")))
        return F.struct(
            F.coalesce(stop, first).cast("long").alias("at"),
            F.when(F.length(x["value"]) >= least, F.concat(state["found"], span.cast(SPAN))).otherwise(state["found"]).alias("found"),
        )

    return F.aggregate(parts, start, add, lambda s: s["found"])


def find_secrets(
    docs: DataFrame, rules: dict | None = None, doc_id: str = "doc_id", text: str = "text", into: str = "secrets"
) -> DataFrame:
    """``docs`` with the column ``into``: the spans (start, rank, kind, stop) of each row by start, then rule.

    Matches of one rule never overlap; those of different rules may. Null and empty
    texts have no spans. An existing column of that name is replaced.
    """
    rules = RULES if rules is None else rules
    columns = [c for c in docs.columns if c != into]
    found = candidates(docs, {n: r for n, r in rules.items() if trigram_query(r[0])}, doc_id, text)
    found = found.select(F.col("doc_id").alias("__id"), F.col("rules").alias("__rules"))
    joined = docs.select(*columns).join(found, docs[doc_id].eqNullSafe(F.col("__id")), "left")
    body, none = F.coalesce(F.col(text), F.lit("")), F.array().cast(SPAN)
    kinds = []
    for rank, (name, rule) in enumerate(rules.items()):
        due = F.array_contains("__rules", name) if trigram_query(rule[0]) else body.rlike(rule[0])
        kinds.append(F.when(due, _spans(body, name, rank, rule)).otherwise(none))
    return joined.select(*columns, F.array_sort(F.concat(*kinds)).alias(into))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")


def redact(docs: DataFrame, mask: str = "[secret]", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every found secret replaced by ``mask``; overlapping spans become one."""
    found = find_secrets(docs, None, doc_id, text, "__secrets")
    body = F.col(text)
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def cut(s: Column, span: Column) -> Column:
        gap = F.substr(body, (s["at"] + 1).cast("int"), F.greatest(span["start"] - s["at"], F.lit(0)).cast("int"))
        new = F.when(span["start"] >= s["at"], F.concat(s["out"], gap, F.lit(mask))).otherwise(s["out"])
        return F.struct(F.greatest(s["at"], span["stop"]).alias("at"), new.alias("out"))

    clean = F.aggregate("__secrets", start, cut, lambda s: F.concat(s["out"], F.substr(body, (s["at"] + 1).cast("int"))))
    return found.withColumn(text, F.when(F.size("__secrets") > 0, clean).otherwise(body)).select(*docs.columns)
