"""Finding and masking personal data, with Spark's own functions only.

Strict patterns find e-mail addresses, IP addresses, card numbers and phone numbers whose format
alone proves them. Wide patterns then propose everything that might be one, such as a number after
"call" or an address with "(at)" in it. Boosted trees judge these candidates by their format and
the words before them, and those above their kind's threshold are added.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchflow.llm import boosting
from pitchflow.session import read_table

KINDS = ("email", "ip", "card", "phone")

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"

# Quantifiers are possessive where nothing could be given back, so that very long runs of digits
# or letters take neither deep recursion nor repeated scans.
_LOCAL = "[A-Za-z0-9._%+-]"
STRICT = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must contain for a strict match.
HINT = {"email": "@", "ip": "[0-9][.][0-9]", "card": "[0-9][ -]?[0-9]", "phone": "[+][0-9]"}

#: Patterns that propose candidates, and what a text must contain for one.
WIDE = {
    "email": (r"(?i)(?<![\w.-])[\w.-]{1,64}+ ?[(\[] ?at ?[)\]] ?[\w-]{1,64}+(?: ?(?:\.|[(\[] ?dot ?[)\]]) ?[\w-]{1,64}+){1,5}", r"(?i)[(\[] ?at ?[)\]]"),
    "ip": (
        r"(?i)(?<![\w:])(?:(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}|(?=[0-9a-f:]*[0-9])(?:[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){0,6})?::(?:[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){0,6})?)(?![\w:])",
        r"(?i)::|[0-9a-f]:[0-9a-f]{1,4}:[0-9a-f]",
    ),
    "card": (r"(?<![\w.+])[0-9]{4}(?:[ ./-]{1,3}[0-9]{4}){3}(?![\w.])", r"[0-9]{4}[ ./-]"),
    "phone": (
        r"(?<![\w.+-])(?:[0-9]{7,15}|(?:[0-9][ ./-]{1,2})?[(]?[0-9]{2,5}[)]?(?:[ ./-]{1,2}[0-9]{2,8}){1,4})(?![\w-]|\.[0-9])",
        r"[0-9]{2}[) ./-]|[0-9]{7}",
    ),
}

#: Words before a candidate that speak for or against it; then signs of its format.
CONTEXT = (
    r"(?i)\b(?:e-?mail|mail|write|contact|reach)\b",
    r"(?i)\b(?:tel|telephone|phone|call|mobile|cell|fax|ring|text)\b",
    r"(?i)\b(?:card|visa|mastercard|amex|credit|debit|paid)\b",
    r"(?i)\b(?:ip|ipv6|host|server|address|login|from)\b",
    r"(?i)\b(?:order|invoice|ref|reference|no|number|isbn|version|item|id|part|page|year|total|score)\b",
)
FORMAT = (r"(?i)dot", r"^[(]", r"^0", r"^(?:[^0-9]*[0-9]){9}", r"^(?:[^0-9]*[0-9]){13}", r"[/]", r":", r"^[^:]*::[^:]*$", r"^(?:[^:]*[0-9a-fA-F]){6}[^:]*:|^[0-9a-fA-F]{4}:")
N_FEATURES = len(CONTEXT) + len(FORMAT) + len(KINDS)


def spans(text: Column, pattern: str) -> Column:
    """All matches from left to right: start and end in characters, and the matched text.

    ``text`` must not contain the characters 1 and 2, which mark the matches meanwhile.
    """
    parts = F.split(F.regexp_replace(text, pattern, "\u0001$0\u0002"), "\u0001")
    start = F.struct(F.length(parts[0]).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int,match:string>>)").alias("found"))

    def add(state: Column, part: Column) -> Column:
        match = F.substring_index(part, "\u0002", 1)
        span = F.struct(state["at"].alias("start"), (state["at"] + F.length(match)).alias("end"), match.alias("match"))
        return F.struct((state["at"] + F.length(part) - 1).alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    return F.when(F.size(parts) > 1, F.aggregate(F.slice(parts, 2, F.size(parts)), start, add, lambda s: s["found"])).otherwise(start["found"])


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": match.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        "card": F.length(digits).between(14, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(10, 15),
    }[kind]


def _found(text: Column, pattern: str, hint: str, kind: str) -> Column:
    none = F.expr("cast(array() as array<struct<start:int,end:int,match:string>>)")
    has = F.contains(text, F.lit(hint)) if len(hint) == 1 else text.rlike(hint)
    found = F.when(has, spans(text, pattern)).otherwise(none)
    rank = KINDS.index(kind)
    return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("kind"), s["end"].alias("end"), s["match"].alias("match")))


def _strict(text: Column, kind: str) -> Column:
    return F.filter(_found(text, STRICT[kind], HINT[kind], kind), lambda s: _valid(kind, s["match"]))


def _features(kind: Column, match: Column, before: Column) -> list[Column]:
    return [*[before.rlike(p) for p in CONTEXT], *[match.rlike(p) for p in FORMAT], *[kind == k for k in range(len(KINDS))]]


# Sentences with a made-up value of each kind (%s), as examples of what is personal and what only
# looks like it.
_EXAMPLES = {
    "email": (["jo.li (at) mail (dot) example", "kim[at]example.org", "a.b (at) host.example"], ["mail me: %s", "contact %s", "%s", "write to %s"], ["meet (at) noon.then go"], ["we will %s"]),
    "ip": (["2001:db8:0:1:1:1:1:1", "fe80:0:0:0:2:b3f:fe1e:8329", "2001:db8::1", "fe80::2:b3f:fe1e:8329"], ["login from %s", "host %s", "%s"], ["1::2", "a1::b2", "10::20"], ["slice %s", "%s", "item %s"]),
    "card": (["4000 0012 3456 7899", "5100-0000-1234-5678"], ["my card %s", "paid with visa %s", "credit card no %s"], ["1200 3400 5600 7800", "2010-2011-2012-2013"], ["order %s", "item %s", "%s", "total %s"]),
    "phone": (["(030) 123 4567", "0171 555 0123", "555-010-9999", "020 7946 0000", "01715550123", "5550109999", "1-800-555-0199", "1 (800) 555-0199"], ["call %s", "tel %s", "phone: %s", "my mobile is %s", "fax %s"], ["2019-05-12", "12/05/2019", "555-010-9999", "10 000", "0171 555 0123", "3 12 44", "01715550123", "5550109999", "1-800-555-0199", "20190512"], ["%s", "order %s", "on %s", "page %s", "version %s", "invoice no %s", "total %s"]),
}


def _candidates(text: Column) -> Column:
    wide = [_found(text, pattern, hint, kind) for kind, (pattern, hint) in WIDE.items()]
    return F.transform(
        F.concat(*wide),
        lambda c: F.struct(*[c[name].alias(name) for name in ("start", "kind", "end", "match")], F.substring(text, F.greatest(c["start"] - 23, F.lit(1)), F.least(c["start"], F.lit(24))).alias("before")),
    )


def trained(spark: SparkSession) -> tuple[list[boosting.Tree], list[float]]:
    """Trees for candidates, and for each kind the lowest score at which nothing else is taken."""
    examples = [
        {"text": sentence % value, "label": label}
        for good, told, bad, other in _EXAMPLES.values()
        for label, values, sentences in ((1, good, told), (0, bad, other))
        for value in values
        for sentence in sentences
    ]
    table = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(examples)), "array<struct<text:string,label:int>>")))
    rows = table.select("label", F.explode(_candidates(F.col("text"))).alias("c")).select("label", "c.*")
    asked = F.array(*_features(F.col("kind"), F.col("match"), F.col("before")))
    counts = rows.groupBy(asked.alias("x")).agg(F.sum(1 - F.col("label")).alias("no"), F.sum("label").alias("yes")).collect()
    known = sorted((tuple(r["x"]), r["no"], r["yes"]) for r in counts)
    trees = boosting.fit(known)
    thresholds = []
    for k in range(len(KINDS)):
        own = [(boosting.score(trees, x), no) for x, no, _ in known if x[N_FEATURES - len(KINDS) + k]]
        thresholds.append(max([1.0, *[s + 0.5 for s, no in own if no]]))
    return trees, thresholds


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``strict`` and ``personal``: arrays of start, kind, end and matched text.

    ``kind`` is a place in :data:`KINDS`; starts and ends count characters, from 0, end exclusive.
    ``strict`` has what the strict patterns find: the leftmost matches of each kind, without those
    that fail its check (an IP address's parts are 255 at most; a card number has 14 to 19 digits
    and a right check digit; a phone number has 10 to 15 digits). ``personal`` has these and the
    accepted candidates, which never overlap a strict span. Both are in order of start, then kind.
    A null or empty text has none. Input columns named like a result are replaced.
    """
    trees, thresholds = trained(docs.sparkSession)
    docs = docs.drop("strict", "personal")
    text = F.translate(F.coalesce(F.col(text_col), F.lit("")), "\u0001\u0002", "\u0003\u0003")
    strict = F.concat(*[_strict(text, kind) for kind in KINDS])
    found = docs.withColumn("strict", F.array_sort(strict))

    def accepted(c: Column) -> Column:
        score = boosting.expression(trees, _features(c["kind"], c["match"], c["before"]))
        enough = F.element_at(F.array(*[F.lit(t) for t in thresholds]), c["kind"] + 1)
        apart = ~F.exists("strict", lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))
        return apart & (score >= enough)

    added = F.transform(F.filter(_candidates(text), accepted), lambda c: F.struct(*[c[name].alias(name) for name in ("start", "kind", "end", "match")]))
    return found.withColumn("personal", F.when(text.rlike(r"[0-9]|(?i)[(\[] ?at"), F.array_sort(F.concat("strict", added))).otherwise(F.col("strict")))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace personal data in the texts by its kind, such as ``[email]``; columns stay as they are.

    Spans that overlap are replaced as one, by the kind of the first.
    """
    row = F.struct(*docs.columns)
    found = find_personal_data(docs.select(row.alias("_row"), F.col(text_col).alias("_text")), "_text")
    text = F.col("_text")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])

    def cut(state: Column, s: Column) -> Column:
        kept = F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.element_at(names, s["kind"] + 1))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(s["start"] >= state["at"], kept).otherwise(state["out"]).alias("out"))

    masked = F.aggregate("personal", start, cut, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    new = F.when(F.size("personal") > 0, masked).otherwise(text)
    return found.select(F.col("_row").withField(text_col, new).alias("_row")).select("_row.*")


def _listed(found: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    found = find_personal_data(read_table(spark, tables, "documents").select("doc_id", "text"))
    kinds = F.transform("strict", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, F.lit(k)))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("strict")), 256).alias("base_sha256"), _listed(F.col("personal")).alias("spans"))
