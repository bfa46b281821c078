"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words weigh in.

Everything is built of column expressions, one pass over the texts without a shuffle.  A kind's
matches and the text between them alternate, so adding up their lengths gives their places.
Patterns never go back over what they have read (possessive quantifiers) and start only where a
run of their characters does, so the time is in proportion to the length of a text.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters before and after a span in which its context words are looked for.
NEARBY = 40
# Characters of an account number, and the countries that use so many.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_BYTE = "0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"


class Kind(NamedTuple):
    """`hint` is a pattern without which a text has no match; `valid` confirms a matched value."""

    name: str
    hint: str
    pattern: str
    valid: Callable[[Column], Column]
    base: float
    words: str


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_mod_97(value: Column) -> Column:
    """The account number check: the first four characters last, letters as 10 to 35, modulo 97 is 1."""
    packed = F.translate(value, " ", "")
    moved = F.concat(F.substr(packed, F.lit(5)), F.substr(packed, F.lit(1), F.lit(4)))
    number = lambda char: F.conv(char, 36, 10).cast("int")
    add = lambda total, char: (total * F.when(number(char) > 9, 100).otherwise(10) + number(char)) % 97
    return F.aggregate(F.split(moved, ""), F.lit(0), add) == 1


def account_pattern() -> str:
    """Account numbers as long as their country has them, in one piece or in groups of four.

    So a word or another number behind one is never taken for a part of it.
    """

    def rest(length: int) -> str:
        groups, last = divmod(length - 4, 4)
        return f"(?: ?[A-Z0-9]{{4}}){{{groups}}}" + (f" ?[A-Z0-9]{{{last}}}" if last else "")

    each = [f"(?:{countries.replace(' ', '|')})[0-9]{{2}}{rest(length)}" for length, countries in ACCOUNT_LENGTHS.items()]
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(each)})(?![A-Za-z0-9])"


KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda v: F.lit(True), 0.9, "mail|contact|write"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", lambda v: v.rlike(rf"^{_BYTE}(\.{_BYTE}){{3}}$"), 0.7, "address|server|host|login"),
    Kind("card", "[0-9][ -]?[0-9]", r"[0-9](?:[ -]?[0-9])++", lambda v: F.length(digits(v)).between(16, 19) & F.call_function("luhn_check", digits(v)), 0.8, "card|credit|debit|visa|pay"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: F.length(digits(v)).between(8, 15), 0.7, "phone|call|tel|mobile|fax"),
    Kind("iban", "[A-Z]{2}[0-9]{2}", account_pattern(), passes_mod_97, 0.9, "account|iban|bank|transfer"),
    Kind("ssn", "[0-9]-[0-9]", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", lambda v: F.lit(True), 0.3, "ssn|social|security|tax"),
)
# The kinds whose confirmed spans count whatever stands around them.
ALWAYS = ("email", "ip", "card", "phone")
CONTEXT = 0.1
CONTEXT_SSN = 0.4
ACCEPTED = 0.6


def spans(text: Column, kind: Kind) -> Column:
    """The confirmed spans of one kind: array of (kind, start, end, score), places in code points."""
    pairs = F.zip_with(
        F.split(text, kind.pattern, -1),
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
        lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")),
    )
    found = F.filter(pairs, lambda pair: pair["value"].isNotNull())
    empty = F.expr("named_struct('at', 0, 'spans', cast(array() AS array<struct<start: int, value: string>>))")

    def place(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        span = F.struct(start.alias("start"), pair["value"].alias("value"))
        return F.struct((start + F.length(pair["value"])).alias("at"), F.array_append(state["spans"], span).alias("spans"))

    placed = F.aggregate(found, empty, place, lambda state: state["spans"])
    valid = F.filter(placed, lambda span: kind.valid(span["value"]))

    def scored(span: Column) -> Column:
        end = span["start"] + F.length(span["value"])
        first = F.greatest(span["start"] - NEARBY, F.lit(0))
        around = F.concat_ws(" ", F.substr(text, first + 1, span["start"] - first), F.substr(text, end + 1, F.lit(NEARBY)))
        weight = CONTEXT_SSN if kind.name == "ssn" else CONTEXT
        score = F.lit(kind.base) + F.when(around.rlike(f"(?i){kind.words}"), weight).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), span["start"].alias("start"), end.alias("end"), score.alias("score"))

    spans = F.transform(valid, scored)
    if kind.name not in ALWAYS:
        spans = F.filter(spans, lambda span: span["score"] >= ACCEPTED)
    return F.when(text.rlike(kind.hint), spans).otherwise(F.expr("cast(array() AS array<struct<kind: string, start: int, end: int, score: double>>)"))


def find_private_data(docs: DataFrame) -> DataFrame:
    """`doc_id` and `spans`, the personal data in each text: kind, start, end (exclusive) and score.

    Reads `doc_id` and `text`; one row for each row of `docs`.  Spans are in code points, by kind in
    the order of `KINDS` and then by start; a NULL text has none.  A match that its checksum or
    length rules out is dropped whole.  Account numbers need their country's length and a valid checksum, social security
    numbers a word nearby that speaks of them.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.concat(*[spans(text, kind) for kind in KINDS]).alias("spans"))


def private_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of personal data by kind in every document, and where it stands."""
    found = find_private_data(spark.read.parquet(f"{source_dir}/documents.parquet"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")
    base = F.filter("spans", lambda span: span["kind"].isin(*ALWAYS))
    number = lambda kind: F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, ALWAYS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
