"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts the score.

Everything runs on built-in expressions.  The positions of all matches of a pattern follow
from two built-ins: the matches themselves, and the text between them that a split leaves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    `needs` is a cheap condition any matching text meets; `pattern` is written so that no
    text makes it try the same characters again and again; `score` is the trust in a
    confirmed span, raised by 0.3 where one of the `context` words stands shortly before it.
    """

    name: str
    needs: str
    pattern: str
    score: float
    context: str


LOCAL = "[A-Za-z0-9._%+-]"
# Characters of a bank account number by country, which tell where it ends in running text.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH CR HR LI LV",
    22: "BG BH DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}
IBAN = "|".join(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
                for length, countries in IBAN_COUNTRIES.items())
# The first four kinds are reported whenever confirmed; the order is that of spans with one start.
KINDS = (
    Kind("email", "@", rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, "mail|contact"),
    Kind("ip", "[0-9]\\.[0-9]", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, "ip|address|host|server"),
    Kind("card", "[0-9][0-9 -]{12}", r"[0-9](?:[ -]?[0-9]){13,}+", 0.8, "card|visa|credit|payment"),
    Kind("phone", "\\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", 0.7, "phone|tel|call|mobile|fax"),
    Kind("iban", "[A-Z]{2}[0-9]{2}", rf"(?<![A-Za-z0-9])(?:{IBAN})(?![A-Za-z0-9])", 0.8, "iban|account|bank"),
    Kind("ssn", "[0-9]{3}-[0-9]{2}-[0-9]{4}", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3,
         "ssn|social security"),
)
REPORTED = 0.5
CONTEXT_CHARS = 40
# Appending copies an array, so findings are gathered in blocks of this many.
BLOCK = 256


def digits_of(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The Luhn checksum: every second digit from the right doubled, the sum a multiple of ten."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda total, d: total + d) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """The checksum of bank account numbers: moved to the front, letters as 10 to 35, remainder one."""
    compact = F.replace(iban, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(compact, 5, 40), F.substring(compact, 1, 4))
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: F.when(
        c.rlike("[0-9]"), rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97) == 1


def confirmed(kind: str, match: Column) -> Column:
    """Whether a match is what it looks like."""
    if kind == "ip":
        return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$")
    if kind == "card":
        digits = digits_of(match)
        return F.when(F.length(digits).between(14, 19), passes_luhn(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits_of(match)).between(10, 15)
    if kind == "iban":
        return passes_mod_97(match)
    if kind == "ssn":
        return ~match.rlike("^(?:000|666|9..)|-00-|-0000$")
    return F.lit(True)


def located(text: Column, matches: Column, pattern: str) -> Column:
    """The matches with their character positions, from the lengths of the text between them.

    `before` is the text shortly before a match, earlier matches included, in lower case.
    """
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.struct(
        F.length(gap).alias("chars"), F.right(gap, F.lit(CONTEXT_CHARS)).alias("end")))

    def place(acc: Column, item: Column) -> Column:
        start = acc["end"] + item["gap"]["chars"]
        end = start + F.length(item["match"])
        before = F.right(F.concat(acc["last"], item["gap"]["end"]), F.lit(CONTEXT_CHARS))
        return F.struct(
            end.alias("end"), F.right(F.concat(before, item["match"]), F.lit(CONTEXT_CHARS)).alias("last"),
            F.array_append(acc["spans"], F.struct(
                start.alias("start"), end.alias("end"), item["match"].alias("match"),
                F.lower(before).alias("before"))).alias("spans"))

    def place_block(acc: Column, block: Column) -> Column:
        return F.aggregate(
            block, F.struct(acc["end"].alias("end"), acc["last"].alias("last"), none.alias("spans")),
            # The gap after the last match has no match of its own.
            lambda state, item: F.when(item["match"].isNull(), state).otherwise(place(state, item)),
            lambda state: F.struct(state["end"].alias("end"), state["last"].alias("last"),
                                   F.array_append(acc["blocks"], state["spans"]).alias("blocks")))

    span = "struct<start: int, end: int, match: string, before: string>"
    none = F.array().cast(f"array<{span}>")
    items = F.zip_with(matches, gaps, lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
    # As the element of an array, the items are computed once and not anew for each block.
    blocks = F.flatten(F.transform(F.array(items), lambda found: F.transform(
        F.sequence(F.lit(1), F.size(found), F.lit(BLOCK)), lambda first: F.slice(found, first, F.lit(BLOCK)))))
    return F.aggregate(
        blocks, F.struct(F.lit(0).alias("end"), F.lit("").alias("last"),
                         F.array().cast(f"array<array<{span}>>").alias("blocks")),
        place_block, lambda acc: F.flatten(acc["blocks"]))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data in every whole text, as spans of characters (end exclusive).

    Returns one row per document: the id column; `n_email`, `n_ip`, `n_card`, `n_phone`;
    `base_sha256`, the SHA-256 of the listing of these four; `spans`, all findings as
    `kind:start:end`, by start, joined with commas; and `findings`, an array that adds the score.
    Kinds beyond the four are reported from a score of 0.5, which some reach only in context.

    Null and empty texts have no findings; repeated rows are searched each; findings of several
    kinds may overlap; an empty table gives an empty result; other columns are ignored.
    """
    text = F.col("text")
    found = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    found = found.select("id", "text", *[
        F.when(text.rlike(k.needs), F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0))).alias(k.name)
        for k in KINDS])

    def scored(number: int, kind: Kind):
        def score(span: Column) -> Column:
            trust = F.lit(kind.score) + F.when(span["before"].rlike(rf"\b(?:{kind.context})"), 0.3).otherwise(0.0)
            return F.struct(span["start"].alias("start"), F.lit(number).alias("kind"), span["end"].alias("end"),
                            F.round(F.least(trust, F.lit(1.0)), 2).alias("score"))
        return score

    def check(kind: Kind):
        return lambda span: confirmed(kind.name, span["match"])

    spans = []
    for number, kind in enumerate(KINDS):
        proposed = F.when(F.size(kind.name) > 0, located(text, F.col(kind.name), kind.pattern))
        sure = F.filter(proposed, check(kind))
        spans.append(F.filter(F.transform(sure, scored(number, kind)), lambda span: span["score"] >= REPORTED))
    none = F.array().cast("array<struct<start: int, kind: int, end: int, score: double>>")
    merged = found.select("id", F.sort_array(F.concat(*[F.coalesce(s, none) for s in spans])).alias("all"))

    names = F.array(*[F.lit(k.name) for k in KINDS])
    listing = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda number: F.size(F.filter("all", lambda s: s["kind"] == number)).cast("long")
    return merged.select(
        F.col("id").alias(id_column), *[count(n).alias(f"n_{KINDS[n].name}") for n in range(4)],
        F.sha2(listing(F.filter("all", lambda s: s["kind"] < 4)), 256).alias("base_sha256"),
        listing("all").alias("spans"),
        F.transform("all", lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"),
                                              s["end"].alias("end"), s["score"].alias("score"))).alias("findings"))
