"""Personal data in text: patterns propose spans, checksums confirm, context scores.

Kinds are e-mail addresses, IPv4 addresses, payment cards (Luhn), phone numbers and bank
accounts (IBAN, mod 97).  Each finding has a score from 0 to 1: a base value of its kind,
raised when a word that announces the kind stands shortly before it.

Built-in expressions only.  A null text is empty and has no findings.  Spans are in code
points with exclusive ends; repeated documents are scanned each by itself.  Time grows in
proportion to the text, however many findings it has.  A column named personal is replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm.spans import listed, of_kind, with_matches
from citypulse.llm.storage import table

# Characters of an IBAN by country, of registered countries and of others that use one.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def iban_pattern() -> str:
    """IBANs of their country's length, in groups of four; of other countries any length."""
    def rest(n: int) -> str:
        return rf"(?:\x20?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (rf"\x20?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")

    known = "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}{rest(n)}" for n, codes in IBAN_LENGTHS.items())
    listed_codes = "|".join(IBAN_LENGTHS.values()).replace(" ", "|")
    other = rf"(?!{listed_codes})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,4}})?"
    return rf"\b(?:{known}|{other})\b"


# Patterns start at the border of a run of their characters, or where the last match
# ended, so that a long run is not searched again from each of its characters.
KINDS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "@"),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]"),
    "card": (r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])", r"[0-9][\x20-]?[0-9]"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
    "iban": (iban_pattern(), r"[A-Z]{2}[0-9]{2}"),
}
BASE_KINDS = ("email", "ip", "card", "phone")

# Score without context, and words that raise it.
SCORES = {
    "email": (0.9, "mail|contact"), "ip": (0.5, "ip|host|server|address|login"),
    "card": (0.7, "card|visa|credit|payment|karte|tarjeta|carte"),
    "phone": (0.6, "phone|call|tel|mobile|fax"), "iban": (0.8, "iban|account|bank|konto|cuenta|compte"),
}
CONTEXT_BONUS = 0.3


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(text: Column) -> Column:
    """Whether the digits of the text pass the Luhn check."""
    numbers = F.reverse(F.split(digits(text), ""))
    total = F.aggregate(
        F.transform(numbers, lambda c, i: F.when(i % 2 == 0, c.cast("int"))
                    .otherwise(c.cast("int") * 2 - F.when(c >= "5", 9).otherwise(0))),
        F.lit(0), lambda done, x: done + x)
    return total % 10 == 0


def mod97(text: Column) -> Column:
    """Whether an IBAN's remainder is 1, its letters read as 10 to 35."""
    plain = F.replace(text, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda r, c: F.when(
        c >= "A", (r * 100 + F.ascii(c) - 55) % 97).otherwise((r * 10 + F.ascii(c) - 48) % 97)) == 1


def small_parts(text: Column) -> Column:
    return F.forall(F.split(text, r"\."), lambda x: F.coalesce(x.try_cast("bigint") <= 255, F.lit(False)))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """docs with personal, an array of (rank, start, kind, end, score) by kind as listed, then start."""
    names = {kind: f"found {kind}" for kind in KINDS}
    good = {
        "email": lambda m: F.lit(True), "ip": lambda m: small_parts(m["text"]), "card": lambda m: luhn(m["text"]),
        "phone": lambda m: F.length(digits(m["text"])).between(9, 15), "iban": lambda m: mod97(m["text"]),
    }

    def span(rank: int, kind: str) -> Callable[[Column], Column]:
        score, words = SCORES[kind]

        def made(m: Column) -> Column:
            bonus = F.when(m["before"].rlike(rf"(?i)\b(?:{words})"), CONTEXT_BONUS).otherwise(0.0)
            return F.struct(F.lit(rank).alias("rank"), m["start"].alias("start"), F.lit(kind).alias("kind"),
                            m["end"].alias("end"), F.least(F.lit(1.0), bonus + score).alias("score"))
        return made

    spans = [F.transform(F.filter(F.col(names[kind]), good[kind]), span(rank, kind)) for rank, kind in enumerate(KINDS)]
    return (with_matches(docs, "text", {names[k]: v for k, v in KINDS.items()})
            .withColumn("personal", F.array_sort(F.concat(*spans))).drop(*names.values()))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of the personal data in every document, and the highest score."""
    found = find_personal_data(table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "personal")
    base = F.filter("personal", lambda s: s["kind"].isin(*BASE_KINDS))
    counts = [of_kind("personal", kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("personal")).alias("spans"),
                        F.array_max(F.transform("personal", lambda s: s["score"])).alias("top_score"))
