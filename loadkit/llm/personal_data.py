"""Personal data in texts: strict formats, and looser candidates judged by boosted trees.

Generators propose every run of digits that could be a number of a person, with and without
inner spaces, every string in the usual forms of such numbers, and every address-like string.
Proposals may overlap. Trees trained on made-up examples judge form and context, a threshold
calibrated on further examples selects what is added, and the likeliest of overlapping ones stays.
"""

from __future__ import annotations

import random
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadkit.llm import boosting
from loadkit.llm.spans import SPANS, find_spans, joined, labelled, outside
from loadkit.llm.tables import read_table
from loadkit.operators.partitioning import evaluate_once

_LOCAL = "[A-Za-z0-9._%+-]"
#: A match may start only where its run of characters does, or where the last match ended. Repeated
#: groups end in ``++``: they never need to give anything back, and so match texts of any length.
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]+){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
CARD_GATE = r"[0-9](?:[\x20-]?[0-9]){11}"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BASE_KINDS = ("email", "ip", "card", "phone")

#: Proposals of digits, with and without spaces inside, and of addresses written out in words.
WIDE_NUMBER = r"(?<![0-9A-Za-z])[(]?[0-9][0-9\x20().:/-]{5,40}[0-9](?![0-9A-Za-z])"
NARROW_NUMBER = r"(?<![0-9A-Za-z])[0-9][0-9().:/-]{5,40}[0-9](?![0-9A-Za-z])"
#: Forms that are proposed on their own, as other numbers may stand right beside them.
NUMBER_FORMS = tuple(
    rf"(?<![0-9A-Za-z]){form}(?![0-9A-Za-z])"
    for form in (
        r"\([0-9]{3}\)[\x20.-]?[0-9]{3}[\x20.-][0-9]{4}",
        r"[0-9]{3}[\x20.-][0-9]{3}[\x20.-][0-9]{4}",
        r"[0-9]{3}[\x20.-][0-9]{2}[\x20.-][0-9]{4}",
        r"[0-9]{4}[\x20.-][0-9]{3}[\x20.-][0-9]{4}",
        r"0[0-9]{4}\x20[0-9]{6}",
        # bank accounts and passports
        r"[A-Z]{2}[0-9]{2}\x20?[A-Z0-9]{4}(?:\x20?[0-9]{4}){2,6}(?:\x20?[0-9]{1,3})?",
        r"[A-Z]{1,2}[0-9]{6,9}",
    )
)
SPELT_EMAIL = (
    r"(?i)(?<![a-z0-9._-])[a-z0-9._-]{1,64}+\x20?[\[(]at[\])]\x20?[a-z0-9-]{1,64}+(?:(?:\x20?[\[(]dot[\])]\x20?|\.)[a-z0-9-]{1,64}+)++"
)
#: Words shortly before a number that say what it is.
CUES = [
    rf"(?i)\b(?:{words})\W{{0,3}}(?:\w+\W{{1,3}}){{0,2}}$"
    for words in (
        "phone|tel|call|fax|mobile|cell|contact|ring|text",
        "ssn|social security|passport",
        "card|account|iban",
        "born|birth|dob",
    )
]
CONTEXT = 24
FEATURES = {
    "digits": r"[^0-9]",
    "dots": r"[^.]",
    "dashes": r"[^-]",
    "slashes": r"[^/:]",
    "brackets": r"[^(]",
    "spaces": r"[^\x20]",
    "letters": r"[^A-Za-z]",
}
#: Of the made-up decoys in the calibration half, the share that may be taken for personal data.
FALSE_ALARMS = 0.01


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""

    def add(state: Column, digit: Column) -> Column:
        doubled = digit.cast("int") * F.when(state["odd"], 2).otherwise(1)
        folded = F.when(doubled > 9, doubled - 9).otherwise(doubled)
        return F.struct((~state["odd"]).alias("odd"), (state["sum"] + folded).alias("sum"))

    start = F.struct(F.lit(False).alias("odd"), F.lit(0).alias("sum"))
    places = F.filter(F.split(F.reverse(digits), ""), lambda digit: digit != "")
    return F.aggregate(places, start, add, lambda state: state["sum"] % 10 == 0)


def _digits(span: Column) -> Column:
    return F.regexp_replace(span["match"], "[^0-9]", "")


def strict_spans(text: Column) -> dict[str, Column]:
    """Spans of e-mail addresses, IPv4 addresses, payment cards and international phone numbers."""
    length = lambda span: F.length(_digits(span))
    card = F.filter(find_spans(text, CARD, CARD_GATE), lambda s: length(s).between(12, 19))
    parts = lambda span: F.split(span["match"], r"\.")
    small = lambda part: F.ltrim(part, F.lit("0")).rlike("^([0-9]{0,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$")
    return {
        "email": find_spans(text, EMAIL, "@"),
        "ip": F.filter(find_spans(text, IP), lambda s: F.forall(parts(s), small)),
        "card": F.filter(card, lambda s: luhn_valid(_digits(s))),
        "phone": F.filter(find_spans(text, PHONE), lambda s: length(s).between(9, 15)),
    }


def _made_up(rng: random.Random) -> tuple[str, str, int]:
    """A made-up context and number, and whether the number is personal."""
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    letters = lambda n: "".join(rng.choices("ABCDEFGHKLMNPRSTVXYZ", k=n))
    day, month, year = rng.randint(1, 28), rng.randint(1, 12), rng.randint(1930, 2030)
    dates = [f"{year}-{month:02}-{day:02}", f"{day:02}/{month:02}/{year}", f"{day}.{month}.{year}"]
    phones = [
        f"({digits(3)}) {digits(3)}-{digits(4)}",
        f"{digits(3)}-{digits(3)}-{digits(4)}",
        f"{digits(3)}.{digits(3)}.{digits(4)}",
        f"{digits(3)} {digits(3)} {digits(4)}",
        f"0{digits(3)} {digits(3)} {digits(4)}",
        f"0{digits(4)} {digits(6)}",
        f"0{digits(2)} {digits(4)} {digits(4)}",
    ]
    security = f"{digits(3)}-{digits(2)}-{digits(4)}"
    passport = f"{letters(rng.randint(1, 2))}{digits(rng.randint(6, 9))}"
    bank = f"{letters(2)}{digits(2)} {rng.choice([digits(4), letters(4)])} {digits(4)} {digits(4)} {digits(4)} {digits(2)}"
    account = rng.choice([bank, bank.replace(" ", "")])
    plain = rng.choice(["in ", "the ", "version ", "pages ", "", "about ", "on ", "order "])
    phone_cue = rng.choice(["call ", "phone: ", "tel. ", "fax ", "contact me ", "ring me on ", "text Ann on "])
    identity_cue = rng.choice(["my SSN is ", "social security number ", "passport ", "passport no. "])
    account_cue = rng.choice(["card no ", "account ", "IBAN ", "pay to account "])
    birth_cue = rng.choice(["born ", "born on ", "date of birth: ", "DOB "])
    if rng.random() < 0.5:
        context, number = rng.choice(
            [
                (rng.choice([phone_cue, phone_cue, plain]), rng.choice(phones)),
                (rng.choice([phone_cue, phone_cue, plain]), rng.choice(phones)),
                (rng.choice([identity_cue, identity_cue, plain]), security),
                (identity_cue, passport),
                (rng.choice([account_cue, account_cue, plain]), account),
                (birth_cue, rng.choice(dates)),
            ]
        )
        return context, number, 1
    personal = rng.choice([*phones, security])
    harmless = [
        *dates,
        passport,
        f"{day:02}.{month:02}.{year} {rng.randint(0, 23):02}:{rng.randint(0, 59):02}",
        f"{year}-{year + 3}",
        f"{digits(2)}.{digits(3)}.{digits(3)}",
        f"{rng.randint(1, 30)}.{digits(2)}.{digits(1)}.{digits(3)}",
        f"978-{digits(1)}-{digits(4)}-{digits(4)}-{digits(1)}",
        digits(rng.randint(7, 12)),
        f"{digits(3)} {digits(3)} {digits(3)}",
        # more than the number itself
        f"{personal} {rng.choice(phones)}",
        f"{personal} {dates[0]}",
    ]
    return rng.choice([plain, plain, plain, phone_cue]), rng.choice(harmless), 0


@lru_cache(maxsize=1)
def train(examples: int = 8000, seed: int = 12) -> tuple[list[boosting.Split], float]:
    """Trees fitted on half of the made-up examples, and the threshold calibrated on the others."""
    rng = random.Random(seed)
    made = [_made_up(rng) for _ in range(examples)]
    rows = np.array(
        [
            [len(re.sub(p, "", number)) for p in FEATURES.values()] + [bool(re.search(cue, context)) for cue in CUES]
            for context, number, _ in made
        ],
        float,
    )
    labels = np.array([label for *_, label in made], float)
    half = examples // 2
    trees = boosting.fit(rows[:half], labels[:half])
    decoys = boosting.log_odds(trees, rows[half:])[labels[half:] == 0]
    return trees, max(0.0, float(np.quantile(decoys, 1 - FALSE_ALARMS)) + 1e-6)


def likely_spans(text: Column) -> Column:
    """Candidates that the trees take for personal data; of overlapping ones, the likeliest."""
    trees, threshold = train()

    # features are computed before the trees look at them, as each tree looks at several
    def described(span: Column) -> Column:
        before = F.substring(text, F.greatest(span["start"] - CONTEXT, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT)))
        return F.struct(span.alias("span"), before.alias("before"))

    def measured(candidate: Column) -> Column:
        features = [F.length(F.regexp_replace(candidate["span"]["match"], p, "")) for p in FEATURES.values()]
        cues = [candidate["before"].rlike(cue).cast("int") for cue in CUES]
        return F.struct(candidate["span"].alias("span"), F.array(*features, *cues).alias("features"))

    def judged(candidate: Column) -> Column:
        span, features = candidate["span"], candidate["features"]
        odds = boosting.log_odds_column(trees, [features[i] for i in range(len(FEATURES) + len(CUES))])
        return F.struct((-odds).alias("rank"), (span["start"] - span["end"]).alias("size"), span.alias("span"))

    def choose(chosen: Column, candidate: Column) -> Column:
        span = candidate["span"]
        taken = F.exists(chosen, lambda c: (c["start"] < span["end"]) & (span["start"] < c["end"]))
        return F.when(taken, chosen).otherwise(F.concat(chosen, F.array(span)))

    proposed = [find_spans(text, p) for p in (WIDE_NUMBER, NARROW_NUMBER, *NUMBER_FORMS)]
    candidates = F.transform(F.transform(F.array_distinct(F.concat(*proposed)), described), measured)
    likely = F.filter(F.transform(candidates, judged), lambda c: c["rank"] < -threshold)
    numbers = F.aggregate(F.sort_array(likely), F.expr(f"cast(array() as {SPANS})"), choose)
    return F.concat(find_spans(text, SPELT_EMAIL, r"(?i)[\[(]at[\])]"), F.sort_array(numbers))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and array columns ``email``, ``ip``, ``card``, ``phone`` and ``likely`` of spans.

    The first four hold strict formats; ``likely`` adds what the trees select where no strict
    span lies. A null text has no spans. Repeated rows and rows without an id are searched like
    all others; other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    rows = docs.select("doc_id", text)
    strict = strict_spans(F.col("text"))
    found = evaluate_once(rows, ["doc_id", "text", *(c.alias(n) for n, c in strict.items())])
    likely = evaluate_once(found, ["doc_id", *BASE_KINDS, likely_spans(F.col("text")).alias("all_likely")])
    extra = outside(F.col("all_likely"), F.concat(*BASE_KINDS))
    return likely.select("doc_id", *BASE_KINDS, extra.alias("likely"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number of spans of each strict format, their digest and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    base = {n: F.col(n) for n in BASE_KINDS}
    counts = [F.size(c).cast("long").alias(f"n_{n}") for n, c in base.items()]
    every = labelled(base | {"likely": F.col("likely")}).alias("every")
    return found.select("doc_id", *counts, labelled(base).alias("known"), every).select(
        "doc_id",
        *[f"n_{n}" for n in base],
        F.sha2(joined(F.col("known")), 256).alias("base_sha256"),
        joined(F.col("every")).alias("spans"),
    )
