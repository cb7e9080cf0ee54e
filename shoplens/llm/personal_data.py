"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Everything is a Spark SQL expression on the document's own row: no shuffle and no
Python worker. A pattern cuts the text into matches and the texts between them; a
span's place is the running length of both, and its context is what stands beside
it, so a text is read a fixed number of times, however many spans it holds. The
patterns never try a run of characters twice, so odd texts cost no more than others.

Cards must pass the Luhn sum and account numbers (IBAN) the remainder by 97.
Telephone numbers without a country code are taken only beside a word that speaks of
calling. A failed match is dropped and nothing inside it is tried again.

Defined cases: a null text holds nothing, like an empty one; repeated rows are searched
each. Places count code points; the end is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters looked at on each side of a span for words that speak of it.
CONTEXT = 50
#: Spans taken below this score are dropped, but for confirmed kinds.
LEAST_SCORE = 0.5
#: Spans placed one after another before their list is set aside; keeps long lists cheap.
_GROUP = 256


@dataclass(frozen=True)
class Kind:
    """A kind of personal data; ``confirm`` takes a match and says whether it is real."""

    name: str
    pattern: str
    words: str
    confirm: Callable[[Column], Column] = lambda match: F.lit(True)
    score: float = 0.6


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(match: Column) -> Column:
    """Whether the digits' Luhn sum, every second one from the right doubled, ends in 0."""
    plain = F.reverse(_digits(match))
    doubled = F.translate(plain, "0123456789", "0246813579")
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(plain)), F.lit(0), lambda s, i: s + F.when(i % 2 == 0, F.substr(doubled, i, F.lit(1))).otherwise(F.substr(plain, i, F.lit(1))).cast("int")
    )
    return total % 10 == 0


def passes_mod_97(match: Column) -> Column:
    """Whether an account number, its first four characters moved last and letters read as 10 to 35, leaves 1."""
    packed = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(packed, F.lit(5)), F.substr(packed, F.lit(1), F.lit(4)))

    def step(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substr(moved, i, F.lit(1)))
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), step) == 1


def kinds() -> list[Kind]:
    """All kinds, in the order in which spans with one start are listed; the first four stay whatever their score."""
    small = r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?|)(?:\.|$)){4}$"  # four parts of at most 255
    return [
        Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "mail|contact|write|address"),
        Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "ip|host|server|address", lambda match: match.rlike(small)),
        Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])", "card|credit|debit|visa|pay", passes_luhn),
        Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "phone|call|tel|mobile|fax", lambda match: F.length(_digits(match)).between(9, 15)),
        Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", "iban|account|bank|transfer", passes_mod_97),
        Kind("local_phone", r"(?<![0-9+(.-])(?<![0-9] )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])", "phone|call|tel|mobile|fax", score=0.3),
    ]


BASE_KINDS = ["email", "ip", "card", "phone"]


def _placed(matches: Column, between: Column) -> Column:
    """Matches with their start, end and the text on both sides."""

    def add(state: Column, i: Column) -> Column:
        match, before = F.get(matches, i), F.get(between, i)
        start = state["at"] + F.length(before)
        end = start + F.length(match)
        sides = F.concat_ws(" ", F.substr(before, F.greatest(F.length(before) - CONTEXT, F.lit(0)) + 1), F.substr(F.get(between, i + 1), F.lit(1), F.lit(CONTEXT)))
        span = F.struct(start.alias("start"), end.alias("end"), match.alias("match"), sides.alias("sides"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    spans = "array<struct<start:int,end:int,match:string,sides:string>>"
    none = F.array().cast(spans)

    def add_group(state: Column, first: Column) -> Column:
        last = F.least(first + _GROUP, F.size(matches)) - 1
        group = F.aggregate(F.sequence(first, last), F.struct(state["at"].alias("at"), none.alias("spans")), add)
        # A list of one lets the group's result be named, so that it is worked out once.
        return F.transform(F.array(group), lambda g: F.struct(g["at"].alias("at"), F.concat(state["groups"], F.array(g["spans"])).alias("groups")))[0]

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{spans}>").alias("groups"))
    return F.aggregate(F.sequence(F.lit(0), F.size(matches) - 1, F.lit(_GROUP)), start, add_group, lambda s: F.flatten(s["groups"]))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """All columns of (doc_id, text) but the text, and ``personal_data``.

    That is a list of (start, rank, end, kind, score), in the order of start and
    ``kinds()``; ``score`` is higher where words beside the span speak of its kind.
    A column already named ``personal_data`` is replaced.
    """
    all_kinds = kinds()
    others = [c for c in documents.columns if c not in ("text", "personal_data")]
    rows = documents.select(F.struct(*others).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("row", "text", *(F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0)).alias(k.name) for k in all_kinds))
    # Only texts with matches are cut; each step is a projection of its own, so no pattern runs twice.
    rows = rows.select("row", *(F.when(F.size(k.name) > 0, F.struct(F.col(k.name).alias("found"), F.split("text", k.pattern, -1).alias("between"))).alias(k.name) for k in all_kinds))

    def spans(rank: int, kind: Kind) -> Column:
        def scored(span: Column) -> Column:
            beside = F.lower(span["sides"]).rlike(rf"\b(?:{kind.words})")
            return F.struct(
                span["start"].alias("start"), F.lit(rank).alias("rank"), span["end"].alias("end"), F.lit(kind.name).alias("kind"),
                (F.lit(kind.score) + F.when(beside, 0.3).otherwise(0.0)).alias("score"),
            )

        placed = _placed(F.col(kind.name)["found"], F.col(kind.name)["between"])
        return F.when(F.col(kind.name).isNotNull(), F.transform(F.filter(placed, lambda s: kind.confirm(s["match"])), scored))

    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,score:double>>")
    found = F.concat(*(F.coalesce(spans(rank, kind), none) for rank, kind in enumerate(all_kinds)))
    rows = rows.select("row", F.sort_array(F.filter(found, lambda s: s["score"] >= LEAST_SCORE)).alias("personal_data"))
    return rows.select("row.*", "personal_data")
