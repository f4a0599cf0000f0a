"""PII entity detection using regex patterns and validators built from native Spark functions."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from cancelmart.llm.arrays import find_all, let

TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"


@dataclass(frozen=True)
class EntityKind:
    """Detection rule for one kind of entity.

    Attributes:
        pattern: A Java regular expression.
        identify: Normalizes a match to its canonical form, or returns null to discard it.
        marker: Substring present in every match. Texts without it are skipped.
    """

    name: str
    pattern: str
    identify: Callable[[Column], Column] = lower
    marker: str = ""


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]+", "")


def _normalize_ip_address(match: Column) -> Column:
    octets = transform(split(match, r"\."), lambda octet: octet.try_cast("int"))
    return when(forall(octets, lambda octet: octet <= 255), octets.cast("string"))


def _normalize_card_number(match: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    def validate_digits(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), luhn_term)
        checksum = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10
        return when(length(digits).between(14, 19), when(checksum == 0, digits))

    return let(_extract_digits(match), validate_digits)


def _normalize_phone_number(match: Column) -> Column:
    return let(
        _extract_digits(match),
        lambda digits: when(length(digits).between(10, 15), digits),
    )


# The possessive quantifiers and lookbehinds do not affect what matches. They prevent Java's regex
# engine from overflowing the stack on long digit runs and rescanning long words at every character.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL = rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
PII_KINDS = (
    EntityKind("email", _EMAIL, marker="@"),
    EntityKind(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _normalize_ip_address
    ),
    EntityKind("card", r"[0-9](?:[ -]?[0-9]){13,}+", _normalize_card_number),
    EntityKind(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _normalize_phone_number, marker="+"
    ),
)


def build_phrase_entity_kind(name: str, phrases: Sequence[str]) -> EntityKind:
    """Build a case-insensitive, whole-word rule for sensitive phrases such as names or diagnoses."""
    if not phrases or not all(phrases):
        raise ValueError("list at least one phrase, and no empty one")
    alternation = "|".join(map(re.escape, sorted(phrases, key=len, reverse=True)))
    return EntityKind(
        name, f"(?iu)(?<!{TERM_CHARACTER})(?:{alternation})(?!{TERM_CHARACTER})"
    )


def find_entities(text: Column, kinds: Sequence[EntityKind] = PII_KINDS) -> Column:
    """Return an array of (`start`, `rank`, `end`, `kind`, `entity`) mentions in non-null text.

    Mentions are sorted by start offset, then by the kind's position in `kinds`. Each kind is matched
    independently, left to right. Matches that fail validation are discarded without a retry.
    """
    return sort_array(
        concat(*(_find_mentions(text, kind, rank) for rank, kind in enumerate(kinds)))
    )


def _find_mentions(text: Column, kind: EntityKind, rank: int) -> Column:
    def build_mention(match: Column) -> Column:
        return struct(
            match["start"].alias("start"),
            lit(rank).alias("rank"),
            match["end"].alias("end"),
            lit(kind.name).alias("kind"),
            concat(lit(f"{kind.name}:"), kind.identify(match["value"])).alias("entity"),
        )

    mentions = transform(find_all(text, kind.pattern), build_mention)
    valid_mentions = F.filter(mentions, lambda mention: mention["entity"].isNotNull())
    return when(text.contains(kind.marker), valid_mentions).otherwise(array())
