"""Pattern-based PII detection: email addresses, IP addresses, payment cards and phone numbers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.spans import let, matches


@dataclass(frozen=True)
class PiiType:
    """A PII type: its regex, a match validator, and a normaliser that identifies the entity.

    ``hint`` is a much cheaper prefilter regex found in every match; texts without it are skipped.
    """

    hint: str
    pattern: str
    is_valid: Callable[[Column], Column]
    identity: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        term = digit.cast("int") * (1 + index % 2)
        return F.when(term > 9, term - 9).otherwise(term)

    def passes_luhn_check(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
        checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), passes_luhn_check)


# The possessive quantifiers and lookbehinds do not change what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
PII_TYPES = {
    "email": PiiType(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        F.lower,
    ),
    "ip": PiiType(
        r"\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip_address,
        lambda value: value,
    ),
    "card": PiiType(
        "[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card_number, _extract_digits
    ),
    "phone": PiiType(
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
        _extract_digits,
    ),
}


def mentions(text: Column) -> Column:
    """Return PII spans, each with its ``kind`` and an ``entity`` hash of the normalised value.

    Spans are sorted by type, in ``PII_TYPES`` order, then by start. Types are matched independently,
    so spans of different types may overlap. Invalid matches are dropped and not rescanned.
    """

    def find_spans(name: str, pii_type: PiiType) -> Column:
        valid_matches = F.filter(
            matches(text, pii_type.pattern),
            lambda span: pii_type.is_valid(span["value"]),
        )
        spans = F.transform(
            valid_matches,
            lambda span: F.struct(
                span["start"].alias("start"),
                span["end"].alias("end"),
                F.lit(name).alias("kind"),
                F.xxhash64(F.lit(name), pii_type.identity(span["value"])).alias(
                    "entity"
                ),
            ),
        )
        return F.when(text.rlike(pii_type.hint), spans).otherwise(F.array())

    return F.concat(
        *(find_spans(name, pii_type) for name, pii_type in PII_TYPES.items())
    )
