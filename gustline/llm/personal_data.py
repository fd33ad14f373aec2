"""Detect PII spans: email addresses, IP addresses, card numbers and phone numbers.

Matches are leftmost and do not overlap within a PII type. A match that fails validation is dropped
without retrying a shorter one. The patterns use possessive quantifiers and restrict where a match
can start, so long runs of letters or digits are scanned in linear time without growing the stack.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.llm.arrays import let, find_regex_matches


class PiiType(NamedTuple):
    """A PII type's pattern and validator. Texts that do not contain ``marker`` are skipped."""

    name: str
    marker: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card_number(value: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    def passes_luhn(digits: Column) -> Column:
        terms = F.transform(
            F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), compute_luhn_term
        )
        checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.when(F.length(digits).between(14, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), passes_luhn)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


PII_TYPES = (
    PiiType(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    PiiType("ip", ".", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    PiiType("card", "", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    PiiType("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
)


def span(match: Column, rank: int, kind: str, replacement: Column) -> Column:
    """Build a span struct from a match. Spans sort by ``start``, then by their type's ``rank``."""
    return F.struct(
        match["start"].alias("start"),
        F.lit(rank).alias("rank"),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        match["value"].alias("value"),
        replacement.alias("replacement"),
    )


def find_pii_spans(text: Column) -> Column:
    """Return the sorted PII spans in a non-null text. Spans of different types may overlap."""

    def find_spans_for_type(rank: int) -> Column:
        pii_type = PII_TYPES[rank]
        valid = F.filter(
            find_regex_matches(text, pii_type.pattern),
            lambda match: pii_type.is_valid(match["value"]),
        )
        placeholder = F.lit(f"[{pii_type.name.upper()}]")
        spans = F.transform(
            valid, lambda match: span(match, rank, pii_type.name, placeholder)
        )
        return F.when(text.contains(pii_type.marker), spans).otherwise(F.array())

    email_spans, *numeric_spans = map(find_spans_for_type, range(len(PII_TYPES)))
    return F.sort_array(
        F.when(text.rlike("[0-9]"), F.concat(email_spans, *numeric_spans)).otherwise(
            email_spans
        )
    )
