"""Detect and mask personally identifiable information (PII) using only native Spark expressions, without a shuffle.

A regular expression finds candidate spans of each kind, a validator such as a checksum confirms them, and context
words raise or lower their score. The patterns use possessive quantifiers and match only at the start of a character
run, so matching takes linear time and cannot overflow the stack on long texts.
"""

from __future__ import annotations

import codecs
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_prepend,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    flatten,
    greatest,
    least,
    left,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
)

from tablecook.llm.columns import let, prefix_scan, sanitize_text

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3
# Context words suggesting that a number or address is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "release",
    "isbn",
    "order",
    "invoice",
    "serial",
    "tracking",
    "sku",
)


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _has_digit_count(match: Column, min_digits: int, max_digits: int) -> Column:
    return length(_extract_digits(match)).between(min_digits, max_digits)


def passes_luhn(match: Column) -> Column:
    """Check whether the digits in ``match`` pass the Luhn checksum."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    digits = regexp_extract_all(reverse(match), lit("[0-9]"), 0)
    return (
        aggregate(
            transform(digits, weight_digit), lit(0), lambda total, digit: total + digit
        )
        % 10
        == 0
    )


def passes_mod_97(match: Column) -> Column:
    """Check whether an IBAN passes the mod-97 checksum (ISO 7064)."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rotated = concat(substr(match, lit(5)), left(match, lit(4)))
    return (
        aggregate(
            regexp_extract_all(rotated, lit("[A-Z0-9]"), 0), lit(0), update_remainder
        )
        == 1
    )


def _is_valid_card_number(match: Column) -> Column:
    return _has_digit_count(match, 14, 19) & passes_luhn(match)


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one kind of PII.

    :param pattern: regex whose leftmost non-overlapping matches are candidates. Those failing ``is_valid`` are dropped.
    :param trigger: cheap prefilter regex matching any text with such a span. Each distinct trigger is evaluated once.
    :param score: initial score of a valid span, adjusted by ``context_words`` and :data:`NEGATIVE_CONTEXT_WORDS`.
    :param is_base: whether valid spans are reported regardless of their score.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    context_words: tuple[str, ...]
    is_base: bool = False
    trigger: str = "[0-9]"


_CARD_CONTEXT_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "carte",
    "karte",
    "tarjeta",
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "telephone",
    "tel",
    "mobile",
    "cell",
    "call",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)


def _adjacent_digits_pattern(number_pattern: str) -> str:
    return rf"(?<=[0-9][\x20-]){number_pattern}(?![0-9])|(?<![0-9]){number_pattern}(?=[\x20-][0-9])"


RECOGNIZERS = (
    Recognizer(
        "email",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        is_valid=lambda match: lit(True),
        score=0.7,
        context_words=("email", "mail", "mailto", "contact", "courriel", "correo"),
        is_base=True,
        trigger="@",
    ),
    Recognizer(
        "ip",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        is_valid=lambda match: match.rlike(
            r"\A(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})(?:\.|\z)){4}\z"
        ),
        score=0.6,
        context_words=("ip", "ipv4", "address", "host", "client", "login"),
        is_base=True,
    ),
    Recognizer(
        "card",
        pattern=r"[0-9](?:[\x20-]?[0-9])++",
        is_valid=_is_valid_card_number,
        score=0.7,
        context_words=_CARD_CONTEXT_WORDS,
        is_base=True,
    ),
    Recognizer(
        "phone",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        is_valid=lambda match: _has_digit_count(match, 10, 15),
        score=0.6,
        context_words=_PHONE_CONTEXT_WORDS,
        is_base=True,
    ),
    Recognizer(
        "iban",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[0-9]{1,3})?)\b",
        is_valid=passes_mod_97,
        score=0.8,
        context_words=(
            "iban",
            "account",
            "bank",
            "transfer",
            "konto",
            "compte",
            "cuenta",
        ),
    ),
    # Numbers next to other digits, such as a card's expiry date. The rules above reject these as one long number.
    Recognizer(
        "embedded_card",
        pattern=_adjacent_digits_pattern("[0-9]{14,19}"),
        is_valid=passes_luhn,
        score=0.6,
        context_words=_CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "embedded_card",
        pattern=_adjacent_digits_pattern(r"[0-9]{4}(?:[\x20-][0-9]{4}){3}"),
        is_valid=passes_luhn,
        score=0.4,
        context_words=_CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "embedded_phone",
        pattern=r"\+[0-9]{1,3}[\x20.-]?\(?[0-9]{3}\)?[\x20.-]?[0-9]{3}[.-][0-9]{4}(?=[\x20().-]++[0-9])",
        is_valid=lambda match: _has_digit_count(match, 10, 15),
        score=0.6,
        context_words=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        pattern=r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        is_valid=lambda match: ~match.rlike(r"\A(?:000|666|9)|-00-|-0000"),
        score=0.4,
        context_words=("ssn", "social security", "taxpayer"),
    ),
    Recognizer(
        "local_phone",
        pattern=r"(?<![0-9+(-])(?<![0-9][\x20.])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}\b",
        is_valid=lambda match: _extract_digits(match).rlike(r"\A[2-9]..[2-9]"),
        score=0.4,
        context_words=_PHONE_CONTEXT_WORDS,
    ),
)
BASE_KINDS = tuple(recognizer.kind for recognizer in RECOGNIZERS if recognizer.is_base)


def _score_with_context(
    recognizer: Recognizer, before: Column, after: Column
) -> Column:
    context = concat_ws(
        " ", right(before, lit(CONTEXT_CHARS)), left(after, lit(CONTEXT_CHARS))
    )

    def contains_any(words: Sequence[str]) -> Column:
        return (
            context.rlike(rf"(?iU)\b(?:{'|'.join(words)})\b").cast("int")
            if words
            else lit(0)
        )

    score = recognizer.score + CONTEXT_WEIGHT * (
        contains_any(recognizer.context_words) - contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(greatest(least(score, lit(1.0)), lit(0.0)), 2)


def _find_recognizer_spans(
    text: Column, recognizer: Recognizer, rank: int, min_score: float
) -> Column:
    """Find one recognizer's spans. Spark returns no match offsets, so accumulate the match and gap lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            fields = struct(
                (end - length(matches[index])).alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
                lit(recognizer.kind).alias("kind"),
                _score_with_context(recognizer, gaps[index], gaps[index + 1]).alias(
                    "score"
                ),
            )
            return when(recognizer.is_valid(matches[index]), fields)

        segment_lengths = transform(
            matches, lambda match, index: length(gaps[index]) + length(match)
        )
        spans = transform(prefix_scan(segment_lengths, operator.add), build_span)
        return F.filter(
            spans,
            lambda span: span["score"] >= (0 if recognizer.is_base else min_score),
        )

    def matches_to_spans(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            let(
                split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
            ),
        )

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), matches_to_spans)


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array of (``start``, ``end``, ``kind``, ``score``) structs, sorted by start, then recognizer order.

    Offsets are 0-based code point positions, and ``end`` is exclusive. Spans of different kinds may overlap.
    """

    def find_trigger_spans(bound_text: Column, trigger: str) -> Column:
        ranked = (
            (recognizer, rank)
            for rank, recognizer in enumerate(recognizers)
            if recognizer.trigger == trigger
        )
        span_arrays = array(
            *(
                _find_recognizer_spans(bound_text, r, rank, min_score)
                for r, rank in ranked
            )
        )
        return when(bound_text.rlike(trigger), flatten(array_compact(span_arrays)))

    def find_all_spans(bound_text: Column) -> Column:
        span_arrays = array(
            *(
                find_trigger_spans(bound_text, t)
                for t in sorted({r.trigger for r in recognizers})
            )
        )
        return transform(
            sort_array(flatten(array_compact(span_arrays))),
            lambda span: span.dropFields("rank"),
        )

    return let(text, find_all_spans)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a tag such as ``[EMAIL]``. Overlapping spans merge and use the first tag."""

    def replace_spans(bound_spans: Column, utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips a leading byte order mark, so prepend one to keep each slice intact.
            slice_bytes = substring(
                utf32, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return decode(concat(lit(codecs.BOM_UTF32_BE), slice_bytes), "UTF-32")

        def render_segment(span: Column, index: Column) -> Column:
            tag = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= max_ends[index],
                concat(slice_text(max_ends[index], span["start"]), tag),
            )

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(bound_spans, render_segment), ""), suffix)

    def apply_mask(bound_spans: Column) -> Column:
        # UTF-32 is fixed-width and allows direct slicing, whereas each UTF-8 slice would rescan from the start.
        utf32 = encode(text, "UTF-32")
        max_ends = array_prepend(prefix_scan(bound_spans["end"], greatest), 0)
        masked = let(
            utf32,
            lambda utf32: let(
                max_ends, lambda max_ends: replace_spans(bound_spans, utf32, max_ends)
            ),
        )
        return when(size(bound_spans) > 0, masked).otherwise(text)

    return let(spans, apply_mask)


def detect_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``spans`` column by applying :func:`find_pii_spans` to each document's full ``text``.

    Null or empty text has no spans. All rows, including duplicates, and all other columns are preserved. An
    existing ``spans`` column is overwritten.
    """
    return documents.withColumn(
        "spans", find_pii_spans(sanitize_text(), recognizers, min_score)
    )


def mask_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Mask PII in the ``text`` column using :func:`mask_spans`. Null text and text without spans are unchanged."""
    text = make_valid_utf8("text")
    return documents.withColumn(
        "text", mask_spans(text, find_pii_spans(text, recognizers, min_score))
    )
