"""All addresses and numbers below are synthetic test data or examples published in the relevant standards."""

import hashlib
import random
import re

from tablecook.llm.pii import BASE_KINDS, detect_pii, mask_pii
from tablecook.llm.queries import summarize_pii
from tests.llm.support import DOCUMENT_SCHEMA
from tests.support import assert_rows_equal, plan_of


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def is_card(match):
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(match)))
    )
    return 14 <= len(extract_digits(match)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_spans(frame, *texts):
    rows = detect_pii(frame(DOCUMENT_SCHEMA, enumerate(texts))).collect()
    return [
        [(span.kind, row.text[span.start : span.end], span.score) for span in row.spans]
        for row in rows
    ]


def test_base_spans_match_reference_regexes(frame):
    parts = [
        "a@b.c",
        "+x@y.org",
        "4111 1111 1111 1111",
        "4111111111111112",
        "1.2.3.4",
        "0255.0.00.256",
        "09.199.0.250",
    ]
    parts += ["+1 (202) 555-0101", "+4111111111111111", *"@.-+ 7\n😀é", " ", " and "]
    rng = random.Random(1)
    texts = [
        None,
        "",
        *("".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(400)),
    ]
    for row, text in zip(
        summarize_pii(frame(DOCUMENT_SCHEMA, enumerate(texts))).collect(),
        texts,
        strict=True,
    ):
        spans = find_reference_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        ), text
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in BASE_KINDS
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_detection_uses_checksums_and_context_keywords(frame):
    spans = detect_spans(
        frame,
        "pay to DE89 3704 0044 0532 0130 00, not GB82WEST12345698765433",
        "SSN: 219-09-9999",
        "score 219-09-9999 and SSN" + " " * 50 + "SSN 666-12-3456",
        "Call (202) 555-0101",
        "lot 202-555-0101",
        "visa 4111 1111 1111 1111 12 29",
        "client 10.0.0.1",
        "version 10.0.0.1",
        "+1 (202) 555-0101 4111111111111111 4111111111111112",
    )
    assert spans == [
        [("iban", "DE89 3704 0044 0532 0130 00", 0.8)],
        [("ssn", "219-09-9999", 0.7)],
        [("ssn", "219-09-9999", 0.7)],
        [("local_phone", "(202) 555-0101", 0.7)],
        [],
        [("embedded_card", "4111 1111 1111 1111", 0.7)],
        [("ip", "10.0.0.1", 0.9)],
        [("ip", "10.0.0.1", 0.3)],
        [
            ("embedded_phone", "+1 (202) 555-0101", 0.6),
            ("embedded_card", "4111111111111111", 0.6),
        ],
    ]


def test_masking_merges_overlapping_spans_and_preserves_other_data(frame):
    cases = [
        (None, None),
        ("", ""),
        ("nothing in 2024", "nothing in 2024"),
        ("﻿😀 a@b.c﻿ é 1.2.3.4", "﻿😀 [EMAIL]﻿ é [IP]"),
        ("to me@1.2.3.4.org and 5.6.7.8.", "to [EMAIL] and [IP]."),
    ] * 2
    schema = "doc_id BIGINT, text STRING, spans INT, `a.b` INT"
    masked_df = mask_pii(frame(schema, [(None, text, 1, 2) for text, _ in cases]))
    assert_rows_equal(masked_df, [(None, expected, 1, 2) for _, expected in cases])


def test_masking_handles_long_character_runs_and_many_spans(frame):
    runs = " x ".join(
        ["a" * 300_000, "1 " * 100_000, "9" * 100_000, "+1" + "(" * 100_000]
    )
    texts = [f"{runs} x@{'a.' * 100_000}b", "é a@b.c " * 20_000]
    masked_df = mask_pii(frame(DOCUMENT_SCHEMA, enumerate(texts)))
    assert_rows_equal(masked_df, [(0, f"{runs} [EMAIL]"), (1, "é [EMAIL] " * 20_000)])


def test_handles_empty_input_and_existing_spans_column(frame):
    assert_rows_equal(summarize_pii(frame(DOCUMENT_SCHEMA)), [])
    assert detect_pii(frame("text STRING, spans INT", [(None, 1)])).first() == (
        None,
        [],
    )


def test_plan_has_no_python_udf_or_shuffle(spark):
    documents_df = spark.range(1).selectExpr("id AS doc_id", "string(id) AS text")
    assert not re.search(
        "Python|Arrow|Exchange", plan_of(summarize_pii(mask_pii(documents_df)))
    )
