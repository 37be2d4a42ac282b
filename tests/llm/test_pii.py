"""PII detection tests. All addresses, accounts and numbers are synthetic or published examples."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from medalake.llm.pii import detect_pii, find_spans
from tests.llm.corpora import documents, passed_through, with_clashing_columns

CARD = "4111 1111 1111 1111"
IBAN = "GB82 WEST 1234 5698 7654 32"


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(digits):
    weighted = (digit * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value - 9 if value > 9 else value for value in weighted) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 13 <= len(extract_digits(v)) <= 19
        and is_luhn_valid(extract_digits(v)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= len(extract_digits(v)) <= 15),
}


def reference_spans(body):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, body)
        if is_valid(match[0])
    ]


TEXT_FRAGMENTS = [
    *"@.. -+_(a0é\n",
    "b.c",
    "@d.e",
    "255",
    "256",
    "007",
    "1.2.3",
    "555 0100",
    "+1 ",
    CARD,
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_optimized_patterns_match_reference_patterns(body):
    spans = [span[:3] for span in find_spans(body, 0.5) if span[0] in REFERENCE_RULES]
    assert spans == reference_spans(body)


@pytest.mark.parametrize(
    "body, expected",
    [
        (f"pay {IBAN}.", {"iban": IBAN}),
        ("BE68 5390 0754 7034 EUR", {"iban": "BE68 5390 0754 7034"}),
        (f"pay {IBAN.replace('82', '83')}", {}),
        ("SSN: 123-45-6789", {"ssn": "123-45-6789"}),
        ("see 123-45-6789", {}),
        ("SSN: 666-45-6789", {}),
        ("call (202) 555-0143 now", {"local_number": "(202) 555-0143"}),
        ("call +1 (202) 555-0143", {"phone": "+1 (202) 555-0143"}),
        ("part 202-555-0143", {}),
        ("from 2001:db8::8a2e:7334, twice", {"ipv6": "2001:db8::8a2e:7334"}),
        ("at 2024:12:30", {}),
    ],
)
def test_validates_other_pii_types_by_checksum_and_context(body, expected):
    assert {
        pii_type: body[start:end] for pii_type, start, end, _ in find_spans(body, 0.5)
    } == expected


def test_context_adjusts_card_score_without_dropping_the_match():
    spans = [find_spans(f"{word} {CARD}", 0.5) for word in ("order", "see", "Visa")]
    assert [score for ((*_, score),) in spans] == [0.25, 0.6, 0.95]


def test_adversarial_inputs_take_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "1.", "a@", "+1 ", "AB12 ", "0"):
        find_spans(fragment * 100_000 + ".1.1.1 @", 0.5)
    assert time.process_time() - start_time < 10


def test_edge_case_rows(spark):
    overlapping = "😀 me@10.0.0.1 ok"
    texts = [None, "", "nothing 12", overlapping, overlapping, "x " * 10**6 + CARD]
    rows = detect_pii(with_clashing_columns(documents(spark, texts))).collect()
    assert [row.redacted_text[-12:] for row in rows] == (
        ["", "", "nothing 12", "😀 <EMAIL> ok", "😀 <EMAIL> ok", "x x x <CARD>"]
    )
    assert [span[:3] for span in rows[3].pii] == [("email", 2, 13), ("ip", 5, 13)]
    assert rows[0].pii == [] and passed_through(rows[0])


def test_empty_input(spark):
    assert detect_pii(documents(spark, [])).collect() == []
