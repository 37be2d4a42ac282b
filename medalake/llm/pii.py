"""PII detection using pattern matching, checksum validation and context-based scoring.

Emails, IPv4 addresses, card numbers and international phone numbers are reported regardless of
score. The other kinds are prone to false positives and must reach a minimum score to be reported.
"""

import ipaddress
import re
import string
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from medalake.llm.rows import null_to_empty, with_struct_fields
from medalake.llm.words import map_slices

Span = tuple[str, int, int, float]
CandidateFinder = Callable[[str], Iterator[tuple[int, int]]]

_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)
_RESULT_TYPE = pa.struct({"pii": pa.list_(_SPAN_TYPE), "redacted_text": pa.string()})

# Context window size in characters, and the score adjustment for context words found in it.
_BEFORE, _AFTER = 48, 24
_CONTEXT_SCORE_DELTA = 0.35

# Context words suggesting that a match identifies an object rather than a person.
_NON_PII_CONTEXT_WORDS = frozenset(
    "build invoice isbn order part release serial sku ticket version".split()
)

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LETTERS = re.compile(r"[^\W\d_]+")


def _extract_digits(value: str) -> str:
    return re.sub(r"[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    """Return whether the last digit is a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Return whether an IBAN has a plausible length and valid mod-97 check digits."""
    account = account.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in account[4:] + account[:4])
    return 15 <= len(account) <= 34 and int(number) % 97 == 1


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        return ipaddress.IPv6Address(value).packed[0] >= 0x20 and bool(
            _extract_digits(value)
        )
    except ValueError:
        return False


def _is_ssn(value: str) -> bool:
    area = value[:3]
    group = value[4:6]
    serial = value[7:]
    return "000" < area < "900" and area != "666" and group != "00" and serial != "0000"


def _make_regex_finder(pattern: str) -> CandidateFinder:
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def _find_email_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Find each domain and scan backwards, since trying every start position is quadratic."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield start, domain.end()


_IBAN_PATTERN = re.compile(
    r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
)


def _find_iban_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Yield each possible IBAN length, since the pattern can also match trailing uppercase text."""
    for match in _IBAN_PATTERN.finditer(text):
        space_offsets = [
            match.start() + i
            for i, character in enumerate(match[0])
            if character == " "
        ]
        yield from (
            (match.start(), end) for end in [match.end(), *reversed(space_offsets)]
        )


@dataclass(frozen=True)
class Recognizer:
    """Detects one kind of PII, with a base score and the context words that boost it."""

    kind: str
    propose: CandidateFinder
    confirm: Callable[[str], bool]
    score: float
    context: str

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the validated spans in a text with their context-adjusted scores."""
        for start, end in self.propose(text):
            if self.confirm(text[start:end]):
                context_text = f"{text[max(0, start - _BEFORE) : start]} {text[end : end + _AFTER]}"
                words = set(_LETTERS.findall(context_text.lower()))
                context_signal = bool(words.intersection(self.context.split())) - bool(
                    words & _NON_PII_CONTEXT_WORDS
                )
                score = min(
                    1.0, max(0.0, self.score + _CONTEXT_SCORE_DELTA * context_signal)
                )
                yield self.kind, start, end, round(score, 2)


HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer("email", _find_email_candidates, bool, 0.85, "email mail contact write"),
    Recognizer(
        "ip",
        _make_regex_finder(r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}"),
        _is_ipv4,
        0.6,
        "ip address host server client",
    ),
    Recognizer(
        "card",
        _make_regex_finder(r"[0-9](?:[ -]?[0-9])++"),
        lambda value: 13 <= len(digits := _extract_digits(value)) <= 19
        and passes_luhn(digits),
        0.6,
        "card credit debit visa mastercard amex carte karte kreditkarte tarjeta",
    ),
    Recognizer(
        "phone",
        _make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
        0.6,
        "phone tel call mobile fax telefon téléphone teléfono",
    ),
)

THRESHOLDED_RECOGNIZERS = (
    Recognizer(
        "iban",
        _find_iban_candidates,
        passes_mod97,
        0.9,
        "iban account bank konto compte cuenta",
    ),
    Recognizer(
        "ssn",
        _make_regex_finder(
            r"[0-9](?<![\w-].)[0-9]{2}([ -])[0-9]{2}\1[0-9]{4}(?![\w-])"
        ),
        _is_ssn,
        0.4,
        "ssn social security taxpayer",
    ),
    Recognizer(
        "local_number",
        _make_regex_finder(
            r"[(0-9](?<![\w+.-].)(?:[0-9]{3}\) ?|[0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])"
        ),
        lambda value: len(_extract_digits(value)) == 10,
        0.3,
        "phone tel call mobile fax telefon téléphone teléfono",
    ),
    Recognizer(
        "ipv6",
        _make_regex_finder(
            r"[23fF](?<![\w:].)[0-9a-fA-F]{3}(?::[0-9a-fA-F]{0,4}){2,7}(?<!:)(?!\w)"
        ),
        _is_ipv6,
        0.6,
        "ip ipv address host server client",
    ),
)


def find_spans(text: str, min_score: float) -> list[Span]:
    """Return spans ordered by kind, then start. Thresholded kinds never overlap an earlier span."""
    spans = [
        span
        for recognizer in HIGH_CONFIDENCE_RECOGNIZERS
        for span in recognizer.spans(text)
    ]
    for recognizer in THRESHOLDED_RECOGNIZERS:
        accepted = sorted((start, end) for _, start, end, _ in spans)
        max_ends = [0, *accumulate((end for _, end in accepted), max)]
        last_end = 0
        for kind, start, end, score in recognizer.spans(text):
            if score >= min_score and start >= max(
                last_end, max_ends[bisect_left(accepted, (end,))]
            ):
                spans.append((kind, start, end, score))
                last_end = end
    return spans


def redact(text: str, spans: list[Span]) -> str:
    """Replace each span with a placeholder such as ``<EMAIL>``. Overlapping spans are merged."""
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _detect_and_redact(texts: pa.Array, min_score: float) -> pa.Array:
    """Return each text's spans and its redacted text, which is null if there are no spans."""
    results = [([], None)] * len(texts)
    candidate_rows = pc.indices_nonzero(pc.match_substring_regex(texts, "[0-9@]"))
    for row, text in zip(
        candidate_rows.to_pylist(), texts.take(candidate_rows).to_pylist()
    ):
        if spans := find_spans(text, min_score):
            results[row] = spans, redact(text, spans)
    return pa.array(results, _RESULT_TYPE)


def detect_pii(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add the detected PII spans as ``pii`` and the redacted text as ``redacted_text``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``score`` from
    0 to 1. Within a kind, matches are leftmost and non-overlapping, and those that fail validation
    are dropped. A null text is treated as empty and has no spans; long texts are scanned in full,
    in linear time. Duplicate rows get identical results. Output columns overwrite input columns of
    the same name; others pass through. Empty input produces empty output.
    """
    detect_udf = F.arrow_udf(
        lambda texts: map_slices(
            lambda chunk: _detect_and_redact(chunk, min_score), texts
        ),
        from_arrow_type(_RESULT_TYPE),
    )
    result = detect_udf(null_to_empty())
    redacted = F.coalesce(result["redacted_text"], null_to_empty()).alias(
        "redacted_text"
    )
    return with_struct_fields(docs, F.struct(result["pii"].alias("pii"), redacted))
