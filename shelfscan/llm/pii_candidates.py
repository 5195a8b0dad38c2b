"""Rule-based PII matching, candidate span generation and feature extraction for the PII classifier."""

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A ``start:end`` range of a text, measured in code points."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    """Return only the ASCII digits in ``value``."""
    return "".join(character for character in value if "0" <= character <= "9")


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _is_valid_ipv4(value: str) -> bool:
    return all(
        len(octet := raw_octet.lstrip("0")) <= 3 and int(octet or 0) <= 255
        for raw_octet in value.split(".")
    )


def _is_valid_card_number(value: str) -> bool:
    return 13 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


# Formats that are always redacted, as (required substring, pattern, match validator).
# The lookbehinds do not affect results; they avoid retrying the pattern at every character of a long run.
_STRICT_RULES = {
    "email": (
        "@",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
    ),
    "ip": (".", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_valid_ipv4),
    "card": ("", r"[0-9](?:[ -]?[0-9]++)++", _is_valid_card_number),
    "phone": (
        "+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}

# Permissive patterns whose matches may overlap. The model classifies each match.
_AT = r"(?:@| ?[\[({]at[\])}] ?)"
_DOT = r"(?:\.| ?[\[({](?:dot|\.)[\])}] ?)"
_CANDIDATE_RULES = (
    (
        "mailbox",
        rf"(?i)(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{0,8}}",
    ),
    ("host", r"(?i)(?<![\w:])[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7}(?!\w)"),
    ("host", rf"(?i)(?<![0-9.])[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}}(?![0-9])"),
    (
        "account",
        r"(?<![0-9])(?:[0-9]{12,19}|[0-9]{4}(?:[ .-][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])",
    ),
    (
        "account",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
    ),
    ("telephone", r"(?<![\w+(./-])\+?\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?!\w)"),
    ("telephone", r"(?<![\w+(./-])\+?\(?[0-9](?:[ ()./-]{0,2}[0-9]){8,14}?(?= [0-9(])"),
    ("identity", r"(?<![0-9-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9-])"),
    ("secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]{0,200}[0-9])[A-Za-z0-9_+/-]{16,}+={0,2}"),
)

STRICT_PII_KINDS = tuple(_STRICT_RULES)
PII_KINDS = (*STRICT_PII_KINDS, *dict.fromkeys(kind for kind, _ in _CANDIDATE_RULES))

# Every span is contained in a single line that matches this pattern.
PREFILTER_PATTERN = r"[0-9@]|[\[({][Aa][Tt][\])}]"

# Keywords that indicate the type of the following value: four PII categories, plus non-PII numbers and codes.
CONTEXT_KEYWORDS = {
    "contact": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
        "contact",
        "mail",
    ),
    "payment": (
        "card",
        "visa",
        "mastercard",
        "account",
        "iban",
        "konto",
        "carte",
        "tarjeta",
    ),
    "identity": ("ssn", "social security", "passport", "taxpayer"),
    "secret": ("token", "key", "secret", "password", "bearer", "auth"),
    "harmless": (
        "order",
        "invoice",
        "isbn",
        "tracking",
        "serial",
        "version",
        "commit",
        "checksum",
        "total",
        "item",
    ),
}

_CONTEXT_CHARS = 40
_FORMAT_CHARS = " -./:(+@_["
_PREFILTER_REGEX = regex.compile(PREFILTER_PATTERN)
_STRICT_PATTERNS = [
    (kind, substring, regex.compile(pattern), validator)
    for kind, (substring, pattern, validator) in _STRICT_RULES.items()
]
_CANDIDATE_PATTERNS = [
    (kind, regex.compile(pattern)) for kind, pattern in _CANDIDATE_RULES
]
_LAST_KEYWORD_PATTERNS = [
    regex.compile(rf"(?ri)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})")
    for words in CONTEXT_KEYWORDS.values()
]
_DATE = regex.compile(
    r"(?:19|20)\d\d([./-])[01]?\d\1[0-3]?\d\b|[0-3]?\d([./-])[0-3]?\d\2(?:19|20)\d\d\b"
)
_NUMBER = regex.compile(r"[0-9]+")


def find_candidate_lines(text: str) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, line)`` for each line that may contain PII."""
    end = 0
    while match := _PREFILTER_REGEX.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.end())
        end = len(text) if end < 0 else end
        yield start, text[start:end]


def find_strict_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each strict rule that pass its validator."""
    for offset, line in find_candidate_lines(text):
        for kind, substring, pattern, validator in _STRICT_PATTERNS:
            for match in pattern.finditer(line) if substring in line else ():
                if validator(match[0]):
                    yield Span(kind, offset + match.start(), offset + match.end())


def find_candidates(text: str) -> Iterator[tuple[Span, list[float]]]:
    """Yield the span and feature vector of every candidate pattern match."""
    for offset, line in find_candidate_lines(text):
        for rule_index, (kind, pattern) in enumerate(_CANDIDATE_PATTERNS):
            for match in pattern.finditer(line, overlapped=True):
                start = offset + match.start()
                end = offset + match.end()
                context_features = _extract_context_features(
                    text[max(start - _CONTEXT_CHARS, 0) : start], text[end : end + 2]
                )
                rule_one_hot = [
                    rule_index == index for index in range(len(_CANDIDATE_RULES))
                ]
                yield Span(kind, start, end), [
                    *rule_one_hot,
                    *_extract_format_features(match[0]),
                    *context_features,
                ]


def _extract_format_features(value: str) -> list[float]:
    digit_groups = _NUMBER.findall(value) or [""]
    char_counts = Counter(value)
    digits = "".join(digit_groups)
    return [
        len(value),
        len(digits),
        len(digits) / len(value),
        sum(map(str.isupper, value)) / len(value),
        sum(map(str.islower, value)) / len(value),
        -sum(n / len(value) * math.log2(n / len(value)) for n in char_counts.values()),
        len(digit_groups),
        len(digit_groups[0]),
        len(digit_groups[-1]),
        max(map(len, digit_groups)),
        max(int(group[:4] or 0) for group in digit_groups) > 255,
        int(digits[:1] or -1),
        passes_luhn(digits),
        _DATE.match(value) is not None,
        value[-1].isalpha(),
        *(char_counts[character] for character in _FORMAT_CHARS),
    ]


def _extract_context_features(before: str, after: str) -> list[float]:
    keyword_matches = (pattern.search(before) for pattern in _LAST_KEYWORD_PATTERNS)
    return [
        *(
            len(before) - match.end() if match else _CONTEXT_CHARS
            for match in keyword_matches
        ),
        before.rstrip(" \"'").endswith(("=", ":")),
        before.endswith(("$", "€", "£", "#")),
        before.rstrip(" ()./-")[-1:].isdigit(),
        before[-1:].isalnum() or after[:1].isalnum(),
        after[1:].isdigit() and after[0] == " ",
        after[1:].isalnum() and not after[0].isspace(),
    ]
