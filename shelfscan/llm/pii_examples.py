"""Synthetic training data for the default PII detector. All names, numbers and keys are randomly generated."""

import random
import string
from collections.abc import Iterator

from shelfscan.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    Span,
    extract_digits,
    passes_luhn,
)

# Each template placeholder expands to a random character from its alphabet; "~" gives a word and "`" a byte value.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "&": "0123456789ABCDEF",
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}

_CARD_TEMPLATES = (
    "################",
    "#### #### #### ####",
    "####-####-####-####",
    "####.####.####.####",
    "3### ###### #####",
)
_DIGEST_TEMPLATES = ("%" * 32, "%" * 40, "%" * 64, "&" * 32, "&" * 40)

# Each entry is (kind, keyword category, distinctive templates, ambiguous templates). Distinctive templates are PII
# unless preceded by a "harmless" keyword; ambiguous ones are PII only after a keyword from their own category.
_PII_TEMPLATES = (
    (
        "mailbox",
        "contact",
        (
            "~ [at] ~ [dot] com",
            "~.~(at)~.org",
            "~é.##@~#.~.com",
            "~@~ü.de",
            "~{at}~{dot}net",
        ),
        (),
    ),
    (
        "host",
        "contact",
        (
            ":".join(["%%%%"] * 8),
            "2001:db8::%%%:%%%%",
            ":".join(["%%"] * 6),
            "`[.]`[.]`[.]`",
        ),
        (),
    ),
    ("host", "contact", ("`.`.`.`",), ()),
    ("account", "payment", _CARD_TEMPLATES, ("############", "##############")),
    (
        "account",
        "payment",
        ("DE## #### #### #### #### ##", "GB##^^^^##############", "FR" + "#" * 25),
        (),
    ),
    (
        "telephone",
        "contact",
        ("(###) ###-####", "###-###-####", "###.###.####", "+# (###) ###-####"),
        ("##########",),
    ),
    (
        "telephone",
        "contact",
        ("0# ## ## ## ##", "0### #######", "0##/#######", "00## ### ### ###"),
        ("###-####",),
    ),
    ("identity", "identity", ("###-##-####",), ("#########", "### ## ####")),
    (
        "secret",
        "secret",
        ("sk_" + "*" * 30 + "#", "^" * 19 + "#", "*" * 20 + "#" + "*" * 19),
        _DIGEST_TEMPLATES,
    ),
)

# Templates for dates, times, amounts, ranges, versions, ISBNs, identifiers and paths.
_NON_PII_TEMPLATES = (
    "20##-0#-1#",
    "1#.0#.19##",
    "0#/2#/20##",
    "20##-0#-2# 1#:3#:0#",
    "1#:4#:2#",
    "19##-20##",
    "(19##-19##)",
    "$#######",
    "# ### ###",
    "##.###.###",
    "#####.##",
    "#.########",
    "0.##############",
    "## ## ## ## ## ## ## ##",
    "#.#.####.###",
    "#.##.9##.#",
    "978-#-###-#####-#",
    "978##########",
    "17###########",
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    "~-~-~-20##",
    "~/~/v#/~_~",
    "~_~_~#",
    "~@~",
)


def generate_synthetic_examples(
    count: int = 5000, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield random sentences containing generated values, along with the spans of the values that are PII.

    Every fourth example mimics a data record, with adjacent values whose boundaries are ambiguous.
    """
    rng = random.Random(seed)
    for index in range(count):
        text, spans, is_record = "", [], index % 4 == 0
        for _ in range(4 if is_record else 1):
            kind, category, value = _generate_labelled_value(
                rng, may_have_cue=not is_record
            )
            prefix, suffix = rng.choice(
                ((" ", ""), (": ", ""), (" no. ", ""), ("=", ""), (' = "', '"'))
            )
            text += "".join(
                f"{_word(rng)} " for _ in range(0 if text else rng.randrange(6))
            )
            text += rng.choice(CONTEXT_KEYWORDS[category]) + prefix if category else ""
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += (
                value
                + (suffix if category else "")
                + (" " if is_record else rng.choice((" ", " ", ", ", ". ", "\n")))
            )
        yield text + _word(rng), spans


def _generate_labelled_value(
    rng: random.Random, may_have_cue: bool
) -> tuple[str | None, str | None, str]:
    """Return the PII kind (None for non-PII), the preceding keyword's category (if any) and a random value."""
    if rng.random() < 0.3:
        return (
            None,
            "harmless" if may_have_cue and rng.random() < 0.3 else None,
            _fill_template(rng.choice(_NON_PII_TEMPLATES), rng),
        )
    kind, pii_category, distinctive_templates, ambiguous_templates = rng.choice(
        _PII_TEMPLATES
    )
    template = rng.choice(distinctive_templates + ambiguous_templates)
    category = (
        rng.choice((pii_category, pii_category, None, None, "harmless"))
        if may_have_cue
        else None
    )
    value = _fill_template(template, rng)
    if template in _CARD_TEMPLATES and rng.random() < 0.5:
        return (
            kind,
            category,
            next(
                card
                for check_digit in string.digits
                if passes_luhn(extract_digits(card := value[:-1] + check_digit))
            ),
        )
    is_pii = (
        category == pii_category
        or kind in ("mailbox", "host")
        or category is None
        and template in distinctive_templates
    )
    return kind if is_pii else None, category, value


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(character: str) -> str:
        if character in "~`":
            return _word(rng) if character == "~" else str(rng.randrange(256))
        return rng.choice(_PLACEHOLDER_ALPHABETS.get(character, character))

    return "".join(map(expand_placeholder, template))


def _word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
