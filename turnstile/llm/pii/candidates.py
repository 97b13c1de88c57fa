"""Generate candidate PII spans and extract the features used to classify them.

The generators favour recall, so they also match order numbers, times, commit hashes and prices.
Candidate spans may overlap.
"""

import ipaddress
import re
from collections import Counter
from collections.abc import Callable
from itertools import pairwise
from math import log2
from typing import NamedTuple

from turnstile.llm.pii.rules import Span, extract_digits, is_card

# Every rule or generator match contains this pattern, so texts without it can be skipped.
PREFILTER_PATTERN = r"[0-9@=:]|[\[(](?:at|AT)[\])]"

_AT_PATTERN = r" ?[\[(](?:at|AT)[\])] ?"
_DOT_PATTERN = r"(?: ?[\[(](?:dot|DOT)[\])] ?|\.)"
_DOMAIN_LABEL_PATTERN = r"[\w-]{1,63}"

_CONTEXT_CHARS = 32
# Access key prefixes used by well-known services.
_KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "eyJ",
    "ghp_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
)
# Context words that suggest the following number or code is not PII.
_NON_PII_WORDS = (
    "build checksum commit id invoice isbn item md5 model order part price ref revision serial "
    "sha sku ticket time total tracking version"
)


def _is_ipv6(value: str) -> bool:
    try:
        return ipaddress.IPv6Address(value).packed[0] >= 0x20
    except ValueError:
        return False


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if it is valid."""
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _regex_validator(pattern: str) -> Callable[[str], bool]:
    return lambda value: re.fullmatch(pattern, value) is not None


class CandidateGenerator(NamedTuple):
    """Regexes that capture a candidate in group 1, a format validator, and context cue words."""

    patterns: tuple[str, ...]
    well_formed: Callable[[str], bool]
    cues: str


GENERATORS = {
    "spelled_email": CandidateGenerator(
        (
            rf"\b([\w.+-]{{1,64}}{_AT_PATTERN}{_DOMAIN_LABEL_PATTERN}(?:{_DOT_PATTERN}{_DOMAIN_LABEL_PATTERN})+)",
        ),
        _regex_validator(r".*\W[A-Za-z]{2,6}"),
        "contact email mail reach write",
    ),
    "hex_ip": CandidateGenerator(
        (r"(?<![\w:])([0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7})(?![\w:])",),
        _is_ipv6,
        "address client from host ip",
    ),
    "card_number": CandidateGenerator(
        (r"\b(?=(\d{4}([ .-]?)\d{4}\2\d{4}\2\d{4})\b)",),
        is_card,
        "amex card credit debit mastercard visa",
    ),
    "local_phone": CandidateGenerator(
        (
            r"(?<![\w(])((?:\(\d{2,5}\) ?|\d{2,5}[ ./-]?)\d{2,4}(?:[ .-]?\d{2,4}){1,3})\b",
        ),
        _regex_validator(r"(\([2-9]\d\d\) ?|[2-9]\d\d[.-])[2-9]\d\d[.-]\d{4}"),
        "call cell fax mobile phone tel telephone",
    ),
    "ssn": CandidateGenerator(
        (r"\b(\d{3}([ -]?)\d{2}\2\d{4})\b",),
        _regex_validator(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"),
        "security social ssn taxpayer",
    ),
    "iban": CandidateGenerator(
        (r"\b([A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",),
        lambda value: iban_remainder(value) == 1,
        "account bank iban transfer",
    ),
    "secret": CandidateGenerator(
        (
            r"""[=:] {0,2}["']?([^\s"'<>,;]{6,})""",
            r"(?<![\w-])(?=[A-Za-z_-]*\d)([\w-]{16,})",
        ),
        lambda value: value.startswith(_KEY_PREFIXES),
        "apikey bearer key passwd password pwd secret token",
    ),
}

_COMPILED_PATTERNS = [
    (kind, re.compile(pattern, re.ASCII))
    for kind, generator in GENERATORS.items()
    for pattern in generator.patterns
]
_PREFILTER_RE = re.compile(PREFILTER_PATTERN)
_CONTEXT_WORD_RE = re.compile("[a-z][a-z0-9]*")


def generate_candidates(text: str) -> list[Span]:
    """Return the distinct candidate spans from all generators. Spans never cross a line break."""
    candidates, line_start = set(), 0
    for line in text.split("\n"):
        if _PREFILTER_RE.search(line):
            candidates.update(
                Span(kind, line_start + match.start(1), line_start + match.end(1))
                for kind, pattern in _COMPILED_PATTERNS
                for match in pattern.finditer(line)
            )
        line_start += len(line) + 1
    return sorted(candidates)


def _character_class(char: str) -> int:
    return 1 * char.isdigit() + 2 * char.islower() + 3 * char.isupper()


def _cue_proximity(words_before: list[str], cues: str) -> float:
    """Return 1/n if the nearest cue is n words back, or 0 if there is no cue."""
    cue_words = cues.split()
    return next(
        (
            1 / n
            for n, word in enumerate(reversed(words_before), 1)
            if word in cue_words
        ),
        0,
    )


def extract_features(text: str, span: Span) -> list[float]:
    """Build a feature vector from a candidate's kind, format and surrounding context."""
    value = text[span.start : span.end]
    generator = GENERATORS[span.kind]
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + 2]
    words_before = _CONTEXT_WORD_RE.findall(before.lower())
    char_classes = [_character_class(char) for char in value]
    return [
        *(span.kind == kind for kind in GENERATORS),
        generator.well_formed(value),
        len(value),
        len(extract_digits(value)),
        *(char_classes.count(char_class) / len(value) for char_class in range(4)),
        sum(prev != curr for prev, curr in pairwise(char_classes)) / len(value),
        -sum(n / len(value) * log2(n / len(value)) for n in Counter(value).values()),
        _cue_proximity(words_before, generator.cues),
        _cue_proximity(words_before, _NON_PII_WORDS),
        before.rstrip(" \"'").endswith(("=", ":")),
        before.endswith(("'", '"')),
        before.endswith(tuple("#$€£/.-")),
        after.startswith(tuple(".,/:-")) and after[1:].isalnum(),
    ]
