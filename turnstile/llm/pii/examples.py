"""Synthetic sentences with labelled PII, for training when no annotated data is available.

All values are randomly generated, not taken from real people. About half of the sentences are hard
negatives, with a value that only resembles PII.
"""

import random
import string
from collections.abc import Iterator

from turnstile.llm.pii.candidates import iban_remainder
from turnstile.llm.pii.rules import Span, find_rule_based_spans, is_card

# Placeholders for the formats below. Each is replaced by a random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase + string.digits,
    "&": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}
_CREDENTIAL_PREFIXES = (
    "password=",
    "pwd: ",
    'token = "',
    "api_key='",
    "SECRET=",
    "Bearer ",
)

# Each template is (kind, value formats, context prefixes).
_PII_TEMPLATES = (
    (
        "spelled_email",
        ("~~~~ [at] ~~~~~ [dot] com", "~~~.~~~~##(at)~~~~.org"),
        ("", "write to "),
    ),
    (
        "hex_ip",
        ("2&&&:&&&&:&&&:&&&&:&&:&&&&:&&&&:&&&", "2&&&:&&&::&&&&"),
        ("", "client "),
    ),
    (
        "card_number",
        ("4###.####.####.####", "5### #### #### ####"),
        ("", "card ", "Visa: "),
    ),
    (
        "card_number",
        ("4###############", "5###-####-####-####"),
        ("", "paid 12 ", "card "),
    ),
    (
        "local_phone",
        ("(%##) %##-####", "%##-%##-####", "%##.%##.####"),
        ("", "call ", "Tel: "),
    ),
    (
        "local_phone",
        ("0## #### ####", "0# ## ## ## ##", "%#########"),
        ("phone ", "call me on "),
    ),
    ("ssn", ("1##-%#-%###", "4##-%#-%###"), ("", "SSN: ", "social security number ")),
    ("ssn", ("1########", "4## ## ####"), ("SSN ", "social security number ")),
    ("iban", ("DE## #### #### #### #### ##", "GB##BANK##############"), ("", "IBAN: ")),
    (
        "secret",
        ("AKIA#" + 15 * "^", "ghp_#" + 35 * "*", "sk-#" + 31 * "*"),
        ("", "", "key: "),
    ),
    (
        "secret",
        (18 * "&", 32 * "&", 40 * "&", "#" + 23 * "*", 40 * "^"),
        _CREDENTIAL_PREFIXES,
    ),
    ("secret", ("~~~~~~##", "*#******!", "#***********"), _CREDENTIAL_PREFIXES[:-1]),
)
_NON_PII_TEMPLATES = (
    (None, ("~~~~ (at) #.##", "~~~ [at] ##.##"), ("", "price ")),
    (None, ("1#:#%:#%", "&&:&&:&&:&&:&&:&&", "#:##:##"), ("", "time ", "from ")),
    (
        None,
        ("19## 19## 20## 20##", "####-####-####-####"),
        ("", "serial ", "tracking "),
    ),
    (
        None,
        ("20##-0#-1#", "## ### ###", "######", "##########", "####.##"),
        ("", "", "total $"),
    ),
    (
        None,
        ("##.##.##.##", "###.###.##.###", 13 * "#", 16 * "#", 9 * "#"),
        ("", "", "id: "),
    ),
    (
        None,
        ("%##-%##-####", "1##-%#-%###"),
        ("order ", "part no. ", "invoice #", "ISBN 0-"),
    ),
    (None, ("AB##^^^^^^^^^^", "XK## #### ####"), ("", "model ")),
    (
        None,
        (40 * "&", 32 * "&", "&&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&"),
        ("", "commit ", "id="),
    ),
    (
        None,
        ("~~~~~~~~", "~~~~~_~~~~~~~_v#", "~~~~~~-~~~~~-20##"),
        ("", "note: ", "x=", 'n = "'),
    ),
    (
        None,
        ("required", "~~~~~~~", "os.environ[", "get_~~~~~()"),
        ("password: ", "token = "),
    ),
    (None, ("//~~~~~.org/~~/####", "~~~~~##"), ("https:", "page=")),
)
_FILLER_WORDS = (
    "a and at but for from here in it new of on our see so that the to was with".split()
)


def _with_check_digits(kind: str | None, value: str) -> str:
    if kind == "card_number":
        return next(
            value[:-1] + digit for digit in string.digits if is_card(value[:-1] + digit)
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + value[4:]):02}{value[4:]}"
    return value


def generate_synthetic_examples(
    count: int, seed: int
) -> Iterator[tuple[str, list[Span]]]:
    """Yield up to ``count`` sentences, each with its PII spans."""
    rng = random.Random(seed)

    def generate_filler() -> str:
        return " ".join(rng.choices(_FILLER_WORDS, k=rng.randint(0, 6)))

    for _ in range(count):
        kind, formats, prefixes = rng.choice(
            rng.choice((_PII_TEMPLATES, _NON_PII_TEMPLATES))
        )
        raw_value = "".join(
            rng.choice(_ALPHABETS.get(char, char)) for char in rng.choice(formats)
        )
        value = _with_check_digits(kind, raw_value)
        prefix = f"{generate_filler()} {rng.choice(prefixes)}"
        suffix = prefix[-1] if prefix[-1] in "'\"" else rng.choice(("", ",", ";"))
        spans = [Span(kind, len(prefix), len(prefix) + len(value))] if kind else []
        # Skip negatives that happen to match a PII rule, as they would be mislabelled.
        if kind or not find_rule_based_spans(value):
            yield f"{prefix}{value}{suffix} {generate_filler()}", spans
