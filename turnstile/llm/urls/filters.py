"""Match URLs against allow and block globs in a single pass with a bit-parallel automaton."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.batches import arrow_schema, arrow_struct_column, to_record_batch
from turnstile.llm.columns import text_or_empty, with_struct_fields
from turnstile.llm.tables import read_table
from turnstile.llm.urls.automaton import ShiftAnd, Step
from turnstile.llm.urls.canonical import canonicalize_host, canonicalize_path

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """A verdict for URLs matching a pattern, which is split into host and path at its first slash.

    The host matches itself and all subdomains; an empty host matches any host. The path matches by
    prefix, or exactly if it ends in ``$``. In both parts, ``*`` matches any sequence of characters
    and ``?`` matches a single character.
    """

    verdict: str
    pattern: str


SITE_RULES = (
    Rule(BLOCK, "net/"),
    Rule(ALLOW, "example.net/en/"),
    Rule(BLOCK, "example.com/de/"),
    Rule(ALLOW, "org/fr/"),
)

# URLs with no useful training text: adult domains, downloads, and account or shopping pages.
_ADULT_DOMAINS = ("adult", "porn", "sex", "xxx")
_DOWNLOAD_TYPES = ("apk", "dmg", "exe", "gif", "iso", "jpg", "mp3", "mp4", "png", "zip")
_SERVICE_PAGES = ("cart", "checkout", "login", "logout", "signin", "signup", "wp-admin")
GENERAL_RULES = (
    *(Rule(BLOCK, domain) for domain in _ADULT_DOMAINS),
    *(Rule(BLOCK, f"/*.{extension}$") for extension in _DOWNLOAD_TYPES),
    *(Rule(BLOCK, f"/{page}{suffix}") for page in _SERVICE_PAGES for suffix in "/$"),
)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_VERDICT_SCHEMA = (
    "rule string, canonical_rule string, general_rule string, verdict string"
)
# The automaton input is ".host#path". Neither part can contain "#", and wildcards never match it.
_NON_SEPARATOR_BYTES = bytes(byte for byte in range(256) if byte != ord("#"))
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_ONE_CHARACTER = Step(
    _NON_SEPARATOR_BYTES.translate(None, _UTF8_CONTINUATION_BYTES),
    _UTF8_CONTINUATION_BYTES,
)


def extract_host(url: Column) -> Column:
    """Extract the host after the first ``://`` up to a ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return F.translate(
        F.regexp_extract(url, _HOST_AND_PATH, 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.regexp_extract(url, _HOST_AND_PATH, 2)


def _compile_rule(rule: Rule) -> list[Step]:
    if rule.verdict not in (ALLOW, BLOCK) or "#" in rule.pattern:
        raise ValueError(f"not a valid rule: {rule}")
    host, slash, rest = rule.pattern.encode().partition(b"/")
    path = slash + (rest[:-1] if rest.endswith(b"$") else rest + b"*")
    steps = [Step(b"")]
    for byte in (b"*." + host.lower() if host else b"*") + b"#" + path:
        if byte == ord("*"):
            steps[-1] = steps[-1]._replace(stay=_NON_SEPARATOR_BYTES)
        else:
            steps.append(_ONE_CHARACTER if byte == ord("?") else Step(bytes([byte])))
    return steps


def _sort_by_precedence(rules: Sequence[Rule]) -> list[Rule]:
    return sorted(
        rules,
        key=lambda rule: (-len(rule.pattern), rule.verdict != BLOCK, rule.pattern),
    )


def _canonicalize_address(address: bytes) -> bytes:
    host, _, path = address[1:].partition(b"#")
    return b".%s#%s" % (canonicalize_host(host), canonicalize_path(path))


def apply_url_rules(
    df: DataFrame,
    rules: Sequence[Rule],
    general_rules: Sequence[Rule] = GENERAL_RULES,
    default: str = ALLOW,
) -> DataFrame:
    """Parse the ``url`` column into ``host`` and ``path``, and add an allow or block ``verdict``.

    The longest pattern in ``rules`` that matches the raw URL sets the verdict and is reported as
    ``rule``. If none matches, the canonical URL is checked against ``rules`` (``canonical_rule``)
    and then ``general_rules`` (``general_rule``), so ports, userinfo, percent-encoding and dot
    segments cannot bypass a block. Unmatched URLs get the ``default`` verdict. Block rules take
    precedence over allow rules of equal length.

    A URL that is null or has no ``://`` gets an empty host and path. Long URLs are not truncated.
    Rows, including duplicates, are evaluated independently without a shuffle, and empty input gives
    empty output. The six output columns overwrite any of the same name; all others are preserved.
    """
    sorted_site_rules = _sort_by_precedence(rules)
    sorted_general_rules = _sort_by_precedence(general_rules)
    patterns = [
        _compile_rule(rule) for rule in sorted_site_rules + sorted_general_rules
    ]
    outcomes = [
        *((rule.pattern, None, None, rule.verdict) for rule in sorted_site_rules),
        (None, None, None, default),
        *((None, rule.pattern, None, rule.verdict) for rule in sorted_site_rules),
        *((None, None, rule.pattern, rule.verdict) for rule in sorted_general_rules),
    ]
    spark = df.sparkSession
    num_site_rules = len(sorted_site_rules)
    broadcast_rules = spark.sparkContext.broadcast(
        (ShiftAnd(patterns), to_record_batch(outcomes, arrow_schema(_VERDICT_SCHEMA)))
    )

    def match_rules(addresses: pa.Array) -> list[pa.Array]:
        automaton, outcome_table = broadcast_rules.value
        raw = addresses.to_pylist()
        canonical = [_canonicalize_address(address) for address in raw]
        changed_indices = [
            i for i, address in enumerate(raw) if address != canonical[i]
        ]
        raw_matches = automaton.first_match(raw)
        canonical_matches = raw_matches.copy()
        canonical_matches[changed_indices] = automaton.first_match(
            [canonical[i] for i in changed_indices]
        )
        has_site_match = (raw_matches >= 0) & (raw_matches < num_site_rules)
        return outcome_table.take(
            np.where(
                has_site_match, raw_matches, num_site_rules + 1 + canonical_matches
            )
        ).columns

    url = text_or_empty("url")
    parsed = df.withColumns({"host": extract_host(url), "path": extract_path(url)})
    address = F.concat(F.lit("."), "host", F.lit("#"), "path").cast("binary")
    return with_struct_fields(
        parsed, arrow_struct_column(spark, address, match_rules, _VERDICT_SCHEMA)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict and matching rule for each page in a corpus directory."""
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), SITE_RULES
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "canonical_rule", "general_rule"
    )
