"""Normalise and pre-tokenize texts into words according to a ``tokenizer.json`` config.

The normaliser and pre-tokenizer come from the ``tokenizers`` package, because their Unicode tables
must match exactly. The vocabulary is never passed to that package.
"""

import json
import re

import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# In a byte-level vocabulary, printable bytes map to themselves and the rest to code points from 256 up.
_BYTE_LEVEL_ALPHABET = set(ByteLevel.alphabet())
_SYMBOL_TO_BYTE = dict(
    enumerate(
        (byte for byte in range(256) if chr(byte) not in _BYTE_LEVEL_ALPHABET), 256
    )
)

# Printable Latin characters, which are non-combining and stable across Unicode versions.
_LATIN_CHARS = "".join(map(chr, [*range(0x21, 0x7F), *range(0xA1, 0x250)]))
_NON_LATIN_PATTERN = r"[^!-~\x{A1}-\x{24F}]"
_PER_CHAR_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_SINGLE_SPACE_BOUNDARY = re.compile(r"(?<=\S)(?= \S)")
_WORD_LIST_TYPE = pa.list_(pa.string())


def spelled_bytes(symbols: str) -> bytes:
    """Convert byte-level vocabulary symbols to the raw bytes they represent."""
    return symbols.translate(_SYMBOL_TO_BYTE).encode("latin-1")


def added_token_placeholder(content: str) -> str:
    """Return a placeholder word for an added token that cannot collide with ordinary words."""
    return f"\n{content}\n"


def _word_pattern(config: dict) -> regex.Pattern | None:
    """Return the word regex for the Latin fast path, or None if the config needs the full pipeline."""
    normalizer = config.get("normalizer") or {"normalizers": []}
    steps = normalizer.get("normalizers", [normalizer])
    if any(step not in _PER_CHAR_NORMALIZERS for step in steps):
        return None
    match config["pre_tokenizer"].get("pretokenizers"):
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            "(" not in pattern
        ):
            return regex.compile(pattern)
    return None


class WordSplitter:
    """Splits texts into chunks and then into words, so repeated chunks are processed only once."""

    def __init__(self, config: dict) -> None:
        empty_model = config["model"] | {"vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"added_tokens": [], "model": empty_model})
        )
        self._normalize = (
            str if tokenizer.normalizer is None else tokenizer.normalizer.normalize_str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        added_tokens = (token["content"] for token in config["added_tokens"])
        self._added = sorted(added_tokens, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, self._added)) or '(?!)'})"
        )
        self._drops_white_space = self._words_of("a \n b") == ["a", "b"]
        self._latin_words = _word_pattern(config)
        self._latin_forms = {
            ord(character): self._normalize(character) for character in _LATIN_CHARS
        }

    def chunks(self, texts: pa.Array) -> pa.ListArray:
        """Split texts at whitespace boundaries that do not affect normalisation or pre-tokenization."""
        if self._drops_white_space:
            return pc.ascii_split_whitespace(texts)
        return pa.array(
            map(_SINGLE_SPACE_BOUNDARY.split, texts.to_pylist()), _WORD_LIST_TYPE
        )

    def words(self, chunks: pa.Array) -> pa.ListArray:
        """Split each chunk into words. Latin-only chunks use an equivalent fast path."""
        texts = chunks.to_numpy(zero_copy_only=False)
        if not self._latin_words:
            return pa.array(map(self._words_of, texts), _WORD_LIST_TYPE)
        fallback_pattern = "|".join([_NON_LATIN_PATTERN, *map(re.escape, self._added)])
        fallback_mask = pc.match_substring_regex(chunks, fallback_pattern).to_numpy(
            zero_copy_only=False
        )
        find_all = self._latin_words.findall
        normalized_chars = self._latin_forms
        words = [
            (
                self._words_of(text)
                if needs_fallback
                else find_all(text.translate(normalized_chars))
            )
            for text, needs_fallback in zip(texts, fallback_mask.tolist())
        ]
        return pa.array(words, _WORD_LIST_TYPE)

    def _words_of(self, chunk: str) -> list[str]:
        words = []
        for index, part in enumerate(self._around_added.split(chunk)):
            if index % 2:
                words.append(added_token_placeholder(part))
            elif part:
                pieces = self._pre_tokenize(self._normalize(part))
                words += (spelled_bytes(symbols).decode() for symbols, _ in pieces)
        return words
