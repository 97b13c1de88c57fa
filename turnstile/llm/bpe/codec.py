"""Encode and decode Arrow batches according to a ``tokenizer.json`` config."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from turnstile.llm.batches import lengths_to_offsets, to_list_array
from turnstile.llm.bpe.backtracking import BacktrackingEncoder
from turnstile.llm.bpe.splitting import (
    WordSplitter,
    added_token_placeholder,
    spelled_bytes,
)

# Size of each worker's LRU cache of word encodings, enough for about half a million words.
_REMEMBERED_BYTES = 16 << 20
_ID_LIST_TYPE = pa.list_(pa.int32())
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def check_supported(config: dict) -> None:
    """Raise ``ValueError`` unless the tokenizer is a byte-level BPE this module reproduces exactly."""
    model = config["model"]
    decoder = config.get("decoder")
    suffix = model.get("end_of_word_suffix") or ""
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    symbols = {symbol + end for symbol in ByteLevel.alphabet() for end in ("", suffix)}
    if model.get("type") != "BPE" or not symbols <= set(model["vocab"]):
        unsupported.append("a model other than byte-level BPE")
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"the decoder {decoder['type']}")
    for token in config["added_tokens"]:
        is_normalized = token["normalized"] and config.get("normalizer")
        has_whitespace = (
            len(token["content"].split()) != 1
            or token["content"] != token["content"].strip()
        )
        if (
            is_normalized
            or has_whitespace
            or any(map(token.get, _UNSUPPORTED_TOKEN_OPTIONS))
        ):
            unsupported.append(f"the added token {token['content']!r}")
    if unsupported:
        raise ValueError(f"unsupported tokenizer: {', '.join(unsupported)}")


def _flat_map(
    lists: pa.ListArray, expand: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Flat-map ``expand`` over each list, expanding each distinct element only once."""
    dict_encoded = lists.flatten().dictionary_encode()
    expanded = expand(dict_encoded.dictionary).take(dict_encoded.indices)
    offsets = lengths_to_offsets(expanded.value_lengths().to_numpy())
    return to_list_array(
        expanded.flatten(),
        offsets[lengths_to_offsets(lists.value_lengths().to_numpy())],
    )


class TextEncoder:
    """Encodes texts as token ids."""

    def __init__(self, config: dict) -> None:
        model = config["model"]
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        # Words are represented as bytes. With an end-of-word suffix, the last byte is offset by 256.
        self._end_shift = 256 if suffix else 0
        symbols = {
            chr(spelled_bytes(symbol)[0] + shift): vocabulary[symbol + end]
            for symbol in ByteLevel.alphabet()
            for shift, end in ((0, ""), (self._end_shift, suffix))
        }
        rules = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in rules]
        self._encoder = BacktrackingEncoder(symbols, merges)
        self._splitter = WordSplitter(config)
        self._added = {
            added_token_placeholder(token["content"]): token["id"]
            for token in config["added_tokens"]
        }
        self._remembered = pa.schema(
            {"word": pa.string(), "ids": _ID_LIST_TYPE}
        ).empty_table()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. A null text yields an empty list."""
        return _flat_map(
            self._splitter.chunks(texts.fill_null("")), self._encode_chunks
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        return _flat_map(self._splitter.words(chunks), self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words and move those words to the front of the LRU cache."""
        word_indices = pc.index_in(self._remembered["word"], value_set=words)
        hit_indices = word_indices.drop_null().to_numpy()
        miss_indices = np.setdiff1d(
            np.arange(len(words)), hit_indices, assume_unique=True
        )
        cached_ids = (
            self._remembered["ids"].filter(word_indices.is_valid()).combine_chunks()
        )
        new_ids = pa.array(
            map(self._encode_word, words.take(miss_indices).to_pylist()), _ID_LIST_TYPE
        )
        ids = pa.concat_arrays([cached_ids, new_ids]).take(
            np.argsort(np.r_[hit_indices, miss_indices])
        )

        recent_entries = pa.table({"word": words, "ids": ids})
        cache = pa.concat_tables(
            [recent_entries, self._remembered.filter(word_indices.is_null())]
        )
        self._remembered = cache[
            : len(cache) * _REMEMBERED_BYTES // max(cache.nbytes, 1)
        ]
        return ids

    def _encode_word(self, word: str) -> list[int]:
        if word in self._added:
            return [self._added[word]]
        word_bytes = word.encode()
        last_symbol = chr(word_bytes[-1] + self._end_shift)
        return self._encoder.encode(word_bytes[:-1].decode("latin-1") + last_symbol)


class TextDecoder:
    """Decodes token ids to text, using a single buffer of token bytes and an offset table."""

    def __init__(self, config: dict) -> None:
        has_decoder = bool(config.get("decoder"))
        self._separator, to_bytes = (
            (b"", spelled_bytes) if has_decoder else (b" ", str.encode)
        )
        pieces = {
            token: to_bytes(text) for text, token in config["model"]["vocab"].items()
        }
        pieces |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        ordered_pieces = [pieces.get(token, b"") for token in range(max(pieces) + 1)]
        self._offsets = lengths_to_offsets(
            np.array([len(piece) for piece in ordered_pieces])
        ).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(self._offsets),
            pa.py_buffer(b"".join(ordered_pieces)),
        ]
        self._spellings = pa.Array.from_buffers(
            pa.binary(), len(ordered_pieces), buffers
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy().astype(np.int64)
        in_vocab = self._offsets.take(ids + 1, mode="clip") > self._offsets.take(
            ids, mode="clip"
        )
        offsets = lengths_to_offsets(in_vocab)[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        joined = pc.binary_join(
            to_list_array(self._spellings.take(ids[in_vocab]), offsets), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )
