"""Test byte-pair encoding against sequentially applied merges and the ``tokenizers`` package."""

import json
import os
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    physical_plan,
    prose,
    create_df,
    read_sample_column,
    with_extra_columns,
)
from turnstile.llm.bpe import backtracking, codec
from turnstile.llm.bpe.backtracking import BacktrackingEncoder
from turnstile.llm.bpe.codec import TextDecoder, TextEncoder, check_supported
from turnstile.llm.bpe.tokenize import (
    DEFAULT_TOKENIZER,
    BytePairTokenizer,
    token_digests,
)

TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|startoftext|>",
    "</w>",
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "\x85",
    "\x1c",
    "\u00a0",
    "\u0301",
    "Σ",
    "12",
    "the",
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4), max_size=12
).map("".join)


def tokenizer_file(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"]) / name


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def assert_like_package(request):
    path = tokenizer_file(request.param)
    definition = json.loads(path.read_text())
    reference = Tokenizer.from_file(str(path))
    encoder = TextEncoder(definition)
    decoder = TextDecoder(definition)

    def assert_matches_reference(texts):
        expected = [
            encoding.ids
            for encoding in reference.encode_batch(texts, add_special_tokens=False)
        ]
        ids = encoder.encode(pa.array(texts, pa.string()))
        assert ids.to_pylist() == expected
        assert decoder.decode(ids).to_pylist() == reference.decode_batch(
            expected, skip_special_tokens=False
        )

    return assert_matches_reference


def test_backtracking_matches_sequential_merges():
    rng = random.Random(0)
    for _ in range(200):
        pair_to_id = {}
        while len(pair_to_id) < 25:
            vocab_size = 2 + len(pair_to_id)
            pair_to_id.setdefault(
                tuple(int(vocab_size * rng.random() ** 2) for _ in "lr"), vocab_size
            )
        merges = [(*pair, merged) for pair, merged in pair_to_id.items()]
        encoder = BacktrackingEncoder({"\x00": 0, "\x01": 1}, merges)
        for _ in range(20):
            word = expected = "".join(rng.choices("\x00\x01", k=rng.randint(1, 30)))
            for left, right, merged in merges:
                expected = expected.replace(chr(left) + chr(right), chr(merged))
            assert encoder.encode(word) == list(map(ord, expected))


@given(st.lists(TEXTS, min_size=1, max_size=5))
@settings(deadline=None, max_examples=200)
def test_arbitrary_texts(assert_like_package, texts):
    assert_like_package(texts)


def test_low_code_points_and_long_words(assert_like_package):
    rng = random.Random(1)
    assert_like_package(
        [f"a{chr(code)}B {chr(code)}1 .{chr(code)}" for code in range(0x500)]
    )
    assert_like_package(
        ["a" * 30_001, "".join(rng.choices("etaoin", k=30_000)), "!" * 5000]
    )


def test_cache_eviction_does_not_change_results(assert_like_package, monkeypatch):
    monkeypatch.setattr(codec, "_REMEMBERED_BYTES", 300)
    monkeypatch.setattr(backtracking, "_REMEMBERED_PAIRS", 5)
    rng = random.Random(2)
    digits_to_letters = str.maketrans("0123456789", "etaoinshrd")
    for _ in range(10):
        assert_like_package([prose(rng, 30).translate(digits_to_letters)])


def test_encodes_and_decodes_dataframes(spark):
    reference = Tokenizer.from_file(str(tokenizer_file()))
    tokenizer = BytePairTokenizer.load(spark)
    texts = [*EDGE_CASE_TEXTS, "Twice.", "Twice.", "many words " * 250_000]
    docs = with_extra_columns(make_documents(spark, texts), "token_ids", "a.b")
    result_df = tokenizer.decode(tokenizer.encode(docs))
    assert result_df.columns == [*docs.columns, "decoded"]
    for doc_id, row in collect_by_id(result_df).items():
        assert row.token_ids == reference.encode(texts[doc_id] or "").ids
        assert row.decoded == reference.decode(row.token_ids, skip_special_tokens=False)
    assert tokenizer.round_trip(make_documents(spark, [])).collect() == []


def test_decode_skips_null_and_unknown_ids(spark):
    df = create_df(
        spark,
        "n long, token_ids array<long>",
        [(0, None), (1, [-1, 0, None, 10**9, 1])],
    )
    decoded_df = BytePairTokenizer.load(spark).decode(df).orderBy("n")
    assert [row.decoded for row in decoded_df.collect()] == ["", '! "']


def test_rejects_unsupported_tokenizer():
    definition = json.loads(tokenizer_file().read_text())
    definition["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        check_supported(definition)


def test_sample_corpus(spark, samples):
    reference = Tokenizer.from_file(str(tokenizer_file()))
    sf_dir = samples / "sf0.001"
    result_df = token_digests(spark, str(sf_dir))
    assert "Exchange" not in physical_plan(result_df)
    actual = collect_by_id(result_df)
    for doc_id, text in read_sample_column(
        sf_dir, "documents", "doc_id", "text"
    ).items():
        ids = reference.encode(text).ids
        hash_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        assert actual[doc_id] == (
            doc_id,
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in hash_inputs),
        )
