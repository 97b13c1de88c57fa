"""Test winnowing-based decontamination against a brute-force search of every window."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    prose,
    create_df,
    read_sample_column,
    with_extra_columns,
)
from tests.support import row_multiset
from turnstile.llm.decontamination import (
    benchmark_contamination,
    drop_contaminated,
    find_contamination,
    winnow,
)
from turnstile.llm.tables import SCHEMAS


def words_of(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_contamination(texts, items, window=10):
    """Yield each text's word count, matched word positions and matching benchmark item IDs."""
    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            ids_by_ngram[words[start : start + window]].add(item_id)
    ngram_sizes = {len(ngram) for ngram in ids_by_ngram}
    for words in map(words_of, texts):
        matches = [
            (start, n)
            for n in ngram_sizes
            for start in range(len(words) - n + 1)
            if words[start : start + n] in ids_by_ngram
        ]
        matched_ids = {
            item
            for start, n in matches
            for item in ids_by_ngram[words[start : start + n]]
        } - {None}
        yield len(words), sorted(
            {start + offset for start, n in matches for offset in range(n)}
        ), sorted(matched_ids)


def test_winnowing_selects_leftmost_minimum_hash_per_window():
    ngram_hashes = np.array([7, 3, 9, 3, 8, 8, 8, 1], np.uint64) << np.uint64(8)
    assert winnow(ngram_hashes, np.arange(6), choices=3).tolist() == [1, 3, 4, 7]


@pytest.mark.parametrize("window", [10, 3])
def test_finds_all_matching_windows(spark, window):
    rng = random.Random(window)
    passage = prose(rng, 40).split()
    items = [(n, prose(rng, n, vocabulary=4)) for n in range(6, 20)]
    items += [
        (30, " ".join(passage)),
        (30, " ".join(passage)),
        (31, None),
        (32, "?!"),
        (33, "ONE"),
    ]
    items += [(None, "漢字, 🙂\u00a0x\u2028y"), (34, "x " * 30)]
    texts = [prose(rng, rng.randint(0, 80), vocabulary=4) for _ in range(80)]
    texts += [
        f"z {'-'.join(passage[start : start + n])} z".upper()
        for start in range(0, 32, 3)
        for n in (9, 10, 11)
    ]
    texts += [*EDGE_CASE_TEXTS, "x " * 500, " ".join(["y"] * 100_000 + passage[-10:])]

    result_df = find_contamination(
        make_documents(spark, texts),
        create_df(spark, SCHEMAS["benchmark"], items),
        window,
    )
    rows = [row for _, row in sorted(collect_by_id(result_df).items())]
    positions = [[pos for span in row.spans for pos in range(*span)] for row in rows]
    assert [row.n_hit for row in rows] == list(map(len, positions))
    assert [
        (row.n_words, row_positions, row.item_ids)
        for row, row_positions in zip(rows, positions)
    ] == list(reference_contamination(texts, items, window))


def test_drops_only_contaminated_rows_with_duplicate_or_null_ids(spark):
    clean_rows = [(1, "fine"), (2, None), (2, None), (None, "fine")]
    df = create_df(
        spark,
        "doc_id long, text string",
        [(1, "the key"), (None, "The key!"), *clean_rows],
    )
    docs = with_extra_columns(df, "row", "text_hash", "n_hit")
    clean_df = drop_contaminated(
        docs, create_df(spark, SCHEMAS["benchmark"], [(0, "the key")])
    )
    assert clean_df.columns == docs.columns
    assert row_multiset(clean_df.select("doc_id", "text")) == row_multiset(clean_rows)


def test_empty_tables(spark):
    empty_df, single_item_df = (
        create_df(spark, SCHEMAS["benchmark"], rows) for rows in ([], [(0, "a")])
    )
    result_df = find_contamination(make_documents(spark, ["a b"]), empty_df).drop(
        "text_hash"
    )
    assert result_df.collect() == [(0, 2, 0, [], [])]
    assert find_contamination(make_documents(spark, []), single_item_df).collect() == []


def test_sample_corpus(spark, samples):
    sf_dir = samples / "sf0.01"
    texts = read_sample_column(sf_dir, "documents", "doc_id", "text")
    items = read_sample_column(sf_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            len(positions),
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            bool(positions),
        )
        for doc_id, (n_words, positions, item_ids) in zip(
            texts, reference_contamination(texts.values(), items.items())
        )
    ]
    assert any(row[-1] for row in expected)
    assert row_multiset(benchmark_contamination(spark, str(sf_dir))) == row_multiset(
        expected
    )
