"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    apply_random_edits,
    prose,
    create_df,
    read_sample_column,
    with_extra_columns,
)
from tests.support import row_multiset
from turnstile.llm.jaccard import join
from turnstile.llm.jaccard.join import (
    JaccardIndex,
    drop_near_duplicates,
    near_duplicate_groups,
)
from turnstile.llm.jaccard.signatures import PrefixScheme
from turnstile.llm.words import shingle_sets


def shingles(text, size=5):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + size])
        for i in range(max(len(words) - size, 0) + 1)
        if words
    )


def expected_similar_pairs(sets, threshold_pct=75):
    return {
        (a, b, overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b in combinations(sorted(sets), 2)
        if (overlap := len(sets[a] & sets[b]))
        and 100 * overlap >= threshold_pct * (len(sets[a]) + len(sets[b]) - overlap)
    }


def expected_groups(sets, threshold_pct=75):
    roots = {doc_id: doc_id for doc_id in sets}
    for a, b, _, _ in expected_similar_pairs(sets, threshold_pct):
        new_root, old_root = sorted((roots[a], roots[b]))
        roots = {
            doc_id: new_root if root == old_root else root
            for doc_id, root in roots.items()
        }
    return {doc_id: (len(sets[doc_id]), root) for doc_id, root in roots.items()}


def collect_groups(groups_df):
    return {
        doc_id: (row.n_shingles, row.component_id)
        for doc_id, row in collect_by_id(groups_df).items()
    }


def make_overlapping_texts():
    """Generate exact and near-threshold duplicates, an edit chain, and texts sharing a passage."""
    rng = random.Random(1)
    original = prose(rng, 90)
    passage = prose(rng, 60)
    chain = [prose(rng, 80)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [apply_random_edits(rng, original, rng.randint(0, 5)) for _ in range(120)]
    texts += [f"{passage} {prose(rng, rng.randint(1, 25))}" for _ in range(60)]
    texts += [prose(rng, rng.randint(1, 12), vocabulary=3) for _ in range(60)]
    texts += [*chain, *[original.upper()] * 30, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    return texts


@given(
    st.lists(
        st.none() | st.text("aAbÄ\x00 \n\x1c\u00a0", max_size=60),
        min_size=1,
        max_size=6,
    )
)
@settings(deadline=None)
def test_hashing_preserves_shingle_overlap(texts):
    hashed = shingle_sets(pa.array(texts, pa.string()), 3)
    hashed_sets = [
        set(tokens) for tokens in np.split(hashed.values, hashed.bounds[1:-1])
    ]
    raw_sets = [shingles(text, 3) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in raw_sets for b in raw_sets
    ]


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(3, 4), Fraction(9, 10), Fraction(1)]
)
def test_sets_at_threshold_share_signature_within_size_bounds(threshold):
    rng = random.Random(2)
    scheme = PrefixScheme(threshold, class_limits=(2, 3))
    for _ in range(600):
        classes, union_size = rng.choice([(2, 3, 4), (3, 4), (3,), (4,)]), rng.randint(
            1, 300
        )
        tokens = [(rng.choice(classes), rng.getrandbits(63)) for _ in range(union_size)]
        if rng.random() < 0.5:
            tokens.sort()
        diff_size = int(union_size * (1 - threshold))
        split_index = rng.randint(0, diff_size)
        x, y = sorted(tokens[:split_index] + tokens[diff_size:]), sorted(
            tokens[split_index:]
        )
        x_sigs, y_sigs = (
            scheme.signatures(len(token_set), *np.array(token_set).T[::-1])
            for token_set in (x, y)
        )
        assert any(
            x_sigs[sig] >= len(y) and y_sigs[sig] >= len(x)
            for sig in x_sigs.keys() & y_sigs
        )


def test_signature_count_is_bounded_for_large_set_of_frequent_tokens():
    tokens = np.sort(np.random.default_rng(0).integers(0, 2**63, 20_000))
    signatures = PrefixScheme(Fraction(3, 4), (2, 3)).signatures(
        20_000, tokens, np.full(20_000, 9)
    )
    assert 5_000 < len(signatures) < 100_000


def test_groups_and_links_match_brute_force_on_skewed_data(
    spark, hot_groups, monkeypatch
):
    monkeypatch.setattr(join, "_LANE_ROWS", 16)
    monkeypatch.setattr(join, "_CHEAP_PAIRS", 0)
    texts = make_overlapping_texts()
    sets = dict(enumerate(map(shingles, texts)))
    index = JaccardIndex.build(make_documents(spark, texts), class_limits=(3, 30))
    assert collect_groups(index.groups()) == expected_groups(sets)
    min_id_by_set = {
        shingle_set: doc_id for doc_id, shingle_set in reversed(sets.items())
    }
    assert row_multiset(index.links()) == row_multiset(
        expected_similar_pairs(
            {doc_id: shingle_set for shingle_set, doc_id in min_id_by_set.items()}
        )
    )
    degrees = Counter(
        doc_id for link in expected_similar_pairs(sets) for doc_id in link[:2]
    )
    assert row_multiset(index.link_counts()) == row_multiset(
        (doc_id, degrees[doc_id]) for doc_id in sets
    )


def test_matches_suffix_of_long_text_at_exact_threshold(spark):
    words = [f"w{i}" for i in range(40_001)]
    texts = [" ".join(part) for part in (words, words[-20_001:], words[:20_000])]
    index = JaccardIndex.build(
        make_documents(spark, texts), threshold=0.5, shingle_words=2
    )
    assert index.links().collect() == [(0, 1, 20_000, 40_000)]


def test_shared_passage_below_threshold_yields_no_candidate_pairs(spark, monkeypatch):
    def make_unique_words(prefix, count):
        return " ".join(f"{prefix}-{i}" for i in range(count))

    texts = [
        f"{make_unique_words('passage', 84)} {make_unique_words(doc_id, 20)}"
        for doc_id in range(2000)
    ]
    monkeypatch.setattr(
        JaccardIndex, "_verified", lambda *_: pytest.fail("pairs were proposed")
    )
    groups_df = JaccardIndex.build(make_documents(spark, texts)).groups()
    assert collect_groups(groups_df) == {
        doc_id: (100, doc_id) for doc_id in range(2000)
    }


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (3, "a b"),
        (3, "z"),
        (4, None),
        (5, None),
        (None, "a b"),
    ]
    docs = with_extra_columns(
        create_df(spark, "doc_id long, text string", rows), "component_id", "a.b"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert row_multiset(deduped_df.select("doc_id", "text")) == row_multiset(
        [rows[0], *rows[4:]]
    )


def test_empty_table_has_no_groups(spark):
    index = JaccardIndex.build(make_documents(spark, []))
    assert index.groups().collect() == index.link_counts().collect() == []


def test_sample_corpus(spark, samples):
    texts = read_sample_column(samples / "sf0.01", "documents", "doc_id", "text")
    expected = expected_groups(
        {doc_id: shingles(text) for doc_id, text in texts.items()}
    )
    assert (
        collect_groups(near_duplicate_groups(spark, str(samples / "sf0.01")))
        == expected
    )
