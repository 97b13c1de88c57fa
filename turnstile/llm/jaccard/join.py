"""Find near-duplicate documents by exact Jaccard similarity of word shingles, without sampling."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.llm.columns import temp_column_name
from turnstile.llm.jaccard.shingles import summarise_shingle_sets, find_shared_shingles
from turnstile.llm.jaccard.signatures import (
    PrefixScheme,
    overlap_upper_bound,
    compute_signatures,
)
from turnstile.llm.tables import read_table
from turnstile.operators.graphs import connected_components
from turnstile.operators.joins import lookup
from turnstile.scratch import materialize
from turnstile.session import settings

THRESHOLD = 0.75
SHINGLE_WORDS = 5
# Document frequency limits: index shingles singly up to 32, in pairs up to 32,768, then in triples.
CLASS_LIMITS = (32, 32_768)

# A signature's postings are salted into buckets of about this size, each compared in its own task.
_LANE_ROWS = 512
# Stop comparing against hubs once at most this many candidate pairs per posting remain.
_CHEAP_PAIRS = 64
_POSTING_COLUMNS = ("signature", "doc_id", "size", "reach")
# Every step is materialized, so shuffle file cleanup need not wait for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class JaccardIndex:
    """The distinct shingle sets of a corpus, indexed by their prefix signatures.

    ``members`` has one row per document: doc_id, n_shingles, and ``copy_of``, the smallest id with
    the same set. That id represents the set in ``links``.
    """

    members: DataFrame
    sets: DataFrame
    signed: DataFrame
    threshold: Fraction

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        threshold: float = THRESHOLD,
        shingle_words: int = SHINGLE_WORDS,
        class_limits: tuple[int, ...] = CLASS_LIMITS,
    ) -> "JaccardIndex":
        """Index the ``doc_id`` and ``text`` columns of a DataFrame; other columns are ignored.

        Texts are split into words on ASCII whitespace, with A-Z lower-cased. A text shorter than a
        shingle is treated as one shingle. Null or blank texts have no shingles and match nothing.
        Texts are not truncated, and shingles are compared by 64-bit hash. Rows with a null id are
        dropped. Rows that share an id are deduplicated, keeping the text that sorts last. Empty
        input gives an empty index. ``class_limits`` affects performance, never the result.
        """
        min_jaccard = Fraction(threshold).limit_denominator(10_000)
        if not 0 < min_jaccard <= 1 or shingle_words < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle must have a word"
            )
        docs = docs.select(F.col("doc_id").cast("long"), "text").dropna(subset="doc_id")
        with settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
            summaries = summarise_shingle_sets(docs, shingle_words)
            if not summaries.groupBy("doc_id").count().where("count > 1").isEmpty():
                docs = materialize(
                    docs.groupBy("doc_id").agg(F.max("text").alias("text"))
                )
                summaries = summarise_shingle_sets(docs, shingle_words)
            members = materialize(_with_representatives(summaries))
            representatives = members.where("doc_id = copy_of AND n_shingles > 0")
            sets = find_shared_shingles(
                docs, summaries, representatives, shingle_words, min_jaccard
            )
            signatures = materialize(
                compute_signatures(
                    sets, PrefixScheme(min_jaccard, tuple(sorted(class_limits)))
                )
            )
        return cls(members.drop("spread"), sets, signatures, min_jaccard)

    def links(self) -> DataFrame:
        """Return all similar pairs of distinct sets as (a, b, n_common, n_union) with a < b.

        A group of n near-duplicates has about n^2/2 such pairs. ``groups`` avoids that cost.
        """
        return self._verified(
            self._remaining_pairs(materialize(_cross_group_postings(self._postings())))
        )

    def link_counts(self) -> DataFrame:
        """Return each doc_id with ``n_links``, the number of other documents similar to it.

        Exact duplicates are counted without pairing; otherwise this costs as much as ``links``.
        """
        copy_counts = materialize(
            self.members.where("n_shingles > 0").groupBy("copy_of").count()
        )
        links = materialize(self.links().select("a", "b"))
        symmetric_links = links.union(links.select("b", "a"))
        neighbours = lookup(
            symmetric_links, copy_counts.toDF("b", "n"), "b", "inner"
        ).select("a", "n")
        partial_counts = copy_counts.select(
            "copy_of", (F.col("count") - 1).alias("n")
        ).union(neighbours)
        totals = partial_counts.groupBy("copy_of").agg(F.sum("n").alias("n"))
        member_counts = lookup(self.members, totals, "copy_of")
        return member_counts.select("doc_id", F.zeroifnull("n").alias("n_links"))

    def groups(self) -> DataFrame:
        """Return doc_id, n_shingles, ``component_id`` and ``copy_of`` for each document.

        ``component_id`` is the smallest id in the document's connected component. Each set is first
        compared with a single hub, which clusters near-duplicates with one comparison per member.
        After that, all sets that share a signature are paired, but only across different groups.
        """
        with settings(self.sets.sparkSession, _SHUFFLE_CLEANUP_CONF):
            roots = self._roots().toDF("copy_of", "root")
        return lookup(self.members, roots, "copy_of").select(
            "doc_id",
            "n_shingles",
            F.coalesce("root", "copy_of").alias("component_id"),
            "copy_of",
        )

    def _roots(self) -> DataFrame:
        """Find the connected component root of each linked set.

        Compares against hubs while each round halves the candidate pairs, then verifies the rest.
        """
        postings, prev_n_pairs = self._postings(), None
        roots = postings.select("doc_id", "root").limit(0)
        while True:
            postings = materialize(_cross_group_postings(postings))
            pairs_per_posting = F.when(
                F.col("root") != F.col("main_root"), F.col("holders")
            )
            n_postings, n_pairs = postings.agg(
                F.count("*"), F.sum(pairs_per_posting)
            ).first()
            if not n_pairs:
                return roots
            use_hubs = (
                prev_n_pairs is None
                or _CHEAP_PAIRS * n_postings < n_pairs < prev_n_pairs / 2
            )
            candidates = (
                _hub_pairs(postings) if use_hubs else self._remaining_pairs(postings)
            )
            roots = connected_components(
                self._verified(candidates).select("a", "b").union(roots)
            )
            if not use_hubs:
                return roots
            postings = lookup(
                postings.select(*_POSTING_COLUMNS),
                roots.toDF("doc_id", "root"),
                "doc_id",
            )
            postings = postings.withColumn("root", F.coalesce("root", "doc_id"))
            prev_n_pairs = n_pairs

    def _postings(self) -> DataFrame:
        signatures = F.inline(F.arrays_zip("signature", "reach"))
        return self.signed.select(
            "doc_id", "size", signatures, F.col("doc_id").alias("root")
        )

    def _is_similar(self, overlap: Column, size_sum: Column) -> Column:
        return (
            overlap * self.threshold.denominator
            >= (size_sum - overlap) * self.threshold.numerator
        )

    def _remaining_pairs(self, postings: DataFrame) -> DataFrame:
        """Return cross-group pairs that share a signature and pass the size and overlap filters.

        Members of a signature's largest group are never joined with each other.
        """
        with_bitmaps = lookup(
            postings, self.signed.select("doc_id", "n_shared", "bitmap"), "doc_id"
        )
        in_main = (F.col("root") == F.col("main_root")).alias("in_main")
        posting = F.struct(
            "doc_id", "root", "size", "reach", "n_shared", "bitmap", in_main
        )
        n_salts = F.ceil(F.col("holders") / _LANE_ROWS)
        all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("lane")
        salt = F.pmod(F.xxhash64("doc_id"), n_salts).alias("lane")
        replicated = with_bitmaps.where(~in_main).select(
            "signature", all_salts, posting.alias("x")
        )
        salted = with_bitmaps.select("signature", salt, posting.alias("y"))
        x, y = F.col("x"), F.col("y")
        pairs = replicated.join(salted, ["signature", "lane"]).where(
            (x["root"] != y["root"])
            & (y["in_main"] | (x["doc_id"] < y["doc_id"]))
            & (x["size"] <= y["reach"])
            & (y["size"] <= x["reach"])
            & self._is_similar(overlap_upper_bound(x, y), x["size"] + y["size"])
        )
        doc_ids = x["doc_id"], y["doc_id"]
        return pairs.select(
            F.least(*doc_ids).alias("a"), F.greatest(*doc_ids).alias("b")
        ).distinct()

    def _verified(self, pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            sets = self.sets.select("doc_id", "size", "tokens")
            pairs = lookup(
                pairs, sets.toDF(side, f"size_{side}", f"tokens_{side}"), side, "inner"
            )
        overlap = F.size(F.array_intersect("tokens_a", "tokens_b")).cast("long")
        size_sum = F.col("size_a") + F.col("size_b")
        return pairs.where(self._is_similar(overlap, size_sum)).select(
            "a", "b", overlap.alias("n_common"), (size_sum - overlap).alias("n_union")
        )


def _with_representatives(summaries: DataFrame) -> DataFrame:
    by_digest = summaries.where("n_shingles > 0").groupBy("digest")
    duplicates = by_digest.agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    ).where("n > 1")
    return lookup(summaries, duplicates, "digest").select(
        "doc_id", "spread", "n_shingles", F.coalesce("first", "doc_id").alias("copy_of")
    )


def _cross_group_postings(postings: DataFrame) -> DataFrame:
    """Return the postings of signatures that span multiple groups, with per-signature statistics.

    Adds the posting count (``holders``), the root of the largest group (``main_root``), and that
    group's ``hub``: the set with the smallest fraction of rarer tokens, which is most likely the
    original. Postings that fail the size filter against every set with the signature are dropped,
    so texts that share a long passage but differ too much elsewhere are never paired.
    """
    tie_break = F.pmod(F.xxhash64("doc_id"), F.lit(2**30)) / 2**46
    hub_score = F.col("reach") / (F.col("reach") + F.col("size")) + tie_break
    group_stats = postings.groupBy("signature", "root").agg(
        F.count("*").alias("holders"),
        F.max_by("doc_id", hub_score).alias("hub"),
        (F.count("*") + F.max(hub_score)).alias("standing"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    signature_stats = group_stats.groupBy("signature").agg(
        F.count("*").alias("groups"),
        F.sum("holders").alias("holders"),
        F.max_by("root", "standing").alias("main_root"),
        F.max_by("hub", "standing").alias("hub"),
        F.min("least_size").alias("least_size"),
        F.max("most_reach").alias("most_reach"),
    )
    # Materialize so that all postings of a signature get the same main root, even on task retry.
    cross_group_stats = materialize(signature_stats.where("groups > 1").drop("groups"))
    return (
        lookup(postings, cross_group_stats, "signature", "inner")
        .where("reach >= least_size AND size <= most_reach")
        .drop("least_size", "most_reach")
    )


def _hub_pairs(postings: DataFrame) -> DataFrame:
    """Pair each set with the hub from another group that shares the most signatures with it."""
    non_main_postings = postings.where(F.col("root") != F.col("main_root"))
    shared_counts = non_main_postings.groupBy(F.col("doc_id").alias("a"), "hub").count()
    return shared_counts.groupBy("a").agg(
        F.max(F.struct("count", "hub"))["hub"].alias("b")
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    ``options`` are passed to ``JaccardIndex.build``. Rows that share an id are deduplicated to one
    whose text sorts last. Rows with a null id or no words are kept without being compared.
    """
    groups = JaccardIndex.build(docs, **options).groups()
    duplicates = materialize(groups.where("doc_id != component_id").select("doc_id"))
    rank_col = temp_column_name(docs)
    window = Window.partitionBy("doc_id").orderBy(F.desc("text"))
    ranked = docs.where(F.col("doc_id").isNotNull()).withColumn(
        rank_col, F.row_number().over(window)
    )
    unique = ranked.where(F.col(rank_col) == 1).drop(rank_col)
    deduplicated = unique.join(
        duplicates, unique["doc_id"] == duplicates["doc_id"], "left_anti"
    )
    return deduplicated.union(docs.where(F.col("doc_id").isNull()))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate group of each document in a corpus directory."""
    return JaccardIndex.build(read_table(spark, data_dir, "documents")).groups()
