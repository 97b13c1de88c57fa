"""Set overlap join: find pairs of sets that meet an overlap threshold, with exact counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.operators.joins import lookup, filter_by_keys
from turnstile.scratch import materialize

# The number of non-sign bits in a long. Additional frequent members are counted without a bitmask.
_MASKED_MEMBERS = 63


def find_overlapping_sets(
    memberships: DataFrame, min_shared: int, block_size: int = 64
) -> DataFrame:
    """Return (set_a, set_b, shared) for distinct (set_id, member) rows, with set_a < set_b.

    A naive self-join on member would be quadratic in the highest member frequency. Instead:

    * Sets with fewer than ``min_shared`` members cannot qualify and are pruned.
    * A member is *frequent* if it is in more than ``block_size`` sets. Each set defers its top
      ``min_shared - 1`` frequent members. Two qualifying sets still share a member that neither
      defers (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006), so a member that appears in
      every set generates no candidate pairs.
    * Each set encodes which of the most frequent members it contains as a bitmask. These members
      are counted from the masks and generate a candidate pair only once, and only if they alone
      meet the threshold. Every pair they add to the shuffle is therefore part of the result.
    * Other deferred members are looked up for candidate pairs only, which makes the counts exact.
    """
    with_frequency = materialize(_with_activity(memberships, min_shared))
    frequent = with_frequency.where(F.col("activity") > block_size)
    bit = _member_bitmask(frequent)
    masks = frequent.where(bit != 0).groupBy("set_id").agg(F.bit_or(bit).alias("mask"))
    frequency_window = Window.partitionBy("set_id").orderBy(
        F.desc("activity"), "member"
    )
    deferred = materialize(
        frequent.withColumn("place", F.row_number().over(frequency_window))
        .where(F.col("place") < min_shared)
        .select("set_id", "member")
    )
    prefix_members = lookup(with_frequency, deferred, ["set_id", "member"], "left_anti")
    with_masks = (
        lookup(prefix_members, masks, "set_id")
        .fillna({"mask": 0})
        .withColumn("bit", bit)
    )
    pairs = (
        _meetings(with_masks, min_shared, block_size)
        .groupBy("set_a", "set_b")
        .agg((F.count_if(F.col("bit") == 0) + F.max("in_masks")).alias("shared"))
    )
    if not (uncounted := deferred.where(bit == 0)).isEmpty():
        pairs = _add_deferred_overlaps(pairs, uncounted, frequent, min_shared)
    return pairs.where(F.col("shared") >= min_shared)


def _with_activity(memberships: DataFrame, min_shared: int) -> DataFrame:
    large_sets = (
        memberships.groupBy("set_id").count().where(F.col("count") >= min_shared)
    )
    eligible = filter_by_keys(memberships, large_sets, "set_id")
    frequencies = eligible.groupBy("member").agg(F.count("*").alias("activity"))
    return lookup(eligible, frequencies.where(F.col("activity") > 1), "member", "inner")


def _member_bitmask(frequent: DataFrame) -> Column:
    """Return the mask bit for ``member``, or 0 if it has none. More frequent members get lower bits."""
    members = frequent.select("member", "activity").distinct()
    top_members = (
        members.orderBy(F.desc("activity"), "member").limit(_MASKED_MEMBERS).collect()
    )
    bits = (
        F.when(F.col("member") == row.member, 1 << i)
        for i, row in enumerate(top_members)
    )
    return F.coalesce(*bits, F.lit(0)).cast("long")


def _meetings(proposing: DataFrame, min_shared: int, block_size: int) -> DataFrame:
    """Generate candidate pairs by splitting each member's sets into blocks and pairing the blocks.

    Each pair of blocks (a tile) is a bounded unit of work, and a member's tiles are distributed
    across tasks.
    """
    blocks = (
        proposing.withColumn("blocks", F.ceil(F.col("activity") / block_size))
        .groupBy(
            "member",
            "bit",
            "blocks",
            F.pmod(F.xxhash64("set_id"), "blocks").alias("block"),
        )
        .agg(F.collect_list(F.struct("set_id", "mask")).alias("sets"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    tile_keys = ["member", "row", "column"]
    left = blocks.select("member", "block", "other", "sets", "bit").toDF(
        *tile_keys, "row_sets", "bit"
    )
    right = blocks.select("member", "other", "block", "sets").toDF(
        *tile_keys, "column_sets"
    )
    bit = F.col("bit")
    shared_mask = F.col("mask_a").bitwiseAND(F.col("mask_b"))
    emits_pair = (F.shiftright(shared_mask, 1) < bit) & (
        F.bit_count(shared_mask) >= min_shared
    )
    return (
        left.join(right.hint("merge"), tile_keys)
        .select("bit", F.inline("row_sets").alias("set_a", "mask_a"), "column_sets")
        .select(
            "bit", "set_a", "mask_a", F.inline("column_sets").alias("set_b", "mask_b")
        )
        .where((F.col("set_a") < F.col("set_b")) & ((bit == 0) | emits_pair))
        .select("set_a", "set_b", "bit", F.bit_count(shared_mask).alias("in_masks"))
    )


def _add_deferred_overlaps(
    pairs: DataFrame, deferred: DataFrame, frequent: DataFrame, min_shared: int
) -> DataFrame:
    # Each list has fewer than min_shared entries.
    deferred_by_set = deferred.groupBy("set_id").agg(F.collect_list("member"))
    for side in ("a", "b"):
        pairs = lookup(
            pairs, deferred_by_set.toDF(f"set_{side}", f"held_{side}"), f"set_{side}"
        )
    deferred_a, deferred_b = (
        F.coalesce(name, F.array()) for name in ("held_a", "held_b")
    )
    uncounted = F.array_union(deferred_a, deferred_b)
    other_set = F.when(F.array_contains(deferred_a, F.col("member")), F.col("set_b"))
    membership_probes = (
        pairs.where(F.col("shared") + F.size(uncounted) >= min_shared)
        .withColumn("member", F.explode_outer(uncounted))
        .withColumn("set_id", other_set.otherwise(F.col("set_a")))
    )
    probe_results = lookup(membership_probes, frequent, ["set_id", "member"])
    return probe_results.groupBy("set_a", "set_b").agg(
        (F.max("shared") + F.count("activity")).alias("shared")
    )
