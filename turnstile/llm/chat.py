"""Deduplicate logged conversation snapshots and render them as training text.

A chat service that logs every request stores a new snapshot of the conversation after each turn.
To detect these, every turn gets a rolling hash of all preceding turns. A conversation whose full
hash matches one of those is a prefix of a longer conversation and is dropped before rendering.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.columns import text_or_empty
from turnstile.llm.tables import read_table
from turnstile.operators.joins import lookup
from turnstile.operators.ordered import OrderedGroups
from turnstile.scratch import materialize

TURNS_PER_PART = 1024

# The 128-bit rolling hash consists of four lanes, each a running sum of 32-bit hashes.
_HASH_LANE_COLUMNS = ("lane_1", "lane_2", "lane_3", "lane_4")
_TURN_SORT_COLUMNS = ["turn", "role", "digest"]


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for rendering a turn as ``opening + role + divider + text + closing``.

    ``control_tokens`` are the substrings of these delimiters that a tokenizer treats as special tokens.
    """

    opening: str
    divider: str
    closing: str
    trained_role: str = "assistant"
    control_tokens: tuple[str, ...] = ()


CHATML = ChatTemplate(
    "<|im_start|>", "\n", "<|im_end|>\n", control_tokens=("<|im_start|>", "<|im_end|>")
)


def _normalise_turns(turns_df: DataFrame) -> DataFrame:
    return turns_df.dropna(subset="conv_id").select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.unhex(F.md5(text_or_empty("text"))).alias("digest"),
        text_or_empty("text").alias("text"),
    )


def _number_turns(turns_df: DataFrame) -> OrderedGroups:
    ordered_turns = OrderedGroups.of(
        materialize(turns_df.distinct()), ["conv_id"], _TURN_SORT_COLUMNS
    )
    return ordered_turns.with_sum_before("position", F.lit(1))


def _rolling_hashes(turns_df: DataFrame) -> DataFrame:
    """Return each turn's position and its exclusive (``before``) and inclusive (``through``) prefix hash."""

    def hash_turn(lane: str) -> Column:
        return F.shiftright(F.xxhash64(F.lit(lane), "position", "role", "digest"), 32)

    ordered_turns = _number_turns(turns_df.drop("text"))
    for lane in _HASH_LANE_COLUMNS:
        ordered_turns = ordered_turns.with_sum_before(lane, hash_turn(lane))
    inclusive_hash = F.struct(
        *((F.col(lane) + hash_turn(lane)).alias(lane) for lane in _HASH_LANE_COLUMNS)
    )
    return ordered_turns.rows().select(
        "conv_id",
        "position",
        F.struct(*_HASH_LANE_COLUMNS).alias("before"),
        inclusive_hash.alias("through"),
    )


def maximal_conversations(turns_df: DataFrame) -> DataFrame:
    """Return (conv_id, n_turns, n_copies) for conversations that are not a prefix of a longer one.

    Identical conversations are deduplicated, keeping the smallest id. No text is shuffled.
    """
    hashed_df = materialize(_rolling_hashes(_normalise_turns(turns_df)))
    conversations_df = hashed_df.groupBy("conv_id").agg(
        F.max_by("through", "position").alias("hash"), F.count("*").alias("n_turns")
    )
    deduplicated_df = conversations_df.groupBy("hash", "n_turns").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    prefixes_df = (
        hashed_df.where("position > 0").select(F.col("before").alias("hash")).distinct()
    )
    return deduplicated_df.join(prefixes_df, "hash", "left_anti").select(
        "conv_id", "n_turns", "n_copies"
    )


def _assign_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add a ``part`` column. Only conversations longer than ``turns_per_part`` need to be sorted."""
    turn_counts_df = turns_df.groupBy("conv_id").count()
    oversized_df = materialize(
        turn_counts_df.where(F.col("count") > turns_per_part).select("conv_id")
    )
    single_part_df = turns_df.withColumn("part", F.lit(0).cast("long"))
    if oversized_df.isEmpty():
        return single_part_df
    numbered_df = _number_turns(
        lookup(turns_df, oversized_df, "conv_id", "left_semi")
    ).rows()
    split_df = numbered_df.withColumn(
        "part", F.floor(F.col("position") / turns_per_part)
    ).drop("position")
    return lookup(single_part_df, oversized_df, "conv_id", "left_anti").unionByName(
        split_df
    )


def _training_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = (
            acc["length"]
            + len(template.opening + template.divider)
            + F.length(turn["role"])
        )
        end = start + F.length(turn["text"]) + len(template.closing)
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"] == template.trained_role, extended_spans).otherwise(
            acc["spans"]
        )
        return F.struct(end.alias("length"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start int, end int>>")
    initial_value = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
    return F.aggregate(turns, initial_value, accumulate_spans)["spans"]


def _contains_control_token(turn: Column, template: ChatTemplate) -> Column:
    fields = (turn["role"], turn["text"])
    conditions = (
        field.contains(token) for field in fields for token in template.control_tokens
    )
    return reduce(or_, conditions, F.lit(False))


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations in a DataFrame of (conv_id, turn, role, text) rows.

    The result has conv_id, ``part``, ``n_turns``, ``n_copies``, the rendered ``text``, and the
    ``trained_spans`` for a loss mask, as end-exclusive code point offsets. Each conversation is one
    row with part 0, unless it exceeds ``turns_per_part`` turns, in which case it is split into parts
    to bound how many turns a task collects. Text is neither truncated nor escaped, so an embedded
    control token would be parsed as extra turns; ``forges_turns`` flags those rows.

    Turns are ordered by ``turn`` with nulls first, breaking ties by role and text digest; comparing
    conversations uses only that order, not the ``turn`` values. Duplicate rows count once. A null
    role becomes ``unknown``, a null text becomes empty, and rows with a null conv_id are dropped.
    Other columns are ignored, and an empty DataFrame produces an empty result.
    """
    parts = F.explode(
        F.sequence(F.lit(0), F.ceil(F.col("n_turns") / turns_per_part) - 1)
    )
    maximal_parts_df = maximal_conversations(turns_df).select(
        "conv_id", parts.alias("part"), "n_copies"
    )
    sorted_turns = F.array_distinct(
        F.sort_array(F.collect_list(F.struct(*_TURN_SORT_COLUMNS, "text")))
    )
    grouped_df = (
        _assign_parts(_normalise_turns(turns_df), turns_per_part)
        .join(maximal_parts_df, ["conv_id", "part"])
        .groupBy("conv_id", "part", "n_copies")
        .agg(sorted_turns.alias("turns"))
    )

    def render_turn(turn: Column) -> Column:
        header = F.concat(
            F.lit(template.opening), turn["role"], F.lit(template.divider)
        )
        return F.concat(header, turn["text"], F.lit(template.closing))

    return grouped_df.select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        "n_copies",
        F.array_join(F.transform("turns", render_turn), "").alias("text"),
        _training_spans(F.col("turns"), template).alias("trained_spans"),
        F.exists("turns", lambda turn: _contains_control_token(turn, template)).alias(
            "forges_turns"
        ),
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximal conversations in a corpus directory, rendered as ChatML."""
    return format_conversations(read_table(spark, data_dir, "conversations"))
