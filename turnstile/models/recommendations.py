"""Top-N show recommendations for each buyer.

A show's score is the buyer's affinity for its category times the show's share of that category's
expected demand. Expected demand is buyers per performance to date times the remaining
performances, since a popular show whose run has ended is not a useful recommendation.

Candidate generation avoids a cross join of buyers and shows. The ranking within a category is the
same for all buyers, so if a buyer has purchased k of its shows, their top n unpurchased shows are
among its top k + n. The same holds for the overall ranking, which covers categories the buyer has
never purchased from. The result is exact, and the candidate count is linear in the purchases.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.functions.dates import date_of
from turnstile.lake.catalog import Lake
from turnstile.lake.tables import Table
from turnstile.lake.writes import replace
from turnstile.operators.copies import repeat_rows
from turnstile.operators.joins import lookup
from turnstile.operators.ordered import OrderedGroups
from turnstile.reports.common import deduplicate_events
from turnstile.scratch import materialize
from turnstile.sources.extracts import read_extracts

RECOMMENDATIONS = Table("results", "show_recommendations")

# Average lead time in days between a sale and the performance.
_SELLING_DAYS = 30
# Smoothing prior: pseudo-performances per show, each with the category's average audience.
_PRIOR_PERFORMANCES = 2
# Smoothing prior: pseudo-purchases per buyer, distributed in proportion to overall demand.
_PRIOR_PURCHASES = 2
# Ranks shows with no upcoming performances by popularity, below the other shows.
_MIN_REMAINING_SHARE = 0.01
_OVERALL = "overall"


def _estimate_show_demand(
    events: DataFrame, history: DataFrame, cutoff: date
) -> DataFrame:
    """Return the category and expected ``demand`` of each show in the purchase history."""
    days_ahead = F.datediff(date_of("starttime"), F.lit(cutoff))
    unsold_fraction = F.when(
        days_ahead > 0, 1 - F.exp(-days_ahead / _SELLING_DAYS)
    ).otherwise(0)
    schedules = events.groupBy("eventname").agg(
        F.min("catid").alias("catid"),
        F.sum(unsold_fraction).alias("to_come"),
        F.sum(1 - unsold_fraction).alias("given"),
    )
    buyer_counts = history.groupBy("eventname").agg(F.count("*").alias("buyers"))
    shows = buyer_counts.join(schedules, "eventname")
    priors = shows.groupBy("catid").agg(
        (F.sum("buyers") / (F.sum("given") + 1)).alias("typical")
    )
    buyers_per_performance = (
        F.col("buyers") + _PRIOR_PERFORMANCES * F.col("typical")
    ) / (F.col("given") + _PRIOR_PERFORMANCES)
    # Cast to decimal so that sums and ties are deterministic regardless of row order.
    demand = (buyers_per_performance * (F.col("to_come") + _MIN_REMAINING_SHARE)).cast(
        "decimal(24,6)"
    )
    return lookup(shows, priors, "catid").select(
        "eventname", "catid", demand.alias("demand")
    )


def _rank_shows_by_demand(show_demand: DataFrame) -> DataFrame:
    """Rank shows by demand, both within their category and overall.

    ``chart`` identifies the ranking and ``place`` is the show's rank in it.
    """
    scope = F.explode(F.array(F.col("catid").cast("string"), F.lit(_OVERALL)))
    entries = show_demand.select(
        "*", scope.alias("chart"), (-F.col("demand")).alias("falling")
    )
    ordered = OrderedGroups.of(entries, ["chart"], ["falling", "eventname"])
    categories = show_demand.groupBy("catid").agg(
        F.sum("demand").alias("category_demand")
    )
    return lookup(
        ordered.with_sum_before("ahead", F.lit(1)).rows(), categories, "catid"
    ).select(
        "chart",
        (F.col("ahead") + 1).alias("place"),
        *show_demand.columns,
        "category_demand"
    )


def _generate_candidates(
    history: DataFrame, show_demand: DataFrame, picks: int
) -> DataFrame:
    """Return each buyer's scored candidates from their categories' rankings and the overall one.

    A show near the top of both rankings appears twice. The higher ``score`` is the correct one,
    because only the category ranking includes the buyer's affinity.
    """
    category_counts = (
        lookup(history, show_demand, "eventname", "inner")
        .groupBy("buyerid", F.col("catid").cast("string").alias("chart"))
        .agg(F.count("*").alias("known"))
    )
    purchase_counts = category_counts.union(
        category_counts.groupBy("buyerid", F.lit(_OVERALL)).agg(F.sum("known"))
    )
    ranks = repeat_rows(purchase_counts, F.col("known") + picks, number="place")

    total_demand = show_demand.agg(F.sum("demand").cast("double")).first()[0] or 0.0
    demand = F.col("demand").cast("double")
    affinity = F.when(F.col("chart") != _OVERALL, F.col("known"))
    score = F.zeroifnull(F.try_divide(affinity * demand, "category_demand"))
    score += F.zeroifnull(F.try_divide(_PRIOR_PURCHASES * demand, F.lit(total_demand)))
    candidates = lookup(
        ranks,
        materialize(_rank_shows_by_demand(show_demand)),
        ["chart", "place"],
        "inner",
    )
    return candidates.select("buyerid", "eventname", score.alias("score"))


def recommend_shows(
    sales: DataFrame, events: DataFrame, cutoff: date, picks: int = 5
) -> DataFrame:
    """Return each buyer's top ``picks`` unpurchased shows, based on sales before ``cutoff``.

    Only shows that other buyers have purchased are eligible.
    """
    events = deduplicate_events(events, "eventname", "catid", "starttime").dropna(
        subset="eventname"
    )
    purchases = sales.where(
        F.col("buyerid").isNotNull()
        & (F.col("qtysold") > 0)
        & (date_of("saletime") < cutoff)
    )
    history = materialize(
        lookup(purchases, events, "eventid", "inner")
        .select("buyerid", "eventname")
        .distinct()
    )
    show_demand = materialize(_estimate_show_demand(events, history, cutoff))
    rank_window = Window.partitionBy("buyerid").orderBy(F.desc("score"), "show_name")
    return (
        _generate_candidates(history, show_demand, picks)
        .unionByName(history, allowMissingColumns=True)
        .groupBy("buyerid", F.col("eventname").alias("show_name"))
        .agg(
            F.max("score").alias("score"),
            F.bool_or(F.col("score").isNull()).alias("bought"),
        )
        .where(~F.col("bought"))
        .select(
            "buyerid", F.row_number().over(rank_window).alias("pick_rank"), "show_name"
        )
        .where(F.col("pick_rank") <= picks)
    )


def show_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Run ``recommend_shows`` on the extracts in ``data_dir``, saving results to a scratch lake."""
    lake = Lake.scratch(spark)
    sales, events = read_extracts(spark, data_dir, "ticket_sales", "ticket_events")
    replace(lake, RECOMMENDATIONS, recommend_shows(sales, events, cutoff))
    return lake.read(RECOMMENDATIONS)
