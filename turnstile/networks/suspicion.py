"""Score sellers for fraud review by their deviation from marketplace baseline rates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.money import sum_or_zero
from turnstile.networks.accounts import find_linked_accounts
from turnstile.networks.resales import resale_listings
from turnstile.operators.joins import lookup
from turnstile.scratch import materialize
from turnstile.session import run_concurrently, union_all
from turnstile.sources.extracts import read_extracts

# Maps each risk signal to the count column used as the denominator of its rate.
RISK_SIGNALS = {
    "oversold_listings": "listings",
    "steep_markups": "resales",
    "linked_sales": "sales",
}

STEEP_PRICE_RATIO = 1.5


def _flag_oversold_listings(listings: DataFrame, sales: DataFrame) -> DataFrame:
    unique_listings = listings.groupBy("listid").agg(
        F.min("sellerid").alias("sellerid"), F.max("numtickets").alias("offered")
    )
    orders = sales.select("salesid", "listid", "qtysold").distinct()
    sold = orders.groupBy("listid").agg(F.sum("qtysold").alias("sold"))
    return unique_listings.join(sold, "listid", "left").select(
        "sellerid", F.col("sold") > F.col("offered")
    )


def _flag_steep_markups(listings: DataFrame, sales: DataFrame) -> DataFrame:
    resales = resale_listings(listings, sales).groupBy("listid", "sellerid")
    return resales.agg((F.max("price_ratio") > STEEP_PRICE_RATIO).alias("steep")).drop(
        "listid"
    )


def _flag_self_trades(sales: DataFrame, users: DataFrame) -> DataFrame:
    linked = find_linked_accounts(users)
    trades = sales.select("salesid", "sellerid", "buyerid").distinct()
    for party in ("seller", "buyer"):
        trades = lookup(
            trades, linked.toDF(f"{party}id", f"{party}_group"), f"{party}id"
        )
    same_owner = F.coalesce("seller_group", "sellerid") == F.coalesce(
        "buyer_group", "buyerid"
    )
    return trades.select("sellerid", same_owner)


def count_risk_signals(
    sales: DataFrame, listings: DataFrame, users: DataFrame
) -> DataFrame:
    """Count flagged and total records per seller for each of ``RISK_SIGNALS``, ignoring duplicates.

    The signals are a listing that sold more than it offered, a resale at a steep markup, and a sale
    to the seller's own or a linked account.
    """
    flag_dfs = run_concurrently(
        sales.sparkSession,
        lambda: _flag_oversold_listings(listings, sales),
        lambda: _flag_steep_markups(listings, sales),
        lambda: _flag_self_trades(sales, users),
    )
    observations = union_all(
        flag_df.toDF("sellerid", "shown").withColumn("sign", F.lit(signal))
        for signal, flag_df in zip(RISK_SIGNALS, flag_dfs)
    )
    counts = []
    for signal, total_col in RISK_SIGNALS.items():
        matches_signal = F.col("sign") == signal
        counts.append(F.count_if(matches_signal).alias(total_col))
        counts.append(F.count_if(matches_signal & F.col("shown")).alias(signal))
    return (
        observations.where(F.col("sellerid").isNotNull())
        .groupBy("sellerid")
        .agg(*counts)
    )


def _log_likelihood_ratio(
    flagged: Column, total: Column, baseline_rate: float
) -> Column:
    """Return the binomial log-likelihood ratio of a seller's rate against the baseline.

    The result is zero unless the seller's rate exceeds the baseline.
    """
    rate = F.try_divide(flagged, total)
    unflagged_term = F.when(
        rate < 1, (total - flagged) * F.log((1 - rate) / (1 - baseline_rate))
    )
    ratio = flagged * F.log(rate / baseline_rate) + F.zeroifnull(unflagged_term)
    return F.when(rate > baseline_rate, ratio).otherwise(0.0)


def suspicion_scores(
    sales: DataFrame, listings: DataFrame, users: DataFrame
) -> DataFrame:
    """Return sellers by descending ``score``, with their risk signal counts and ``main_reason``.

    The score sums each signal's log-likelihood ratio against the marketplace rate. High volume
    alone therefore does not make a broker suspicious, and an isolated incident scores lower than
    a repeated pattern.
    """
    sellers = materialize(count_risk_signals(sales, listings, users))
    baseline_rates = sellers.agg(
        *[
            (sum_or_zero(signal) + 1) / (sum_or_zero(RISK_SIGNALS[signal]) + 2)
            for signal in RISK_SIGNALS
        ]
    ).first()
    signal_scores = [
        _log_likelihood_ratio(
            F.col(signal), F.col(RISK_SIGNALS[signal]), baseline_rate
        ).alias("evidence")
        for signal, baseline_rate in zip(RISK_SIGNALS, baseline_rates)
    ]
    reasons = [
        F.struct(score, F.lit(signal).alias("sign"))
        for score, signal in zip(signal_scores, RISK_SIGNALS)
    ]
    return (
        sellers.withColumn("score", sum(signal_scores))
        .withColumn(
            "main_reason", F.when(F.col("score") > 0, F.greatest(*reasons)["sign"])
        )
        .orderBy(F.desc("score"), "sellerid")
    )


def suspicious_trading_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``suspicion_scores`` on the extracts in ``data_dir``."""
    table_names = ("ticket_sales", "listings", "ticket_users")
    return suspicion_scores(*read_extracts(spark, data_dir, *table_names))
