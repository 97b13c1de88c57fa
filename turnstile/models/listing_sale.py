"""Predict whether a new listing will sell, using logistic regression on price, size and timing."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.dates import date_of, days_between
from turnstile.lake.catalog import Lake
from turnstile.lake.tables import Table
from turnstile.lake.writes import replace
from turnstile.operators.joins import lookup
from turnstile.reports.common import deduplicate_events
from turnstile.scratch import materialize
from turnstile.session import create_literal_df
from turnstile.sources.extracts import read_extracts

LISTING_SALE_MODEL = Table("models", "listing_sale")

# The premium feature saturates beyond this log-price distance from the event's median, so that
# mistyped prices cannot dominate the fit.
_PREMIUM_SCALE = 1.0
_TYPICAL_LEAD_DAYS = 30
_DAYS_TO_SELL = 7


def prepare_listing_features(listings: DataFrame, events: DataFrame) -> DataFrame:
    """Return one feature row per listing with a non-null ``listtime``.

    ``premium`` is the listing's log asking price minus the event's median log asking price.
    """
    log_ask = F.log(F.when(F.col("priceperticket") > 0, F.col("priceperticket")))
    unique_listings = (
        listings.groupBy("listid")
        .agg(
            F.min("eventid").alias("eventid"),
            F.min("listtime").alias("listtime"),
            F.max("numtickets").alias("numtickets"),
            F.avg(log_ask).alias("log_ask"),
        )
        .where(F.col("listtime").isNotNull())
    )
    event_prices = (
        listings.groupBy("eventid")
        .agg(F.percentile_approx(log_ask, 0.5, 200).alias("usual_log_ask"))
        .join(deduplicate_events(events, "starttime"), "eventid", "left")
    )
    return lookup(unique_listings, event_prices, "eventid").select(
        "listid",
        date_of("listtime").alias("listed_on"),
        "numtickets",
        (F.col("log_ask") - F.col("usual_log_ask")).alias("premium"),
        days_between("listtime", "starttime").alias("lead_days"),
    )


def _feature_columns(cutoff: date) -> dict[str, Column]:
    """Return the model's feature expressions by name. They never evaluate to null.

    A listing created just before the cutoff may be unsold only because it had no time to sell.
    ``little_time`` controls for this right-censoring in training and is zero at scoring time.
    """
    premium = F.atan(F.col("premium") / _PREMIUM_SCALE)
    lead_days = F.greatest(F.coalesce("lead_days", F.lit(_TYPICAL_LEAD_DAYS)), F.lit(0))
    age = F.datediff(F.lit(cutoff), "listed_on")
    return {
        "premium": F.zeroifnull(premium),
        "log_lead_days": F.log1p(lead_days),
        "log_tickets": F.log1p(F.greatest("numtickets", F.lit(0))),
        "little_time": F.when(age > 0, F.exp(-age / _DAYS_TO_SELL)).otherwise(0),
    }


def _add_sold_label(df: DataFrame, sales: DataFrame) -> DataFrame:
    sold = sales.select("listid").distinct().withColumn("sold", F.lit(True))
    return df.join(sold, "listid", "left").fillna({"sold": False})


def train_listing_model(
    lake: Lake, features_df: DataFrame, sales: DataFrame, cutoff: date
) -> None:
    """Train on listings and sales before ``cutoff`` and store one weight per feature."""
    features = _feature_columns(cutoff)
    labeled = _add_sold_label(
        features_df.where(F.col("listed_on") < cutoff),
        sales.where(date_of("saletime") < cutoff),
    )
    # One all-zero example per class keeps the fit finite on single-class or empty training data.
    prior = [{"sold": sold, "inputs": [0.0] * len(features)} for sold in (False, True)]
    training_df = (
        materialize(labeled.select("sold", F.array(*features.values()).alias("inputs")))
        .unionByName(
            create_literal_df(lake.spark, prior, "sold boolean, inputs array<double>")
        )
        .select(F.col("sold").cast("double"), array_to_vector("inputs"))
    )
    model = LogisticRegression(regParam=1e-3, maxIter=50).fit(
        training_df.toDF("label", "features")
    )
    weights = {
        "intercept": model.intercept,
        **dict(zip(features, model.coefficients.tolist())),
    }
    records = [
        {"feature": feature, "weight": weight} for feature, weight in weights.items()
    ]
    replace(
        lake,
        LISTING_SALE_MODEL,
        create_literal_df(lake.spark, records, "feature string, weight double"),
    )


def score_listings(lake: Lake, features_df: DataFrame, cutoff: date) -> DataFrame:
    """Predict the sale ``probability`` of listings from ``cutoff`` on, using the stored model."""
    weights = dict(lake.read(LISTING_SALE_MODEL).collect())
    terms = [weights[name] * value for name, value in _feature_columns(cutoff).items()]
    probability = 1 / (1 + F.exp(-sum(terms, F.lit(weights["intercept"]))))
    return features_df.where(F.col("listed_on") >= cutoff).select(
        "listid", probability.alias("probability")
    )


def predict_listing_sales(
    lake: Lake, listings: DataFrame, sales: DataFrame, events: DataFrame, cutoff: date
) -> DataFrame:
    """Train on data before ``cutoff``, score later listings and add their actual ``sold`` label."""
    features_df = materialize(prepare_listing_features(listings, events))
    train_listing_model(lake, features_df, sales, cutoff)
    scored = _add_sold_label(score_listings(lake, features_df, cutoff), sales)
    return scored.select("listid", "sold", "probability")


def listing_sale_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Run ``predict_listing_sales`` on the extracts in ``data_dir``, using a scratch lake."""
    tables = read_extracts(spark, data_dir, "listings", "ticket_sales", "ticket_events")
    return predict_listing_sales(Lake.scratch(spark), *tables, cutoff)
