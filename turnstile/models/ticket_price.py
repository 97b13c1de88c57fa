"""Predict ticket prices as a guide for sellers.

Log price is modelled as an intercept plus one effect per factor. Factors are fitted from coarse
to fine, each on the residuals of the previous ones, and effects supported by few sales are shrunk
towards zero. An unseen event, show or venue has zero effect, so its prediction falls back on the
remaining factors. The model is stored as a table of (factor, level, effect), which may be as
large as the event catalogue.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.dates import date_of
from turnstile.lake.catalog import Lake
from turnstile.lake.tables import Table
from turnstile.lake.writes import replace
from turnstile.operators.joins import lookup
from turnstile.reports.common import deduplicate_events
from turnstile.reports.prices import lead_time_bucket
from turnstile.scratch import materialize
from turnstile.session import create_literal_df, union_all
from turnstile.sources.extracts import read_extracts

PRICE_MODEL = Table("models", "ticket_price", partition_by=("factor",))

# Factors in fitting order, each mapped to the sales count at which its effect is shrunk by half.
FACTORS = {"catid": 1, "lead_band": 10, "venue_size": 50, "eventname": 30, "eventid": 2}


def _build_event_features(events: DataFrame, venues: DataFrame) -> DataFrame:
    seats = F.max(F.when(F.col("venueseats") > 0, F.col("venueseats")))
    venue_sizes = venues.groupBy("venueid").agg(
        F.floor(F.log2(seats)).alias("venue_size")
    )
    unique_events = deduplicate_events(
        events, "catid", "venueid", "eventname", "starttime"
    )
    return lookup(unique_events, venue_sizes, "venueid")


def _add_effect(df: DataFrame, model: DataFrame, factor: str) -> DataFrame:
    effects = model.where(F.col("factor") == factor).select("level", "effect")
    joined = lookup(
        df.withColumn("level", F.col(factor).cast("string")), effects, "level"
    )
    estimate = F.col("estimate") + F.zeroifnull("effect")
    return joined.withColumn("estimate", estimate).select(*df.columns)


def train_price_model(
    lake: Lake, sales: DataFrame, events: DataFrame, venues: DataFrame
) -> None:
    """Fit the model to sales with positive prices and store it.

    Sales are scanned once and aggregated by event and lead time bucket. Fitting uses only these
    aggregates.
    """
    aggregates = materialize(
        lookup(
            sales.where(F.col("pricepaid") > 0),
            _build_event_features(events, venues),
            "eventid",
        )
        .withColumn("lead_band", lead_time_bucket())
        .groupBy(*[F.col(factor).cast("string").alias(factor) for factor in FACTORS])
        .agg(F.count("*").alias("sales"), F.sum(F.log("pricepaid")).alias("log_prices"))
    )
    intercept = aggregates.agg(F.sum("log_prices") / F.sum("sales")).first()[0] or 0.0
    schema = "factor string, level string, effect double"
    model_parts = [
        create_literal_df(lake.spark, [{"factor": "base", "effect": intercept}], schema)
    ]

    aggregates = aggregates.withColumn("estimate", F.lit(intercept))
    residual_sum = F.sum(F.col("log_prices") - F.col("sales") * F.col("estimate"))
    for factor, prior_sales in FACTORS.items():
        effects = (
            aggregates.where(F.col(factor).isNotNull())
            .groupBy(F.lit(factor).alias("factor"), F.col(factor).alias("level"))
            .agg((residual_sum / (F.sum("sales") + prior_sales)).alias("effect"))
        )
        model_parts.append(materialize(effects))
        aggregates = _add_effect(aggregates, model_parts[-1], factor)
    replace(lake, PRICE_MODEL, union_all(model_parts))


def add_predicted_price(
    lake: Lake, sales: DataFrame, events: DataFrame, venues: DataFrame
) -> DataFrame:
    """Add the stored model's ``predicted_price`` to rows that have an eventid and a saletime."""
    model = lake.read(PRICE_MODEL)
    intercept = model.where(F.col("factor") == "base").first()["effect"]
    event_features = _build_event_features(events, venues).withColumn(
        "estimate", F.lit(intercept)
    )
    for factor in FACTORS:
        if factor in event_features.columns:
            event_features = _add_effect(event_features, model, factor)
    sale_features = (
        lookup(
            sales, event_features.select("eventid", "starttime", "estimate"), "eventid"
        )
        .fillna({"estimate": intercept})
        .withColumn("lead_band", lead_time_bucket())
    )
    predictions = _add_effect(sale_features, model, "lead_band")
    return predictions.select(
        *sales.columns, F.exp("estimate").alias("predicted_price")
    )


def predict_ticket_prices(
    lake: Lake, sales: DataFrame, events: DataFrame, venues: DataFrame, cutoff: date
) -> DataFrame:
    """Train on sales before ``cutoff`` and return predicted and actual prices for later sales."""
    train_price_model(lake, sales.where(date_of("saletime") < cutoff), events, venues)
    holdout = sales.where((date_of("saletime") >= cutoff) & (F.col("pricepaid") > 0))
    predictions = add_predicted_price(lake, holdout, events, venues)
    return predictions.select("salesid", "eventid", "pricepaid", "predicted_price")


def ticket_price_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Run ``predict_ticket_prices`` on the extracts in ``data_dir``, using a scratch lake."""
    tables = read_extracts(spark, data_dir, "ticket_sales", "ticket_events", "venues")
    return predict_ticket_prices(Lake.scratch(spark), *tables, cutoff)
