"""Buyer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.lake.catalog import Lake
from turnstile.lake.tables import Table
from turnstile.lake.writes import replace
from turnstile.reports.buyers import compute_buyer_rfm
from turnstile.scratch import materialize
from turnstile.session import create_literal_df
from turnstile.sources.extracts import read_extract

SEGMENT_MODEL = Table("models", "buyer_segments")

_MODEL_SCHEMA = (
    "segment int, centre array<double>, means array<double>, spreads array<double>"
)
# A standard deviation below this is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-9


def build_buyer_profiles(sales: DataFrame) -> DataFrame:
    """Return ``orders``, ``spent`` and ``days_idle`` per buyer, as of the last purchase overall."""
    buyers = materialize(compute_buyer_rfm(sales))
    last_day = buyers.agg(F.max(F.unix_date("last_purchase"))).first()[0] or 0
    days_idle = last_day - F.unix_date("last_purchase")
    return buyers.select("buyerid", "orders", "spent", days_idle.alias("days_idle"))


def _measures() -> list[Column]:
    return [F.log("orders"), F.log("spent"), F.col("days_idle").cast("double")]


def _standardize_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (feature - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        for feature, mean, stddev in zip(_measures(), means, stddevs)
    ]


def train_segments(
    lake: Lake, profiles: DataFrame, num_segments: int = 5, seed: int = 1
) -> None:
    """Fit k-means on standardized profiles and store the centroids and scaling parameters.

    Segments are numbered in ascending order of purchase frequency.
    """
    scaling = profiles.agg(
        F.array(*map(F.avg, _measures())).alias("means"),
        F.array(*map(F.stddev_pop, _measures())).alias("spreads"),
    ).first()
    centroids = []
    if None not in scaling.means:
        features_df = profiles.select(
            array_to_vector(F.array(*_standardize_features(*scaling))).alias("features")
        )
        model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(features_df)
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    records = [
        {"segment": segment, "centre": centroid, **scaling.asDict()}
        for segment, centroid in enumerate(centroids)
    ]
    replace(lake, SEGMENT_MODEL, create_literal_df(lake.spark, records, _MODEL_SCHEMA))


def assign_segments(lake: Lake, profiles: DataFrame) -> DataFrame:
    """Assign each profile the ``segment`` of the nearest centroid in the stored model."""
    candidates = []
    for segment, centroid, means, stddevs in lake.read(SEGMENT_MODEL).collect():
        diffs = [
            value - coord
            for value, coord in zip(_standardize_features(means, stddevs), centroid)
        ]
        distance = sum(diff * diff for diff in diffs)
        candidates.append(
            F.struct(distance.alias("distance"), F.lit(segment).alias("segment"))
        )
    nearest = (
        F.array_min(F.array(*candidates))["segment"]
        if candidates
        else F.lit(None).cast("int")
    )
    return profiles.withColumn("segment", nearest)


def segment_buyers(lake: Lake, sales: DataFrame) -> DataFrame:
    """Train a five-segment model on the sales and assign each buyer to a segment."""
    profiles = build_buyer_profiles(sales)
    train_segments(lake, profiles)
    return assign_segments(lake, profiles)


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``segment_buyers`` on the extracts in ``data_dir``, using a scratch lake."""
    return segment_buyers(
        Lake.scratch(spark), read_extract(spark, data_dir, "ticket_sales")
    )
