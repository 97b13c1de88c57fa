"""Score traders by their influence in the marketplace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators.copies import count_row_occurrences
from turnstile.operators.graphs import page_rank
from turnstile.sources.extracts import read_extract


def influence_scores(
    sales: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over buyer-to-seller edges, weighted by the number of sales.

    A seller scores high if they have many buyers who are themselves influential sellers. Scores
    sum to 1.
    """
    trades = sales.where(F.col("buyerid") != F.col("sellerid")).select(
        "buyerid", "sellerid"
    )
    edges = count_row_occurrences(trades.toDF("source", "target"), "weight")
    return page_rank(edges, iterations, damping).toDF("userid", "score")


def trader_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``influence_scores`` on the extracts in ``data_dir``."""
    return influence_scores(read_extract(spark, data_dir, "ticket_sales"))
