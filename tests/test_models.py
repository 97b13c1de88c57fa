"""Tests for the models: holdout accuracy, future data leakage, and valid output on edge cases."""

import math
import re
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import row_multiset, final_plan, frame, run_sql, table
from turnstile.lake.writes import replace
from turnstile.models import (
    forecast,
    listing_sale,
    recommendations,
    segments,
    ticket_price,
)
from turnstile.reports.common import DEDUPLICATED_EVENTS_SQL
from turnstile.sources.extracts import read_extract, read_extracts

CUTOFF = date(2024, 7, 1)
EVENT_SALES_SQL = f"ticket_sales JOIN ({DEDUPLICATED_EVENTS_SQL}) USING (eventid)"


@pytest.fixture
def medium(samples):
    return str(samples / "sf0.01")


def filter_before_cutoff(sales):
    return sales.where(F.col("saletime").cast("date") < CUTOFF)


def test_listing_model_meets_auc_and_calibration_thresholds(spark, medium):
    scored_pdf = listing_sale.listing_sale_prediction(spark, medium).toPandas()
    num_sold = scored_pdf.sold.sum()
    num_unsold = (~scored_pdf.sold).sum()
    concordant_pairs = (
        scored_pdf.probability.rank()[scored_pdf.sold].sum()
        - num_sold * (num_sold + 1) / 2
    )
    assert concordant_pairs / (num_sold * num_unsold) >= 0.7
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.sold.mean(), abs=0.05
    )


def test_listing_scores_cover_all_new_listings_without_leakage(spark, lake, odd_dir):
    listings, sales, events = read_extracts(
        spark, odd_dir, "listings", "ticket_sales", "ticket_events"
    )

    def predict_probabilities(input_sales):
        scored_df = listing_sale.predict_listing_sales(
            lake, listings, input_sales, events, CUTOFF
        )
        return sorted(scored_df.select("listid", "probability").collect())

    scores = predict_probabilities(sales)
    new_listings_sql = f"SELECT listid FROM listings GROUP BY 1 HAVING min(listtime) >= '{CUTOFF}' ORDER BY 1"
    assert [row[:1] for row in scores] == run_sql(odd_dir, new_listings_sql).fetchall()
    assert all(0 <= probability <= 1 for _, probability in scores)
    assert dict(predict_probabilities(filter_before_cutoff(sales))) == pytest.approx(
        dict(scores)
    )
    assert all(
        0 < probability < 0.5
        for _, probability in predict_probabilities(sales.where("false"))
    )


def test_price_model_halves_error_of_constant_baseline(spark, medium):
    training_clause = f"FROM ticket_sales WHERE pricepaid > 0 AND saletime < '{CUTOFF}'"
    ((mean_log_price,),) = run_sql(
        medium, f"SELECT avg(ln(pricepaid)) {training_clause}"
    ).fetchall()
    log_price = F.log("pricepaid")
    model_error, baseline_error = (
        ticket_price.ticket_price_prediction(spark, medium)
        .agg(
            F.avg(F.abs(log_price - F.log("predicted_price"))),
            F.avg(F.abs(log_price - mean_log_price)),
        )
        .first()
    )
    assert model_error <= 0.5 * baseline_error


def test_price_predictions_cover_all_holdout_sales_without_leakage(
    spark, lake, odd_dir
):
    sales, events, venues = read_extracts(
        spark, odd_dir, "ticket_sales", "ticket_events", "venues"
    )

    def predict_prices(input_sales):
        predictions_df = ticket_price.predict_ticket_prices(
            lake, input_sales, events, venues, CUTOFF
        )
        return predictions_df.orderBy("salesid", "eventid", "predicted_price").collect()

    predictions = predict_prices(sales)
    holdout_clause = f"FROM ticket_sales WHERE pricepaid > 0 AND saletime >= '{CUTOFF}'"
    expected = run_sql(
        odd_dir, f"SELECT salesid, eventid, pricepaid {holdout_clause}"
    ).fetchall()
    assert row_multiset(row[:3] for row in predictions) == row_multiset(expected)
    assert all(0 < row.predicted_price < math.inf for row in predictions)

    is_holdout = (F.col("saletime").cast("date") >= CUTOFF) & (F.col("pricepaid") > 0)
    repriced_df = sales.withColumn(
        "pricepaid", F.when(is_holdout, 1).otherwise(F.col("pricepaid"))
    )
    assert [row[3] for row in predict_prices(repriced_df)] == pytest.approx(
        [row[3] for row in predictions]
    )


def test_price_predictions_use_persisted_model(spark, lake):
    event = {"eventid": 1, "venueid": 1, "catid": 1}
    sales = table(spark, "ticket_sales", {"salesid": 1, "eventid": 1, "pricepaid": 20})
    dimension_dfs = table(spark, "ticket_events", event), table(spark, "venues")
    ticket_price.train_price_model(lake, sales, *dimension_dfs)
    model_df = lake.read(ticket_price.PRICE_MODEL)
    replace(
        lake,
        ticket_price.PRICE_MODEL,
        model_df.withColumn("effect", F.col("effect") * 2),
    )
    predictions_df = ticket_price.add_predicted_price(lake, sales, *dimension_dfs)
    assert predictions_df.first().predicted_price == pytest.approx(400)


def split_purchases_at_cutoff(data_dir):
    """Return the shows each buyer purchased before the cutoff, and those on or after it."""
    history = defaultdict(set)
    holdout = defaultdict(set)
    purchases_sql = f"""
        SELECT buyerid, eventname, saletime < '{CUTOFF}' FROM {EVENT_SALES_SQL}
        WHERE qtysold > 0 AND buyerid IS NOT NULL AND eventname IS NOT NULL AND saletime IS NOT NULL
    """
    for buyer, show, is_before_cutoff in run_sql(data_dir, purchases_sql).fetchall():
        (history if is_before_cutoff else holdout)[buyer].add(show)
    return history, holdout


def assert_five_unseen_shows_per_buyer(recs, history):
    all_shows = set().union(*history.values())
    ranks_by_buyer = defaultdict(dict)
    for buyer, rank, show in recs:
        ranks_by_buyer[buyer][show] = rank
    assert set(ranks_by_buyer) <= set(history) and len(recs) == sum(
        map(len, ranks_by_buyer.values())
    )
    for buyer, purchased in history.items():
        assert set(ranks_by_buyer[buyer]) <= all_shows - purchased
        assert (
            sorted(ranks_by_buyer[buyer].values())
            == [1, 2, 3, 4, 5][: len(all_shows - purchased)]
        )


def test_recommendations_double_hit_count_of_popularity_baseline(spark, medium):
    history, holdout = split_purchases_at_cutoff(medium)
    recs = recommendations.show_recommendations(spark, medium).collect()
    assert_five_unseen_shows_per_buyer(recs, history)

    buyer_counts = Counter(show for shows in history.values() for show in shows)
    popular_shows = sorted(buyer_counts, key=lambda show: (-buyer_counts[show], show))
    baseline_hits = sum(
        len(
            holdout[buyer].intersection(
                [show for show in popular_shows if show not in purchased][:5]
            )
        )
        for buyer, purchased in history.items()
    )
    assert sum(show in holdout[buyer] for buyer, _, show in recs) > 2 * baseline_hits


def test_recommends_remaining_shows_when_most_are_already_purchased(
    spark, odd_dir, hot_groups
):
    sales, events = read_extracts(spark, odd_dir, "ticket_sales", "ticket_events")
    recs = recommendations.recommend_shows(sales, events, CUTOFF).collect()
    assert_five_unseen_shows_per_buyer(recs, split_purchases_at_cutoff(odd_dir)[0])
    assert row_multiset(
        recommendations.recommend_shows(filter_before_cutoff(sales), events, CUTOFF)
    ) == row_multiset(recs)


def test_segments_converge_with_low_within_cluster_variance(spark, medium):
    buyers_pdf = segments.buyer_segments(spark, medium).toPandas()
    features = [
        np.log(buyers_pdf.orders),
        np.log(buyers_pdf.spent.astype(float)),
        buyers_pdf.days_idle,
    ]
    points = np.column_stack(features)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(buyers_pdf.segment) == {0, 1, 2, 3, 4}
    centroids = np.array(
        [points[buyers_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == buyers_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(points)), buyers_pdf.segment].sum()
        <= 0.3 * (points**2).sum()
    )


def test_segment_features_match_sql_and_model_is_persisted(spark, lake, odd_dir):
    expected_sql = """
        SELECT buyerid, count(*), sum(pricepaid * qtysold),
               max(max(saletime)::DATE) OVER () - max(saletime)::DATE
        FROM ticket_sales
        WHERE buyerid IS NOT NULL AND saletime IS NOT NULL AND qtysold > 0 AND pricepaid > 0
        GROUP BY buyerid
    """
    segmented_df = segments.segment_buyers(
        lake, read_extract(spark, odd_dir, "ticket_sales")
    )
    assert row_multiset(segmented_df.drop("segment")) == row_multiset(
        run_sql(odd_dir, expected_sql).fetchall()
    )
    assert lake.read(segments.SEGMENT_MODEL).count() == 5


@pytest.mark.parametrize("buyers", [0, 3])
def test_identical_buyers_share_one_segment(spark, lake, buyers):
    common_fields = {"qtysold": 3, "pricepaid": 7, "saletime": "2024-01-01T00:00:00"}
    sales = table(
        spark, "ticket_sales", *[{"buyerid": n, **common_fields} for n in range(buyers)]
    )
    assert row_multiset(
        segments.segment_buyers(lake, sales).select("segment")
    ) == row_multiset([(0,)] * buyers)


@pytest.mark.parametrize(("scale", "allowed"), [("sf0.01", 1.0), ("sf0.1", 0.75)])
def test_forecast_beats_trailing_mean_baseline(spark, samples, scale, allowed):
    recent_filter = "saletime >= '2024-11-03' AND saletime < '2024-12-01'"
    baseline_sql = f"SELECT catid, count(*) / 28 FROM {EVENT_SALES_SQL} WHERE {recent_filter} GROUP BY catid"
    daily_means = dict(run_sql(samples / scale, baseline_sql).fetchall())
    forecasts = forecast.daily_orders_forecast(spark, str(samples / scale)).collect()
    model_error = sum(abs(row.actual_orders - row.forecast_orders) for row in forecasts)
    assert model_error <= allowed * sum(
        abs(row.actual_orders - daily_means.get(row.catid, 0)) for row in forecasts
    )


def test_forecast_covers_full_horizon_without_leakage(spark, odd_dir):
    sales, events = read_extracts(spark, odd_dir, "ticket_sales", "ticket_events")
    expected_sql = f"""
        SELECT catid, '{CUTOFF}'::DATE + ahead::INT AS day,
               (SELECT count(*) FROM {EVENT_SALES_SQL} WHERE catid = g.catid AND saletime::DATE = day)
        FROM (SELECT DISTINCT catid, unnest(range(28)) AS ahead
              FROM {EVENT_SALES_SQL} WHERE saletime < '{CUTOFF}') AS g
    """
    forecasts = sorted(forecast.forecast_orders(sales, events, CUTOFF).collect())
    history_only_forecasts = sorted(
        forecast.forecast_orders(filter_before_cutoff(sales), events, CUTOFF).collect()
    )
    assert row_multiset(row[:3] for row in forecasts) == row_multiset(
        run_sql(odd_dir, expected_sql).fetchall()
    )
    assert all(0 <= row.forecast_orders < math.inf for row in forecasts)
    assert [row[3] for row in history_only_forecasts] == pytest.approx(
        [row[3] for row in forecasts]
    )


def test_forecast_uses_old_orders_with_long_lead_times(spark):
    start_times = ["2024-03-01T20:00:00", "2025-01-29T20:00:00"]
    events = [
        {"eventid": n, "catid": 1, "starttime": start}
        for n, start in enumerate(start_times)
    ]
    # All orders have a 200-day lead time, and July 13 is 200 days before the second event.
    sales = table(
        spark, "ticket_sales", *[{"eventid": 0, "saletime": "2023-08-14T12:00:00"}] * 5
    )
    forecasts = sorted(
        forecast.forecast_orders(
            sales, table(spark, "ticket_events", *events), CUTOFF
        ).collect()
    )
    assert forecasts[12].forecast_orders > 5 * forecasts[5].forecast_orders > 0


def test_forecast_does_not_broadcast_daily_schedule(spark, odd_dir, capsys):
    sales, events = read_extracts(spark, odd_dir, "ticket_sales", "ticket_events")
    plan = final_plan(forecast.forecast_orders(sales, events, CUTOFF), capsys)
    assert re.findall(r"\w+Join", plan) == ["SortMergeJoin"]
    assert "Broadcast" not in plan


def test_sale_probability_decreases_with_price_premium(spark, lake):
    def make_features_df(listed_on, *premiums):
        schema = "listid bigint, listed_on date, numtickets int, premium double, lead_days int"
        return frame(
            spark,
            schema,
            *[(n, listed_on, 2, premium, 30) for n, premium in enumerate(premiums)],
        )

    sales = table(
        spark, "ticket_sales", {"listid": 0, "saletime": "2024-01-02T00:00:00"}
    )
    listing_sale.train_listing_model(
        lake, make_features_df("2024-01-01", -0.5, 0.5), sales, CUTOFF
    )
    scored_df = listing_sale.score_listings(
        lake, make_features_df("2024-08-01", 0.0, 1.0, 2.0, 6.0), CUTOFF
    )
    assert [
        row.listid for row in scored_df.orderBy(F.desc("probability")).collect()
    ] == [0, 1, 2, 3]
