"""Run a report, audit or model against a lake's tables and save the result."""

import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from turnstile.lake.catalog import Lake
from turnstile.lake.tables import SALES_BY_CATEGORY, SALES_BY_DATE, Table, raw, refined
from turnstile.lake.writes import replace
from turnstile.maintenance import addresses, drift
from turnstile.models import (
    forecast,
    listing_sale,
    recommendations,
    segments,
    ticket_price,
)
from turnstile.networks import accounts, influence, resales, suspicion
from turnstile.plans.enrich import Dimensions
from turnstile.quality import (
    dates,
    events,
    fan_out,
    keys,
    listings,
    orders,
    profile,
    reconciliation,
    sales,
)
from turnstile.reports import (
    audiences,
    buyers,
    categories,
    inventory,
    monthly,
    prices,
    restatement,
    revenue,
    sketches,
)
from turnstile.schemas import ENTITIES
from turnstile.scratch import scratch_scope


@dataclass(frozen=True)
class Report:
    """A report function and its positional inputs: tables to read or callables taking the lake."""

    compute: Callable[..., DataFrame]
    inputs: Sequence[Table | Callable[[Lake], Any]]

    def arguments(self, lake: Lake) -> list:
        """Resolve the inputs against the current state of the lake."""
        return [
            lake.read(source) if isinstance(source, Table) else source(lake)
            for source in self.inputs
        ]


def _get_lake(lake: Lake) -> Lake:
    return lake


def _read_bronze_tables(lake: Lake) -> dict[str, DataFrame]:
    return {name: lake.read(raw(entity)) for entity, name in ENTITIES.items()}


SALES = refined("sales")
LISTINGS = refined("listing")
USERS = refined("users")
EVENTS = refined("event")
VENUES = refined("venue")
CALENDAR = refined("date")

REPORTS = {
    "gold_one_month_report": Report(monthly.days_of_month, [SALES_BY_DATE]),
    "monthly_totals_restatement": Report(restatement.restated_months, [SALES]),
    "category_revenue_rollup": Report(categories.category_totals, [SALES_BY_CATEGORY]),
    "top_shows_by_category": Report(categories.best_selling_shows, [SALES_BY_CATEGORY]),
    "category_month_growth": Report(categories.group_growth, [SALES_BY_CATEGORY]),
    "daily_revenue_trend": Report(revenue.daily_revenue, [SALES]),
    "seller_monthly_statement": Report(revenue.seller_statements, [SALES]),
    "commission_percent_compat": Report(revenue.commission_rates, [SALES]),
    "top_buyers": Report(buyers.biggest_buyers, [SALES, USERS]),
    "buyer_cohort_retention": Report(buyers.cohort_retention, [SALES]),
    "buyer_value_scores": Report(buyers.value_scores, [SALES]),
    "sales_buyer_state_as_of": Report(addresses.stored_buyer_states, [_get_lake]),
    "venue_occupancy": Report(audiences.occupancy, [VENUES, EVENTS, SALES]),
    "state_sales_flows": Report(audiences.state_flows, [SALES, USERS, EVENTS, VENUES]),
    "shows_bought_together": Report(audiences.shared_audiences, [SALES, EVENTS]),
    "listing_sell_through": Report(inventory.sell_through, [LISTINGS, SALES]),
    "event_inventory_daily": Report(inventory.daily_stock, [LISTINGS, SALES]),
    "price_by_lead_time": Report(prices.lead_time_prices, [SALES, EVENTS]),
    "sale_price_outliers": Report(prices.price_outliers, [SALES]),
    "approx_distinct_buyers": Report(
        sketches.estimate_buyers, [_get_lake, SALES, EVENTS]
    ),
    "approx_price_quantiles": Report(sketches.price_quantiles, [SALES, EVENTS]),
    "approx_hot_join_keys": Report(sketches.hot_join_keys, [SALES]),
    "foreign_key_audit": Report(keys.audit_foreign_keys, [_read_bronze_tables]),
    "repeated_key_audit": Report(keys.audit_repeated_keys, [_read_bronze_tables]),
    "source_column_profile": Report(profile.profile_columns, [_read_bronze_tables]),
    "gold_fanout_audit": Report(
        fan_out.multiplied_sales, [SALES, Dimensions.from_silver]
    ),
    "gold_drift_audit": Report(drift.audit_gold, [_get_lake]),
    "layer_reconciliation": Report(reconciliation.reconcile_layers, [_get_lake]),
    "sale_listing_mismatches": Report(sales.listing_mismatches, [SALES, LISTINGS]),
    "calendar_fault_audit": Report(dates.calendar_faults, [SALES, CALENDAR]),
    "late_booking_shifts": Report(dates.shifted_bookings, [SALES, CALENDAR]),
    "listing_total_audit": Report(listings.underivable_totals, [raw("listing")]),
    "oversold_sales": Report(orders.unfillable_sales, [SALES, LISTINGS]),
    "refund_audit": Report(orders.trace_refunds, [SALES]),
    "show_name_variants": Report(events.name_variants, [EVENTS, SALES]),
    "venue_schedule_clashes": Report(events.schedule_clashes, [EVENTS]),
    "linked_account_groups": Report(accounts.account_groups, [USERS]),
    "resale_markups": Report(resales.resale_listings, [LISTINGS, SALES]),
    "resale_chains": Report(resales.ticket_origins, [SALES]),
    "trader_influence": Report(influence.influence_scores, [SALES]),
    "suspicious_trading_scores": Report(
        suspicion.suspicion_scores, [SALES, LISTINGS, USERS]
    ),
    "listing_sale_prediction": Report(
        listing_sale.predict_listing_sales, [_get_lake, LISTINGS, SALES, EVENTS]
    ),
    "ticket_price_prediction": Report(
        ticket_price.predict_ticket_prices, [_get_lake, SALES, EVENTS, VENUES]
    ),
    "show_recommendations": Report(recommendations.recommend_shows, [SALES, EVENTS]),
    "buyer_segments": Report(segments.segment_buyers, [_get_lake, SALES]),
    "daily_orders_forecast": Report(forecast.forecast_orders, [SALES, EVENTS]),
}


@scratch_scope()
def publish_report(lake: Lake, name: str, **options: Any) -> DataFrame:
    """Run one of ``REPORTS``, store it as ``result_<name>`` and return the stored table.

    ``options`` are passed to the report as keyword arguments, such as a ``cutoff`` date or a
    change ``log``.
    """
    report = REPORTS[name]
    inputs = report.arguments(lake)
    try:
        inspect.signature(report.compute).bind(*inputs, **options)
    except TypeError as error:
        raise ValueError(f"report {name}: {error}") from None
    table = Table("results", name)
    replace(lake, table, report.compute(*inputs, **options))
    return lake.read(table)
