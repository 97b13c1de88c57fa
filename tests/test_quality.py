"""Test the stored output and failure modes of the data quality checks."""

import json
from datetime import date

import pytest

from tests.support import row_multiset, table
from turnstile.lake.tables import refined
from turnstile.quality.dates import calendar_faults, shifted_bookings
from turnstile.quality.declared import (
    DECLARED_RULES,
    RULE_VIOLATIONS,
    validate_declared_rules,
    declared_schema_check,
)
from turnstile.quality.events import name_variants, schedule_clashes
from turnstile.quality.keys import audit_foreign_keys
from turnstile.quality.listings import underivable_totals
from turnstile.quality.orders import trace_refunds, unfillable_sales
from turnstile.quality.profile import profile_columns
from turnstile.quality.sales import (
    REJECTED_SALES,
    listing_mismatches,
    validate_and_write_sales,
)
from turnstile.schemas import ENTITIES
from turnstile.sources.extracts import get_extract_path, read_extract


def test_invalid_rows_are_saved_once_per_violated_rule(spark, lake):
    valid_venue = {"venueid": 1, "venuestate": "\U0001f3ab\U0001f3ab"}
    validate_declared_rules(
        lake, {"venues": table(spark, "venues", valid_venue, {"venuestate": "QV "})}
    )
    violations = lake.read(RULE_VIOLATIONS).collect()
    assert {(row.column_name, row.rule_name) for row in violations} == {
        ("venueid", "not_null"),
        ("venuestate", "max_length"),
    }
    assert [json.loads(row.offending_row)["venuestate"] for row in violations] == [
        "QV ",
        "QV ",
    ]


def test_schema_check_error_names_missing_column(spark, tmp_path):
    for name in DECLARED_RULES:
        table(spark, name, {}).drop("venuecity").write.parquet(
            get_extract_path(str(tmp_path), name)
        )
    with pytest.raises(ValueError, match="venues lacks declared columns: venuecity"):
        declared_schema_check(spark, str(tmp_path))


def test_accepted_and_rejected_sales_reconcile_with_source(spark, lake, odd_dir):
    sales = read_extract(spark, odd_dir, "ticket_sales")
    validate_and_write_sales(lake, sales)
    accepted = lake.read(refined("sales"))
    rejected = lake.read(REJECTED_SALES).drop("reason")
    assert row_multiset(accepted) and row_multiset(accepted) + row_multiset(
        rejected
    ) == row_multiset(sales)


def test_sale_matching_any_listing_version_is_not_flagged(spark):
    listings = table(
        spark, "listings", *[{"listid": 1, "sellerid": n} for n in (1, 3, 5)]
    )
    sales = [{"salesid": n, "listid": 1, "sellerid": n} for n in range(7)]
    flagged = listing_mismatches(table(spark, "ticket_sales", *sales), listings)
    assert sorted(row.salesid for row in flagged.collect()) == [0, 2, 4, 6]


def order(salesid, hour, qtysold, buyerid=1):
    saletime = f"2024-01-01T{hour:02}:00:00"
    return dict(
        salesid=salesid, listid=1, buyerid=buyerid, saletime=saletime, qtysold=qtysold
    )


def test_tickets_are_allocated_in_sale_order_and_refunds_restore_inventory(spark):
    orders = [
        order(1, 1, 3),
        order(1, 1, 3),
        order(2, 2, 2),
        order(3, 3, -3),
        order(4, 4, 2),
    ]
    sales = table(spark, "ticket_sales", *orders, order(5, 5, 6))
    shortfalls = unfillable_sales(
        sales, table(spark, "listings", {"listid": 1, "numtickets": 4})
    )
    assert dict(shortfalls.select("salesid", "tickets_short").collect()) == {2: 1, 5: 5}


def test_unfulfilled_tickets_do_not_count_as_sold(spark):
    orders = [
        order(1, 1, 4),
        order(2, 2, 4, buyerid=2),
        order(3, 3, -4),
        order(4, 4, 2, buyerid=3),
    ]
    listings = table(spark, "listings", {"listid": 1, "numtickets": 4})
    shortfalls = unfillable_sales(table(spark, "ticket_sales", *orders), listings)
    assert shortfalls.select("salesid", "tickets_left", "tickets_short").collect() == [
        (2, 0, 4)
    ]


@pytest.mark.parametrize(
    ("quantities", "expected"),
    [
        ([2, -2, -2], [(2, "covered"), (0, "too_many")]),
        ([4, 1, -4], [(5, "covered")]),
        ([1, -3, 2, -2], [(1, "too_many"), (2, "covered")]),
    ],
)
def test_refunds_are_checked_against_buyer_ticket_balance(spark, quantities, expected):
    orders = [
        order(index, index, quantity) for index, quantity in enumerate(quantities)
    ]
    traced = trace_refunds(table(spark, "ticket_sales", *orders * 2)).orderBy("salesid")
    assert traced.select("tickets_held", "finding").collect() == expected


def test_refund_requires_prior_purchase_by_same_buyer(spark):
    refunds = [
        order(2, 1, -1),
        order(3, 2, -2),
        order(4, 3, -3),
        order(5, 3, -1, buyerid=2),
    ]
    traced = trace_refunds(table(spark, "ticket_sales", order(1, 2, 2), *refunds))
    findings = [
        finding for _, finding in sorted(traced.select("salesid", "finding").collect())
    ]
    assert findings == ["no_purchase", "covered", "too_many", "no_purchase"]


def test_most_frequent_event_name_variant_is_canonical(spark):
    names = ["The Gala", "The Gala", "THE GALA", " The\n Gala", "TheGala", None]
    events = [
        {"eventid": eventid, "eventname": name} for eventid, name in enumerate(names)
    ]
    variants = name_variants(
        table(spark, "ticket_events", *events), table(spark, "ticket_sales")
    )
    canonical_names = dict(variants.select("eventname", "usual_name").collect())
    assert canonical_names == {"THE GALA": "The Gala", " The\n Gala": "The Gala"}


def test_events_conflict_only_within_minimum_gap_at_same_venue(spark):
    slots = [(1, "10:00"), (1, "12:00"), (1, "13:59"), (2, "13:59"), (1, "13:59")]
    events = [
        {"eventid": eventid, "venueid": venueid, "starttime": f"2024-01-01T{time}:00"}
        for eventid, (venueid, time) in enumerate(slots)
    ]
    conflicts = schedule_clashes(table(spark, "ticket_events", *events * 2))
    assert row_multiset(
        conflicts.select("eventid", "previous_eventid")
    ) == row_multiset([(2, 1), (4, 2)])


def test_calendar_faults_are_reported_with_affected_revenue(spark):
    valid_day = {"caldate": "2024-03-01", "year": 2024, "month": "MAR"}
    days = {
        1: valid_day,
        2: valid_day,
        3: {},
        4: {**valid_day, "year": 2023, "month": "mar"},
    }
    calendar = table(
        spark, "calendar_days", *({"dateid": n, **days[n]} for n in (1, 2, 2, 3, 4))
    )
    sales = [
        {"dateid": n, "qtysold": 2, "pricepaid": 10} for n in (1, 2, 2, 3, 4, 5, None)
    ]
    assert sorted(
        calendar_faults(table(spark, "ticket_sales", *sales), calendar).collect()
    ) == [
        (2, "repeated", 2, 40),
        (3, "undated", 1, 20),
        (4, "wrong_month", 1, 20),
        (4, "wrong_year", 1, 20),
        (5, "missing", 1, 20),
    ]


def test_revenue_shifts_only_when_booking_and_sale_months_differ(spark):
    calendar = [{"dateid": 1, "caldate": day} for day in ("2024-02-02", "2024-03-09")]
    times = ["2024-01-31T23:59:00", "2024-01-03T00:00:00", "2024-02-01T00:00:00", None]
    sales = [
        {"dateid": 1, "saletime": time, "qtysold": 1, "pricepaid": 7} for time in times
    ]
    shifts = shifted_bookings(
        table(spark, "ticket_sales", *sales), table(spark, "calendar_days", *calendar)
    )
    assert shifts.collect() == [(date(2024, 1, 1), date(2024, 2, 1), 2, 14, 30)]


def test_total_is_flagged_only_when_not_derivable_from_price_and_quantity(spark):
    columns = ("listid", "numtickets", "priceperticket", "totalprice")
    rows = [(1, 2, 5, 10), (2, 2, 5, 9), (3, None, 5, 10), (4, 2, 5, None)]
    flagged = underivable_totals(
        table(spark, "listings", *(dict(zip(columns, row)) for row in rows))
    )
    assert dict(flagged.select("listid", "derived_total").collect()) == {2: 10, 3: None}


def test_audits_report_every_check_for_empty_tables(spark, lake):
    empty_tables = {name: table(spark, name) for name in ENTITIES.values()}
    assert row_multiset(
        audit_foreign_keys(empty_tables).drop("table_name", "column_name")
    ) == {(0, 0, 0, 0): 11}
    assert row_multiset(
        profile_columns(empty_tables).select("row_count", "max_length")
    ) == {(0, None): 45}
    summary = validate_declared_rules(lake, {"venues": empty_tables["venues"]})
    assert row_multiset(summary.select("rows_checked", "violations")) == {(0, 0): 4}
