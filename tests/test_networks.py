"""Tests for linked account groups, PageRank and suspicion scores. All accounts are synthetic."""

import math
import re
from collections import Counter, defaultdict

import pytest

from tests.brute_force import least_reachable, reference_pagerank
from tests.support import row_multiset, run_sql, table
from turnstile.networks.accounts import linked_account_groups
from turnstile.networks.influence import trader_influence
from turnstile.networks.suspicion import suspicion_scores, suspicious_trading_scores


@pytest.fixture(params=["odd", "sf0.01"])
def data_dir(request, samples, odd_dir):
    return odd_dir if request.param == "odd" else str(samples / request.param)


def test_account_groups_match_reference_connected_components(spark, data_dir):
    user_ids_by_key = defaultdict(set)
    users = run_sql(
        data_dir, "SELECT userid, email, phone FROM ticket_users"
    ).fetchall()
    for userid, email, phone in users:
        user_ids_by_key[userid].add(userid)
        if "@" in (email or ""):
            user_ids_by_key[email.strip(" ").encode().lower()].add(userid)
        if len(digits := re.sub("[^0-9]", "", phone or "")) >= 7:
            user_ids_by_key[digits].add(userid)
    group_by_user = least_reachable(user_ids_by_key.values())
    group_sizes = Counter(group_by_user.values())
    expected = [
        (userid, group, group_sizes[group]) for userid, group in group_by_user.items()
    ]
    assert row_multiset(linked_account_groups(spark, data_dir)) == row_multiset(
        expected
    )


def test_influence_matches_reference_pagerank(spark, data_dir):
    trades_sql = "SELECT buyerid, sellerid FROM ticket_sales WHERE buyerid <> sellerid"
    expected = reference_pagerank(run_sql(data_dir, trades_sql).fetchall(), 20)
    assert dict(trader_influence(spark, data_dir).collect()) == pytest.approx(
        expected, rel=1e-9
    )


def test_flags_fraudulent_sellers_but_not_legitimate_broker(spark):
    overseller = 1
    price_gouger = 2
    wash_trader = 3
    linked_buyer = 4
    broker = 5
    listings, sales = [], []

    def add_trade(seller, buyer, day, price=10, quantity=1):
        timestamp = f"2024-01-{day:02}T00:00:00"
        trade_id = len(sales)
        common_fields = {"listid": trade_id, "sellerid": seller, "eventid": 1}
        listings.append(
            {
                **common_fields,
                "numtickets": 2,
                "priceperticket": price,
                "listtime": timestamp,
            }
        )
        purchase = {
            "buyerid": buyer,
            "qtysold": quantity,
            "pricepaid": price,
            "saletime": timestamp,
        }
        sales.append({"salesid": trade_id, **common_fields, **purchase})

    for customer in (price_gouger, *range(100, 160)):
        add_trade(broker, customer, day=1)
    for customer in range(100, 130):
        add_trade(customer, 900, day=2, price=11)
    for _ in range(4):
        add_trade(overseller, 901, day=3, quantity=5)
        add_trade(price_gouger, 902, day=3, price=40)
        add_trade(wash_trader, linked_buyer, day=3)
    users = [
        {"userid": userid, "phone": "555-0100"}
        for userid in (wash_trader, linked_buyer)
    ]

    scores_df = suspicion_scores(
        table(spark, "ticket_sales", *sales * 3),
        table(spark, "listings", *listings),
        table(spark, "ticket_users", *users),
    )
    assert dict(
        scores_df.where("score > 0").select("sellerid", "main_reason").collect()
    ) == {
        overseller: "oversold_listings",
        price_gouger: "steep_markups",
        wash_trader: "linked_sales",
    }


def test_every_seller_gets_one_finite_score(spark, odd_dir):
    sellers_sql = (
        "SELECT sellerid FROM ticket_sales UNION SELECT sellerid FROM listings"
    )
    expected = [
        row for row in run_sql(odd_dir, sellers_sql).fetchall() if row != (None,)
    ]
    scores = suspicious_trading_scores(spark, odd_dir).collect()
    assert row_multiset(row[:1] for row in scores) == row_multiset(expected)
    assert all(0 <= row.score < math.inf for row in scores)
