"""Test that gold tables are validated against the published data before release."""

from tests.support import row_multiset, stored_files, table
from turnstile.lake.inventory import find_stale_folders
from turnstile.lake.tables import GOLD_TABLES, refined
from turnstile.lake.writes import replace
from turnstile.plans.enrich import DIMENSION_ENTITIES
from turnstile.plans.release import GOLD_CHECKS, release_gold
from turnstile.reports.monthly import MONTHLY_REPORT
from turnstile.schemas import ENTITIES


def test_release_is_blocked_when_any_month_fails_validation(spark, lake):
    days = [
        {"dateid": n, "caldate": f"2024-0{n}-01", "year": 2024, "month": str(n)}
        for n in (1, 2)
    ]
    for entity in DIMENSION_ENTITIES:
        replace(
            lake,
            refined(entity),
            table(spark, ENTITIES[entity], *days * (entity == "date")),
        )

    def run_release(*dateids, **options):
        replace(
            lake,
            refined("sales"),
            table(spark, "ticket_sales", *({"dateid": n} for n in dateids)),
        )
        return [
            row[2:]
            for row in release_gold(lake, **options).orderBy("month_start").collect()
        ]

    def list_published_files():
        return [stored_files(lake, target) for target in (*GOLD_TABLES, MONTHLY_REPORT)]

    assert run_release(1, 1, None) == [(0, 1, True), (0, 2, True)]
    initial_files = list_published_files()
    assert run_release(1, 1, 2) == [(1, 0, False), (2, 2, True), (0, 1, True)]
    assert run_release(1, 1, 1, None, max_change=0.49) == [(1, 1, True), (2, 3, False)]
    assert (list_published_files(), find_stale_folders(lake)) == (initial_files, [])

    assert run_release(1, 1, 1, None) == [(1, 1, True), (2, 3, True)]
    assert row_multiset(
        lake.read(MONTHLY_REPORT).select("order_volume")
    ) == row_multiset(zip([1, 3]))
    for gold_table in GOLD_TABLES:
        assert (
            lake.read(gold_table).count(),
            lake.describe(gold_table).bucket_columns,
        ) == (4, [gold_table.bucket_by])
    assert row_multiset(
        lake.read(GOLD_CHECKS).select("attempt").distinct()
    ) == row_multiset(zip([1, 2, 3, 4]))
