"""Tests for source registration, JDBC extraction and upload file ingestion.

All URLs, accounts and passwords are synthetic test data.
"""

import random
from contextlib import closing, contextmanager
from decimal import Decimal
from itertools import product

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.odd_tables import VALID_LINE
from tests.support import parse_ts, row_multiset, frame
from turnstile import files
from turnstile.lake.catalog import LakeError
from turnstile.lake.tables import SALES_BY_CATEGORY, raw
from turnstile.maintenance.incremental import update_lake
from turnstile.plans.full_run import run_lake
from turnstile.plans.loads import load_bronze
from turnstile.session import settings
from turnstile.sources.database import DatabaseSource, build_partition_predicates
from turnstile.sources.extracts import FileSource
from turnstile.sources.registry import read_source, register, list_source_columns
from turnstile.sources.uploads import (
    MALFORMED_LINES,
    ingest_listings,
    read_upload_files,
)

EDGE_CASE_SALES = [
    (None, 1, Decimal("0.01"), parse_ts("2024-03-31 02:30:00")),
    (-(2**63), -2, Decimal("999999.99"), parse_ts("2024-03-10 02:30:00.000001")),
    (2**63 - 1, None, None, parse_ts("2024-10-27 02:30:00")),
    (7, 1, Decimal("-5.50"), None),
    (7, 1, Decimal("-5.50"), None),
]
HOT_KEY_SALES = [(50, number, Decimal("1.00"), None) for number in range(100)]
SALES = [
    *EDGE_CASE_SALES,
    *HOT_KEY_SALES,
    *[(number, 1, Decimal("2.00"), None) for number in range(200)],
]


@contextmanager
def embedded_database(spark, name):
    """Yield a connection to a new in-memory Derby database configured as source ``name``."""
    url = f"jdbc:derby:memory:{files.unique_name()}"
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    options = {
        "url": url,
        "schema": name.upper(),
        "user": "reader",
        "password": "made-up-secret",
    }
    with (
        closing(
            java.sql.DriverManager.getConnection(f"{url};create=true")
        ) as connection,
        settings(
            spark, {f"spark.turnstile.source.{name}.{k}": v for k, v in options.items()}
        ),
    ):
        yield connection


def create_table(connection, name, columns, *rows):
    connection.createStatement().execute(f"CREATE TABLE {name} ({columns})")
    for row in rows:
        # Use bind parameters: Derby converts timestamp literals through the JVM time zone.
        placeholders = ", ".join("?" * len(row))
        insert = connection.prepareStatement(
            f"INSERT INTO {name} VALUES ({placeholders})"
        )
        for index, value in enumerate(row, start=1):
            insert.setString(index, None if value is None else str(value))
        insert.execute()


@pytest.fixture
def shop(spark):
    """Yield a function that executes SQL in the ``shop`` source, seeded with ``SALES``."""
    columns = (
        "salesid BIGINT, qtysold SMALLINT, pricepaid DECIMAL(8, 2), saletime TIMESTAMP"
    )
    with embedded_database(spark, "shop") as connection:
        create_table(connection, "shop.sales", columns, *SALES)
        yield connection.createStatement().execute


def get_table_statuses(lake):
    return dict(
        list_source_columns(lake).select("table_name", "table_status").collect()
    )


@pytest.mark.parametrize("connections", [1, 3, 8])
def test_extract_is_exact_and_balanced_for_any_number_of_connections(
    spark, shop, connections
):
    with settings(spark, {"spark.turnstile.source.shop.connections": connections}):
        df = DatabaseSource.from_settings(spark, "shop").read("SALES")
    dtypes = [dtype for _, dtype in df.dtypes]
    assert dtypes == ["bigint", "smallint", "decimal(8,2)", "timestamp_ntz"]
    assert row_multiset(df) == row_multiset(SALES)
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == connections
    assert max(partition_sizes) <= 1.5 * len(SALES) / connections


def test_database_tables_are_registered_without_exposing_password(spark, lake, shop):
    shop("CREATE TABLE shop.venue (venueid BIGINT)")
    source = DatabaseSource.from_settings(spark, "shop")
    assert register(lake, source) == ["source_sales", "source_venue"]
    load_bronze(lake, "sales")
    assert row_multiset(lake.read(raw("sales"))) == row_multiset(SALES)

    table_metadata = spark.sql(
        f"DESCRIBE EXTENDED {lake.sql_name('source_sales')}"
    ).collect()
    assert "made-up-secret" not in f"{table_metadata} {source}"
    assert lake.read("source_sales").dtypes == lake.read(raw("sales")).dtypes

    shop("ALTER TABLE shop.sales ADD COLUMN note VARCHAR(10)")
    shop("DROP TABLE shop.venue")
    register(lake, source)
    assert get_table_statuses(lake) == {
        "source_sales": "updated",
        "source_venue": "deprecated",
    }


def test_lake_builds_and_updates_from_two_databases_with_native_types(spark, lake):
    sale_columns = (
        "salesid INT, listid INT, sellerid INT, buyerid INT, eventid INT, dateid SMALLINT, "
        "qtysold SMALLINT, pricepaid DOUBLE, commission DOUBLE"
    )
    with (
        embedded_database(spark, "shop") as shop,
        embedded_database(spark, "app") as app,
    ):
        create_table(
            app, "app.users", "userid INT, firstname CHAR(3), lastname CHAR(3), fan INT"
        )
        create_table(
            app, "app.venue", "venueid SMALLINT, venuestate CHAR(2)", (1, "QV")
        )
        create_table(
            app,
            "app.event",
            "eventid INT, catid INT, eventname CHAR(4)",
            (1, 1, "Gala"),
        )
        category_columns = "catid SMALLINT, catgroup VARCHAR(10), catname VARCHAR(10)"
        create_table(app, "app.category", category_columns, (1, "Music", "Jazz"))
        date_columns = (
            'dateid SMALLINT, caldate VARCHAR(10), month CHAR(3), "year" SMALLINT'
        )
        create_table(shop, "shop.date", date_columns, (1, "2024-02-29", "FEB", 2024))
        create_table(shop, "shop.listing", "listid INT, totalprice DOUBLE", (1, 0.3))
        create_table(shop, "shop.sales", sale_columns, (5, 1, 1, 2, 1, 1, 3, 0.1, 0.05))
        sources = [
            DatabaseSource.from_settings(spark, name) for name in ("shop", "app")
        ]

        report = run_lake(spark, sources, lake.root, lake.database)
        assert row_multiset(report) == row_multiset(
            [(2024, 2, Decimal("0.30"), Decimal("0.05"), 1)]
        )

        app.createStatement().execute(
            "INSERT INTO app.users VALUES (7, 'Ann', 'Lee', 1)"
        )
        shop.createStatement().execute(
            "INSERT INTO shop.sales VALUES (4, 1, 7, 2, 1, 1, 1, 9, 1)"
        )
        assert row_multiset(update_lake(lake)) == row_multiset(
            [(2024, 2, Decimal("9.30"), Decimal("1.05"), 2)]
        )
    gold = lake.read(SALES_BY_CATEGORY).select("seller", "eventname", "catname")
    assert row_multiset(gold) == row_multiset(
        [(None, "Gala", "Jazz"), ("Ann Lee", "Gala", "Jazz")]
    )


def test_every_row_matches_exactly_one_partition_predicate():
    rng = random.Random(5)
    ids = [None, -(2**63) + 1, -1, 0, 3, 3, 3, 4, 2**63 - 1]
    rows = ", ".join(f"({a}, {b})".replace("None", "NULL") for a in ids for b in ids)
    for num_partitions, sample_size in product(range(1, 9), (1, 2, 5, 40)):
        predicates = build_partition_predicates(
            ["a", "b"], rng.choices(ids[1:], k=sample_size), num_partitions
        )
        match_count = " + ".join(
            f"coalesce({predicate}, false)::INT" for predicate in predicates
        )
        result = duckdb.sql(
            f"SELECT DISTINCT {match_count} FROM (VALUES {rows}) AS t(a, b)"
        ).fetchall()
        assert (len(predicates), result) == (num_partitions, [(1,)])


@pytest.mark.parametrize(
    ("kind", "encrypt", "expected", "table_name"),
    [
        ("mysql", "true", {"sslMode": "REQUIRED"}, "`app`.`sales`"),
        ("mysql", "false", {"sslMode": "DISABLED"}, "`app`.`sales`"),
        ("postgresql", "true", {"sslmode": "require"}, '"app"."sales"'),
        ("postgresql", "FALSE", {"sslmode": "disable"}, '"app"."sales"'),
    ],
)
def test_reads_settings_from_environment(
    spark, monkeypatch, kind, encrypt, expected, table_name
):
    options = {
        "URL": f"jdbc:{kind}://db.example/x",
        "USER": "u",
        "PASSWORD": "p",
        "SCHEMA": "app",
    }
    for key, value in {**options, "ENCRYPT": encrypt}.items():
        monkeypatch.setenv(f"TURNSTILE_MAIN_{key}", value)
    source = DatabaseSource.from_settings(spark, "main")
    expected_properties = {"user": "u", "password": "p", **expected}
    assert source.connection_properties().items() >= expected_properties.items()
    assert source.sql_name("sales") == table_name


@pytest.mark.parametrize(
    ("kind", "verified", "own_schema", "extract", "probe"),
    [
        (
            "mysql",
            {"sslMode": "VERIFY_IDENTITY"},
            "DATABASE()",
            "SELECT `id`, CAST(`at` AS CHAR) `at` FROM `sales`",
            "SELECT id FROM `sales` WHERE id IS NOT NULL ORDER BY RAND() LIMIT 1600",
        ),
        (
            "postgresql",
            {"sslmode": "verify-full"},
            "current_schema()",
            """SELECT "id", to_char("at", 'YYYY-MM-DD HH24:MI:SS.US') "at" FROM "sales\"""",
            'SELECT id FROM "sales" WHERE id IS NOT NULL '
            "ORDER BY RANDOM() FETCH FIRST 1600 ROWS ONLY",
        ),
    ],
)
def test_sql_and_ssl_match_dialect(
    spark, monkeypatch, kind, verified, own_schema, extract, probe
):
    monkeypatch.setenv("TURNSTILE_MAIN_URL", f"jdbc:{kind}://db.example/x")
    monkeypatch.setenv("TURNSTILE_MAIN_VERIFY", "true")
    source = DatabaseSource.from_settings(spark, "main")
    assert source.connection_properties().items() >= verified.items()
    assert source.listing_statement() == (
        "SELECT table_name FROM information_schema.tables "
        f"WHERE table_type = 'BASE TABLE' AND table_schema = {own_schema}"
    )
    columns = StructType.fromDDL("id bigint, at timestamp_ntz").fields
    assert source.extract_statement("sales", columns) == extract
    assert source.probe_statement("sales", "id") == probe


def test_source_without_jdbc_url_is_rejected(spark):
    with pytest.raises(ValueError, match="needs a JDBC url"):
        DatabaseSource.from_settings(spark, "nowhere")


def test_registration_tracks_dropped_and_restored_tables(spark, lake, tmp_path):
    paths = {name: str(tmp_path / name) for name in ("sales", "venue")}
    for path in paths.values():
        frame(spark, "id bigint", (1,)).write.parquet(path)
    register(lake, FileSource(spark, paths))
    assert not files.has_data_files(spark, lake.root)

    register(lake, FileSource(spark, {}), pattern="ven*")
    register(lake, FileSource(spark, {}, name="another"))
    assert get_table_statuses(lake) == {
        "source_sales": "new",
        "source_venue": "deprecated",
    }
    with pytest.raises(LakeError, match="deprecated"):
        read_source(lake, "source_venue")

    register(lake, FileSource(spark, paths))
    assert get_table_statuses(lake) == {
        "source_sales": "unchanged",
        "source_venue": "updated",
    }
    with pytest.raises(LakeError, match="does not belong to source another"):
        register(lake, FileSource(spark, paths, name="another"))

    lake.reset()
    assert all(spark.read.parquet(path).count() == 1 for path in paths.values())


def test_upload_files_are_loaded_or_quarantined_line_by_line(spark, lake, tmp_path):
    # The last two lines are intentionally malformed.
    bad_price = VALID_LINE.replace("59.5", "59,5")
    lines = ["listid|sellerid", f"{VALID_LINE}\r", "", "8|||||||", "1|2", bad_price]
    (tmp_path / "upload.txt").write_text("\n".join(lines))

    outcomes = ingest_listings(lake, read_upload_files(spark, str(tmp_path))).orderBy(
        "lineid"
    )

    expected = ["header", "ok", "blank", "ok", "field_count", "bad_value"]
    assert [line.outcome for line in outcomes.collect()] == expected
    valid_row = (
        7,
        1,
        2,
        3,
        4,
        Decimal("59.50"),
        Decimal("238.00"),
        parse_ts("2024-03-31 02:30:00"),
    )
    assert row_multiset(lake.read(raw("listing"))) == row_multiset(
        [valid_row, (8, *[None] * 7)]
    )
    assert row_multiset(lake.read(MALFORMED_LINES).drop("lineid")) == row_multiset(
        [("upload.txt", "1|2", "field_count"), ("upload.txt", bad_price, "bad_value")]
    )
