"""Generate small extracts with a high density of edge cases.

Values are sampled from small pools, so duplicate keys, tied timestamps and unmatched join keys
are frequent. All names, contact details and malformed lines are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from turnstile.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "decimal(8,2)": pa.decimal128(8, 2),
    "timestamp_ntz": pa.timestamp("us"),
    "date": pa.date32(),
    "string": pa.string(),
}
_ROW_COUNTS = {
    "ticket_sales": 500,
    "listings": 40,
    "ticket_users": 18,
    "ticket_events": 16,
    "venues": 6,
    "categories": 7,
    "calendar_days": 14,
    "event_extract": 16,
    "sale_changes": 80,
    "user_changes": 120,
    "sales_extract": 600,
    "listing_extract": 60,
    "user_extract": 30,
}
_NON_NULL_COLUMNS = {
    "ticket_events": {"venueid", "catid", "dateid"},
    "sale_changes": {"changetype", "changetime", "salesid"},
    "user_changes": {"changetype", "changetime", "userid"},
}

# Times around midnight and around the DST transitions in Berlin and New York.
_BOUNDARY_TIMES = [
    "2023-03-12 02:00",
    "2023-11-30 23:30",
    "2023-12-31 23:30",
    "2024-03-31 02:00",
    "2024-06-30 23:30",
    "2024-10-27 02:00",
    "2024-11-03 01:00",
    "2024-11-30 23:30",
]
_TIMESTAMPS = [
    datetime.fromisoformat(boundary) + timedelta(seconds=seconds)
    for boundary in _BOUNDARY_TIMES
    for seconds in (0, 1800, 3600, 3600.000001, 5400.000002)
]
_USER_IDS = [*range(1, 13), -7, 2**62]
_AMOUNTS = [
    *map(
        Decimal,
        "0.00 0.01 -3.00 10.00 10.00 15.00 30.00 30.01 728.00 999999.99".split(),
    )
]
_NAMES = ["Ann", "ann", "Ann ", "", "  ", "Zoë", "Zoë", "Ａ", "\U0001f3ab", "x" * 300]
_STATES = ["QV", "qv", " JB", "", "jß", "JBX"]

_VALUE_POOLS = {
    "salesid": [*range(1, 300), -(2**63), 2**63 - 1],
    "listid": [*range(1, 36), 2**40],
    "userid": _USER_IDS,
    "sellerid": [*_USER_IDS, 1, 1, 1, 99],
    "buyerid": [*_USER_IDS, 2, 2, 2, 2, 98],
    "eventid": [*range(1, 13), 1, 1],
    "venueid": range(1, 6),
    "catid": range(1, 6),
    "dateid": range(1, 12),
    "qtysold": [1, 1, 2, 2, 3, 0, -1, 32767],
    "numtickets": [0, 1, 4, 30, 32767],
    "pricepaid": _AMOUNTS,
    "commission": _AMOUNTS,
    "priceperticket": _AMOUNTS,
    "totalprice": _AMOUNTS,
    "saletime": _TIMESTAMPS,
    "listtime": _TIMESTAMPS,
    "starttime": _TIMESTAMPS,
    "changetime": _TIMESTAMPS[::3],
    "changetype": ["I", "U", "U", "U", "D", "D", "X", "u"],
    "username": _NAMES,
    "firstname": _NAMES,
    "lastname": _NAMES,
    "usercity": ["Orvex", "Orvex", "orvex"],
    "userstate": _STATES,
    "email": [f"{name}@mail.example" for name in ("a", "A", " a", "b", "Ä", "ä")]
    + ["no"],
    "phone": ["(000) 555-0100", "0005550100", "555-0101", "555010", "n/a", "５" * 8],
    "eventname": [
        "Gala",
        "gala",
        "Gala ",
        'A, "B"\nC',
        "Ａ",
        "\U0001f3ab",
        "",
        "y" * 201,
    ],
    "eventstatus": ["confirmed", "cancelled"],
    "eventnotes": ["z" * 20_000, ""],
    "venuename": _NAMES,
    "venuecity": _NAMES,
    "venuestate": _STATES,
    "venueseats": [0, -1, 100, 2**31 - 1],
    "catgroup": ["Music", "music", "", "a=b%20'$"],
    "catname": ["Folk/Roots", "Late: 18+", "Synth ", "", "..", "Much too long"],
    "catdesc": _NAMES,
    "caldate": [
        date(2023, 11, 30),
        date(2024, 2, 29),
        date(2024, 10, 27),
        date(2024, 11, 3),
    ],
    "month": ["NOV", "NOV", "NOV", "nov", "NOV  ", "", "FEB"],
    "year": [2023, 2024, 2024],
}

VALID_LINE = "7|1|2|3|4|59.5|238.00|2024-03-31 02:30:00"
_EDGE_CASE_FIELDS = [
    "",
    " 5\r",
    "-1",
    "+1",
    "1,5",
    "1.",
    "1.234",
    "1234567",
    "５",
    "5\n",
    "\t5",
    '"5"',
]
_MALFORMED_TIMESTAMPS = [
    "2023-02-29 10:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01 10:00:60",
    "2024-1-1 1:0:0",
]


def _make_upload_lines() -> list[str | None]:
    fields = VALID_LINE.split("|")
    mutated_lines = [
        "|".join([*fields[:index], value, *fields[index + 1 :]])
        for index in range(len(fields))
        for value in (*_EDGE_CASE_FIELDS, *_MALFORMED_TIMESTAMPS, "9" * 18, "9" * 19)
    ]
    edge_case_lines = [
        None,
        "",
        " \r ",
        "\t",
        " listid\r",
        "LISTID|" * 7,
        "|" * 7,
        "1" + "|" * 7,
    ]
    wrong_field_count = [VALID_LINE + "|", VALID_LINE[:9], "w" * 30_000]
    return [
        VALID_LINE,
        VALID_LINE,
        *wrong_field_count,
        *edge_case_lines,
        *mutated_lines,
    ]


def _make_skewed_events() -> list[dict]:
    """Return unnamed events that all share one venue, many with tied start times."""
    foreign_keys = {"venueid": 1, "catid": 1, "dateid": 1}
    return [
        {"eventid": 100 + n, **foreign_keys, "starttime": _TIMESTAMPS[n % 7]}
        for n in range(20)
    ]


def _generate_rows(name: str, columns: list[str], rng: random.Random) -> list[dict]:
    non_null_columns = {columns[0], *_NON_NULL_COLUMNS.get(name, ())}

    def sample_value(column: str, row_index: int) -> object:
        if column == "changeid":
            return row_index
        return (
            rng.choice(_VALUE_POOLS[column])
            if column in non_null_columns or rng.random() > 0.08
            else None
        )

    rows = [
        {column: sample_value(column, row_index) for column in columns}
        for row_index in range(_ROW_COUNTS[name])
    ]
    rows += rng.choices(rows, k=len(rows) // 8 + 1)
    rng.shuffle(rows)
    return rows


def write_edge_case_extracts(output_dir: Path, seed: int = 3) -> str:
    """Write all extracts as Parquet files to a directory and return its path."""
    rng = random.Random(seed)
    tables = {}
    for name, ddl in SCHEMAS.items():
        fields = [column.split() for column in ddl.split(", ")]
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
        if name == "listing_uploads":
            lines = enumerate(_make_upload_lines())
            tables[name] = [
                {"lineid": n, "sourcefile": "a.txt", "rawline": s} for n, s in lines
            ]
        else:
            tables[name] = _generate_rows(name, schema.names, rng)
        if name == "ticket_events":
            tables[name] += _make_skewed_events()
        if name == "event_extract":
            tables[name] = tables[name][:6] + tables["ticket_events"][4:]
        pq.write_table(
            pa.Table.from_pylist(tables[name], schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
