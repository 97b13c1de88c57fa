"""Names and declared schemas of the marketplace's tables."""

# Maps each source table's short name in the lake to its extract name.
ENTITIES = {
    "sales": "ticket_sales",
    "listing": "listings",
    "users": "ticket_users",
    "event": "ticket_events",
    "venue": "venues",
    "category": "categories",
    "date": "calendar_days",
}
# Maps source tables to the later extracts that supersede them.
INCREMENTAL_EXTRACTS = {
    "ticket_sales": "sales_extract",
    "listings": "listing_extract",
    "ticket_users": "user_extract",
    "ticket_events": "event_extract",
}

_SALES_SCHEMA = (
    "salesid bigint, listid bigint, sellerid bigint, buyerid bigint, eventid bigint, "
    "dateid bigint, qtysold smallint, pricepaid decimal(8,2), commission decimal(8,2), "
    "saletime timestamp_ntz"
)
_LISTINGS_SCHEMA = (
    "listid bigint, sellerid bigint, eventid bigint, dateid bigint, numtickets smallint, "
    "priceperticket decimal(8,2), totalprice decimal(8,2), listtime timestamp_ntz"
)
_USERS_SCHEMA = (
    "userid bigint, username string, firstname string, lastname string, usercity string, "
    "userstate string, email string, phone string"
)
_EVENTS_SCHEMA = (
    "eventid bigint, venueid bigint, catid bigint, dateid bigint, eventname string, "
    "starttime timestamp_ntz"
)
_CHANGE_METADATA_SCHEMA = "changeid bigint, changetype string, changetime timestamp_ntz"

SCHEMAS = {
    "ticket_sales": _SALES_SCHEMA,
    "listings": _LISTINGS_SCHEMA,
    "ticket_users": _USERS_SCHEMA,
    "ticket_events": _EVENTS_SCHEMA,
    "venues": (
        "venueid bigint, venuename string, venuecity string, venuestate string, venueseats int"
    ),
    "categories": "catid bigint, catgroup string, catname string, catdesc string",
    "calendar_days": "dateid bigint, caldate date, month string, year int",
    "event_extract": f"{_EVENTS_SCHEMA}, eventstatus string, eventnotes string",
    "sale_changes": f"{_CHANGE_METADATA_SCHEMA}, {_SALES_SCHEMA}",
    "user_changes": f"{_CHANGE_METADATA_SCHEMA}, {_USERS_SCHEMA}",
    "listing_uploads": "lineid bigint, sourcefile string, rawline string",
    "sales_extract": _SALES_SCHEMA,
    "listing_extract": _LISTINGS_SCHEMA,
    "user_extract": _USERS_SCHEMA,
}


def get_key_column(entity: str) -> str:
    """Return an entity's ID column, the first in its schema. Uniqueness is not enforced."""
    return SCHEMAS[ENTITIES[entity]].split()[0]
