"""Link accounts that share an email address or a phone number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.text import ascii_lower
from turnstile.operators.graphs import connected_components
from turnstile.operators.joins import lookup
from turnstile.scratch import materialize
from turnstile.sources.extracts import read_extract

_MIN_PHONE_DIGITS = 7


def normalize_contacts(users: DataFrame) -> DataFrame:
    """Return (userid, contact) for each valid email and phone number, in normalized form."""
    email = ascii_lower(F.trim("email"))
    phone = F.regexp_replace("phone", "[^0-9]", "")
    valid_contacts = F.array(
        F.when(email.contains("@"), email),
        F.when(F.length(phone) >= _MIN_PHONE_DIGITS, phone),
    )
    return users.select("userid", F.explode(valid_contacts).alias("contact")).dropna()


def find_linked_accounts(users: DataFrame) -> DataFrame:
    """Return (userid, group_id) for accounts transitively linked by contacts to a lower userid.

    Each account gets an edge only to the lowest userid with the same contact, so a phone number
    shared by a million accounts produces a million edges rather than a trillion.
    """
    contacts = materialize(normalize_contacts(users))
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("userid").alias("least"), F.max("userid").alias("greatest"))
        .where(F.col("least") < F.col("greatest"))
    )
    edges = lookup(contacts, shared_contacts, "contact", "inner").select(
        "userid", "least"
    )
    return connected_components(edges.toDF("a", "b")).toDF("userid", "group_id")


def account_groups(users: DataFrame) -> DataFrame:
    """Return every account with its ``group_id`` (the group's lowest userid) and ``group_size``."""
    linked = find_linked_accounts(users)
    accounts = users.select("userid").distinct().join(linked, "userid", "left")
    grouped = accounts.withColumn("group_id", F.coalesce("group_id", "userid"))
    return lookup(grouped, linked.groupBy("group_id").count(), "group_id").select(
        "userid", "group_id", (F.zeroifnull("count") + 1).alias("group_size")
    )


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``account_groups`` on the extracts in ``data_dir``."""
    return account_groups(read_extract(spark, data_dir, "ticket_users"))
