"""User address history (SCD Type 2) and point-in-time lookup of the buyer's state for each sale."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.lake.catalog import Lake
from turnstile.lake.tables import Table, raw, refined
from turnstile.lake.writes import replace
from turnstile.maintenance.erased import exclude_erased_users
from turnstile.operators.as_of import as_of_join
from turnstile.operators.changes import CHANGE_ORDER, DELETE, filter_known_changes
from turnstile.operators.copies import deduplicate_by_key
from turnstile.operators.ordered import OrderedGroups
from turnstile.sources.extracts import read_extracts

ADDRESS_HISTORY = Table("silver", "user_address_history")
ADDRESS_COLUMNS = ["usercity", "userstate"]


def address_versions(original_users: DataFrame, log: DataFrame) -> DataFrame:
    """Return each user's addresses as numbered versions with validity intervals.

    ``original_users`` is the snapshot preceding the change log, so its versions have a null
    ``valid_from``. A version ends when the address changes or the account is closed. Changes to
    other columns, such as the email, do not start a new version.
    """
    accounts = deduplicate_by_key(
        original_users.select("userid", *ADDRESS_COLUMNS), "userid"
    )
    changes = filter_known_changes(log).select(
        "userid",
        *CHANGE_ORDER,
        *ADDRESS_COLUMNS,
        (F.col("changetype") != DELETE).alias("is_open"),
    )
    timeline = changes.unionByName(
        accounts.withColumn("is_open", F.lit(True)), allowMissingColumns=True
    )
    tracked_values = F.struct("is_open", *ADDRESS_COLUMNS)
    transitions = (
        OrderedGroups.of(timeline, ["userid"], CHANGE_ORDER)
        .with_previous("previous", tracked_values)
        .where(~tracked_values.eqNullSafe(F.col("previous")))
        .with_sum_before("earlier_versions", F.col("is_open").cast("int"))
        .with_next("next_turn", F.struct("changetime"))
        .rows()
    )
    return transitions.where("is_open").select(
        "userid",
        (F.col("earlier_versions") + 1).cast("int").alias("version_no"),
        *ADDRESS_COLUMNS,
        F.col("changetime").alias("valid_from"),
        F.col("next_turn.changetime").alias("valid_to"),
        F.col("next_turn").isNull().alias("is_current"),
    )


def build_address_history(
    lake: Lake, original_users: DataFrame, log: DataFrame
) -> None:
    """Overwrite ``refined_user_address_history`` with the result of ``address_versions``."""
    replace(
        lake,
        ADDRESS_HISTORY,
        address_versions(original_users, exclude_erased_users(lake, log)),
    )


def join_buyer_state_as_of(
    sales: DataFrame, original_users: DataFrame, log: DataFrame
) -> DataFrame:
    """Return each sale with the buyer's state of residence as of the sale time.

    ``basis`` is ``change`` or ``closed`` if the log has a change at or before the sale, otherwise
    ``account`` if the buyer is in ``original_users``, and otherwise ``unknown``.
    """
    is_closed = F.col("changetype") == DELETE
    changes = filter_known_changes(log).select(
        F.col("userid").alias("buyerid"),
        F.col("changetime").alias("saletime"),
        "changeid",
        F.when(~is_closed, F.col("userstate")).alias("buyer_state"),
        F.when(is_closed, "closed").otherwise("change").alias("basis"),
    )
    accounts = original_users.groupBy(F.col("userid").alias("buyerid")).agg(
        F.min("userstate").alias("buyer_state"), F.lit("account").alias("basis")
    )
    history = changes.unionByName(accounts, allowMissingColumns=True)
    purchases = sales.select("salesid", "buyerid", "saletime")
    return (
        as_of_join(purchases, history, ["buyerid"], "saletime", inclusive=True)
        .select(*purchases.columns, "latest.buyer_state", "latest.basis")
        .fillna({"basis": "unknown"})
    )


def stored_buyer_states(lake: Lake, log: DataFrame) -> DataFrame:
    """Return each stored sale with the buyer's state at sale time, omitted for erased buyers."""
    sales = lake.read(refined("sales"))
    original_users = lake.read(raw("users"))
    return join_buyer_state_as_of(
        sales, original_users, exclude_erased_users(lake, log)
    )


def user_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the address history in a scratch lake from a directory of extracts and return it."""
    lake = Lake.scratch(spark)
    build_address_history(
        lake, *read_extracts(spark, data_dir, "ticket_users", "user_changes")
    )
    return lake.read(ADDRESS_HISTORY)


def sales_buyer_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``join_buyer_state_as_of`` on a directory of extracts."""
    extract_names = ("ticket_sales", "ticket_users", "user_changes")
    return join_buyer_state_as_of(*read_extracts(spark, data_dir, *extract_names))


ADDRESS_VERSIONS_SQL = """
WITH timeline AS (
    SELECT DISTINCT userid, changetime, changeid, usercity, userstate, changetype <> 'D' AS is_open
    FROM user_changes WHERE changetype IN ('I', 'U', 'D')
    UNION ALL
    SELECT userid, NULL, NULL, usercity, userstate, true FROM ticket_users
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY usercity, userstate) = 1
), turns AS (
    SELECT * FROM timeline
    WINDOW life AS (PARTITION BY userid ORDER BY changetime NULLS FIRST, changeid)
    QUALIFY NOT (is_open AND lag(is_open, 1, false) OVER life
                 AND usercity IS NOT DISTINCT FROM lag(usercity) OVER life
                 AND userstate IS NOT DISTINCT FROM lag(userstate) OVER life)
)
SELECT userid, (sum(is_open::INT) OVER life)::INT AS version_no, usercity, userstate,
       changetime AS valid_from, lead(changetime) OVER life AS valid_to,
       valid_to IS NULL AS is_current
FROM turns WINDOW life AS (PARTITION BY userid ORDER BY changetime NULLS FIRST, changeid)
QUALIFY is_open
"""

BUYER_STATES_SQL = """
SELECT salesid, buyerid, saletime,
       CASE WHEN changetype IS NULL THEN account_state
            WHEN changetype <> 'D' THEN userstate END AS buyer_state,
       CASE WHEN changetype = 'D' THEN 'closed' WHEN changetype IS NOT NULL THEN 'change'
            WHEN userid IS NOT NULL THEN 'account' ELSE 'unknown' END AS basis
FROM ticket_sales
LEFT JOIN LATERAL (
    SELECT changetype, userstate FROM user_changes
    WHERE userid = buyerid AND changetime <= saletime AND changetype IN ('I', 'U', 'D')
    ORDER BY changetime DESC, changeid DESC LIMIT 1
) ON true
LEFT JOIN (SELECT userid, min(userstate) AS account_state FROM ticket_users GROUP BY userid)
    ON userid = buyerid
"""
