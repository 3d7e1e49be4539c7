"""Jobs over the ``accounts`` table: one table holding three subtypes
(``User`` base type, ``Admin`` and ``VpnClient``) with a discriminator."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.functions.strings import trim_pad
from loomkit.operators import changes, subtypes
from loomkit.operators.ids import sequential_ids
from loomkit.sources.published import publish, publish_appended
from loomkit.sources.sinks import write_version
from loomkit.sources.tables import read_table, table_path

ACCOUNT_COLUMNS = ["account_id", "first_name", "last_name", "login", "discriminator",
                   "role", "vpn_client_role", "email", "created_at"]
BASE_COLUMNS = ["account_id", "first_name", "last_name", "login", "email", "created_at",
                "discriminator"]
OWN_COLUMNS = {"Admin": ["role"], "VpnClient": ["role", "vpn_client_role"]}

# Role values of the backfill rules.
INTERNAL_ROLE = "INTERNAL"
INTERNAL_VPN_ROLE = "I_UA"
DEFAULT_NEW_VPN_ROLE = "C_TEST_FROM_VS"


def _accounts(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "accounts", columns)


def accounts_role_default(spark: SparkSession, data_dir: str, default_role: str = "no_role") -> DataFrame:
    """Every account's role, or ``default_role`` when the role is NULL."""
    df = _accounts(spark, data_dir, ["account_id", "role"])
    return df.select("account_id", F.coalesce("role", F.lit(default_role)).alias("role_or_default"))


ACCOUNTS_ROLE_DEFAULT_SQL = """
SELECT account_id, coalesce(role, 'no_role') AS role_or_default FROM accounts
"""


def backfill_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts still lacking a VPN role whose role is NULL or exactly
    'INTERNAL' (three-valued, case- and space-sensitive)."""
    df = _accounts(spark, data_dir, ["account_id", "login", "role", "vpn_client_role"])
    keep = F.col("vpn_client_role").isNull() & (F.col("role").isNull() | (F.col("role") == INTERNAL_ROLE))
    return df.filter(keep).select("account_id", "login", "role")


BACKFILL_CANDIDATES_SQL = """
SELECT account_id, login, role FROM accounts
WHERE vpn_client_role IS NULL AND (role IS NULL OR role = 'INTERNAL')
"""


def vpn_role_rules(new_role: str) -> list:
    """Ordered backfill rules: a NULL role takes ``new_role``, the role
    'INTERNAL' takes 'I_UA', any other role matches nothing."""
    return [(F.col("role").isNull(), F.lit(new_role)),
            (F.col("role") == INTERNAL_ROLE, F.lit(INTERNAL_VPN_ROLE))]


def backfill_vpn_role(df: DataFrame, new_role: str) -> DataFrame:
    """Accounts with ``vpn_client_role`` filled by the ordered rules; only
    NULL values change, so running it again changes nothing."""
    return df.withColumn("vpn_client_role",
                         changes.fill_by_rules(F.col("vpn_client_role"), vpn_role_rules(new_role)))


def vpn_role_backfill(spark: SparkSession, data_dir: str,
                      new_role: str = DEFAULT_NEW_VPN_ROLE, write: bool = True) -> DataFrame:
    """Fill missing VPN client roles and list every account's final value.
    The updated table is written as a new version with the outcome counts
    beside it, and the result is read from that version."""
    before = _accounts(spark, data_dir)
    filled = backfill_vpn_role(before, new_role)
    if write:
        write_version(backfill_counts(before, new_role), "vpn_role_backfill_counts")
        filled = spark.read.parquet(write_version(filled, "accounts"))
    return filled.select("account_id", "login", "vpn_client_role")


VPN_ROLE_BACKFILL_SQL = """
SELECT account_id, login,
       coalesce(vpn_client_role,
                CASE WHEN role IS NULL THEN 'C_TEST_FROM_VS'
                     WHEN role = 'INTERNAL' THEN 'I_UA' END) AS vpn_client_role
FROM accounts
"""


def backfill_counts(before: DataFrame, new_role: str) -> DataFrame:
    """One row of backfill outcome counts, computed in one aggregate pass.

    ``records_updated`` counts rows whose final value equals their rule's
    value even when it was already there; ``n_changed`` counts real changes;
    ``error_count`` counts rows whose rule could not be evaluated, which is none:
    the rules only compare texts."""
    after = changes.fill_by_rules(F.col("vpn_client_role"), vpn_role_rules(new_role))
    role = F.col("role")
    matched = ((role.isNull() & (after == F.lit(new_role)))
               | ((role == INTERNAL_ROLE) & (after == F.lit(INTERNAL_VPN_ROLE))))
    changed = F.col("vpn_client_role").isNull() & after.isNotNull()
    return before.agg(
        F.count_if(F.coalesce(matched, F.lit(False))).alias("records_updated"),
        F.count_if(changed).alias("n_changed"),
        F.count_if(after.isNull()).alias("n_left_null"),
        F.count_if(F.lit(False)).alias("error_count"),
    )


def vpn_role_backfill_counts(spark: SparkSession, data_dir: str,
                             new_role: str = DEFAULT_NEW_VPN_ROLE) -> DataFrame:
    """Counts of the VPN role backfill's outcomes."""
    return backfill_counts(_accounts(spark, data_dir, ["account_id", "role", "vpn_client_role"]), new_role)


VPN_ROLE_BACKFILL_COUNTS_SQL = """
WITH f AS (
  SELECT account_id, role, vpn_client_role AS before,
         coalesce(vpn_client_role, CASE WHEN role IS NULL THEN 'C_TEST_FROM_VS'
                                        WHEN role = 'INTERNAL' THEN 'I_UA' END) AS after
  FROM accounts)
SELECT count(*) FILTER (WHERE (role IS NULL AND after = 'C_TEST_FROM_VS')
                           OR (role = 'INTERNAL' AND after = 'I_UA')) AS records_updated,
       count(*) FILTER (WHERE before IS NULL AND after IS NOT NULL) AS n_changed,
       count(*) FILTER (WHERE after IS NULL) AS n_left_null,
       count(*) FILTER (WHERE false) AS error_count
FROM f
"""


def accounts_update_where(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Two updates in sequence: role 'INTERNAL' on even ids above 5, then a
    NULL role on id 1.  Other rows and columns are untouched."""
    df = _accounts(spark, data_dir)
    aid = F.col("account_id")
    df = changes.update_where(df, (aid > 5) & (aid % 2 == 0), {"role": INTERNAL_ROLE})
    df = changes.update_where(df, aid == 1, {"role": None})
    if write:
        df = spark.read.parquet(write_version(df, "accounts"))
    return df.select("account_id", "role")


ACCOUNTS_UPDATE_WHERE_SQL = """
SELECT account_id,
       CASE WHEN account_id = 1 THEN NULL
            WHEN account_id > 5 AND account_id % 2 = 0 THEN 'INTERNAL'
            ELSE role END AS role
FROM accounts
"""


def accounts_delete_where(spark: SparkSession, data_dir: str, role: str = "EXTERNAL",
                          ids: Sequence[int] = (3, 3, 10, -5, 999999999), write: bool = True) -> DataFrame:
    """Remove accounts whose role equals ``role`` or whose id is listed; a
    NULL role keeps its row."""
    listed = spark.createDataFrame([(int(i),) for i in ids], "account_id bigint")
    out = changes.delete_where(_accounts(spark, data_dir), F.col("role") == F.lit(role), "account_id", listed)
    if write:
        out = spark.read.parquet(write_version(out, "accounts"))
    return out.select("account_id", "login", "role")


ACCOUNTS_DELETE_WHERE_SQL = """
SELECT account_id, login, role FROM accounts
WHERE NOT coalesce(role = 'EXTERNAL', false)
  AND account_id NOT IN (3, 10, -5, 999999999)
"""


def accounts_subtype_select(spark: SparkSession, data_dir: str, subtype: str = "VpnClient") -> DataFrame:
    """One subtype of the account hierarchy with its own columns; the base
    type 'User' returns every row with subtype columns NULL."""
    df = _accounts(spark, data_dir, ["account_id", "login", "discriminator", "role", "vpn_client_role"])
    return subtypes.select_subtype(df, subtype, OWN_COLUMNS, ["account_id", "login"], base_type="User")


ACCOUNTS_SUBTYPE_SELECT_SQL = """
SELECT account_id, login, role, vpn_client_role FROM accounts WHERE discriminator = 'VpnClient'
"""


def accounts_subtypes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one table per subtype from the stored accounts, then stack them
    again under a discriminator.  The VPN client's own ``role`` column clashes
    with the admin ``role`` and is stored as ``vpn_client_role``."""
    df = _accounts(spark, data_dir)
    shared = ["account_id", "first_name", "last_name", "login", "email", "created_at"]
    by_type = lambda t: df.filter(F.col("discriminator") == t)
    tables = {
        "User": by_type("User").select(*shared),
        "Admin": by_type("Admin").select(*shared, "role"),
        "VpnClient": by_type("VpnClient").select(*shared, F.col("vpn_client_role").alias("role")),
    }
    merged = subtypes.merge_subtypes(tables, shared, prefixed={"VpnClient": ["role"]})
    return merged.select("account_id", "discriminator", *shared[1:], "role", "vpn_client_role")


ACCOUNTS_SUBTYPES_MERGE_SQL = """
SELECT account_id, discriminator, first_name, last_name, login, email, created_at,
       CASE WHEN discriminator = 'Admin' THEN role END AS role,
       CASE WHEN discriminator = 'VpnClient' THEN vpn_client_role END AS vpn_client_role
FROM accounts WHERE discriminator IN ('User', 'Admin', 'VpnClient')
"""


def accounts_subtype_split(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Split accounts into a base table and one table per subtype, write each
    one, and rejoin them into typed rows."""
    df = _accounts(spark, data_dir)
    tables = subtypes.split_subtypes(df, "account_id", BASE_COLUMNS, OWN_COLUMNS)
    if write:
        tables = {name: spark.read.parquet(write_version(t, f"accounts_{name.lower()}"))
                  for name, t in tables.items()}
    joined = subtypes.rejoin_subtypes(tables, "account_id", ["role", "vpn_client_role"])
    return joined.select("account_id", "discriminator", "first_name", "last_name", "login",
                         "email", "created_at", "role", "vpn_client_role")


ACCOUNTS_SUBTYPE_SPLIT_SQL = """
SELECT account_id, discriminator, first_name, last_name, login, email, created_at,
       CASE WHEN discriminator IN ('Admin', 'VpnClient') THEN role END AS role,
       CASE WHEN discriminator = 'VpnClient' THEN vpn_client_role END AS vpn_client_role
FROM accounts
"""


def transferred_role(df: DataFrame, from_id: int, to_id: int, new_role: str) -> DataFrame:
    """Accounts after a role has moved, or as they were if no account has ``to_id``."""
    return changes.guarded_update(
        df,
        [(F.col("account_id") == F.lit(from_id), {"role": None}),
         (F.col("account_id") == F.lit(to_id), {"role": new_role})],
        check=lambda updated: updated.filter(
            (F.col("account_id") == F.lit(to_id)) & (F.col("role") == F.lit(new_role))).exists())


def guarded_role_transfer(spark: SparkSession, data_dir: str, from_id: int = 1, to_id: int = 3,
                          new_role: str = "Global Administrator", write: bool = True) -> DataFrame:
    """Move a role between accounts as one all-or-nothing change that
    commits only when the receiving account exists.  The result is published as
    ``accounts_role_transfer``."""
    out = transferred_role(_accounts(spark, data_dir), from_id, to_id, new_role)
    if write:
        out = publish(out, data_dir, "accounts_role_transfer")
    return out.select(*ACCOUNT_COLUMNS)


GUARDED_ROLE_TRANSFER_SQL = """
WITH ok AS (SELECT count(*) > 0 AS go FROM accounts WHERE account_id = 3)
SELECT account_id, first_name, last_name, login, discriminator,
       CASE WHEN (SELECT go FROM ok) AND account_id = 3 THEN 'Global Administrator'
            WHEN (SELECT go FROM ok) AND account_id = 1 THEN NULL
            ELSE role END AS role,
       vpn_client_role, email, created_at
FROM accounts
"""


def accounts_maintenance_changes(spark: SparkSession, data_dir: str, new_vpn_role: str = DEFAULT_NEW_VPN_ROLE,
                                 from_id: int = 1, to_id: int = 3, new_role: str = "Global Administrator",
                                 renamed_id: int = 3, first_name: str = "Johnny") -> DataFrame:
    """Run all maintenance of the accounts: fill missing VPN roles, move a role
    and rename one person, in this order.

    The changed table is published as ``accounts_maintained``; the stored one
    stays.  Returns every value that differs between the two."""
    before = _accounts(spark, data_dir)
    after = transferred_role(backfill_vpn_role(before, new_vpn_role), from_id, to_id, new_role)
    after = changes.update_where(after, F.col("account_id") == F.lit(renamed_id), {"first_name": first_name})
    return changes.changed_values(before, publish(after, data_dir, "accounts_maintained"), "account_id")


ACCOUNTS_MAINTENANCE_CHANGES_SQL = """
WITH c AS (
  SELECT account_id, first_name, role, vpn_client_role,
         CASE WHEN account_id = 3 THEN 'Johnny' ELSE first_name END AS new_first_name,
         CASE WHEN NOT EXISTS (SELECT 1 FROM accounts WHERE account_id = 3) THEN role
              WHEN account_id = 3 THEN 'Global Administrator' WHEN account_id = 1 THEN NULL ELSE role END AS new_role,
         coalesce(vpn_client_role, CASE WHEN role IS NULL THEN 'C_TEST_FROM_VS'
                                        WHEN role = 'INTERNAL' THEN 'I_UA' END) AS new_vpn_client_role
  FROM accounts)
SELECT * FROM (
  SELECT account_id, 'first_name' AS column_name, first_name AS old_value, new_first_name AS new_value FROM c
  UNION ALL SELECT account_id, 'role', role, new_role FROM c
  UNION ALL SELECT account_id, 'vpn_client_role', vpn_client_role, new_vpn_client_role FROM c)
WHERE old_value IS DISTINCT FROM new_value
"""


def login_trim_pad(spark: SparkSession, data_dir: str, width: int = 8) -> DataFrame:
    """Space-trimmed logins and fixed-width padded forms."""
    df = _accounts(spark, data_dir, ["account_id", "login"])
    forms = trim_pad(F.col("login"), width)
    return df.select("account_id", *[v.alias(f"login_{k}") for k, v in forms.items()])


LOGIN_TRIM_PAD_SQL = """
SELECT account_id,
       trim(login, ' ') AS login_trim,
       ltrim(login, ' ') AS login_ltrim,
       rtrim(login, ' ') AS login_rtrim,
       CASE WHEN length(trim(login, ' ')) >= 8 THEN left(trim(login, ' '), 8)
            ELSE lpad(trim(login, ' '), 8, '-') END AS login_lpad,
       CASE WHEN length(trim(login, ' ')) >= 8 THEN left(trim(login, ' '), 8)
            ELSE rpad(trim(login, ' '), 8, '=') END AS login_rpad
FROM accounts
"""


def accounts_append_identity(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Append every member as a new base-type account with consecutive ids
    above the current maximum, in (created_at, member_id) order.

    The numbering runs in parallel (see ``sequential_ids``); the current
    maximum is a scalar subquery evaluated once.  The longer table is published as
    ``accounts_with_members``; stored accounts aren't copied."""
    accounts = _accounts(spark, data_dir)
    members = read_table(spark, data_dir, "members", ["member_id", "username", "email", "created_at"])
    next_id = accounts.agg(F.coalesce(F.max("account_id"), F.lit(0)) + 1).scalar()
    numbered = sequential_ids(members, [F.col("created_at"), F.col("member_id")], "account_id",
                              start=next_id).withColumn("login", F.rtrim("username"))
    if write:
        none = F.lit(None).cast("string")
        new_rows = numbered.select(
            "account_id", none.alias("first_name"), none.alias("last_name"), "login",
            F.lit("User").alias("discriminator"), none.alias("role"),
            none.alias("vpn_client_role"), "email", "created_at")
        publish_appended(new_rows, data_dir, "accounts_with_members", to=table_path(data_dir, "accounts"))
    return numbered.select("member_id", "account_id", "login")


ACCOUNTS_APPEND_IDENTITY_SQL = """
SELECT member_id,
       (SELECT max(account_id) FROM accounts)
         + row_number() OVER (ORDER BY created_at, member_id) AS account_id,
       rtrim(username, ' ') AS login
FROM members
"""


# ISO-8601 text of timestamps in the export, UTC with microseconds.
XML_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def accounts_xml_export(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Every account as a ``<User>`` element with one child per non-NULL
    column in table order; written as XML documents under a ``<Users>``
    root.  NULL columns are left out, empty strings give empty elements."""
    df = _accounts(spark, data_dir).select(*ACCOUNT_COLUMNS)
    options = {"rowTag": "User", "timestampFormat": XML_TIMESTAMP_FORMAT}
    if write:
        from loomkit.session import work_path
        (df.write.format("xml").option("rowTag", "User").option("rootTag", "Users")
         .option("timestampFormat", XML_TIMESTAMP_FORMAT).save(work_path(spark, "accounts_xml")))
    return df.select("account_id", F.to_xml(F.struct(*ACCOUNT_COLUMNS), options).alias("user_xml"))
