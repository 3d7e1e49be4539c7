"""Jobs over ``members`` (registered web members) and ``form_posts`` (raw
sign-up and sign-in form submissions in arrival order)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.functions import checks, dates, forms
from loomkit.functions.strings import normalized_key
from loomkit.operators import admission, models
from loomkit.operators.ids import sequential_ids
from loomkit.operators.relational import anti_join_any_key, any_key_lookup, left_join_sparse
from loomkit.session import checkpointed
from loomkit.sources.published import publish_appended, read_published
from loomkit.sources.sinks import write_version, written
from loomkit.sources.tables import read_table, spread, table_path

FORM_KEYS = ["_token", "name", "email", "username", "password", "remember_me"]

# Reply messages of the sign-up and sign-in handlers.
MSG_NAME_BLANK = "Name field can't be blank."
MSG_EMAIL_BLANK = "Email field can't be blank."
MSG_EMAIL_INVALID = "Email must be a valid email address."
MSG_USERNAME_BLANK = "Username field can't be blank."
MSG_PASSWORD_BLANK = "Password field can't be blank."
MSG_LOGIN_FAILED = "Incorrect username/password."

# Column limits of the member table.
MAX_LENGTHS = {"name": 100, "email": 255, "username": 60, "password_hash": 255}
NOT_NULL = ["member_id", "name", "email", "username", "password_hash", "created_at"]


def _members(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "members", columns)


def decoded_posts(spark: SparkSession, data_dir: str, endpoint: str | None = None) -> DataFrame:
    """Form posts with every known field decoded into its own column."""
    df = read_table(spark, data_dir, "form_posts")
    if endpoint:
        df = df.filter(F.col("endpoint") == endpoint)
    return forms.decode_form(spread(df), "form_data", FORM_KEYS, {"_token": "token"})


def form_posts_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL-encoded payloads decoded into named columns (last repeated key
    wins; undecodable values are NULL)."""
    return decoded_posts(spark, data_dir).select(
        "post_id", "endpoint", "token", "name", "email", "username", "password", "remember_me")


def registration_errors(name: Column, email: Column, username: Column, password: Column) -> Column:
    """Failed sign-up rules in order; a blank e-mail fails two rules."""
    return checks.rule_errors([
        (checks.is_blank(name), MSG_NAME_BLANK),
        (checks.is_blank(email), MSG_EMAIL_BLANK),
        (~checks.is_valid_email(email), MSG_EMAIL_INVALID),
        (checks.is_blank(username), MSG_USERNAME_BLANK),
        (checks.is_blank(password), MSG_PASSWORD_BLANK),
    ])


def registration_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failed sign-up rule of each registration post, with a flag."""
    p = decoded_posts(spark, data_dir, "register")
    errors = registration_errors(F.col("name"), F.col("email"), F.col("username"), F.col("password"))
    return p.select("post_id", errors.alias("errors")).withColumn("valid", F.size("errors") == 0)


def registration_new_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-up posts whose e-mail and username are both unused by members
    (compared without case and trailing spaces).  One anti equi-join per key
    replaces the ``email = ? OR username = ?`` lookup."""
    p = decoded_posts(spark, data_dir, "register").withColumns(
        {"_e": normalized_key(F.col("email")), "_u": normalized_key(F.col("username"))})
    m = _members(spark, data_dir, ["email", "username"]).select(
        normalized_key(F.col("email")).alias("email_key"), normalized_key(F.col("username")).alias("username_key"))
    kept = anti_join_any_key(p, m, [("_e", "email_key"), ("_u", "username_key")])
    return kept.select("post_id", "email", "username")


def member_lookup_case_insensitive(spark: SparkSession, data_dir: str,
                                   values: Sequence[str | None] = ("faldrutev_0", "FALDRUTEV_0  ", " faldrutev_0",
                                                                   "norgripel_2", "nobody", None)) -> DataFrame:
    """Members whose username equals a bound value ignoring case and trailing
    spaces (the stored collation); leading spaces and accents matter."""
    bound = spark.createDataFrame([(v,) for v in dict.fromkeys(values)], "value string")
    bound = bound.withColumn("_k", normalized_key(F.col("value"))).filter(F.col("_k").isNotNull())
    m = _members(spark, data_dir, ["member_id", "username"]).withColumn("_k", normalized_key(F.col("username")))
    return m.join(F.broadcast(bound), "_k").select("value", "member_id", "username")


def members_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member as the JSON object kept in the remember-me cookie."""
    m = _members(spark, data_dir, ["member_id", "name", "email", "username", "password_hash"])
    return m.select("member_id", member_json(m).alias("json"))


def member_json(m: DataFrame) -> Column:
    """A member record as cookie JSON text."""
    return F.to_json(F.struct(F.col("member_id").alias("id"), "name", "email", "username",
                              F.col("password_hash").alias("password")))


MEMBER_JSON_SCHEMA = "id bigint, name string, email string, username string, password string"


def read_member_json(text: Column) -> Column:
    """Cookie JSON text back as a typed struct (NULL fields for bad text)."""
    return F.from_json(text, MEMBER_JSON_SCHEMA)


def members_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the member table's key, not-null, length and uniqueness
    rules: one aggregate pass for the per-row rules and one grouped count
    over all keys, each reduced to a single number."""
    m = _members(spark, data_dir)
    per_row = m.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"not_null:{c}") for c in NOT_NULL],
        *[F.count_if(F.char_length(c) > n).alias(f"max_length:{c}") for c, n in MAX_LENGTHS.items()])

    # All three key checks share one scan and one shuffle: every row emits
    # its (check, key) pairs, which are counted per pair and then summed.
    keyed = m.select(F.explode(F.array(
        F.struct(F.lit("primary_key:member_id").alias("check"), F.col("member_id").cast("string").alias("k")),
        F.struct(F.lit("no_duplicate:email").alias("check"), normalized_key(F.col("email")).alias("k")),
        F.struct(F.lit("no_duplicate:username").alias("check"), normalized_key(F.col("username")).alias("k")),
    )).alias("e")).select("e.check", "e.k")
    groups = keyed.groupBy("check", "k").agg(F.count(F.lit(1)).alias("n"))
    is_pk = F.col("check") == "primary_key:member_id"
    bad = F.when(is_pk, F.col("k").isNull() | (F.col("n") > 1)).otherwise(F.col("k").isNotNull() & (F.col("n") > 1))
    per_key = groups.agg(*[F.coalesce(F.sum(F.when(bad & (F.col("check") == c), F.col("n"))), F.lit(0))
                           .cast("bigint").alias(c)
                           for c in ["primary_key:member_id", "no_duplicate:email", "no_duplicate:username"]])
    row = models.side_by_side(per_row, per_key)
    names = row.columns
    entries = F.array(*[F.struct(F.lit(n.split(":")[0]).alias("rule"), F.lit(n.split(":")[1]).alias("column_name"),
                                 F.col(f"`{n}`").cast("bigint").alias("n_violations")) for n in names])
    return row.select(F.inline(entries))


MEMBERS_CONSTRAINT_REPORT_SQL = """
SELECT rule, column_name, CAST(n_violations AS BIGINT) AS n_violations FROM (
SELECT 'primary_key' AS rule, 'member_id' AS column_name,
       (SELECT coalesce(sum(n), 0) FROM (SELECT member_id, count(*) n FROM members GROUP BY 1) WHERE member_id IS NULL OR n > 1) AS n_violations
UNION ALL SELECT 'not_null', 'member_id', count(*) FILTER (WHERE member_id IS NULL) FROM members
UNION ALL SELECT 'not_null', 'name', count(*) FILTER (WHERE name IS NULL) FROM members
UNION ALL SELECT 'not_null', 'email', count(*) FILTER (WHERE email IS NULL) FROM members
UNION ALL SELECT 'not_null', 'username', count(*) FILTER (WHERE username IS NULL) FROM members
UNION ALL SELECT 'not_null', 'password_hash', count(*) FILTER (WHERE password_hash IS NULL) FROM members
UNION ALL SELECT 'not_null', 'created_at', count(*) FILTER (WHERE created_at IS NULL) FROM members
UNION ALL SELECT 'max_length', 'name', count(*) FILTER (WHERE length(name) > 100) FROM members
UNION ALL SELECT 'max_length', 'email', count(*) FILTER (WHERE length(email) > 255) FROM members
UNION ALL SELECT 'max_length', 'username', count(*) FILTER (WHERE length(username) > 60) FROM members
UNION ALL SELECT 'max_length', 'password_hash', count(*) FILTER (WHERE length(password_hash) > 255) FROM members
UNION ALL SELECT 'no_duplicate', 'email',
       (SELECT coalesce(sum(n), 0) FROM (SELECT lower(rtrim(email, ' ')) k, count(*) n FROM members GROUP BY 1) WHERE k IS NOT NULL AND n > 1)
UNION ALL SELECT 'no_duplicate', 'username',
       (SELECT coalesce(sum(n), 0) FROM (SELECT lower(rtrim(username, ' ')) k, count(*) n FROM members GROUP BY 1) WHERE k IS NOT NULL AND n > 1)
)
"""


def newest_members_top_n(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The ``n`` most recently created members, newest first, ties by id.
    Each task keeps its own top ``n`` before the final merge."""
    m = _members(spark, data_dir, ["member_id", "name", "created_at"])
    top = m.orderBy(F.col("created_at").desc(), F.col("member_id").asc()).limit(n)
    from pyspark.sql import Window
    w = Window.orderBy(F.col("created_at").desc(), F.col("member_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "member_id", "name", "created_at")


NEWEST_MEMBERS_TOP_N_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, member_id) AS INTEGER) AS rank, member_id, name, created_at
FROM members ORDER BY created_at DESC, member_id LIMIT 1000
"""


def member_tenure(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Days and fractional months from each member's sign-up date to ``as_of``."""
    m = _members(spark, data_dir, ["member_id", "created_at"])
    days, months = dates.tenure(dates.utc_date(F.col("created_at")), as_of)
    return m.select("member_id", days.cast("int").alias("tenure_days"), months.alias("tenure_months"))


MEMBER_TENURE_SQL = """
WITH s AS (SELECT member_id, CAST(created_at AS DATE) AS d, DATE '2026-01-01' AS a FROM members)
SELECT member_id, CAST(a - d AS INTEGER) AS tenure_days,
       CASE WHEN day(a) = day(d) OR (a = last_day(a) AND d = last_day(d))
            THEN CAST((year(a) - year(d)) * 12 + month(a) - month(d) AS DOUBLE)
            ELSE round((year(a) - year(d)) * 12 + month(a) - month(d) + (day(a) - day(d)) / 31.0, 8) END AS tenure_months
FROM s
"""

# ---------------------------------------------------------------- sign-up and sign-in

def _token_ok() -> Column:
    return F.coalesce(F.col("token") == F.col("session_token"), F.lit(False))


def clash_message(username: Column, email: Column) -> Column:
    return F.concat(F.lit("User with username "), F.coalesce(username, F.lit("")), F.lit(" or email "),
                    F.coalesce(email, F.lit("")), F.lit(" already exists."))


def admit_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registration post with ``token_ok``, ``errors``, ``success`` and
    the new ``member_id`` of admitted posts (see ``loomkit.operators.admission``)."""
    posts = (decoded_posts(spark, data_dir, "register")
             .withColumn("_ord", F.struct("received_at", "post_id"))
             .withColumn("email_key", normalized_key(F.col("email")))
             .withColumn("username_key", normalized_key(F.col("username")))
             .withColumn("token_ok", _token_ok())
             .withColumn("rule_errors", registration_errors(F.col("name"), F.col("email"), F.col("username"),
                                                            F.col("password")))
             # Only the salted hash is kept from here on: the posts are stored between steps.
             .withColumn("password_salt", F.substring(F.sha2(F.concat_ws(
                 ":", F.lit("salt"), F.col("post_id").cast("string"), F.col("session_token")), 256), 1, 16))
             .withColumn("password_hash", F.sha2(F.concat("password_salt", "password"), 256))
             .drop("password", "form_data", "endpoint", "token", "session_token", "remember_me"))
    # Whole posts are stored once.  The joins below carry only their keys.
    posts = checkpointed(posts.withColumn("_row", F.monotonically_increasing_id()))
    keys = posts.select("_row", "post_id", "_ord", "email_key", "username_key",
                        (F.col("token_ok") & (F.size("rule_errors") == 0)).alias("passes"))
    members = _members(spark, data_dir, ["member_id", "email", "username"])
    stored_e = members.select(normalized_key(F.col("email")).alias("email_key")).filter("email_key IS NOT NULL").distinct()
    stored_u = members.select(normalized_key(F.col("username")).alias("username_key")).filter("username_key IS NOT NULL").distinct()
    keys = left_join_sparse(keys, stored_e.withColumn("_se", F.lit(True)), "email_key", "post_id")
    keys = left_join_sparse(keys, stored_u.withColumn("_su", F.lit(True)), "username_key", "post_id")
    keys = checkpointed(keys
             .withColumn("member_clash", F.coalesce(F.col("_se"), F.lit(False)) | F.coalesce(F.col("_su"), F.lit(False)))
             .drop("_se", "_su"))
    # Admission itself settles who may join.  The others only need to know whether their reply names a clash.
    may_join = F.coalesce(F.col("passes") & ~F.col("member_clash"), F.lit(False))
    decided = admission.admit_in_order(keys.filter(may_join), "_row", "_ord", ["email_key", "username_key"], outcomes=True)
    holders = decided.filter("admitted").select("_ord", "email_key", "username_key")
    others = admission.earlier_holder(keys.filter(~may_join), holders, "_ord", "email_key")
    others = admission.earlier_holder(others, holders, "_ord", "username_key")
    clash = F.col("member_clash") | F.col("held_email_key") | F.col("held_username_key")
    judged = checkpointed(
        decided.select("_row", "_ord.post_id", "_ord", (~F.col("admitted")).alias("clash"), F.col("admitted").alias("success"))
        .union(others.select("_row", "post_id", "_ord", clash, F.lit(False))))
    next_id = members.agg(F.coalesce(F.max("member_id"), F.lit(0)) + 1).scalar()
    new_ids = sequential_ids(judged.filter("success").select("post_id", "_ord"), [F.col("_ord")], "member_id",
                             start=next_id).select("post_id", "member_id")
    replies = judged.join(new_ids, "post_id", "left").select("_row", "clash", "success", "member_id")
    errors = F.when(~F.col("token_ok"), F.array().cast("array<string>")).otherwise(
        F.concat(F.col("rule_errors"), F.when(F.col("clash"), F.array(clash_message(F.col("username"), F.col("email"))))
                 .otherwise(F.array().cast("array<string>"))))
    return (posts.drop("_ord", "email_key", "username_key").join(replies, "_row")
            .withColumn("errors", errors).drop("_row", "clash", "rule_errors"))


def member_registration(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Admit sign-up posts in arrival order and reply per post.

    Admitted posts become members (salted SHA-256 password hashes,
    ``created_at`` = arrival time); stored and new ones are published as
    ``members``, where sign-ins find them (see ``member_return_logins``).  The
    JSON reply ``{errors, success}`` of every post is written too."""
    judged = checkpointed(admit_registrations(spark, data_dir))
    if write:
        new_members = judged.filter("success").select(
            "member_id", "name", "email", "username", "password_salt", "password_hash",
            F.col("received_at").alias("created_at"))
        publish_appended(new_members, data_dir, "members", to=table_path(data_dir, "members"))
        write_version(judged.select("post_id", F.to_json(F.struct("errors", "success")).alias("reply")),
                      "registration_replies")
    return judged.select("post_id", "errors", "success", "member_id")


def login_replies(posts: DataFrame, members: DataFrame, key: str, write: bool = True) -> DataFrame:
    """Resolve decoded sign-in posts to members by username or e-mail (the
    smallest matching id), check the salted password hash and reply.  With
    ``write``, a remember-me cookie is kept for every success that asks for one."""
    posts = posts.withColumn("token_ok", _token_ok()).withColumn("_ident", normalized_key(F.col("username")))
    keyed = members.select("member_id", normalized_key(F.col("username")).alias("u"),
                           normalized_key(F.col("email")).alias("e"))
    resolved = any_key_lookup(posts, keyed, "_ident", ["u", "e"], "member_id")
    resolved = resolved.join(members.select("member_id", "password_salt", "password_hash"), "member_id", "left")
    matched = F.col("member_id").isNotNull()
    errors = checks.rule_errors([
        (checks.is_blank(F.col("username")), MSG_USERNAME_BLANK),
        (checks.is_blank(F.col("password")), MSG_PASSWORD_BLANK),
        (~matched, MSG_LOGIN_FAILED),
    ])
    verified = F.coalesce(F.sha2(F.concat(F.col("password_salt"), F.col("password")), 256) == F.col("password_hash"),
                          F.lit(False))
    out = resolved.select(
        key, "remember_me",
        F.when(F.col("token_ok"), F.col("member_id")).alias("member_id"),
        F.when(F.col("token_ok"), errors).otherwise(F.array().cast("array<string>")).alias("errors"),
        (F.col("token_ok") & matched & verified).alias("success"))
    if write:
        # Read back with its true size, as mostly few sign-ins look up members here.
        out = written(out, "login_replies")
        cookies = (out.filter(F.col("success") & F.col("remember_me").isNotNull())
                   .join(members, "member_id").select(key, member_json(members).alias("cookie")))
        write_version(cookies, "remember_me_cookies")
    return out.select(key, "member_id", "errors", "success")


def member_login(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Replies to the stored sign-in posts, given the stored members."""
    members = _members(spark, data_dir, ["member_id", "name", "email", "username", "password_salt", "password_hash"])
    return login_replies(decoded_posts(spark, data_dir, "login"), members, "post_id", write)


def member_return_logins(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Replies to the later sign-ins, given the members that registration has
    published, so that people who signed up meanwhile are known.
    ``new_member`` tells them from stored members.

    If registration has not run on this data folder yet, it runs first."""
    members = read_published(spark, data_dir, "members")
    if members is None:
        member_registration(spark, data_dir)
        members = read_published(spark, data_dir, "members")
    posts = forms.decode_form(read_table(spark, data_dir, "return_logins"), "form_data", FORM_KEYS, {"_token": "token"})
    # Registration numbers new members above all stored ones.
    last_stored = _members(spark, data_dir, ["member_id"]).agg(F.coalesce(F.max("member_id"), F.lit(0))).scalar()
    return login_replies(posts, members, "login_id", write).withColumn("new_member", F.col("member_id") > last_stored)


def member_duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members whose e-mail collides with another member's when case and
    trailing spaces are ignored (the stored collation), with the earliest
    holder of that address (by created_at, then member_id).

    One grouped aggregate per address finds the colliding keys and their
    first holder (partial aggregation, so a hot address costs one row per
    task); the members are then joined back to the colliding keys."""
    m = _members(spark, data_dir, ["member_id", "email", "created_at"]).withColumn(
        "email_key", normalized_key(F.col("email")))
    groups = (m.filter(F.col("email_key").isNotNull()).groupBy("email_key")
              .agg(F.count(F.lit(1)).alias("n_holders"),
                   F.min(F.struct("created_at", "member_id"))["member_id"].alias("first_member_id"))
              .filter(F.col("n_holders") > 1))
    return m.join(groups, "email_key").select("email_key", "member_id", "email", "n_holders", "first_member_id")


MEMBER_DUPLICATE_EMAILS_SQL = """
WITH m AS (SELECT member_id, email, created_at, lower(rtrim(email, ' ')) AS email_key FROM members),
g AS (SELECT email_key, count(*) AS n_holders, arg_min(member_id, (created_at, member_id)) AS first_member_id
      FROM m WHERE email_key IS NOT NULL GROUP BY email_key HAVING count(*) > 1)
SELECT m.email_key, m.member_id, m.email, g.n_holders, g.first_member_id FROM m JOIN g USING (email_key)
"""
