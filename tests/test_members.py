import hashlib
import re
from urllib.parse import unquote_to_bytes

import duckdb
import pytest
from pyspark.sql import functions as F

from loomkit.functions import forms
from loomkit.plans import members
from tests.oracle import assert_same

KEYS = ["_token", "name", "email", "username", "password", "remember_me"]


def decode_value(v):
    if re.search(r"%(?![0-9A-Fa-f]{2})", v):
        return None
    try:
        return unquote_to_bytes(v.replace("+", " ")).decode("utf-8")
    except UnicodeDecodeError:
        return None


def decode(form):
    out = {}
    for pair in form.split("&"):
        k, sep, v = pair.partition("=")
        k = decode_value(k)
        if k is None:
            continue
        out[k] = decode_value(v) if sep else ""
    return {k: out.get(k) for k in KEYS}


def blank(v):
    return v is None or re.fullmatch(r"[ \t\n\r\x00\x0b]*", v) is not None


def valid_email(v):
    return v is not None and re.fullmatch(r"[^@\s]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", v) is not None


def norm(v):
    return None if v is None else v.rstrip(" ").lower()


def posts(folder, endpoint):
    rows = duckdb.sql(f"SELECT post_id, received_at, session_token, form_data FROM '{folder}/form_posts.parquet' "
                      f"WHERE endpoint = '{endpoint}' ORDER BY received_at, post_id").fetchall()
    return [(pid, tok, decode(form)) for pid, _, tok, form in rows]


def stored(folder):
    return duckdb.sql(f"SELECT member_id, email, username, password_salt, password_hash FROM '{folder}/members.parquet'").fetchall()


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_decode_matches_python(spark, folder):
    got = {r.post_id: r for r in members.form_posts_decode(spark, folder).collect()}
    rows = duckdb.sql(f"SELECT post_id, form_data FROM '{folder}/form_posts.parquet'").fetchall()
    assert len(got) == len(rows)
    for pid, form in rows:
        want = decode(form)
        r = got[pid]
        assert (r.token, r["name"], r.email, r.username, r.password, r.remember_me) == tuple(want[k] for k in KEYS), form


def test_decode_edge_cases(spark):
    # Made-up payloads for the test.
    df = spark.createDataFrame([("a=1&a=2&b=%C3%A9+x&c=&d&e=%FF&f=%zz&g=%EF%BF%BD",)], "p string")
    r = forms.decode_form(df, "p", ["a", "b", "c", "d", "e", "f", "g", "h"]).first()
    assert (r.a, r.b, r.c, r.d, r.e, r.f, r.g, r.h) == ("2", "é x", "", "", None, None, "�", None)


def test_validate_matches_python(spark, folder):
    got = {r.post_id: r for r in members.registration_validate(spark, folder).collect()}
    for pid, _, f in posts(folder, "register"):
        errs = expected_rule_errors(f)
        assert list(got[pid].errors) == errs and got[pid].valid == (not errs)


def expected_rule_errors(f):
    errs = []
    if blank(f["name"]):
        errs.append(members.MSG_NAME_BLANK)
    if blank(f["email"]):
        errs.append(members.MSG_EMAIL_BLANK)
    if not valid_email(f["email"]):
        errs.append(members.MSG_EMAIL_INVALID)
    if blank(f["username"]):
        errs.append(members.MSG_USERNAME_BLANK)
    if blank(f["password"]):
        errs.append(members.MSG_PASSWORD_BLANK)
    return errs


def test_registration_equals_one_at_a_time(spark, folder):
    got = {r.post_id: r for r in members.member_registration(spark, folder, write=False).collect()}
    st = stored(folder)
    emails = {norm(e) for _, e, _, _, _ in st if e is not None}
    users = {norm(u) for _, _, u, _, _ in st if u is not None}
    next_id = max(m for m, *_ in st) + 1
    n_admitted = 0
    for pid, tok, f in posts(folder, "register"):
        r = got[pid]
        if f["_token"] is None or tok is None or f["_token"] != tok:
            assert (list(r.errors), r.success, r.member_id) == ([], False, None)
            continue
        errs = expected_rule_errors(f)
        if (f["email"] is not None and norm(f["email"]) in emails) or \
                (f["username"] is not None and norm(f["username"]) in users):
            errs.append(f"User with username {f['username'] or ''} or email {f['email'] or ''} already exists.")
        assert list(r.errors) == errs, pid
        assert r.success == (not errs)
        if not errs:
            assert r.member_id == next_id
            next_id += 1
            n_admitted += 1
            emails.add(norm(f["email"]))
            users.add(norm(f["username"]))
        else:
            assert r.member_id is None
    assert n_admitted > 0


def test_login_matches_python(spark, folder):
    got = {r.post_id: r for r in members.member_login(spark, folder, write=False).collect()}
    st = stored(folder)
    for pid, tok, f in posts(folder, "login"):
        r = got[pid]
        if f["_token"] is None or tok is None or f["_token"] != tok:
            assert (list(r.errors), r.success, r.member_id) == ([], False, None)
            continue
        ident = norm(f["username"])
        hits = [m for m in st if ident is not None and (norm(m[2]) == ident or norm(m[1]) == ident)]
        best = min(hits, key=lambda m: m[0]) if hits else None
        errs = []
        if blank(f["username"]):
            errs.append(members.MSG_USERNAME_BLANK)
        if blank(f["password"]):
            errs.append(members.MSG_PASSWORD_BLANK)
        if best is None:
            errs.append(members.MSG_LOGIN_FAILED)
        ok = best is not None and f["password"] is not None and \
            hashlib.sha256((best[3] + f["password"]).encode("utf-8")).hexdigest() == best[4]
        assert (r.member_id, list(r.errors), r.success) == (best[0] if best else None, errs, ok), pid


def test_new_identities(spark, folder):
    got = {r.post_id for r in members.registration_new_identities(spark, folder).collect()}
    st = stored(folder)
    emails = {norm(e) for _, e, _, _, _ in st}
    users = {norm(u) for _, _, u, _, _ in st}
    want = {pid for pid, _, f in posts(folder, "register")
            if norm(f["email"]) not in emails and norm(f["username"]) not in users}
    assert got == want


SQL_CASES = [
    (members.member_duplicate_emails, members.MEMBER_DUPLICATE_EMAILS_SQL),
    (members.members_constraint_report, members.MEMBERS_CONSTRAINT_REPORT_SQL),
    (members.newest_members_top_n, members.NEWEST_MEMBERS_TOP_N_SQL),
    (members.member_tenure, members.MEMBER_TENURE_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), sql, folder)


def test_json_round_trip_and_lookup(spark, folder):
    import json
    rows = members.members_json_records(spark, folder).collect()
    src = {m[0]: m for m in duckdb.sql(f"SELECT member_id, name, email, username, password_hash FROM '{folder}/members.parquet'").fetchall()}
    for r in rows:
        d = json.loads(r.json)
        assert (d["id"], d["name"], d["email"], d["username"], d["password"]) == src[r.member_id]
    look = members.member_lookup_case_insensitive(spark, folder, ["FALDRUTEV_0  ", None, "zz"]).collect()
    assert all(norm(r.username) == "faldrutev_0" and r.value == "FALDRUTEV_0  " for r in look)


def test_admission_chain(spark):
    from loomkit.operators import admission
    # Made-up sign-ups for the test: (id, order, email key, username key).
    rows = [(1, 1, "a", "x"), (2, 2, "a", "y"), (3, 3, "b", "y"), (4, 4, None, "x"), (5, 5, "c", None),
            (6, 6, "c", "z"), (7, 7, "d", "z"), (8, 8, "e", "w")]
    df = spark.createDataFrame(rows, "id long, ord long, e string, u string")
    got = sorted(r.id for r in admission.admit_in_order(df, "id", "ord", ["e", "u"]).collect())
    taken, want = set(), []
    for i, _, e, u in rows:
        if (e is None or ("e", e) not in taken) and (u is None or ("u", u) not in taken):
            want.append(i)
            taken |= {("e", e), ("u", u)}
    assert got == want == [1, 3, 5, 7, 8]


def test_json_round_trip_in_spark(spark, folder):
    from pyspark.sql import functions as F
    out = members.members_json_records(spark, folder).withColumn("m", members.read_member_json(F.col("json")))
    src = spark.read.parquet(f"{folder}/members.parquet")
    back = out.select(F.col("m.id").alias("member_id"), F.col("m.name").alias("name"), F.col("m.email").alias("email"),
                      F.col("m.username").alias("username"), F.col("m.password").alias("password_hash"))
    assert back.exceptAll(src.select("member_id", "name", "email", "username", "password_hash")).count() == 0


PAYLOAD_CHARS = "ab=&%+2FfEeC3A9xé "


def test_decoder_matches_python_on_random_payloads(spark):
    from hypothesis import given, settings, strategies as st

    @settings(max_examples=5, deadline=None)
    @given(st.lists(st.text(alphabet=PAYLOAD_CHARS, max_size=24), min_size=50, max_size=80))
    def check(payloads):
        df = spark.createDataFrame([(p,) for p in payloads], "p string")
        got = forms.decode_form(df, "p", ["a", "b", "ab"]).collect()
        for r in got:
            want = decode_any(r.p, ["a", "b", "ab"])
            assert (r.a, r.b, r.ab) == tuple(want[k] for k in ["a", "b", "ab"]), r.p

    check()


def decode_any(form, keys):
    out = {}
    for pair in form.split("&"):
        k, sep, v = pair.partition("=")
        k = decode_value(k)
        if k is None:
            continue
        out[k] = decode_value(v) if sep else ""
    return {k: out.get(k) for k in keys}


def test_admission_outcomes_with_copies_and_missing_keys(spark):
    from loomkit.operators import admission
    # Made-up sign-ups for the test: the first came twice, the last has no keys.
    rows = [(1, 1, "a", "x"), (2, 1, "a", "x"), (3, 2, "a", None), (4, 3, None, "x"), (5, 4, None, None)]
    df = spark.createDataFrame(rows, "id long, ord long, e string, u string")
    found = admission.admit_in_order(df, "id", "ord", ["e", "u"], outcomes=True).collect()
    assert sorted((r.id, r.admitted) for r in found) == [(1, True), (2, True), (3, False), (4, False), (5, True)]
    assert admission.admit_in_order(df.limit(0), "id", "ord", ["e", "u"], outcomes=True).columns == ["id", "ord", "e", "u", "admitted"]
