import os

import pytest

from loomkit.operators import changes
from loomkit.plans import accounts, members, specimens
from loomkit.sources import published
from tests.oracle import assert_same


def test_versions_and_appends(spark, tmp_path):
    home, name = str(tmp_path), "numbers"
    stored = f"{home}/stored.parquet"
    spark.range(3).write.parquet(stored)
    assert published.read_published(spark, home, name) is None
    first = published.publish_appended(spark.range(3, 5), home, name, to=stored)
    assert first.count() == 5
    assert published.publish_appended(spark.range(5, 6), home, name).count() == 6
    folder = published.Published(spark, home, name)
    assert [p == stored for p in folder.parts()] == [True, False, False]

    def fails(path):
        spark.range(100).write.parquet(path)
        raise OSError

    with pytest.raises(OSError):
        folder.add_version(fails)
    assert published.read_published(spark, home, name).count() == 6  # the unfinished version is not seen
    assert published.publish(spark.range(1), home, name).count() == 1
    assert first.count() == 5
    assert published.read_published(spark, f"{home}/other", name) is None


def test_another_session_reads_what_was_published(spark, sf_tiny):
    changed = accounts.accounts_maintenance_changes(spark, sf_tiny)
    assert_same(changed, accounts.ACCOUNTS_MAINTENANCE_CHANGES_SQL, sf_tiny)
    other = spark.newSession()
    table = published.read_published(other, sf_tiny, "accounts_maintained")
    new = {(r.account_id, r.column_name): r.new_value for r in changed.collect()}
    before = {r.account_id: r.asDict() for r in other.read.parquet(f"{sf_tiny}/accounts.parquet").collect()}
    for r in table.collect():
        assert r.asDict() == {c: new.get((r.account_id, c), v) for c, v in before[r.account_id].items()}


def test_changed_values_tell_null_from_empty(spark):
    before = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, None, "c")], "id int, x string, y string")
    after = spark.createDataFrame([(1, "", "a"), (2, None, "B"), (3, None, "c")], "id int, x string, y string")
    assert {tuple(r) for r in changes.changed_values(before, after, "id").collect()} == {
        (1, "x", None, ""), (2, "x", "", None), (2, "y", "b", "B")}


def test_new_members_can_sign_in(spark, sf_tiny):
    rows = members.member_return_logins(spark, sf_tiny)
    assert rows.columns == ["login_id", "member_id", "errors", "success", "new_member"]
    found = rows.collect()
    assert len(found) == spark.read.parquet(f"{sf_tiny}/return_logins.parquet").count()
    stored = {r.member_id for r in spark.read.parquet(f"{sf_tiny}/members.parquet").collect()}
    assert all(r.new_member == (None if r.member_id is None else r.member_id not in stored) for r in found)
    assert any(r.new_member and r.success for r in found) and any(r.success and not r.new_member for r in found)


def test_kept_model_names_lines_without_a_fit(spark, sf_tiny, monkeypatch):
    specimens.species_classifier(spark, sf_tiny, max_iter=20)
    monkeypatch.setattr(specimens, "LogisticRegression", None)  # a fit would fail
    monkeypatch.setattr(specimens, "species_index", None)
    found = specimens.species_line_prediction(spark, sf_tiny).collect()
    usable = {(r.source_file, r.line_no): r["class"] for r in specimens.usable_specimens(spark, sf_tiny).collect()}
    named = {(r.source_file, r.line_no): r.predicted_class for r in found}
    assert set(usable) <= set(named) and len(named) == len(found)
    assert all(0.2 <= r.probability <= 1 for r in found)
    assert sum(named[k] == c for k, c in usable.items()) > 0.6 * len(usable)
