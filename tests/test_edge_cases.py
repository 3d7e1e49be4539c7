from pyspark.sql import functions as F

from loomkit.functions import checks, forms
from loomkit.operators import xmldocs
from loomkit.operators.ids import sequential_ids
from loomkit.plans import accounts
from loomkit.sources.sinks import write_version


def test_repaired_edge_cases(spark):
    # Made-up records for the test: a line break after an address, and cut or wrong escapes.
    mails = spark.createDataFrame([("a@b.com",), ("a@b.com\n",)], "m string")
    assert [r[0] for r in mails.select(checks.is_valid_email(F.col("m"))).collect()] == [True, False]
    raw = spark.createDataFrame([("a%20b",), ("%+2",), ("%2",), ("x+y",)], "r string")
    assert [r[0] for r in raw.select(forms.strict_url_decode(F.col("r"))).collect()] == ["a b", None, None, "x y"]


def test_ids_within_missing_groups(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("g", 3)], "g string, v int")
    rows = sequential_ids(df, [F.col("v")], "n", group_by=["g"]).collect()
    assert sorted((str(r.g), r.v, r.n) for r in rows) == [("None", 1, 1), ("None", 2, 2), ("g", 3, 1)]


def test_deleting_accounts_keeps_every_column(spark, sf_tiny, monkeypatch):
    written = []
    monkeypatch.setattr(accounts, "write_version", lambda df, name: written.append(write_version(df, name)) or written[-1])
    out = accounts.accounts_delete_where(spark, sf_tiny)
    before = spark.read.parquet(f"{sf_tiny}/accounts.parquet")
    after = spark.read.parquet(written[0])
    assert after.columns == before.columns and after.count() == out.count()
    assert after.exceptAll(before).isEmpty()


def test_edits_find_the_attribute_itself():
    doc = """<appcmd><SITE><site title="x name='y'" name='a'/></SITE></appcmd>"""
    new, _ = xmldocs.apply_edits(doc, xmldocs.replace_nth_edits("o'b"))
    assert new == doc.replace("name='a'", "name='o&apos;b'")
    declared = """<?xml version="1.0" encoding="ISO-8859-1"?><appcmd><SITE><site name="é"/></SITE></appcmd>"""
    assert xmldocs.apply_edits(declared, xmldocs.replace_nth_edits("ü"))[0] == declared.replace("é", "ü")
