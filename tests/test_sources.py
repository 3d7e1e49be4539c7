import datetime as dt

import duckdb
from pyspark.sql import functions as F

from loomkit.functions import paths
from loomkit.functions.rows import tag_rows
from loomkit.sources import sinks, tables


def test_declared_csv_skips_blank_lines(spark, tmp_path):
    # Made-up measurement lines for the test, with blank lines between them.
    p = tmp_path / "lines.data"
    p.write_text("7.7,2.1,3.9,0.8,kind-a\n\n8.2,2.4,3.6,0.7,kind-a\n   \n9.1,1.2,7.3,3.1,kind-b\n")
    schema = "sepal_length double, sepal_width double, petal_length double, petal_width double, class string"
    rows = tables.read_csv_declared(spark, str(p), schema).collect()
    assert [r["class"] for r in rows if r["class"] is not None] == ["kind-a", "kind-a", "kind-b"]
    assert rows[0].sepal_length == 7.7


def test_inferred_csv_with_header(spark, tmp_path):
    p = tmp_path / "ratings.csv"
    p.write_text("userId,movieId,rating,timestamp\n1,10,4.5,964982703\n2,10,3.0,964981247\n")
    df = tables.read_csv_inferred(spark, str(p))
    assert dict(df.dtypes) == {"userId": "int", "movieId": "int", "rating": "double", "timestamp": "int"}


def test_range_matches_duckdb(spark):
    for start, end, step in [(4, 49, 3), (25, 5, -4), (0, 0, 1)]:
        got = [r.id for r in tables.number_range(spark, start, end, step, 6).collect()]
        want = [r[0] for r in duckdb.sql(f"SELECT * FROM range({start}, {end}, {step})").fetchall()]
        assert got == want


def test_tagged_rows(spark):
    df = tag_rows(tables.number_range(spark, 4, 49, 3, 5)).collect()
    assert len({r.row_id for r in df}) == 15
    assert {r.partition_id for r in df} == set(range(5))
    for r in df:
        assert r.row_id >> 33 == r.partition_id


def test_literal_and_documents(spark, tmp_path):
    lookup = tables.literal_table(spark, [("japan", "Asia"), ("usa", "America")], "k string, region string")
    assert lookup.count() == 2
    (tmp_path / "docs").mkdir()
    (tmp_path / "docs" / "a.xml").write_text("<appcmd>\n<SITE/>\n</appcmd>\n")
    (tmp_path / "docs" / "b.xml").write_text("<appcmd/>")
    when = dt.datetime(2024, 1, 2, 3, 4, 5)
    docs = tables.read_documents(spark, str(tmp_path / "docs"), loaded_at=when).orderBy("file_path").collect()
    assert [d.data for d in docs] == ["<appcmd>\n<SITE/>\n</appcmd>\n", "<appcmd/>"]
    assert docs[0].file_path.endswith("a.xml") and docs[0].loaded_at == when


def test_versions_and_append(spark):
    first = sinks.write_version(spark.range(5), "t")
    second = sinks.write_version(spark.range(3), "t")
    assert first != second
    sinks.append_table(spark.range(10, 12), second)
    assert sorted(r.id for r in spark.read.parquet(second).collect()) == [0, 1, 2, 10, 11]
    assert spark.read.parquet(first).count() == 5

def test_paths_round_trip(spark):
    texts = ["/", "/1/", "/1/2.1/", "/-1/0/", "/10/3/7/"]
    df = spark.createDataFrame([(t,) for t in texts + ["1/", "/a/", "/1//", "/1/\n", "/99999999999999999999/"]], "p string")
    out = df.select("p", paths.parse_path(F.col("p")).alias("l")).collect()
    parsed = {r.p: r.l for r in out}
    assert parsed["/1/2.1/"] == [[1], [2, 1]] and parsed["/"] == []
    assert parsed["1/"] is None and parsed["/a/"] is None and parsed["/1//"] is None
    assert parsed["/1/\n"] is None and parsed["/99999999999999999999/"] is None
    back = df.select("p", paths.path_text(paths.parse_path(F.col("p"))).alias("t")).collect()
    assert all(r.t == r.p for r in back if r.p in texts)
