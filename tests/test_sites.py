import re
import xml.etree.ElementTree as ET

import duckdb
import pytest

from loomkit.operators import xmldocs
from loomkit.plans import accounts, sites
from loomkit.session import ARROW_BATCH_BYTES


def load_docs(folder):
    return duckdb.sql(f"SELECT config_id, file_path, data, loaded_at FROM '{folder}/site_configs.parquet'").fetchall()


def brute(folder):
    """Expected shredding by ElementTree, written independently of the job."""
    out = {}
    for cid, path, data, loaded in load_docs(folder):
        if "<!DOCTYPE" in data:
            out[cid] = None
            continue
        try:
            root = ET.fromstring(data.encode("utf-8"))
        except ET.ParseError:
            out[cid] = None
            continue
        if root.tag != "appcmd":
            out[cid] = None
            continue
        sites_ = []
        for s in [s for S in root.findall("SITE") for s in S.findall("site")]:
            b = [x.attrib for bs in s.findall("bindings") for x in bs.findall("binding")]
            d = [x.attrib for a in s.findall("application") for x in a.findall("virtualDirectory")]
            sites_.append((s.attrib, b, d))
        out[cid] = (path, loaded, sites_)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, brute(folder)


def test_ingest(spark, case):
    folder, exp = case
    rows = {r.config_id: r for r in sites.site_config_ingest(spark, folder, write=False).collect()}
    assert set(rows) == {c for c, v in exp.items() if v is not None}
    latest = {}
    for c, v in exp.items():
        if v is not None:
            key = (v[1], c)
            if v[0] not in latest or key > latest[v[0]][0]:
                latest[v[0]] = (key, c)
    for c, r in rows.items():
        _, _, s = exp[c]
        assert r.n_sites == len(s)
        assert r.n_bindings == sum(len(b) for _, b, _ in s)
        assert r.n_directories == sum(len(d) for _, _, d in s)
        assert r.is_latest == (latest[r.file_path][1] == c)


def test_sites_bindings_directories(spark, case):
    folder, exp = case
    typed = {(r.config_id, r.site_ordinal): r for r in sites.site_typed_attributes(spark, folder).collect()}
    binds = {(r.config_id, r.ordinal): r for r in sites.site_binding_host_ssl(spark, folder).collect()}
    nodes = {(r.config_id, r.ordinal): r for r in sites.site_binding_nodes(spark, folder).collect()}
    dirs = {(r.config_id, r.site_ordinal, r.dir_ordinal): r for r in sites.site_virtual_directories(spark, folder).collect()}
    n_sites = n_binds = n_dirs = 0
    for c, v in exp.items():
        if v is None:
            continue
        k = 0
        for i, (attrs, b, d) in enumerate(v[2], 1):
            n_sites += 1
            t = typed[(c, i)]
            sid = attrs.get("id")
            want = int(sid) if sid is not None and re.fullmatch(r"[+-]?[0-9]+", sid) and -2**31 <= int(sid) < 2**31 else None
            assert t.site_id == want and t.site_name == attrs.get("name")
            for x in b:
                k += 1
                n_binds += 1
                info = x.get("bindingInformation")
                parts = info.split(":") if info is not None else []
                assert nodes[(c, k)].binding_information == info
                assert binds[(c, k)].host == (parts[2] if len(parts) >= 3 else None)
                assert binds[(c, k)].ssl_flags == x.get("sslFlags")
            for j, x in enumerate(d, 1):
                n_dirs += 1
                assert dirs[(c, i, j)].physical_path == x.get("physicalPath")
    assert (len(typed), len(binds), len(dirs)) == (n_sites, n_binds, n_dirs)


def test_inventory_and_fragments(spark, case):
    folder, exp = case
    inv = sites.site_inventory_report(spark, folder).collect()
    ingest = {r.config_id: r for r in sites.site_config_ingest(spark, folder, write=False).collect()}
    assert len(inv) == sum(r.n_sites for r in ingest.values() if r.is_latest)
    for r in inv[:500]:
        attrs, b, d = exp[r.config_id][2][r.site_ordinal - 1]
        assert r.n_bindings == len(b) and r.n_directories == len(d)
        assert r.n_https == sum(1 for x in b if x.get("protocol") == "https")
        assert r.n_no_ssl_flags == sum(1 for x in b if "sslFlags" not in x)
    frags = sites.site_fragment_by_name(spark, folder).collect()
    for r in frags:
        parsed = ET.fromstring(f"<w>{r.fragment}</w>")
        want = [s for s, _, _ in exp[r.config_id][2] if s.get("name") == "Default Web Site"]
        assert r.n_matches == len(want) == len(parsed)
        assert [p.attrib for p in parsed] == want
    assert len(frags) == sum(1 for v in exp.values() if v and any(s.get("name") == "Default Web Site" for s, _, _ in v[2]))


def strip_edits(root, n_site_names, n_bindings):
    """Blank the values an edit may change so the rest can be compared."""
    for i, s in enumerate(root.iter("site")):
        if i < n_site_names:
            s.set("name", "")
    for i, b in enumerate(root.iter("binding")):
        if i < n_bindings:
            b.set("bindingInformation", "")
    return ET.tostring(root)


def test_replace_nth_changes_nothing_else(spark, case):
    folder, exp = case
    src = {c: d for c, _, d, _ in load_docs(folder)}
    for r in sites.site_config_replace_nth(spark, folder, "x.example").collect():
        _, _, s = exp[r.config_id]
        assert r.first_site_name == ("x.example" if s and "name" in s[0][0] else (s[0][0].get("name") if s else None))
        binds = [x for _, b, _ in s for x in b]
        if binds and "bindingInformation" in binds[0]:
            assert r.binding_1 == "*:80:x.example"
        a = strip_edits(ET.fromstring(r.data.encode()), 1, 2)
        b = strip_edits(ET.fromstring(src[r.config_id].encode()), 1, 2)
        assert a == b
        assert r.data.count("<!--") == src[r.config_id].count("<!--")


def test_rename_default(spark, case):
    folder, exp = case
    src = {c: d for c, _, d, _ in load_docs(folder)}
    for r in sites.site_config_rename_default(spark, folder, "x.example").collect():
        s = exp[r.config_id][2]
        names = [a.get("name") for a, _, _ in s]
        if "Default Web Site" not in names:
            assert r.renamed_ordinal is None and r.data == src[r.config_id]
            continue
        i = names.index("Default Web Site")
        assert r.renamed_ordinal == i + 1
        assert r.n_bindings_changed == sum(1 for x in s[i][1][:2] if "bindingInformation" in x)
        new = ET.fromstring(r.data.encode())
        assert [x.get("name") for x in new.iter("site")][i] == "x.example"


def test_edit_keeps_comments_and_escapes():
    # Made-up document for the test.
    doc = ('<?xml version="1.0"?>\n<!-- keep me --><appcmd><SITE><site id="1" name=\'a\'><bindings>'
           '<binding bindingInformation="*:1:a" /><binding protocol="http"/></bindings></site></SITE></appcmd>')
    new, report = xmldocs.apply_edits(doc, xmldocs.replace_nth_edits('q"&<x'))
    root = ET.fromstring(new)
    assert root.find("SITE/site").get("name") == 'q"&<x'
    assert [b.get("bindingInformation") for b in root.iter("binding")] == ['*:80:q"&<x', None]
    assert "<!-- keep me -->" in new
    assert xmldocs.shred_document("<appcmd><SITE>") .count('"malformed"') == 1
    assert '"doctype"' in xmldocs.shred_document('<!DOCTYPE appcmd [<!ENTITY x "y">]><appcmd/>')
    assert '"wrong_root"' in xmldocs.shred_document("<other/>")


def test_accounts_xml_round_trip(spark, data_root):
    folder = f"{data_root}/odd"
    rows = accounts.accounts_xml_export(spark, folder).collect()
    src = {r.account_id: r for r in spark.read.parquet(f"{folder}/accounts.parquet").collect()}
    assert len(rows) == len(src)
    for r in rows:
        el = ET.fromstring(r.user_xml)
        assert el.tag == "User"
        s = src[r.account_id]
        children = [c.tag for c in el]
        assert children == [c for c in accounts.ACCOUNT_COLUMNS if s[c] is not None]
        for c in el:
            if c.tag in ("first_name", "last_name", "login", "role", "email"):
                assert (c.text or "") == s[c.tag]


def test_binding_conflicts(spark, case):
    folder, exp = case
    latest = {}
    for c, v in exp.items():
        if v is not None and (v[0] not in latest or (v[1], c) > latest[v[0]][0]):
            latest[v[0]] = ((v[1], c), c)
    claims = {}
    for path, (_, c) in latest.items():
        for i, (_, b, _) in enumerate(exp[c][2], 1):
            for x in b:
                info = x.get("bindingInformation")
                if info is not None:
                    claims.setdefault(info, set()).add((path, i))
    want = {k: (len(v), len({p for p, _ in v})) for k, v in claims.items() if len(v) > 1}
    got = {r.binding_information: (r.n_sites, r.n_files) for r in sites.site_binding_conflicts(spark, folder).collect()}
    assert got == want


def test_documents_read_once_are_parsed_once_and_not_stored(spark, sf_tiny):
    plan = sites.site_virtual_directories(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython [") == 1 and "ExistingRDD" not in plan


def test_batches_of_documents_are_bounded(spark):
    """A task never holds more text at once than the bound allows."""
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    xmldocs.shred(spark.createDataFrame([("<appcmd/>",)], "data string"))
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == str(ARROW_BATCH_BYTES)
