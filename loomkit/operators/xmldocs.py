"""Configuration documents stored as XML text, one document per row.

Each document is read once by a streaming XML parser inside an Arrow-batched
pandas UDF, which hands back only what the jobs need (acceptance, sites,
their bindings and virtual directories, in document order) as JSON that
Spark turns into nested columns.  Everything after that is ordinary Spark:
explodes, aggregates and joins.  Edits splice new attribute values into the
original text at the parser's byte offsets, so comments, formatting and
unknown content stay exactly as they were.

The document shape is::

    appcmd
      SITE
        site*              @id, @name
          bindings
            binding*       @protocol, @bindingInformation ("ip:port:host"), @sslFlags
          application*     @path
            virtualDirectory*   @path, @physicalPath
"""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from loomkit.session import bound_batches

SITE_PATH = ("appcmd", "SITE", "site")
BINDING_PATH = SITE_PATH + ("bindings", "binding")
DIRECTORY_PATH = SITE_PATH + ("application", "virtualDirectory")

SHRED_SCHEMA = (
    "struct<ok:boolean,reason:string,sites:array<struct<"
    "id:string,name:string,"
    "bindings:array<struct<protocol:string,info:string,ssl:string>>,"
    "dirs:array<struct<physical_path:string>>>>>"
)

_ATTRIBUTE = re.compile(rb"""\s+([^\s=/>]+)\s*=\s*("[^"]*"|'[^']*')""")
_START_TAG = re.compile(rb"""<[^\s/>]+(?:\s+[^\s=/>]+\s*=\s*(?:"[^"]*"|'[^']*'))*\s*/?>""")


class _Rejected(Exception):
    pass


def _walk(text: str, on_start=None, on_end=None) -> bytes:
    """Run expat over ``text``; call ``on_start(path, attrs, byte_index)`` and
    ``on_end(path, byte_index)``.  Raises ``_Rejected`` with a reason for a
    DOCTYPE, a malformed document or a wrong root element."""
    from xml.parsers import expat

    raw = text.encode("utf-8")
    parser = expat.ParserCreate("UTF-8")  # the text is decoded already, whatever it declares
    stack: list[str] = []

    def doctype(*_):
        raise _Rejected("doctype")

    def start(name, attrs):
        if not stack and name != "appcmd":
            raise _Rejected("wrong_root")
        stack.append(name)
        if on_start:
            on_start(tuple(stack), attrs, parser.CurrentByteIndex)

    def end(name):
        if on_end:
            on_end(tuple(stack), parser.CurrentByteIndex)
        stack.pop()

    parser.StartDoctypeDeclHandler = doctype
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    try:
        parser.Parse(raw, True)
    except expat.ExpatError:
        raise _Rejected("malformed") from None
    return raw


def shred_document(text: str | None) -> str:
    """JSON summary of one document (see ``SHRED_SCHEMA``)."""
    if text is None:
        return json.dumps({"ok": False, "reason": "missing", "sites": []})
    sites: list[dict] = []

    def on_start(path, attrs, _):
        if path == SITE_PATH:
            sites.append({"id": attrs.get("id"), "name": attrs.get("name"), "bindings": [], "dirs": []})
        elif path == BINDING_PATH:
            sites[-1]["bindings"].append({"protocol": attrs.get("protocol"),
                                          "info": attrs.get("bindingInformation"),
                                          "ssl": attrs.get("sslFlags")})
        elif path == DIRECTORY_PATH:
            sites[-1]["dirs"].append({"physical_path": attrs.get("physicalPath")})

    try:
        _walk(text, on_start)
    except _Rejected as r:
        return json.dumps({"ok": False, "reason": str(r), "sites": []})
    return json.dumps({"ok": True, "reason": None, "sites": sites})


def shred_udf():
    """Pandas UDF: the JSON summary of each document.  It is declared
    nondeterministic so that a plan which uses its result several times still
    parses each document once."""
    @pandas_udf("string")
    def run(data: pd.Series) -> pd.Series:
        return data.map(shred_document)
    return run.asNondeterministic()


def shred(df: DataFrame, data_col: str = "data") -> DataFrame:
    """Add ``doc``: acceptance, reason and the nested sites of each row's
    document, parsed once per row."""
    bound_batches(df.sparkSession)
    return df.withColumn("doc", F.from_json(shred_udf()(F.col(data_col)), SHRED_SCHEMA))


def sites(shredded: DataFrame, keep: list[str]) -> DataFrame:
    """One row per site element with its 1-based ``site_ordinal``."""
    return shredded.select(*keep, F.posexplode("doc.sites").alias("pos", "site")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("site_ordinal"), "site")


def typed_id(text: Column) -> Column:
    """The id attribute as a 32-bit integer; NULL when absent or not an
    integer (including out of range)."""
    return F.when(text.rlike("^[+-]?[0-9]+\\z"), text.try_cast("int"))


def host_of(binding_information: Column) -> Column:
    """Third ':'-separated field of ``ip:port:host``; '' when empty, NULL
    when the value is absent or has fewer than three fields."""
    return F.get(F.split(binding_information, ":", -1), 2)


# ---------------------------------------------------------------- editing

def _escape_attr(value: str) -> bytes:
    return (value.replace("&", "&amp;").replace("<", "&lt;").replace('"', "&quot;").replace("'", "&apos;")
            .encode("utf-8"))


def _attr_span(raw: bytes, tag_start: int, attr: str) -> tuple[int, int] | None:
    m = _START_TAG.match(raw, tag_start)
    if not m:
        return None
    # One attribute after the other, so that text inside a value is never taken for one.
    for am in _ATTRIBUTE.finditer(raw, m.start(), m.end()):
        if am.group(1) == attr.encode():
            return am.start(2) + 1, am.end(2) - 1
    return None


def apply_edits(text: str, pick) -> tuple[str, dict]:
    """Rewrite attribute values chosen by ``pick``.

    ``pick(events)`` receives the document's site and binding start tags in
    order as dicts (``kind``, ``site``, ``binding`` ordinals, ``attrs``,
    ``at``) and returns ``[(event, attribute, new value), ...]``.  Edits whose
    attribute is absent are skipped.  Returns the new text and a report of
    applied edits."""
    events: list[dict] = []
    state = {"site": 0, "binding_in_site": 0, "binding": 0}

    def on_start(path, attrs, at):
        if path == SITE_PATH:
            state["site"] += 1
            state["binding_in_site"] = 0
            events.append({"kind": "site", "site": state["site"], "attrs": attrs, "at": at})
        elif path == BINDING_PATH:
            state["binding_in_site"] += 1
            state["binding"] += 1
            events.append({"kind": "binding", "site": state["site"], "binding": state["binding"],
                           "binding_in_site": state["binding_in_site"], "attrs": attrs, "at": at})

    raw = _walk(text, on_start)
    spans = []
    applied = []
    picked = pick(events)
    for event, attr, value in picked:
        span = _attr_span(raw, event["at"], attr)
        if span is not None:
            spans.append((span, _escape_attr(value)))
            applied.append((event, attr))
    out = raw
    for (lo, hi), value in sorted(spans, key=lambda s: s[0][0], reverse=True):
        out = out[:lo] + value + out[hi:]
    return out.decode("utf-8"), {"picked": picked, "applied": applied}


def replace_nth_edits(domain: str):
    """Name of the first site, bindingInformation of the first two bindings
    counted over the whole document."""
    def pick(events):
        edits = []
        first_site = next((e for e in events if e["kind"] == "site"), None)
        if first_site:
            edits.append((first_site, "name", domain))
        binds = [e for e in events if e["kind"] == "binding"]
        for e, value in zip(binds[:2], [f"*:80:{domain}", f"*:443:{domain}"]):
            edits.append((e, "bindingInformation", value))
        return edits
    return pick


def rename_site_edits(site_name: str, domain: str):
    """Name and first two own bindings of the first site named ``site_name``."""
    def pick(events):
        target = next((e for e in events if e["kind"] == "site" and e["attrs"].get("name") == site_name), None)
        if target is None:
            return []
        own = [e for e in events if e["kind"] == "binding" and e["site"] == target["site"]]
        edits = [(target, "name", domain)]
        for e, value in zip(own[:2], [f"*:80:{domain}", f"*:443:{domain}"]):
            edits.append((e, "bindingInformation", value))
        return edits
    return pick


def fragments(text: str, site_name: str) -> tuple[int, str]:
    """Source text of every site element whose name equals ``site_name``,
    in document order, and their number."""
    found: list[tuple[int, int]] = []
    open_at: list[int] = []
    raw_holder: dict = {}

    def on_start(path, attrs, at):
        if path == SITE_PATH:
            open_at.append(at if attrs.get("name") == site_name else -1)

    def on_end(path, at):
        if path == SITE_PATH:
            start = open_at.pop()
            if start >= 0:
                found.append((start, at))

    raw = _walk(text, on_start, on_end)
    raw_holder["raw"] = raw
    pieces = []
    for start, at in found:
        if raw[at:at + 2] == b"</":
            end = raw.index(b">", at) + 1
        else:
            end = _START_TAG.match(raw, start).end()
        pieces.append(raw[start:end].decode("utf-8"))
    return len(pieces), "".join(pieces)


# ---------------------------------------------------------------- UDFs

def fragment_udf(site_name: str):
    """Pandas UDF: ``struct<n, fragment>`` of the sites named ``site_name``."""
    @pandas_udf("struct<n:int,fragment:string>")
    def run(data: pd.Series) -> pd.DataFrame:
        rows = [fragments(t, site_name) for t in data]
        return pd.DataFrame({"n": [r[0] for r in rows], "fragment": [r[1] for r in rows]})
    return run


EDIT_SCHEMA = "struct<data:string,target_site:int,n_bindings:int>"


def edit_udf(kind: str, domain: str, site_name: str = ""):
    """Pandas UDF returning JSON ``EDIT_SCHEMA``: the edited text, the site
    ordinal of the edited site and the number of binding values changed.
    ``kind`` is 'nth' (first site, first two bindings of the document) or
    'rename' (first site named ``site_name`` and its own first two
    bindings)."""
    @pandas_udf("string")
    def run(data: pd.Series) -> pd.Series:
        pick = replace_nth_edits(domain) if kind == "nth" else rename_site_edits(site_name, domain)
        out = []
        for text in data:
            new, report = apply_edits(text, pick)
            n_bind = sum(1 for e, _ in report["applied"] if e["kind"] == "binding")
            target = report["picked"][0][0]["site"] if report["picked"] else None
            out.append(json.dumps({"data": new, "target_site": target, "n_bindings": n_bind}))
        return pd.Series(out)
    return run


# Python workers rebuild these functions from their pickled code, so the
# package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
