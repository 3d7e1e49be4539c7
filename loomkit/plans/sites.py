"""Jobs over ``site_configs``: web-server configuration files loaded as
whole XML documents, one row per load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.operators import xmldocs
from loomkit.session import checkpointed
from loomkit.sources.sinks import write_version
from loomkit.sources.tables import read_table, spread

DEFAULT_SITE = "Default Web Site"
DEFAULT_DOMAIN = "renamed.example"


def _configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "site_configs", ["config_id", "file_path", "data", "loaded_at"]))


def accepted_documents(spark: SparkSession, data_dir: str, keep_text: bool = False,
                       reused: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(accepted, quarantine)``: well-formed documents rooted at ``appcmd``
    without a DOCTYPE, with their parsed sites, and every other row with a
    reason.

    ``keep_text`` keeps the documents themselves.  A job that reads the result more
    than once says ``reused``: the parsed summaries are then checkpointed, so that each
    document is still parsed once.  Other jobs stream through and store nothing."""
    shredded = xmldocs.shred(_configs(spark, data_dir))
    cols = ["config_id", "file_path", "loaded_at", "doc"] + (["data"] if keep_text else [])
    shredded = checkpointed(shredded.select(*cols)) if reused else shredded.select(*cols)
    accepted = shredded.filter(F.col("doc.ok"))
    quarantine = shredded.filter(~F.col("doc.ok")).select("config_id", F.col("doc.reason").alias("reason"))
    return accepted, quarantine


def marked_latest(accepted: DataFrame) -> DataFrame:
    """Add ``is_latest``: no other accepted row has the same file path and a
    later load (ties: the larger config id)."""
    newest = (accepted.groupBy("file_path")
              .agg(F.max(F.struct("loaded_at", "config_id")).alias("_newest")))
    return (accepted.join(newest, "file_path")
            .withColumn("is_latest", F.struct("loaded_at", "config_id") == F.col("_newest"))
            .drop("_newest"))


def site_config_ingest(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Accepted documents with their site, binding and directory counts and
    whether they are the latest load of their file; rejected rows go to a
    quarantine table with a reason."""
    accepted, quarantine = accepted_documents(spark, data_dir, keep_text=write, reused=True)
    out = marked_latest(accepted).select(
        "config_id", "file_path", "loaded_at",
        F.size("doc.sites").cast("int").alias("n_sites"),
        F.aggregate("doc.sites", F.lit(0), lambda acc, s: acc + F.size(s["bindings"])).cast("int").alias("n_bindings"),
        F.aggregate("doc.sites", F.lit(0), lambda acc, s: acc + F.size(s["dirs"])).cast("int").alias("n_directories"),
        "is_latest")
    if write:
        write_version(quarantine, "site_configs_quarantine")
        kept = write_version(accepted.select("config_id", "file_path", "data", "loaded_at"), "site_configs")
        out = out.join(spark.read.parquet(kept).select("config_id"), "config_id", "left_semi")
    return out


def site_typed_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every site element's id (32-bit integer) and name, in document order."""
    accepted, _ = accepted_documents(spark, data_dir)
    s = xmldocs.sites(accepted, ["config_id"])
    return s.select("config_id", "site_ordinal", xmldocs.typed_id(F.col("site.id")).alias("site_id"),
                    F.col("site.name").alias("site_name"))


def _bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted, _ = accepted_documents(spark, data_dir)
    all_bindings = F.flatten(F.transform("doc.sites", lambda s: s["bindings"]))
    return accepted.select("config_id", F.posexplode(all_bindings).alias("pos", "b")).select(
        "config_id", (F.col("pos") + 1).cast("int").alias("ordinal"), "b")


def site_binding_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per binding element in document order across all sites."""
    return _bindings(spark, data_dir).select("config_id", "ordinal",
                                             F.col("b.info").alias("binding_information"))


def site_binding_host_ssl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host name and SSL flag of every binding, read from the same element."""
    return _bindings(spark, data_dir).select("config_id", "ordinal", xmldocs.host_of(F.col("b.info")).alias("host"),
                                             F.col("b.ssl").alias("ssl_flags"))


def site_virtual_directories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites flattened with their nested virtual directories; sites without
    one give no rows."""
    accepted, _ = accepted_documents(spark, data_dir)
    s = xmldocs.sites(accepted, ["config_id"])
    return s.select("config_id", "site_ordinal", xmldocs.typed_id(F.col("site.id")).alias("site_id"),
                    F.col("site.name").alias("site_name"),
                    F.posexplode("site.dirs").alias("pos", "d")).select(
        "config_id", "site_ordinal", "site_id", "site_name", (F.col("pos") + 1).cast("int").alias("dir_ordinal"),
        F.col("d.physical_path").alias("physical_path"))


def site_inventory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every site of the latest load of each file with binding, HTTPS,
    missing-SSL-flag and directory counts."""
    accepted, _ = accepted_documents(spark, data_dir, reused=True)
    s = xmldocs.sites(marked_latest(accepted).filter("is_latest"), ["config_id", "file_path"])
    b = F.col("site.bindings")
    return s.select(
        "file_path", "config_id", "site_ordinal", xmldocs.typed_id(F.col("site.id")).alias("site_id"),
        F.col("site.name").alias("site_name"),
        F.size(b).cast("int").alias("n_bindings"),
        F.size(F.filter(b, lambda x: F.coalesce(x["protocol"] == "https", F.lit(False)))).cast("int").alias("n_https"),
        F.size(F.filter(b, lambda x: x["ssl"].isNull())).cast("int").alias("n_no_ssl_flags"),
        F.size("site.dirs").cast("int").alias("n_directories"))


def site_fragment_by_name(spark: SparkSession, data_dir: str, site_name: str = DEFAULT_SITE) -> DataFrame:
    """Per document, the source XML of every site element whose name equals
    ``site_name`` (exact), in document order.  Documents are filtered to
    those with a match from the parsed names first, so the text is only
    sliced where needed."""
    accepted, _ = accepted_documents(spark, data_dir, keep_text=True)
    hits = accepted.filter(F.exists("doc.sites", lambda s: F.coalesce(s["name"] == site_name, F.lit(False))))
    out = hits.select("config_id", xmldocs.fragment_udf(site_name)(F.col("data")).alias("f"))
    return out.select("config_id", F.col("f.n").alias("n_matches"), F.col("f.fragment").alias("fragment"))


def _read_back(df: DataFrame) -> DataFrame:
    shredded = xmldocs.shred(df)
    binds = F.flatten(F.transform("doc.sites", lambda s: s["bindings"]))
    return shredded.select(
        "*", F.get(F.col("doc.sites"), 0)["name"].alias("first_site_name"),
        F.get(binds, 0)["info"].alias("binding_1"), F.get(binds, 1)["info"].alias("binding_2"))


def site_config_replace_nth(spark: SparkSession, data_dir: str, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """Replace the first site name and the first two binding addresses,
    counted over the whole document, and read the values back."""
    accepted, _ = accepted_documents(spark, data_dir, keep_text=True)
    edited = accepted.select("config_id", F.from_json(xmldocs.edit_udf("nth", domain)(F.col("data")), xmldocs.EDIT_SCHEMA).alias("e"))
    edited = edited.select("config_id", F.col("e.data").alias("data"))
    return _read_back(edited).select("config_id", "data", "first_site_name", "binding_1", "binding_2")


def site_config_rename_default(spark: SparkSession, data_dir: str, domain: str = DEFAULT_DOMAIN,
                               site_name: str = DEFAULT_SITE) -> DataFrame:
    """Rename the first site called ``site_name`` to ``domain`` and point its
    first two bindings at it; other documents stay unchanged."""
    accepted, _ = accepted_documents(spark, data_dir, keep_text=True)
    edited = accepted.select("config_id", F.from_json(xmldocs.edit_udf("rename", domain, site_name)(F.col("data")),
                                                      xmldocs.EDIT_SCHEMA).alias("e"))
    return edited.select("config_id", F.col("e.data").alias("data"),
                         F.col("e.target_site").alias("renamed_ordinal"),
                         F.col("e.n_bindings").alias("n_bindings_changed"))


def site_binding_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binding addresses (``ip:port:host``, exact text) claimed by more than
    one site across the latest load of every configuration file, with the
    number of claiming sites and files.  One grouped aggregate over the
    exploded bindings; a hot address costs one partial row per task."""
    accepted, _ = accepted_documents(spark, data_dir, reused=True)
    s = xmldocs.sites(marked_latest(accepted).filter("is_latest"), ["config_id", "file_path"])
    b = s.select("file_path", "site_ordinal", F.explode("site.bindings").alias("b")).filter(F.col("b.info").isNotNull())
    return (b.groupBy(F.col("b.info").alias("binding_information"))
            .agg(F.count_distinct("file_path", "site_ordinal").alias("n_sites"),
                 F.count_distinct("file_path").alias("n_files"))
            .filter(F.col("n_sites") > 1))
