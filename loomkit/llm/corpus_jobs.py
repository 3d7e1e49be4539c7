"""Jobs over the ``documents`` table of a data folder, one per corpus operator.
Each takes ``(spark, data_dir)`` and returns one row per document, or per piece
where documents are cut."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm import (bin_slack, byte_bpe, discriminant, hilbert_shards, line_cleaning, linked_secrets, output_codes,
                         overlap_tokens, shingle_join, token_files, trie_owners)
from loomkit.llm.workers import stored, text_or_empty
from loomkit.session import bound_batches
from loomkit.sources.tables import read_table

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
SHARDS = 24


def id_fold(doc_id: str, folds: int) -> Column:
    """The fold of a document, by the CRC-32 of its id as text; a null id is in
    fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))


def documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    bound_batches(spark)
    return read_table(spark, data_dir, "documents", columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the strong patterns, a digest of
    their spans, and all spans, linked credentials included."""
    docs = documents(spark, data_dir, "doc_id", "text")
    spans = docs.select("doc_id", linked_secrets.secret_spans(text_or_empty("text")).alias("spans"))

    def number(rank: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("bigint")

    strong = F.filter("spans", lambda s: s["rank"] < linked_secrets.KINDS.index("linked"))
    return spans.select("doc_id", number(0).alias("n_assign"), number(1).alias("n_access"), number(2).alias("n_hex"),
                        F.sha2(linked_secrets.span_list(strong).cast("binary"), 256).alias("base_sha256"),
                        linked_secrets.span_list(F.col("spans")).alias("spans"))


def write_document_shards(docs: DataFrame, shards: int = SHARDS) -> str:
    """Write whole documents as shards along a Hilbert curve through id, size, source
    and language, with ``size``, ``text_crc32`` and ``curve_index`` beside them, and
    return the path.  Null ids, names and texts lie at the start of their dimension."""
    text = text_or_empty("text")
    size = F.octet_length(text).cast("bigint") + 8
    numbers = [F.col("doc_id"), 1000 * F.log2(size)]  # fine steps, as sizes may differ by less than a doubling
    ends = docs.agg(*(end(n) for n in numbers for end in (F.min, F.max))).first()
    cells = [*(hilbert_shards.scaled(n, F.lit(ends[2 * i]), F.lit(ends[2 * i + 1])) for i, n in enumerate(numbers)),
             *(hilbert_shards.named(F.col(c), hilbert_shards.name_cuts(docs, c)) for c in ("source", "lang"))]
    rows = docs.withColumns({"size": size, "text_crc32": F.crc32(text.cast("binary")),
                             "curve_index": hilbert_shards.hilbert_index(cells)})
    return hilbert_shards.write_shards(rows, "curve_index", ["doc_id", "text_crc32", "size"], shards)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in 24 written shards, as read back from their files;
    row counts differ by one at most."""
    path = write_document_shards(read_table(spark, data_dir, "documents"))
    found = spark.read.schema("doc_id bigint, size bigint, text_crc32 bigint, curve_index bigint, slot bigint, shard int")
    return found.parquet(path).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve_index")


def document_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether it survives line cleaning."""
    docs = documents(spark, data_dir, "doc_id", "text").withColumn("text", text_or_empty("text"))
    shared = line_cleaning.shared_lines(docs)
    counted = docs.select("doc_id", line_cleaning.document_counts(F.col("text")).alias("n"),
                          line_cleaning.cleaned(F.col("text"), shared)["kept"].alias("cleaned"))
    failed = ((F.col("n.n_words") < line_cleaning.LEAST_WORDS)
              | (100 * F.col("n.n_repeat_words") > 50 * F.col("n.n_words")))
    return counted.select("doc_id", "n.*", failed.alias("base_failed"), (~failed & F.col("cleaned")).alias("kept"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by at least 80 per cent common shingles."""
    return shingle_join.similar_groups(documents(spark, data_dir, "doc_id", "text")).select(
        "doc_id", "n_shingles", "component_id")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context
    of ``TOKEN_LIMIT`` tokens."""
    docs = documents(spark, data_dir, "doc_id", "text")
    return (docs.select("doc_id", F.octet_length(text_or_empty("text")).cast("bigint").alias("n_bytes"),
                        overlap_tokens.token_counts(F.col("text"), PIECE_BPE).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to ids and decoded again, as counts and digests."""
    docs = documents(spark, data_dir, "doc_id", "text")
    both = docs.select("doc_id", byte_bpe.round_trip(F.col("text"), BYTE_BPE).alias("t"))
    return both.select("doc_id", (F.octet_length("t.ids") / 4).cast("bigint").alias("n_tokens"),
                       F.sha2("t.ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("t.decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and CRC-32 of every document's ids in files of packed ids,
    as read back from them.  Id 2 ends each document."""
    path = token_files.write_files(documents(spark, data_dir, "doc_id", "text"), BYTE_BPE, end_id=2)
    found = token_files.read_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return token_files.with_starts(found).select("doc_id", "start", "n_tokens", "ids_crc32")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    docs = documents(spark, data_dir, "doc_id", "text")
    pieces = bin_slack.token_pieces(docs, BYTE_BPE)
    return bin_slack.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal but for the case of A-Z."""
    return trie_owners.duplicate_groups(documents(spark, data_dir, "doc_id", "text"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; one fold in four is held out."""
    docs = documents(spark, data_dir, "doc_id", "text", "lang")
    model = output_codes.fit(docs.filter(id_fold("doc_id", 4) != 2))
    return docs.select("doc_id", (id_fold("doc_id", 4) == 2).alias("held_out"),
                       output_codes.identify(F.col("text"), model).alias("_found")).select(
        "doc_id", "held_out", F.col("_found.lang").alias("lang_pred"), "_found.score", "_found.ambiguous")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; one fold in three is held out."""
    docs = documents(spark, data_dir, "doc_id", "text")
    rows = stored(docs.select("doc_id", discriminant.document_statistics(F.col("text")).alias("features")),
                  "document-statistics")
    labels = (read_table(spark, data_dir, "labels", ["doc_id", "quality"])
              .filter(id_fold("doc_id", 3) != 1).groupBy("doc_id").agg(F.max("quality").alias("label")))
    model = discriminant.fit(rows.join(labels, "doc_id"))
    return (rows.select("doc_id", (id_fold("doc_id", 3) == 1).alias("held_out"),
                        discriminant.quality_score(F.col("features"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
