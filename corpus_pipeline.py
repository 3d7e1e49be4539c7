"""Prepares the ``documents`` table for training a language model.

``STAGES`` run in order.  Each takes ``(spark, docs, data_dir)`` and returns the
documents it keeps, with all their columns; the last returns the tokens of
every piece of every document and where they lie in the packed training
sequences.  Write what a stage returns before calling the next one: that removes
the tables which earlier stages have stored for themselves.

No stage fails on null ids, texts or languages: a null text has no language and
so leaves in the first stage; given to a later one, it counts as an empty text."""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm import bin_slack, corpus_jobs, linked_secrets, output_codes, shingle_join, trie_owners
from loomkit.llm.workers import noted_tables, remove_noted, stored
from loomkit.session import bound_batches
from loomkit.sources.tables import read_table

#: From this score on (0 to 1), a text's language is believed more than its label.
CERTAIN = 0.99

_leftovers: list[str] = []


def stage(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a stage note the tables that it stores, and first remove those of the
    stages before it."""

    @functools.wraps(step)
    def tidy(spark: SparkSession, docs: DataFrame, data_dir: str, **options) -> DataFrame:
        remove_noted(spark, _leftovers)
        with noted_tables(_leftovers):
            return step(spark, docs, data_dir, **options)

    return tidy


@stage
def known_language(spark: SparkSession, docs: DataFrame, data_dir: str,
                   languages: Sequence[str] | None = None) -> DataFrame:
    """Keep documents whose language can be told, or only those in the given
    ``languages``, and name their language in ``lang``, by which the packed
    pieces can be chosen and weighted.  Missing labels are filled, and a label is
    replaced where the text is certainly in another language.

    The classifier learns from their own ``lang`` column, where ``und`` is no
    label.  Ambiguous documents stay: they are text, in one of two close
    languages; a missing label stays missing.  If no document is labelled, nothing
    can be learned, and every document with a letter stays."""
    bound_batches(spark)
    model = output_codes.fit(docs.filter(F.col("lang") != output_codes.UNKNOWN))
    docs = docs.filter(F.col("text").rlike(r"\p{L}"))  # others are unknown to any model
    if not model.languages:
        return docs
    found = docs.select(F.struct("*").alias("row"), output_codes.identify(F.col("text"), model).alias("found"))
    label = F.coalesce(F.when(F.col("found.score") >= CERTAIN, F.col("found.lang")),
                       F.nullif(F.col("row.lang"), F.lit(output_codes.UNKNOWN)),
                       F.when(~F.col("found.ambiguous"), F.col("found.lang")))
    if languages is not None:
        found = found.filter(F.coalesce(label, F.col("found.lang")).isin(*languages))
    return found.select(*(label.alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns))


@stage
def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the largest id, of each set of equal
    texts."""
    return stored(trie_owners.drop_duplicates(docs), "distinct-documents")


@stage
def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group linked by
    near-equal texts."""
    return shingle_join.drop_similar(docs)


@stage
def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask every secret; all documents stay."""
    return docs.withColumn("text", linked_secrets.masked(F.col("text")))


@stage
def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048.  ``ids`` holds those of
    a piece as little-endian unsigned 32-bit numbers, ``lang`` its language."""
    labels = [c for c in docs.columns if c == "lang"]
    pieces = bin_slack.token_pieces(docs, corpus_jobs.BYTE_BPE, labels=labels)
    return bin_slack.pack(pieces.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("language identification", known_language),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs, before = read_table(spark, data_dir, "documents"), []
    for name, step in STAGES:
        result, after = step(spark, docs, data_dir), []
        with noted_tables(after):
            docs = stored(result, name.replace(" ", "-"))
        remove_noted(spark, before)
        before = after
    remove_noted(spark, _leftovers)
    return docs
