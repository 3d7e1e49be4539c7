"""Line-first cleaning of documents.

Rules look at one line at a time: navigation (menus of separated entries),
punctuation (shouting, or more symbols than prose has) and boilerplate, which is
known by its phrases or by standing in many otherwise different documents.
Failing lines are removed first; a document is then rejected if the removed
lines held too much of its text.  Counts that describe the whole document are
taken beside it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.llm.arrays import let

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Three or more entries with separators between them.
NAVIGATION = r"(?:[|»›•][^|»›•]*){3}"
#: Runs of marks that prose uses singly, three times in a line.  The ``+`` after
#: ``{2,}`` takes a run whole, so that one long run, as before a heading, is one.
SHOUTING = r"(?:[!*#$%&]{2,}+[^!*#$%&]*){3}"
BOILERPLATE = (r"(?i)all rights reserved|copyright (?:©|\(c\)|[0-9]{4})|cookie policy|accept cookies|privacy policy|"
               r"terms of (?:use|service)|licensed under|subscribe to our|enable javascript|click here")
#: A line of at most ``SHORT_LINE`` characters is boilerplate if it stands between
#: different lines at least ``LEAST_PLACES`` times and once in ``SHARED_BY`` documents.
SHORT_LINE = 200
SHARED_BY = 200
LEAST_PLACES = 20
MOST_LOST = 0.5
LEAST_WORDS = 50


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


def repeated_words(words: Column) -> Column:
    """Number of words in 3-word windows that occur twice or more.

    A window is its 64-bit hash and its place.  Sorting brings equal windows
    together, in time n log n, and no part of the hash is given up in long
    texts."""
    hashed = F.transform(F.slice(words, F.lit(1), F.size(words) - 2), lambda w, i: F.struct(
        F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")))

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a["hash"] == b["hash"], F.lit(False))

    places = let(F.sort_array(hashed), lambda s: F.transform(
        F.filter(s, lambda x, i: same(x, F.get(s, i + 1)) | same(x, F.get(s, i - 1))), lambda x: x["at"]))
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(let(places, lambda p: F.size(F.array_distinct(F.concat(
        p, F.transform(p, lambda x: x + 1), F.transform(p, lambda x: x + 2))))))


def filled_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def shared_lines(docs: DataFrame, text: str = "text") -> list[int]:
    """Hashes of the short lines that many documents share, such as menus,
    notices and footers.

    A line counts once for each pair of lines around it.  Copies of a document
    share those too and count as one, so a text isn't boilerplate for having been
    copied.  Null and empty texts have no lines.  At most ``SHARED_BY`` times as
    many lines can pass as a document has on average, whatever the corpus holds."""
    placed = let(filled_lines(F.col(text)), lambda lines: F.transform(lines, lambda line, i: F.struct(
        F.when(F.length(line) <= SHORT_LINE, F.xxhash64(line)).alias("line"),
        F.xxhash64(F.get(lines, i - 1), F.get(lines, i + 1)).alias("around"))))
    places = (docs.select(F.explode(placed).alias("p")).select("p.*").filter("line IS NOT NULL")
              .distinct().groupBy("line").agg(F.count("*").alias("n")))
    least = max(LEAST_PLACES, docs.count() / SHARED_BY)
    return [r.line for r in places.filter(F.col("n") >= least).select("line").collect()]


def document_counts(text: Column) -> Column:
    """A struct of n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words.
    The text must not be null."""
    lines = filled_lines(text)
    return let(words_of(text), lambda words: F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        repeated_words(words).cast("bigint").alias("n_repeat_words")))


def clean_lines(text: Column, shared: Sequence[int] = ()) -> Column:
    """The lines of a text that pass all line rules, as an array.  ``shared``
    holds what ``shared_lines`` found in the corpus."""
    return F.filter(F.split(text, "\n"), lambda line: ~(
        line.rlike(NAVIGATION) | line.rlike(SHOUTING) | line.rlike(BOILERPLATE) | F.xxhash64(line).isin(list(shared))))


def cleaned(text: Column, shared: Sequence[int] = ()) -> Column:
    """A struct of ``text`` (the lines that stay) and ``kept`` (false if more
    than ``MOST_LOST`` of the characters went).  The text must not be null."""
    return let(F.array_join(clean_lines(text, shared), "\n"), lambda rest: F.struct(
        rest.alias("text"), (F.length(rest) >= (1 - MOST_LOST) * F.length(text)).alias("kept")))
