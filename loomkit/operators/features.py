"""Feature engineering over table columns.

Simple encoders are plain column expressions (they fuse into whole-stage
code generation); model-based encoders use ``pyspark.ml`` estimators, whose
fitting runs as distributed aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Java's ``\s``: space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"


def binarize(value: Column, threshold: float) -> Column:
    """1.0 when strictly above ``threshold``, 0.0 otherwise, NULL for NULL."""
    return F.when(value.isNull(), F.lit(None).cast("double")).when(
        value > F.lit(threshold), F.lit(1.0)).otherwise(F.lit(0.0))


def bucketize(value: Column, splits: Sequence[float]) -> Column:
    """Index of the ``[low, high)`` bucket between consecutive split points;
    the last bucket includes its upper bound and a value outside the splits
    gives NULL instead of failing."""
    out = None
    last = len(splits) - 2
    for i, (lo, hi) in enumerate(zip(splits[:-1], splits[1:])):
        cond = (value >= lo) & ((value <= hi) if i == last else (value < hi))
        out = F.when(cond, F.lit(float(i))) if out is None else out.when(cond, F.lit(float(i)))
    return out


def frequency_index(df: DataFrame, col: str, index_name: str, count_name: str = "n") -> DataFrame:
    """Number the distinct non-null values of ``col`` from 0 by falling
    frequency, ties in ascending code-point order.

    Counting is a partial aggregate, so a hot value costs one row per task;
    the table of distinct values is then numbered in parallel, so a column
    with very many distinct values never meets in one task."""
    from loomkit.operators.ids import sequential_ids

    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    numbered = sequential_ids(counts, [F.col(count_name).desc(), F.col(col).asc()], index_name, start=0)
    return numbered.withColumn(index_name, F.col(index_name).cast("int"))


def tokenize(text: Column) -> Column:
    """Lower-case and split at every single whitespace character.

    Leading or repeated whitespace yields empty tokens and trailing
    whitespace yields none (Java ``String.split`` semantics, as the ML
    ``Tokenizer`` uses); a text of whitespace only has no tokens.  NULL stays
    NULL."""
    lowered = F.lower(text)
    stripped = F.regexp_replace(lowered, f"{WHITESPACE}+$", "")
    tokens = F.split(stripped, WHITESPACE, -1)
    empty = F.array().cast("array<string>")
    return (F.when(text.isNull(), F.lit(None).cast("array<string>"))
            .when(text.rlike(f"^{WHITESPACE}+$"), empty)
            .otherwise(tokens))


def remove_stop_words(tokens: Column, stop_words: Sequence[str]) -> Column:
    """Drop tokens equal to a stop word ignoring case; order, repeats and
    empty tokens of the rest are kept."""
    lowered = F.array(*[F.lit(w.lower()) for w in stop_words]) if stop_words else F.array().cast("array<string>")
    return F.filter(tokens, lambda t: ~F.array_contains(lowered, F.lower(t)))


def hashed_term_counts(df: DataFrame, tokens_col: str, num_features: int = 4096) -> DataFrame:
    """Add ``tf_indices`` and ``tf_values``: term counts in hash buckets, the
    bucket being the MurmurHash3 (x86 32-bit, seed 42) of the term's UTF-8
    bytes modulo ``num_features``.  Colliding terms add up.

    Uses the ML ``HashingTF`` transformer and reads its sparse vector back as
    index and value arrays, all on the JVM."""
    # The transformer's function is not null-safe, and Catalyst may evaluate it
    # ahead of a NULL filter when it merges predicates, so feed it a
    # never-null copy of the tokens.
    safe = df.withColumn("_terms", F.coalesce(F.col(tokens_col), F.array().cast("array<string>")))
    tf = HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=num_features).transform(safe)
    return (tf.withColumn("_sv", F.unwrap_udt("_tf"))
            .withColumn("tf_indices", F.col("_sv.indices"))
            .withColumn("tf_values", F.col("_sv.values"))
            .drop("_tf", "_sv", "_terms"))


def idf_weights(tf: DataFrame, num_features: int = 4096) -> Column:
    """A scalar column holding the dense ``ln((N + 1) / (df + 1))`` array over
    all buckets, computed by one aggregate over ``tf`` (``tf_indices``
    column) and broadcast to every task as a scalar subquery.  Its size is
    bounded by ``num_features``, not by the data."""
    # Every document also counts for bucket -1, which so holds their number.
    per_bucket = (tf.select(F.explode(F.concat(F.array(F.lit(-1)), "tf_indices")).alias("b"))
                  .groupBy("b").agg(F.count(F.lit(1)).alias("df")))
    table = per_bucket.agg(F.map_from_entries(F.collect_list(F.struct("b", "df"))).alias("m"))
    dense = table.select(F.transform(
        F.sequence(F.lit(0), F.lit(num_features - 1)),
        lambda b: F.log((F.element_at("m", F.lit(-1)) + 1.0) / (F.coalesce(F.element_at("m", b), F.lit(0)) + 1.0))))
    return dense.scalar()


def one_hot_position(index: Column, n_categories: Column) -> tuple[Column, Column]:
    """Size and set position of a one-hot vector with the last category
    dropped: ``n_categories - 1`` positions, the last index all zeros."""
    size = (n_categories - 1).cast("int")
    hot = F.when(index < size, index).cast("int")
    return size, hot


def standardize_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each column by ``(x - mean) / sample stddev``, 0.0 where the
    deviation is 0; statistics come from one aggregate over the frame."""
    stats = df.agg(*[F.struct(F.avg(c).alias("m"), F.stddev_samp(c).alias("s")).alias(c) for c in columns])
    row = stats.select(F.struct(*columns).alias("st")).scalar()
    return df.withColumns({
        c: F.when(F.coalesce(row[c]["s"], F.lit(0.0)) == 0, F.lit(0.0))
            .otherwise((F.col(c) - row[c]["m"]) / row[c]["s"])
        for c in columns})


def min_max_columns(df: DataFrame, columns: Sequence[str], lo: float = 0.0, hi: float = 5.0) -> DataFrame:
    """Rescale each column to ``[lo, hi]`` by its minimum and maximum; a
    constant column gets the midpoint."""
    stats = df.agg(*[F.struct(F.min(c).alias("a"), F.max(c).alias("b")).alias(c) for c in columns])
    row = stats.select(F.struct(*columns).alias("st")).scalar()
    mid = (lo + hi) / 2.0
    return df.withColumns({
        c: F.when(row[c]["b"] == row[c]["a"], F.lit(mid))
            .otherwise((F.col(c) - row[c]["a"]) / (row[c]["b"] - row[c]["a"]) * (hi - lo) + lo)
        for c in columns})


def formula_columns(formula: str, df: DataFrame) -> list[str]:
    """Columns of ``df`` that an R formula uses, as ``RFormula`` understands it."""
    parsed = df.sparkSession._jvm.org.apache.spark.ml.feature.RFormulaParser.parse(formula).resolve(df._jdf.schema())
    terms = parsed.terms()
    return [c for c in df.columns if c == parsed.label() or any(
        terms.apply(i).contains(c) for i in range(terms.length()))]
