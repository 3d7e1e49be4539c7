"""Jobs over ``car_listings``: scalar transforms, encoders, text features and
a preference classifier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import (OneHotEncoder, RFormula, StandardScaler, StopWordsRemover, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.functions import dates, strings
from loomkit.operators import features, models
from loomkit.sources.sinks import write_version, written
from loomkit.sources.tables import input_state, read_table, spread


def _listings(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "car_listings", columns)


# ---------------------------------------------------------------- arrays

def listing_tag_array_stats(spark: SparkSession, data_dir: str, tag: str = "sunroof") -> DataFrame:
    """Tag count, sorted tags and presence of ``tag`` (exact match)."""
    df = _listings(spark, data_dir, ["listing_id", "tags"])
    tags = F.col("tags")
    has = F.when(tags.isNotNull(), F.exists(tags, lambda t: F.coalesce(t == F.lit(tag), F.lit(False))))
    return df.select("listing_id", F.size(tags).cast("int").alias("n_tags"),
                     F.sort_array(tags).alias("sorted_tags"), has.alias("has_tag"))


LISTING_TAG_ARRAY_STATS_SQL = """
SELECT listing_id, CAST(len(tags) AS INTEGER) AS n_tags, list_sort(tags) AS sorted_tags,
       CASE WHEN tags IS NULL THEN NULL ELSE coalesce(list_contains(tags, 'sunroof'), false) END AS has_tag
FROM car_listings
"""


def listing_tags_exploded(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tag element with its 0-based position; empty and NULL
    lists give no rows."""
    df = _listings(spark, data_dir, ["listing_id", "tags"])
    return df.select("listing_id", F.posexplode("tags").alias("pos", "tag")).select(
        "listing_id", F.col("pos").cast("int"), "tag")


LISTING_TAGS_EXPLODED_SQL = """
SELECT listing_id, CAST(generate_subscripts(tags, 1) - 1 AS INTEGER) AS pos, unnest(tags) AS tag
FROM car_listings
"""

# ---------------------------------------------------------------- arithmetic

def listing_price_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Division, truncating cast, remainder and a guarded ratio; no value makes
    the job fail (ANSI-safe ``try_`` forms)."""
    df = _listings(spark, data_dir, ["listing_id", "price", "rating"])
    price, rating = F.col("price"), F.col("rating")
    return df.select(
        "listing_id",
        (price / F.lit(1000.0)).alias("price_k"),
        price.try_cast("bigint").alias("price_whole"),
        F.try_mod(rating, F.lit(10)).cast("int").alias("rating_mod_10"),
        F.try_divide(price, rating.cast("double")).alias("price_per_point"))


LISTING_PRICE_ARITHMETIC_SQL = """
SELECT listing_id, price / 1000.0 AS price_k,
       TRY_CAST(trunc(price) AS BIGINT) AS price_whole,
       CAST(rating % 10 AS INTEGER) AS rating_mod_10,
       CASE WHEN rating = 0 THEN NULL ELSE price / rating END AS price_per_point
FROM car_listings
"""


def listing_price_binarize(spark: SparkSession, data_dir: str, threshold: float = 45000.0) -> DataFrame:
    """1.0 for prices strictly above ``threshold``, else 0.0; NULL stays NULL."""
    df = _listings(spark, data_dir, ["listing_id", "price"])
    return df.select("listing_id", "price", features.binarize(F.col("price"), threshold).alias("price_high"))


LISTING_PRICE_BINARIZE_SQL = """
SELECT listing_id, price,
       CAST(CASE WHEN price IS NULL THEN NULL WHEN price > 45000 THEN 1.0 ELSE 0.0 END AS DOUBLE) AS price_high
FROM car_listings
"""

RATING_SPLITS = [80.0, 85.0, 95.0, 100.0]


def listing_rating_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating bucket between the split points 80, 85, 95 and 100."""
    df = _listings(spark, data_dir, ["listing_id", "rating"])
    return df.select("listing_id", "rating", features.bucketize(F.col("rating"), RATING_SPLITS).alias("bucket"))


LISTING_RATING_BUCKETS_SQL = """
SELECT listing_id, rating,
       CAST(CASE WHEN rating >= 80 AND rating < 85 THEN 0.0
                 WHEN rating >= 85 AND rating < 95 THEN 1.0
                 WHEN rating >= 95 AND rating <= 100 THEN 2.0 END AS DOUBLE) AS bucket
FROM car_listings
"""


def rating_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot position of each integer rating among categories 0..max, the
    highest category dropped (all zeros)."""
    df = _listings(spark, data_dir, ["listing_id", "rating"])
    m = df.agg(F.max("rating")).scalar()
    r = F.col("rating")
    return df.select("listing_id",
                     F.when(r.isNotNull(), m).cast("int").alias("vec_size"),
                     F.when(r < m, r).cast("int").alias("hot_index"))


RATING_ONE_HOT_SQL = """
SELECT listing_id,
       CAST(CASE WHEN rating IS NOT NULL THEN (SELECT max(rating) FROM car_listings) END AS INTEGER) AS vec_size,
       CAST(CASE WHEN rating < (SELECT max(rating) FROM car_listings) THEN rating END AS INTEGER) AS hot_index
FROM car_listings
"""

# ---------------------------------------------------------------- categories

def model_string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct model names numbered from 0 by falling frequency."""
    df = _listings(spark, data_dir, ["model"])
    return features.frequency_index(df, "model", "model_index").select(
        "model", "n", "model_index")


MODEL_STRING_INDEX_SQL = """
SELECT model, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, model) - 1 AS INTEGER) AS model_index
FROM car_listings WHERE model IS NOT NULL GROUP BY model
"""


def _one_hot_of(df: DataFrame, col: str) -> DataFrame:
    index = written(features.frequency_index(df, col, f"{col}_idx").select(col, f"{col}_idx"), f"{col}_categories")
    k = index.agg(F.count(F.lit(1))).scalar()
    size, hot = features.one_hot_position(F.col(f"{col}_idx"), k)
    return index.select(col, size.alias(f"{col}_size"), hot.alias(f"{col}_hot"))


def listing_one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency index and drop-last one-hot position of origin and model.

    The category tables hold one row per distinct value.  They are written
    first, so that a small one is known to be small and the listings are never
    shuffled by a frequent origin."""
    df = _listings(spark, data_dir, ["listing_id", "origin", "model"])
    out = df.join(_one_hot_of(df, "origin"), "origin", "left").join(_one_hot_of(df, "model"), "model", "left")
    return out.select("listing_id", "origin_size", "origin_hot", "model_size", "model_hot")


LISTING_ONE_HOT_CATEGORIES_SQL = """
WITH o AS (SELECT origin, row_number() OVER (ORDER BY count(*) DESC, origin) - 1 AS i
           FROM car_listings WHERE origin IS NOT NULL GROUP BY origin),
     m AS (SELECT model, row_number() OVER (ORDER BY count(*) DESC, model) - 1 AS i
           FROM car_listings WHERE model IS NOT NULL GROUP BY model),
     ko AS (SELECT count(*) AS k FROM o), km AS (SELECT count(*) AS k FROM m)
SELECT l.listing_id,
       CAST(CASE WHEN o.i IS NOT NULL THEN (SELECT k FROM ko) - 1 END AS INTEGER) AS origin_size,
       CAST(CASE WHEN o.i < (SELECT k FROM ko) - 1 THEN o.i END AS INTEGER) AS origin_hot,
       CAST(CASE WHEN m.i IS NOT NULL THEN (SELECT k FROM km) - 1 END AS INTEGER) AS model_size,
       CAST(CASE WHEN m.i < (SELECT k FROM km) - 1 THEN m.i END AS INTEGER) AS model_hot
FROM car_listings l LEFT JOIN o ON l.origin = o.origin LEFT JOIN m ON l.model = m.model
"""

# Origin countries and their world region, matched on trimmed lower-case text.
ORIGIN_REGIONS = [
    ("germany", "Europe"), ("france", "Europe"), ("italy", "Europe"), ("spain", "Europe"),
    ("sweden", "Europe"), ("uk", "Europe"), ("czechia", "Europe"),
    ("japan", "Asia"), ("korea", "Asia"),
    ("usa", "America"),
]


def listing_origin_region_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """World region of every listing's origin through a literal lookup table
    (ten rows, broadcast); unknown or NULL origins give NULL."""
    df = _listings(spark, data_dir, ["listing_id", "origin"])
    lookup = spark.createDataFrame(ORIGIN_REGIONS, "origin_key string, region string")
    key = F.lower(F.regexp_replace(F.col("origin"), "^\\s+|\\s+$", ""))
    return (df.withColumn("origin_key", key)
            .join(F.broadcast(lookup), "origin_key", "left")
            .select("listing_id", "origin", "region"))


LISTING_ORIGIN_REGION_LOOKUP_SQL = """
WITH lookup(origin_key, region) AS (VALUES
  ('germany', 'Europe'), ('france', 'Europe'), ('italy', 'Europe'), ('spain', 'Europe'),
  ('sweden', 'Europe'), ('uk', 'Europe'), ('czechia', 'Europe'),
  ('japan', 'Asia'), ('korea', 'Asia'), ('usa', 'America'))
SELECT l.listing_id, l.origin, k.region
FROM car_listings l
LEFT JOIN lookup k ON lower(regexp_replace(l.origin, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')) = k.origin_key
"""

# ---------------------------------------------------------------- dates

def listing_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-first date, falling back to ISO form, and its epoch seconds."""
    df = _listings(spark, data_dir, ["listing_id", "listed_on"])
    d = dates.parse_date_us_then_iso(F.col("listed_on"))
    return (df.withColumn("listed_date", d)
            .withColumn("listed_epoch", dates.epoch_seconds(F.col("listed_date"))))


LISTING_DATE_PARSE_SQL = """
WITH p AS (
  SELECT listing_id, listed_on,
         coalesce(CASE WHEN regexp_full_match(listed_on, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                       THEN TRY_CAST(try_strptime(listed_on, '%m-%d-%Y') AS DATE) END,
                  CASE WHEN regexp_full_match(listed_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN TRY_CAST(try_strptime(listed_on, '%Y-%m-%d') AS DATE) END) AS listed_date
  FROM car_listings)
SELECT listing_id, listed_on, listed_date,
       CAST(epoch(CAST(listed_date AS TIMESTAMP)) AS BIGINT) AS listed_epoch
FROM p
"""


def listing_followup_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty days later, a week earlier, month end and next Monday."""
    df = _listings(spark, data_dir, ["listing_id", "listed_on"])
    d = dates.parse_date_us_then_iso(F.col("listed_on"))
    out = df.select("listing_id", d.alias("listed_date"))
    return out.select("listing_id", "listed_date",
                      *[c.alias(n) for n, c in dates.followups(F.col("listed_date")).items()])


LISTING_FOLLOWUP_DATES_SQL = """
WITH p AS (
  SELECT listing_id,
         coalesce(CASE WHEN regexp_full_match(listed_on, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                       THEN TRY_CAST(try_strptime(listed_on, '%m-%d-%Y') AS DATE) END,
                  CASE WHEN regexp_full_match(listed_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN TRY_CAST(try_strptime(listed_on, '%Y-%m-%d') AS DATE) END) AS d
  FROM car_listings)
SELECT listing_id, d AS listed_date,
       CAST(d + INTERVAL 30 DAY AS DATE) AS plus_30,
       CAST(d - INTERVAL 7 DAY AS DATE) AS minus_7,
       last_day(d) AS month_end,
       CAST(d + INTERVAL (CASE WHEN isodow(d) = 1 THEN 7 ELSE 8 - isodow(d) END) DAY AS DATE) AS next_monday
FROM p
"""

# ---------------------------------------------------------------- model names

def model_name_case_reverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case forms and reversal of every distinct model name."""
    df = _listings(spark, data_dir, ["model"]).distinct()
    forms = strings.case_forms(F.col("model"))
    return df.select("model", *[c.alias(f"model_{k}") for k, c in forms.items()])


MODEL_NAME_CASE_REVERSE_SQL = """
SELECT model, lower(model) AS model_lower, upper(model) AS model_upper,
       array_to_string(list_transform(string_split(lower(model), ' '),
                                      lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS model_initcap,
       reverse(model) AS model_reversed
FROM (SELECT DISTINCT model FROM car_listings)
"""


def model_name_translate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character mapping a->o, r->c; spaces replaced by '_'; 4-character prefix."""
    df = _listings(spark, data_dir, ["model"]).distinct()
    m = F.col("model")
    return df.select("model", F.translate(m, "ar", "oc").alias("model_translated"),
                     F.replace(m, F.lit(" "), F.lit("_")).alias("model_replaced"),
                     F.left(m, F.lit(4)).alias("model_prefix"))


MODEL_NAME_TRANSLATE_SQL = """
SELECT model, translate(model, 'ar', 'oc') AS model_translated,
       replace(model, ' ', '_') AS model_replaced, left(model, 4) AS model_prefix
FROM (SELECT DISTINCT model FROM car_listings)
"""

# ---------------------------------------------------------------- regex

# Lower-case ASCII letters ending in "ox" or "ow".
ANIMAL_PATTERN = "[a-z]*o[xw]"


def description_regex_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leftmost (then longest) match of the pattern; '' when none."""
    df = _listings(spark, data_dir, ["listing_id", "description"])
    return df.select("listing_id", F.regexp_extract("description", ANIMAL_PATTERN, 0).alias("match"))


DESCRIPTION_REGEX_EXTRACT_SQL = """
SELECT listing_id, regexp_extract(description, '[a-z]*o[xw]', 0) AS match FROM car_listings
"""


def description_regex_replace(spark: SparkSession, data_dir: str, word: str = "animal") -> DataFrame:
    """Every non-overlapping match replaced by ``word``."""
    df = _listings(spark, data_dir, ["listing_id", "description"])
    return df.select("listing_id", F.regexp_replace("description", ANIMAL_PATTERN, word).alias("new_description"))


DESCRIPTION_REGEX_REPLACE_SQL = """
SELECT listing_id, regexp_replace(description, '[a-z]*o[xw]', 'animal', 'g') AS new_description
FROM car_listings
"""

# ---------------------------------------------------------------- text features

def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    df = spread(_listings(spark, data_dir, ["listing_id", "description"]))
    return df.select("listing_id", features.tokenize(F.col("description")).alias("tokens"))


def description_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased whitespace tokens of each description and their count."""
    return _tokens(spark, data_dir).select("listing_id", "tokens",
                                           F.size("tokens").cast("int").alias("n_tokens"))


_DUCK_TOKENS = """
CASE WHEN description IS NULL THEN NULL
     WHEN regexp_full_match(description, '[ \\t\\n\\x0B\\f\\r]+') THEN []::VARCHAR[]
     ELSE regexp_split_to_array(regexp_replace(lower(description), '[ \\t\\n\\x0B\\f\\r]+$', ''),
                                '[ \\t\\n\\x0B\\f\\r]') END
"""

DESCRIPTION_TOKENIZE_SQL = f"""
SELECT listing_id, tokens, CAST(len(tokens) AS INTEGER) AS n_tokens
FROM (SELECT listing_id, {_DUCK_TOKENS} AS tokens FROM car_listings)
"""

# Default stop-word list of the description jobs.
DEFAULT_STOP_WORDS = ["intelektualna", "vlasnist", "bad"]


def description_stop_words(spark: SparkSession, data_dir: str,
                           stop_words: Sequence[str] = tuple(DEFAULT_STOP_WORDS)) -> DataFrame:
    """Tokens without the listed stop words (ignoring case)."""
    t = _tokens(spark, data_dir)
    filtered = features.remove_stop_words(F.col("tokens"), list(stop_words))
    return t.select("listing_id", filtered.alias("filtered")).select(
        "listing_id", "filtered", F.size("filtered").cast("int").alias("n_filtered"))


DESCRIPTION_STOP_WORDS_SQL = f"""
SELECT listing_id, filtered, CAST(len(filtered) AS INTEGER) AS n_filtered
FROM (SELECT listing_id,
             list_filter(tokens, lambda t: NOT list_contains(['intelektualna', 'vlasnist', 'bad'], lower(t))) AS filtered
      FROM (SELECT listing_id, {_DUCK_TOKENS} AS tokens FROM car_listings))
"""


#: A word in more than one of so many descriptions is common.
COMMON = 1000


def _look_up_words(found: DataFrame, values: DataFrame, total: Column) -> DataFrame:
    """Add what ``values`` holds for each word of ``found``, ``df`` included: in
    how many of all ``total`` descriptions the word stands.  Common words are
    looked up in a broadcast table, the others by a join."""
    looked_up = found.join(F.broadcast(values.filter(F.col("df") * COMMON > total)), "word", "left")
    rare = looked_up.filter("df IS NULL").select(found.columns).join(values, "word")
    return looked_up.filter("df IS NOT NULL").unionByName(rare)


def listing_keywords(spark: SparkSession, data_dir: str, stop_words: Sequence[str] | None = None,
                     top: int = 5) -> DataFrame:
    """The words of each description with the largest number of occurrences times
    ``ln((N + 1) / (df + 1))``, without stop words (by default Spark's English ones).

    Every word has its own count of descriptions.  Common words, of which there
    can be only ``COMMON`` times as many as a description has different words on
    average, are looked up in a broadcast table; so no task gets all listings of a
    common word."""
    words = StopWordsRemover.loadDefaultStopWords("english") if stop_words is None else stop_words
    tokens = _tokens(spark, data_dir).filter(F.col("tokens").isNotNull())
    kept = F.filter(features.remove_stop_words(F.col("tokens"), words), lambda t: t != F.lit(""))
    found = written(tokens.select("listing_id", F.explode(kept).alias("word"))
                    .groupBy("listing_id", "word").agg(F.count("*").cast("int").alias("n_occurrences")), "listing_words")
    total = tokens.agg(F.count("*")).scalar()
    df = written(found.groupBy("word").agg(F.count("*").alias("df")), "word_documents")
    weighted = _look_up_words(found, df, total).withColumn(
        "weight", F.col("n_occurrences") * F.log((total + 1) / (F.col("df") + 1)))
    best = Window.partitionBy("listing_id").orderBy(F.desc("weight"), "word")
    return (weighted.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
            .select("listing_id", "rank", "word", "n_occurrences", "weight"))


def _term_counts(spark: SparkSession, data_dir: str, num_features: int) -> DataFrame:
    t = _tokens(spark, data_dir).filter(F.col("tokens").isNotNull())
    return features.hashed_term_counts(t, "tokens", num_features)


def description_hashing_tf(spark: SparkSession, data_dir: str, num_features: int = 4096) -> DataFrame:
    """Term counts of each description in ``num_features`` hash buckets."""
    return _term_counts(spark, data_dir, num_features).select("listing_id", "tf_indices", "tf_values")


def description_tf_idf(spark: SparkSession, data_dir: str, num_features: int = 4096) -> DataFrame:
    """Hashed term counts weighted by ``ln((N + 1) / (df + 1))``.

    Document frequencies come from one aggregate and travel to the tasks as
    a scalar array of ``num_features`` weights, so scoring needs no shuffle."""
    tf = _term_counts(spark, data_dir, num_features)
    idf = features.idf_weights(tf, num_features)
    weights = F.zip_with("tf_indices", "tf_values", lambda i, v: v * F.element_at(F.col("_idf"), i + 1))
    return tf.withColumn("_idf", idf).select(
        "listing_id", F.col("tf_indices").alias("indices"), weights.alias("weights"))

# ---------------------------------------------------------------- vectors and models

def listing_formula_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features and label from the formula ``origin ~ . + price:rating``.

    ``RFormula`` indexes the string label and one-hot encodes ``model`` by
    falling frequency (last category dropped), then appends rating, price
    and their product."""
    df = _listings(spark, data_dir, ["listing_id", "origin", "model", "rating", "price"]).na.drop()
    formula = RFormula(formula="origin ~ . + price:rating", featuresCol="fv", labelCol="label",
                       stringIndexerOrderType="frequencyDesc")
    data = df.select("origin", "model", "rating", "price", "listing_id")
    fitted = formula.fit(data.drop("listing_id"))
    out = fitted.transform(data)
    return out.select("listing_id", F.col("label").cast("double"), vector_to_array("fv").alias("features"))


FORMULA_COLUMNS = ["origin", "model", "rating", "price", "preference"]


def listing_features_by_formula(spark: SparkSession, data_dir: str,
                                formula: str = "preference ~ origin + rating * price") -> DataFrame:
    """Label and features of every complete listing by an R formula over origin,
    model, rating, price and preference.

    ``RFormula`` reads the formula: ``+`` and ``-`` add and remove terms, ``.`` is
    every column but the target, ``a:b`` a product, ``a*b`` both and their product,
    ``(a + b)^n`` crosses up to n columns.  Texts become one-hot positions by
    falling frequency (the last one dropped), a text target its index.  Listings
    with a NULL in a column that the formula uses are left out."""
    df = _listings(spark, data_dir, ["listing_id", *FORMULA_COLUMNS])
    data = df.select(*FORMULA_COLUMNS)
    used = features.formula_columns(formula, data)
    complete = df.na.drop(subset=used)
    fitted = RFormula(formula=formula, featuresCol="_features", labelCol="_label", forceIndexLabel=False,
                      stringIndexerOrderType="frequencyDesc").fit(complete.select(*FORMULA_COLUMNS))
    return fitted.transform(complete).select("listing_id", F.col("_label").cast("double").alias("label"),
                                             vector_to_array("_features").alias("features"))


def encoded_listing_features(df: DataFrame, centred: bool = True) -> DataFrame:
    """Standardised vectors of origin and model one-hot codes plus rating and
    price, fitted over the given rows (``pyspark.ml`` pipeline).  Vectors that are
    scaled but not ``centred`` stay sparse."""
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["origin", "model"], outputCols=["origin_i", "model_i"],
                      stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=["origin_i", "model_i"], outputCols=["origin_v", "model_v"], dropLast=True),
        VectorAssembler(inputCols=["origin_v", "model_v", "rating", "price"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="scaled", withMean=centred, withStd=True),
    ])
    return pipeline.fit(df).transform(df)


def _complete_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    df = spread(_listings(spark, data_dir, ["listing_id", "origin", "model", "rating", "price", "preference"]))
    return df.filter(F.col("origin").isNotNull() & F.col("model").isNotNull()
                     & F.col("rating").isNotNull() & F.col("price").isNotNull())


def listing_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised feature vectors of complete listings."""
    out = encoded_listing_features(_complete_listings(spark, data_dir))
    return out.select("listing_id", vector_to_array("scaled").alias("features"))


def listing_preference_classifier(spark: SparkSession, data_dir: str, seed: int = 1234,
                                  test_share: float = 0.2, max_iter: int = 10_000) -> DataFrame:
    """Logistic regression of the yes/no preference on the standardised
    listing vectors, trained on a seeded 80% draw by listing id until its
    tolerance is reached, and scored on the rest.  Returns held-out accuracy, weighted F1 and the test part's
    majority share.

    The vectors are not centred: the intercept takes up any shift, so the model
    predicts the same, and each row holds four numbers instead of one for every
    car model."""
    from pyspark.ml.classification import LogisticRegression

    encoded = encoded_listing_features(_complete_listings(spark, data_dir), centred=False)
    labelled = encoded.filter(F.col("preference").isin("yes", "no"))
    labels = features.frequency_index(labelled, "preference", "label").select("preference", "label")
    data = (labelled.join(F.broadcast(labels), "preference")
            .select("listing_id", F.col("label").cast("double"), F.col("scaled").alias("features"))
            .withColumn("part", models.split_part(seed, ["listing_id"], test_share)))
    train = data.filter(F.col("part") == "train")
    test = data.filter(F.col("part") == "test")
    fitted = LogisticRegression(maxIter=max_iter, regParam=0.0).fit(train)
    scored = fitted.transform(test)
    metrics = models.classification_metrics(scored)
    counts = data.agg(F.count_if(F.col("part") == "train").alias("n_train"),
                      F.count_if(F.col("part") == "test").alias("n_test"))
    majority = (test.groupBy("label").count()
                .agg((F.max("count") / F.sum("count")).alias("majority_share")))
    return (models.side_by_side(metrics.select("accuracy", "weighted_f1"), majority, counts)
            .select("accuracy", "weighted_f1", "majority_share", "n_train", "n_test"))


def description_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty tokens of every non-null description."""
    t = _tokens(spark, data_dir).filter(F.col("tokens").isNotNull())
    return t.select("listing_id", F.filter("tokens", lambda x: x != F.lit("")).alias("words"))


def fit_word_vectors(words: DataFrame, vector_size: int = 3, seed: int = 42) -> DataFrame:
    """Skip-gram word vectors for every word occurring at least once,
    trained by ``pyspark.ml``'s Word2Vec across all tasks of the session.
    Returns ``(word, vector array<double>)``."""
    from pyspark.ml.feature import Word2Vec

    parallel = max(1, words.sparkSession.sparkContext.defaultParallelism)
    w2v = Word2Vec(vectorSize=vector_size, minCount=1, seed=seed, inputCol="words",
                   outputCol="_v", numPartitions=parallel)
    model = w2v.fit(words.select("words"))
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


_WORD_VECTORS: dict = {}


def saved_word_vectors(spark: SparkSession, data_dir: str, vector_size: int = 3, seed: int = 42) -> DataFrame:
    """The word vectors learned from the descriptions, saved as a table that all
    jobs of the session read.  They are fitted again when the listings change."""
    key = (spark.sparkContext.applicationId, input_state(_listings(spark, data_dir)), vector_size, seed)
    if key not in _WORD_VECTORS:
        vectors = fit_word_vectors(description_words(spark, data_dir), vector_size, seed)
        _WORD_VECTORS[key] = write_version(vectors, "word_vectors")
    return spark.read.parquet(_WORD_VECTORS[key])


def description_word2vec(spark: SparkSession, data_dir: str, vector_size: int = 3,
                         seed: int = 42) -> DataFrame:
    """Learn word vectors from the descriptions, save them as a table, and
    give each description the mean of its words' vectors (each occurrence
    counted, zeros without words).

    The words are looked up in the saved vectors and averaged per listing; only the
    vectors of common words are broadcast, never the whole vocabulary."""
    words = description_words(spark, data_dir)
    vectors = saved_word_vectors(spark, data_dir, vector_size, seed)
    return mean_word_vectors(words, vectors, vector_size)


def mean_word_vectors(words: DataFrame, vectors: DataFrame, vector_size: int) -> DataFrame:
    """Element-wise mean of the vectors of each row's words (each occurrence
    counted; zeros for a row without words).

    A word that a row repeats is looked up once, and no task gets all rows of a
    common word."""
    found = written(words.select("listing_id", F.explode("words").alias("word"))
                    .groupBy("listing_id", "word").agg(F.count("*").alias("n")), "listing_words")
    values = written(vectors.join(found.groupBy("word").agg(F.count("*").alias("df")), "word"), "word_values")
    sums = (_look_up_words(found, values, words.agg(F.count("*")).scalar()).groupBy("listing_id")
            .agg(*[(F.sum(F.col("n") * F.col("vector")[i]) / F.sum("n")).alias(f"d{i}") for i in range(vector_size)]))
    zeros = F.array(*[F.lit(0.0) for _ in range(vector_size)])
    out = words.select("listing_id").join(sums, "listing_id", "left")
    doc = F.when(F.col("d0").isNull(), zeros).otherwise(F.array(*[F.col(f"d{i}") for i in range(vector_size)]))
    return out.select("listing_id", doc.alias("doc_vector"))


def nearest_words(vectors: DataFrame, query_words: Sequence[str], k: int = 3) -> DataFrame:
    """The ``k`` words most similar by cosine to each query word, itself
    excluded, ties by word.

    The query vectors (as many as query words) travel to the tasks as one
    scalar array; every word is scored against them in place and cut to the
    top ``k`` per query word in two salted steps."""
    from loomkit.operators.topk import top_k_per_key

    spark = vectors.sparkSession
    wanted = spark.createDataFrame([(w,) for w in dict.fromkeys(query_words)], "word string")
    queries = vectors.join(F.broadcast(wanted), "word")
    qarr = queries.agg(F.collect_list(F.struct(F.col("word").alias("q"), F.col("vector").alias("qv")))).scalar()

    def norm(v):
        return F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x))

    def dot(a, b):
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)

    scored = vectors.withColumn("_q", qarr).select("word", F.explode(F.transform("_q", lambda q: F.struct(
        q["q"].alias("query_word"),
        (dot(q["qv"], F.col("vector")) / (norm(q["qv"]) * norm(F.col("vector")))).alias("similarity")))
    ).alias("s")).select("s.query_word", "word", "s.similarity").filter(F.col("word") != F.col("query_word"))
    top = top_k_per_key(scored, ["query_word"], [F.col("similarity").desc(), F.col("word").asc()], k,
                        salt_on=["word"])
    return top.select("query_word", F.col("rank").cast("int"), "word", "similarity")


def description_word_synonyms(spark: SparkSession, data_dir: str,
                              query_words: Sequence[str] = ("engine", "smooth"), k: int = 3,
                              vector_size: int = 3, seed: int = 42) -> DataFrame:
    """Three nearest other words of each query word by cosine similarity of
    the saved word vectors (the same table the document vectors use)."""
    vectors = saved_word_vectors(spark, data_dir, vector_size, seed)
    return nearest_words(vectors, list(query_words), k)
