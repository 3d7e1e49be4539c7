"""Jobs over ``specimen_lines``: headerless CSV flower measurements parsed
by a declared schema, profiled, scaled and used to train a classifier."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.operators import features, models
from loomkit.operators.delimited import parse_lines
from loomkit.session import checkpointed
from loomkit.sources.published import Published
from loomkit.sources.sinks import write_version, written
from loomkit.sources.tables import read_table, spread

MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
LABEL = "class"


def parsed_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its parsed fields, blank flag and failure reason."""
    df = spread(read_table(spark, data_dir, "specimen_lines", ["source_file", "line_no", "line"]))
    return parse_lines(df, "line", MEASURES, [LABEL])


def usable_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    p = parsed_specimens(spark, data_dir)
    return p.filter(~F.col("blank") & F.col("reason").isNull()).select(
        "source_file", "line_no", "line", *MEASURES, LABEL)


def specimen_parse_errors(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Non-blank lines that cannot be parsed, with the first failing reason.

    With ``write``, the parse runs once (checkpointed): usable lines pass on
    unchanged to a parsed table, and the failing-line count per reason is
    kept beside it."""
    p = parsed_specimens(spark, data_dir)
    if write:
        p = checkpointed(p)
        write_version(p.filter(~F.col("blank") & F.col("reason").isNull())
                      .select("source_file", "line_no", "line", *MEASURES, LABEL), "specimens_parsed")
        write_version(p.filter(F.col("reason").isNotNull()).groupBy("reason")
                      .agg(F.count(F.lit(1)).alias("n_lines")), "specimen_parse_error_counts")
    return p.filter(F.col("reason").isNotNull()).select("source_file", "line_no", "line", "reason")


_DUCK_PARSE = """
WITH l AS (
  SELECT source_file, line_no, line,
         regexp_replace(line, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g') = '' AS blank,
         list_transform(string_split(line, ','), lambda f: regexp_replace(f, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g')) AS f
  FROM specimen_lines),
p AS (
  SELECT *, len(f) AS n_fields,
         CASE WHEN regexp_full_match(f[1], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(f[1] AS DOUBLE) END AS sepal_length,
         CASE WHEN regexp_full_match(f[2], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(f[2] AS DOUBLE) END AS sepal_width,
         CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(f[3] AS DOUBLE) END AS petal_length,
         CASE WHEN regexp_full_match(f[4], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(f[4] AS DOUBLE) END AS petal_width,
         f[5] AS class
  FROM l),
r AS (
  SELECT *, CASE WHEN blank THEN NULL
                 WHEN n_fields <> 5 THEN 'field_count'
                 WHEN sepal_length IS NULL OR sepal_width IS NULL OR petal_length IS NULL OR petal_width IS NULL THEN 'bad_number'
                 WHEN class = '' THEN 'empty_class' END AS reason
  FROM p),
u AS (SELECT * FROM r WHERE NOT blank AND reason IS NULL)
"""

SPECIMEN_PARSE_ERRORS_SQL = _DUCK_PARSE + """
SELECT source_file, line_no, line, reason FROM r WHERE reason IS NOT NULL
"""


def specimen_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of each measure
    over all non-blank lines (unparseable fields are NULL and skipped), in
    one aggregate pass, reshaped to one row per measure."""
    p = parsed_specimens(spark, data_dir).filter(~F.col("blank"))
    stats = p.agg(*[F.struct(F.count(m).alias("n"), F.avg(m).alias("mean"),
                             F.stddev_samp(m).alias("stddev"), F.min(m).alias("min"),
                             F.max(m).alias("max")).alias(m) for m in MEASURES])
    rows = F.array(*[F.struct(F.lit(m).alias("column_name"), F.col(m).alias("s")) for m in MEASURES])
    return stats.select(F.inline(rows)).select(
        "column_name", "s.n", "s.mean", "s.stddev", "s.min", "s.max")


SPECIMEN_DESCRIBE_SQL = _DUCK_PARSE + """
SELECT 'sepal_length' AS column_name, count(sepal_length) AS n, avg(sepal_length) AS mean,
       stddev_samp(sepal_length) AS stddev, min(sepal_length) AS min, max(sepal_length) AS max FROM r WHERE NOT blank
UNION ALL SELECT 'sepal_width', count(sepal_width), avg(sepal_width), stddev_samp(sepal_width), min(sepal_width), max(sepal_width) FROM r WHERE NOT blank
UNION ALL SELECT 'petal_length', count(petal_length), avg(petal_length), stddev_samp(petal_length), min(petal_length), max(petal_length) FROM r WHERE NOT blank
UNION ALL SELECT 'petal_width', count(petal_width), avg(petal_width), stddev_samp(petal_width), min(petal_width), max(petal_width) FROM r WHERE NOT blank
"""


def species_index(usable: DataFrame) -> DataFrame:
    """``class`` and its ``label``: the class index by falling frequency, ties
    alphabetical (exact text, so case variants are separate labels)."""
    index = features.frequency_index(usable, LABEL, "label").select(LABEL, F.col("label").cast("double").alias("label"))
    return written(index, "species_index")


def label_correlations(labelled: DataFrame) -> DataFrame:
    """Pearson correlation of each measure with ``label``, all four from one
    aggregate; NULL for zero variance or fewer than two lines."""
    corr = lambda m: F.try_divide(F.covar_samp(m, "label"), F.stddev_samp(m) * F.stddev_samp("label"))
    stats = labelled.agg(*[corr(m).alias(m) for m in MEASURES])
    rows = F.array(*[F.struct(F.lit(m).alias("feature"), F.col(m).alias("correlation")) for m in MEASURES])
    return stats.select(F.inline(rows))


def specimen_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each measure with the class index over usable lines."""
    usable = usable_specimens(spark, data_dir)
    return label_correlations(usable.join(species_index(usable), LABEL))


SPECIMEN_FEATURE_CORRELATION_SQL = _DUCK_PARSE + """
, lab AS (SELECT class, row_number() OVER (ORDER BY count(*) DESC, class) - 1 AS label FROM u GROUP BY class),
  j AS (SELECT u.*, CAST(lab.label AS DOUBLE) AS label FROM u JOIN lab USING (class))
SELECT 'sepal_length' AS feature, corr(sepal_length, label) AS correlation FROM j
UNION ALL SELECT 'sepal_width', corr(sepal_width, label) FROM j
UNION ALL SELECT 'petal_length', corr(petal_length, label) FROM j
UNION ALL SELECT 'petal_width', corr(petal_width, label) FROM j
"""


def specimen_min_max_scale(spark: SparkSession, data_dir: str, lo: float = 0.0, hi: float = 5.0) -> DataFrame:
    """Each measure rescaled to ``[lo, hi]`` by its range over usable lines."""
    u = usable_specimens(spark, data_dir)
    scaled = features.min_max_columns(u, MEASURES, lo, hi)
    return scaled.select("source_file", "line_no", F.array(*MEASURES).alias("scaled"))


SPECIMEN_MIN_MAX_SCALE_SQL = _DUCK_PARSE + """
, s AS (SELECT min(sepal_length) a1, max(sepal_length) b1, min(sepal_width) a2, max(sepal_width) b2,
               min(petal_length) a3, max(petal_length) b3, min(petal_width) a4, max(petal_width) b4 FROM u)
SELECT source_file, line_no,
       [CASE WHEN b1 = a1 THEN 2.5 ELSE (sepal_length - a1) / (b1 - a1) * 5 END,
        CASE WHEN b2 = a2 THEN 2.5 ELSE (sepal_width - a2) / (b2 - a2) * 5 END,
        CASE WHEN b3 = a3 THEN 2.5 ELSE (petal_length - a3) / (b3 - a3) * 5 END,
        CASE WHEN b4 = a4 THEN 2.5 ELSE (petal_width - a4) / (b4 - a4) * 5 END] AS scaled
FROM u, s
"""


def specimen_standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measure centred on its mean and divided by its sample deviation
    over usable lines (0.0 for a constant measure)."""
    u = usable_specimens(spark, data_dir)
    scaled = features.standardize_columns(u, MEASURES)
    return scaled.select("source_file", "line_no", F.array(*MEASURES).alias("scaled"))


SPECIMEN_STANDARD_SCALE_SQL = _DUCK_PARSE + """
, s AS (SELECT avg(sepal_length) m1, stddev_samp(sepal_length) s1, avg(sepal_width) m2, stddev_samp(sepal_width) s2,
               avg(petal_length) m3, stddev_samp(petal_length) s3, avg(petal_width) m4, stddev_samp(petal_width) s4 FROM u)
SELECT source_file, line_no,
       [CASE WHEN coalesce(s1, 0) = 0 THEN 0.0 ELSE (sepal_length - m1) / s1 END,
        CASE WHEN coalesce(s2, 0) = 0 THEN 0.0 ELSE (sepal_width - m2) / s2 END,
        CASE WHEN coalesce(s3, 0) = 0 THEN 0.0 ELSE (petal_length - m3) / s3 END,
        CASE WHEN coalesce(s4, 0) = 0 THEN 0.0 ELSE (petal_width - m4) / s4 END] AS scaled
FROM u, s
"""


@dataclass(frozen=True)
class SpeciesModel:
    """A fitted classifier with the class name of each label."""

    index: DataFrame
    fitted: LogisticRegressionModel

    @classmethod
    def fit(cls, labelled: DataFrame, index: DataFrame, max_iter: int = 10_000) -> SpeciesModel:
        """Fit a multinomial logistic regression without regularisation, until its
        tolerance is reached; ``max_iter`` only bounds a fit that never ends."""
        estimator = LogisticRegression(family="multinomial", regParam=0.0, maxIter=max_iter)
        return cls(index, estimator.fit(cls.vectors(labelled)))

    @staticmethod
    def vectors(lines: DataFrame) -> DataFrame:
        return VectorAssembler(inputCols=MEASURES, outputCol="features").transform(lines)

    def keep(self, data_dir: str) -> None:
        """Publish the model with its label index as ``species_model``."""
        def write(folder: str) -> None:
            self.index.write.parquet(f"{folder}/index")
            self.fitted.save(f"{folder}/model")

        Published(self.index.sparkSession, data_dir, "species_model").add_version(write)

    @classmethod
    def kept(cls, spark: SparkSession, data_dir: str) -> SpeciesModel | None:
        """The model published last; None if there is none."""
        folders = Published(spark, data_dir, "species_model").parts()
        if folders:
            return cls(spark.read.parquet(f"{folders[-1]}/index"), LogisticRegressionModel.load(f"{folders[-1]}/model"))

    def score(self, lines: DataFrame) -> DataFrame:
        """Add ``prediction`` (a label) and its ``probability`` to lines with the
        four measures."""
        return (self.fitted.transform(self.vectors(lines)).drop("features", "rawPrediction")
                .withColumn("probability", F.get(vector_to_array("probability"), F.col("prediction").cast("int"))))

    def name_species(self, lines: DataFrame) -> DataFrame:
        """Add ``species``, the name of the predicted class."""
        names = self.index.select(F.col("label").alias("prediction"), F.col(LABEL).alias("species"))
        return self.score(lines).join(names, "prediction", "left").drop("prediction")


def species_classifier(spark: SparkSession, data_dir: str, seed: int = 1234,
                       test_share: float = 0.2, max_iter: int = 10_000, write: bool = True) -> DataFrame:
    """Quality of a classifier of the species by the four measures.

    Usable lines are split 80/20 by a seeded draw on the line's identity; the
    model is fitted on the 80% and scored on the held-out 20%.  With ``write``,
    the model is published with its class index (see ``species_line_prediction``),
    and a profile of the measures and their correlation with the label are saved."""
    usable = usable_specimens(spark, data_dir)
    index = species_index(usable)
    part = models.split_part(seed, ["source_file", "line_no", "line"], test_share)
    lines = written(usable.join(index, LABEL).select(*MEASURES, "label", part.alias("part")), "specimens_labelled")
    model = SpeciesModel.fit(lines.filter("part = 'train'"), index, max_iter)
    if write:
        model.keep(data_dir)
        profile = lines.agg(*[F.struct(F.count(c).alias("n"), F.avg(c).alias("mean"),
                                       F.stddev_samp(c).alias("stddev"), F.min(c).alias("min"),
                                       F.max(c).alias("max")).alias(c) for c in MEASURES + ["label"]])
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("s")) for c in MEASURES + ["label"]])
        write_version(profile.select(F.inline(rows)).select("column_name", "s.*"), "specimen_profile")
        write_version(label_correlations(lines), "specimen_label_correlation")
    metrics = models.classification_metrics(model.score(lines.filter("part = 'test'")))
    counts = lines.agg(F.count_if(F.col("part") == "train").alias("n_train"),
                       F.count_if(F.col("part") == "test").alias("n_test"))
    return models.side_by_side(metrics, counts).select(
        "accuracy", "weighted_f1", "weighted_precision", "weighted_recall", "n_train", "n_test")


def species_line_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the species of every line with four readable measures, whether its
    class is known or not, by the model that ``species_classifier`` has kept.

    Nothing is fitted here; if no model was kept for this data folder yet, the
    classifier job runs first."""
    model = SpeciesModel.kept(spark, data_dir)
    if model is None:
        species_classifier(spark, data_dir)
        model = SpeciesModel.kept(spark, data_dir)
    lines = parsed_specimens(spark, data_dir).filter(F.col("n_fields").isin(4, 5)).na.drop(subset=MEASURES)
    return model.name_species(lines.select("source_file", "line_no", *MEASURES)).select(
        "source_file", "line_no", F.col("species").alias("predicted_class"), "probability")
