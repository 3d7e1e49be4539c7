import numpy as np
import pytest

from loomkit.operators.delimited import parse_lines
from loomkit.plans import specimens
from tests.oracle import assert_same

CASES = [
    (specimens.specimen_parse_errors, specimens.SPECIMEN_PARSE_ERRORS_SQL),
    (specimens.specimen_describe, specimens.SPECIMEN_DESCRIBE_SQL),
    (specimens.specimen_feature_correlation, specimens.SPECIMEN_FEATURE_CORRELATION_SQL),
    (specimens.specimen_min_max_scale, specimens.SPECIMEN_MIN_MAX_SCALE_SQL),
    (specimens.specimen_standard_scale, specimens.SPECIMEN_STANDARD_SCALE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), sql, d)


def test_parse_reasons(spark):
    # Made-up measurement lines for the test, most of them faulty.
    rows = [("a", 1, "7.7,2.1,3.9,0.8,kind-a\r"), ("a", 2, "   "), ("a", 3, "sepal_length,b,c,d,class"),
            ("a", 4, "7.7,2.1,3.9,kind-a"), ("a", 5, "7.7,2.1,NA,0.8,kind-a"), ("a", 6, "7.7,2.1,3.9,0.8, "),
            ("a", 7, "7.7,2.1,3.9,0.8,x,extra"), ("a", 8, ".5,+1.,3.9,0.8,KIND-A ")]
    df = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    out = {r.line_no: r for r in parse_lines(df, "line", specimens.MEASURES, ["class"]).collect()}
    assert out[1].reason is None and out[1]["class"] == "kind-a" and out[1].petal_width == 0.8
    assert out[2].blank and out[2].reason is None
    assert out[3].reason == "bad_number"
    assert out[4].reason == "field_count"
    assert out[5].reason == "bad_number"
    assert out[6].reason == "empty_class"
    assert out[7].reason == "field_count"
    assert out[8].reason is None and out[8].sepal_length == 0.5 and out[8]["class"] == "KIND-A"


def test_species_classifier_laws(spark, data_root):
    d = f"{data_root}/sf0.1"
    r = specimens.species_classifier(spark, d).first()
    usable = specimens.usable_specimens(spark, d).count()
    assert r.n_train + r.n_test == usable
    assert abs(r.n_test / usable - 0.2) <= 0.02
    assert r.accuracy >= 0.75 and r.weighted_f1 >= 0.70
    assert np.isclose(r.weighted_recall, r.accuracy)


def test_species_fit_ends_by_its_tolerance(spark, sf_small):
    usable = specimens.usable_specimens(spark, sf_small)
    index = specimens.species_index(usable)
    fitted = specimens.SpeciesModel.fit(usable.join(index, specimens.LABEL), index).fitted
    assert fitted.summary.totalIterations < fitted.getMaxIter()


def test_species_model_names_new_lines(spark):
    # Made-up measurements of two kinds that lie far apart.
    kinds = {"wide": (9.0, 8.0, 1.0, 1.0), "long": (1.0, 2.0, 9.0, 7.0)}
    lines = spark.createDataFrame(
        [(*[m + 0.1 * (i % (k + 2)) for k, m in enumerate(measures)], name)
         for name, measures in kinds.items() for i in range(12 if name == "wide" else 9)],
        ", ".join(f"{m} double" for m in specimens.MEASURES) + ", class string")
    index = specimens.species_index(lines)
    assert {r["class"]: r.label for r in index.collect()} == {"wide": 0.0, "long": 1.0}
    model = specimens.SpeciesModel.fit(lines.join(index, "class"), index)
    new = spark.createDataFrame([(1, 9.1, 8.2, 1.3, 0.9), (2, 1.2, 2.2, 8.8, 7.1)],
                                "line_no int, " + ", ".join(f"{m} double" for m in specimens.MEASURES))
    assert {r.line_no: r.species for r in model.name_species(new).collect()} == {1: "wide", 2: "long"}
