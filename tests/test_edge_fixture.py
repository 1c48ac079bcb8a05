"""Golden values on a 12-row file that sits on every edge of the rules and bands.

All rows are made up for the test: rule bounds, band edges, missing values, junk and
fractional flags, an unknown level and gender, copies equal only after clipping and a
repeated id.
"""

import os

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import quality
from cohortlens.operators.prepare import prepare
from cohortlens.plans import category_views as cv
from cohortlens.plans import exam_views as ev
from cohortlens.sources.csv_files import read_csv

EDGE_CSV = """id,age,gender,height,weight,ap_hi,ap_lo,cholesterol,gluc,smoke,alco,active,cardio,bp_category_encoded
1,10949,1,120,30,80,40,1,1,0,0,1,0,Normal
2,10950,2,220,200,250,150,2,1,1,0,1,1,Elevated
3,14600,1,119,29.9,79,39,1,2,0,0,0,1," Stage 1 "
4,18250,2,221,200.1,251,151,2,2,2,-1,1,1,Hypertension Stage 2
5,18615,1,165,70,90,100,1,3,x,0,1,0.5,normal
6,21900,1,NA,,120,,4,1,0,0,1,1,
7,43800,2,170,80,120,80,1,1,0,1,1,1,Crisis
8,,1,160,60,120,120,1,1,0,0,1,0,Unknown
9,20000,3,175,75,130,85,2,1,1,0,0,1,Elevated
10,19000,1,160,65,120,80,1,1,0,0,1,,Normal
10,19000,1,160,65,120,80,1,1,0,0,5,,Normal
2,20000,2,180,90,140,90,2,1,0,0,1,0,Hypertension Stage 1
"""


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("edge")
    with open(os.path.join(folder, "exams.csv"), "w", encoding="utf-8") as f:
        f.write(EDGE_CSV)
    return prepare(read_csv(spark, str(folder)))


def _rows(df, *cols):
    return {tuple(r[c] for c in cols[:-1]): r[cols[-1]] for r in df.collect()}


def test_shape(edge):
    assert quality.shape(edge).first().asDict() == {"n_rows": 12, "n_cols": 18}


def test_missing_counts(edge):
    got = _rows(quality.missing_counts(edge), "column_name", "n_missing")
    expected = {c: 0 for c in edge.columns}
    expected.update({"cardio": 2, "age": 1, "height": 1, "weight": 1, "ap_lo": 1, "smoke": 1,
                     "bp_category_encoded": 1, "age_years": 1, "gender_label": 1,
                     "chol_label": 1})
    assert {k[0]: v for k, v in got.items()} == expected


def test_duplicates(edge):
    assert quality.duplicate_rows(edge).first()[0] == 1
    assert quality.duplicate_keys(edge, ["id"]).first()[0] == 2
    assert quality.duplicate_keys(edge.drop("id"), ["id"]).first()[0] is None


def test_rules(edge):
    got = {r["rule"]: r["n_violations"] for r in quality.rule_violations(edge).collect()}
    assert got == {"ap_hi < ap_lo": 1, "ap_hi fora [80, 250]": 2, "ap_lo fora [40, 150]": 2,
                   "height fora [120, 220] cm": 2, "weight fora [30, 200] kg": 2}
    missing = quality.rule_violations(edge.drop("ap_lo")).collect()
    assert [r["status"] for r in missing] == ["missing_column"] * 3 + ["ok"] * 2


def test_status_breakdown(edge):
    got = {(r["status"], r["gender_label"]): (r["n"], round(r["share"], 4))
           for r in ev.status_breakdown_view(edge, "cardio").collect()}
    assert got == {(1, "Feminino"): (2, 0.4), (1, "Masculino"): (3, 0.6),
                   (0, "Feminino"): (3, 0.75), (0, "Masculino"): (1, 0.25)}


def test_cholesterol_distribution(edge):
    got = {(r["category"], r["gender_label"]): r["n"]
           for r in ev.level_distribution_view(edge, "chol_label").collect()}
    assert got == {("Normal", "Feminino"): 6, ("Normal", "Masculino"): 1,
                   ("Acima do normal", "Feminino"): 0, ("Acima do normal", "Masculino"): 3,
                   ("Muito acima do normal", "Feminino"): 0,
                   ("Muito acima do normal", "Masculino"): 0}


def test_options(edge):
    chol = cv.category_options_view(edge, "chol").orderBy("position").collect()
    assert [(r["value"], r["is_default"]) for r in chol] == [("Normal", True),
                                                             ("Acima do normal", False)]
    bp = cv.category_options_view(edge, "bp_text").orderBy("position").collect()
    assert [r["value"] for r in bp] == ["Normal", "normal", "Elevated", "Hypertension Stage 1",
                                        "Stage 1", "Hypertension Stage 2", "Crisis", "Unknown"]


RATES = {  # band: (cardio F, cardio M, chol Normal F, chol Normal M) as n_match/n_total
    "<30": ("0/1", "0/0", "1/1", "0/0"),
    "30–39": ("0/0", "1/1", "0/0", "0/1"),
    "40–49": ("1/1", "0/0", "1/1", "0/0"),
    "50–59": ("0/1", "1/2", "3/3", "0/2"),
    "60–69": ("1/1", "0/0", "0/0", "0/0"),
    "70+": ("0/0", "0/0", "0/0", "0/0"),
}


def _fractions(df):
    return {(r["age_band"], r["gender_label"]): f"{r['n_match']}/{r['n_total']}"
            for r in df.collect()}


def test_status_rate_by_age(edge):
    got = _fractions(ev.status_rate_by_age_view(edge, "cardio", 1))
    assert got == {(b, g): v[i] for b, v in RATES.items()
                   for i, g in enumerate(["Feminino", "Masculino"])}


def test_category_rate_by_age(edge):
    got = _fractions(cv.category_rate_by_age_view(edge, "chol"))
    assert got == {(b, g): v[2 + i] for b, v in RATES.items()
                   for i, g in enumerate(["Feminino", "Masculino"])}


def test_single_gender_keeps_grids(edge):
    women = edge.where(F.col("gender") == 1)
    assert ev.status_breakdown_view(women, "cardio").count() == 4
    assert ev.status_rate_by_age_view(women).count() == 6
    assert cv.category_rate_by_age_view(women, "chol").count() == 6


def test_no_rows(edge):
    empty = edge.where(F.lit(False))
    assert quality.duplicate_rows(empty).first()[0] == 0
    assert [r["n_violations"] for r in quality.rule_violations(empty).collect()] == [0] * 5
    breakdown = ev.status_breakdown_view(empty, "cardio").collect()
    assert len(breakdown) == 4 and all(r["n"] == 0 for r in breakdown)
    assert ev.status_rate_by_age_view(empty).count() == 0


def test_padded_label_is_same_category(spark, edge):
    padded = edge.withColumn("bp_category_encoded",
                             F.when(F.col("id") == 1, F.lit("\tNormal "))
                             .otherwise(F.col("bp_category_encoded")))
    values = [r["value"] for r in cv.category_options_view(padded, "bp_text").collect()]
    assert values.count("Normal") == 1


def test_numeric_codes_order_and_missing(spark, edge):
    codes = edge.withColumn("bp_category_encoded", F.element_at(
        F.array(F.lit(1.0), F.lit(2.0), F.lit(10.0), F.lit(None).cast("double")),
        (F.col("id") % 4 + 1).cast("int")))
    options = cv.category_options_view(codes, "bp_code").orderBy("position").collect()
    assert [r["value"] for r in options] == ["1", "2", "10"]
    assert options[0]["label"] == "Código 1"
    rates = cv.category_rate_by_age_view(codes, "bp_code").collect()
    known = codes.where(F.col("bp_category_encoded").isNotNull()
                        & F.col("gender_label").isNotNull()
                        & (F.col("age_years") >= 0) & (F.col("age_years") < 120)).count()
    assert sum(r["n_total"] for r in rates) == known


def test_prepare_names_an_absent_level_column(spark, tmp_path):
    folder = tmp_path / "no_chol"
    folder.mkdir()
    header, *rows = EDGE_CSV.strip().split("\n")
    drop = header.split(",").index("cholesterol")
    with open(folder / "exams.csv", "w", encoding="utf-8") as f:
        for line in [header, *rows[:2]]:
            fields = line.split(",")
            f.write(",".join(fields[:drop] + fields[drop + 1:]) + "\n")
    with pytest.raises(ValueError, match="cholesterol"):
        prepare(read_csv(spark, str(folder)))
