"""Learned models: held-out quality of the fatality risk and shape of the others."""

from __future__ import annotations

import math
import os
import tempfile

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from crashlens.plans import models
from crashlens.schema import PERSON_KEY
from crashlens.sources.tables import CrashTables
from tests.conftest import table


def test_fatality_risk_held_out_quality(spark, data_root):
    t = CrashTables.from_folder(spark, f"{data_root}/sf0.1")
    path = tempfile.mkdtemp(prefix="crashlens-model-") + "/fatality"
    risk = models.person_fatality_risk_scores(t.persons, t.units, t.crashes, model_path=path)
    labels = (t.persons.groupBy(*PERSON_KEY)
              .agg(F.max((F.col("PRSN_INJRY_SEV_ID") == "KILLED").cast("double")).alias("label")))
    same = [risk[c].eqNullSafe(labels[c]) for c in PERSON_KEY]
    scored = risk.join(labels, same).select("risk", "label").cache()
    assert scored.count() == risk.count() == labels.count()
    stats = scored.agg(F.min("risk"), F.max("risk"), F.avg("risk"), F.avg("label"),
                       F.sum("label")).collect()[0]
    assert 0.0 <= stats[0] and stats[1] <= 1.0
    if stats[4] >= 50:
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(scored)
        assert auc >= 0.68
        assert abs(stats[2] - stats[3]) <= 0.25 * stats[3]
    assert os.path.isdir(path)
    PipelineModel.load(f"{path}/even_crashes")
    PipelineModel.load(f"{path}/odd_crashes")


def test_fatality_risk_in_a_session_that_has_observed_rows(spark):
    spark.range(3).observe(Observation(), F.count(F.lit(1)).alias("n")).collect()
    # Made-up persons: every third one is killed.
    persons = table(spark, "persons", [
        (i, 1, 1, "KILLED" if i % 3 == 0 else "NOT INJURED", "DRIVER", "MALE", "NA", "NA", "NA", i)
        for i in range(1, 41)], [*PERSON_KEY, "PRSN_INJRY_SEV_ID", "PRSN_TYPE_ID", "PRSN_GNDR_ID",
                                 "PRSN_HELMET_ID", "PRSN_ALC_RSLT_ID", "DRVR_LIC_CLS_ID", "PRSN_AGE"])
    units = table(spark, "units", [], ["CRASH_ID", "UNIT_NBR", *models.UNIT_FEATURE_COLUMNS])
    crashes = table(spark, "crashes", [], ["CRASH_ID", "RPT_SEQ_NBR", "CRASH_DATE",
                                           "CRASH_SPEED_LIMIT", "WTHR_COND_ID", "LIGHT_COND_ID"])
    found = models.person_fatality_risk_scores(persons, units, crashes).collect()
    assert len(found) == 40 and all(0 < r["risk"] < 1 for r in found)


def test_other_models_shapes(spark, sf001):
    t = CrashTables.from_folder(spark, sf001)
    sev = models.injury_severity_classifier(t.persons, t.units, t.crashes)
    assert sev.columns == ["CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_INJRY_SEV_ID",
                           "predicted_severity", "predicted_probability"]
    labels = {r[0] for r in t.persons.select("PRSN_INJRY_SEV_ID").distinct().collect()}
    assert {r[0] for r in sev.select("predicted_severity").distinct().collect()} <= labels
    assert sev.count() == t.persons.select(*PERSON_KEY).distinct().count()
    reg = models.unit_casualty_regression(t.units, t.persons, t.crashes)
    assert reg.where(F.col("predicted_casualties") < 0).count() == 0
    assert reg.where("predicted_casualties IS NULL").count() == 0
    assert reg.count() == t.units.select("CRASH_ID", "UNIT_NBR").distinct().count()
    clusters = models.crash_location_clusters(t.crashes)
    assert clusters.select("CRASH_ID").distinct().count() == clusters.count()
    assert clusters.count() == t.crashes.select("CRASH_ID").where(
        "CRASH_ID IS NOT NULL").distinct().count()
    assert clusters.where("hotspot IS NOT NULL").select("hotspot").distinct().count() == 25


def test_severity_model_beats_class_prior_on_held_out_crashes(spark, data_root):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    t = CrashTables.from_folder(spark, f"{data_root}/sf0.1")
    feats = models.person_features(t.persons, t.units, t.crashes).where(
        F.col("PRSN_INJRY_SEV_ID").isNotNull()).cache()
    model = models.fit_severity_model(feats.where(models.in_even_crash()))
    test = model.transform(feats.where(~models.in_even_crash()))
    loss = MulticlassClassificationEvaluator(metricName="logLoss").evaluate(test)
    train = feats.where(models.in_even_crash())
    n = train.count()
    prior = {r[0]: r[1] / n for r in train.groupBy("PRSN_INJRY_SEV_ID").count().collect()}
    held = test.groupBy("PRSN_INJRY_SEV_ID").count().collect()
    m = sum(r[1] for r in held)
    prior_loss = -sum(r[1] * math.log(prior.get(r[0], 1e-15)) for r in held) / m
    assert loss < prior_loss


def test_severity_classes_are_recalled_beyond_the_commonest(spark, data_root):
    t = CrashTables.from_folder(spark, f"{data_root}/sf0.1")
    found = models.injury_severity_classifier(t.persons, t.units, t.crashes)
    recalls = [r[1] for r in found.where("PRSN_INJRY_SEV_ID IS NOT NULL").groupBy(
        "PRSN_INJRY_SEV_ID").agg(F.avg((F.col("PRSN_INJRY_SEV_ID") == F.col(
            "predicted_severity")).cast("double"))).collect()]
    # Always answering with one class recalls that class alone.
    assert sum(recalls) / len(recalls) > 1.2 / len(recalls)


def test_casualty_model_beats_constant_rate_on_held_out_units(spark, data_root):
    t = CrashTables.from_folder(spark, f"{data_root}/sf0.1")
    feats = models.unit_features(t.units, t.persons, t.crashes).cache()
    model = models.fit_casualty_model(feats.where(models.in_even_crash()))
    test = model.transform(feats.where(~models.in_even_crash() & F.col("casualties").isNotNull()))
    mean = feats.where(models.in_even_crash()).agg(F.avg("casualties")).first()[0]

    def deviance(pred):
        y = F.col("casualties").cast("double")
        term = F.when(y > 0, y * F.log(y / pred)).otherwise(0.0) - (y - pred)
        return test.agg(F.avg(2 * term)).first()[0]

    assert deviance(F.col("prediction")) < deviance(F.lit(mean))


def test_hotspots_assign_each_crash_to_its_nearest_center(spark, sf001):
    t = CrashTables.from_folder(spark, sf001)
    rows = models.crash_location_clusters(t.crashes).where("hotspot IS NOT NULL").collect()
    centers = {r["hotspot"]: (r["hotspot_latitude"], r["hotspot_longitude"]) for r in rows}
    assert len(centers) == 25
    for r in rows:
        dist = {h: (r["LATITUDE"] - c[0]) ** 2 + (r["LONGITUDE"] - c[1]) ** 2
                for h, c in centers.items()}
        assert dist[r["hotspot"]] <= min(dist.values()) + 1e-9


def test_casualty_model_settles_and_encodes_its_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(rows):
        for row in rows:
            read.add(1)
            yield row

    # Made-up units with three values in each category.
    rows = [(*(str((i * 7 + i // (k + 2)) % 3) for k in range(len(models.UNIT_CATEGORIES))),
             1 if i % 5 == 0 else 0) for i in range(300)]
    schema = ", ".join(f"{c} string" for c in models.UNIT_CATEGORIES) + ", casualties int"
    feats = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).mapPartitions(counted),
                                  schema)
    model = models.fit_casualty_model(feats)
    assert read.value <= 4 * len(rows)
    assert model.stages[-1].summary.numIterations < 50
    unseen = spark.createDataFrame([("new",) * len(models.UNIT_CATEGORIES)],
                                   list(models.UNIT_CATEGORIES))
    assert model.transform(unseen).first()["prediction"] > 0
