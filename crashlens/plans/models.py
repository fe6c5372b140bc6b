"""Learned models on crash records, trained and applied with Spark ML.

Features come from person, unit and crash attributes joined on their keys
(the crash in its current version, each unit key reduced to one row), never
from the outcome columns themselves. Categorical attributes are indexed and
one-hot encoded; numbers that act in bands (age, speed limit, model year)
are banded first, so a linear model can pick up "age 70+" or "high speed
limit". Every record gets a score: one model is fitted on even-numbered
crashes and one on odd-numbered ones, and each scores the other half, so no
record is scored by a model that has seen its crash. Fitted pipelines can be
saved for later scoring.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.values import contains
from crashlens.operators.versions import best_versions, latest_versions
from crashlens.plans.reports import KEY
from crashlens.schema import PERSON_KEY
from crashlens.session import fresh_dir, stored

MISSING = "__missing__"


def _band(col: str, width: int, lo: int | None = None, hi: int | None = None) -> Column:
    c = F.col(col)
    valid = c.isNotNull()
    if lo is not None:
        valid = valid & (c >= lo)
    if hi is not None:
        valid = valid & (c <= hi)
    return F.when(valid, (F.floor(c / width) * width).cast("string")).otherwise(F.lit(MISSING))


def _text(col: str) -> Column:
    return F.coalesce(F.col(col).cast("string"), F.lit(MISSING))


def one_unit_per_key(units: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One units row per unit key, chosen deterministically among amended rows."""
    return best_versions(units.select(*KEY, *cols), KEY, [F.col(c) for c in cols])


def crash_context(crashes: DataFrame) -> DataFrame:
    """Current-version crash attributes used as features."""
    cur = latest_versions(crashes, cols=["CRASH_DATE", "CRASH_SPEED_LIMIT", "WTHR_COND_ID",
                                         "LIGHT_COND_ID"])
    return cur.select("CRASH_ID", _band("CRASH_SPEED_LIMIT", 10, lo=0).alias("speed_band"),
                      _text("WTHR_COND_ID").alias("weather"), _text("LIGHT_COND_ID").alias("light"),
                      F.hour("CRASH_DATE").cast("string").alias("hour"))


UNIT_FEATURE_COLUMNS = ("UNIT_DESC_ID", "VEH_BODY_STYL_ID", "VEH_MOD_YEAR", "CONTRIB_FACTR_1_ID")


def unit_context(units: DataFrame) -> DataFrame:
    u = one_unit_per_key(units.where(F.col("CRASH_ID").isNotNull()), UNIT_FEATURE_COLUMNS)
    return u.select(*KEY, _text("UNIT_DESC_ID").alias("unit_kind"),
                    _text("VEH_BODY_STYL_ID").alias("body_style"),
                    F.when(contains("VEH_BODY_STYL_ID", "MOTORCYCLE"), "yes").otherwise("no")
                    .alias("motorcycle"),
                    _band("VEH_MOD_YEAR", 5, lo=1900, hi=2100).alias("model_year_band"),
                    _text("CONTRIB_FACTR_1_ID").alias("factor"))


PERSON_CATEGORIES = ("person_type", "gender", "helmet", "alcohol", "licence_class", "age_band",
                     "unit_kind", "body_style", "motorcycle", "model_year_band", "factor",
                     "speed_band", "weather", "light", "hour")


def person_features(persons: DataFrame, units: DataFrame, crashes: DataFrame) -> DataFrame:
    """Person rows with their categorical features; outcome columns are kept apart."""
    p = persons.select(
        *PERSON_KEY, "PRSN_INJRY_SEV_ID",
        _text("PRSN_TYPE_ID").alias("person_type"), _text("PRSN_GNDR_ID").alias("gender"),
        _text("PRSN_HELMET_ID").alias("helmet"), _text("PRSN_ALC_RSLT_ID").alias("alcohol"),
        _text("DRVR_LIC_CLS_ID").alias("licence_class"),
        _band("PRSN_AGE", 10, lo=1, hi=120).alias("age_band"))
    joined = p.join(unit_context(units), KEY, "left").join(crash_context(crashes), "CRASH_ID",
                                                          "left")
    return joined.fillna(MISSING, subset=list(PERSON_CATEGORIES))


def _encoder(categories: Sequence[str], unseen_column: bool = True) -> list:
    """Stages that turn ``categories`` into one vector of zeros and ones.

    A value that was not seen in training gets a column of its own, which is
    zero in all training rows, or without ``unseen_column`` no column.
    """
    idx = [f"{c}__idx" for c in categories]
    vec = [f"{c}__vec" for c in categories]
    return [StringIndexer(inputCols=list(categories), outputCols=idx, handleInvalid="keep"),
            OneHotEncoder(inputCols=idx, outputCols=vec,
                          handleInvalid="keep" if unseen_column else "error"),
            VectorAssembler(inputCols=vec, outputCol="features")]


def in_even_crash() -> Column:
    """Whether a record belongs to an even-numbered crash; no number counts as odd."""
    return F.coalesce(F.col("CRASH_ID") % 2 == 0, F.lit(False))


def score_halves(features: DataFrame, fit: Callable[[DataFrame], PipelineModel],
                 score: Callable[[PipelineModel, DataFrame], DataFrame],
                 model_path: str | None = None) -> DataFrame:
    """Scores every row with a model fitted on the other half of the crashes.

    The models go to ``even_crashes`` and ``odd_crashes`` below ``model_path``,
    or a new folder, named for the crashes they were fitted on. Existing models
    are not replaced. Rows are scored by the stored models: a model just fitted
    still holds its training summary and with it the session, which tasks can't
    always be sent.
    """
    base = model_path or fresh_dir(features.sparkSession, "models")
    scored = []
    for name, half in (("even", in_even_crash()), ("odd", ~in_even_crash())):
        path = f"{base}/{name}_crashes"
        fit(features.where(half)).save(path)
        scored.append(score(PipelineModel.load(path), features.where(~half)))
    return scored[0].unionByName(scored[1])


def fit_fatality_model(features: DataFrame) -> PipelineModel:
    """Logistic regression of ``KILLED`` on person features."""
    train = features.withColumn(
        "label", F.when(F.col("PRSN_INJRY_SEV_ID") == "KILLED", 1.0).otherwise(0.0))
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=1e-3)
    return Pipeline(stages=_encoder(PERSON_CATEGORIES) + [lr]).fit(train)


def person_fatality_risk_scores(persons: DataFrame, units: DataFrame, crashes: DataFrame,
                                model_path: str | None = None) -> DataFrame:
    """Probability of being killed for each person, without a crash number too.

    Repeated or conflicting rows of one person are averaged to a single risk
    per person key.
    """
    def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
        return model.transform(rows).select(
            *PERSON_KEY, vector_to_array("probability")[1].alias("risk"))

    feats = stored(person_features(persons, units, crashes), "features")
    return (score_halves(feats, fit_fatality_model, score, model_path)
            .groupBy(*PERSON_KEY).agg(F.avg("risk").alias("risk")))


def fit_severity_model(features: DataFrame) -> PipelineModel:
    """Multinomial logistic regression of the recorded severity label on person features."""
    label = StringIndexer(inputCol="PRSN_INJRY_SEV_ID", outputCol="label")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=1e-3,
                            family="multinomial")
    return Pipeline(stages=[label] + _encoder(PERSON_CATEGORIES) + [lr]).fit(
        features.where(F.col("PRSN_INJRY_SEV_ID").isNotNull()))


def injury_severity_classifier(persons: DataFrame, units: DataFrame, crashes: DataFrame,
                               model_path: str | None = None) -> DataFrame:
    """Predicted injury severity class of each person, with or without a recorded one.

    Nearly everybody is uninjured, so the likeliest class alone would never name
    an injury. The predicted class is the one whose probability is highest
    against its share of all persons, which makes rare classes count as much as
    common ones. Returns one row per person key with the recorded label, the
    predicted one and its probability; of conflicting rows the surest counts.
    """
    feats = stored(person_features(persons, units, crashes), "features")
    known = feats.where(F.col("PRSN_INJRY_SEV_ID").isNotNull())
    counts = dict(map(tuple, known.groupBy("PRSN_INJRY_SEV_ID").count().collect()))
    total = sum(counts.values())

    def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
        # The first stage reads the recorded label, which new records lack.
        scored = PipelineModel(model.stages[1:]).transform(rows).withColumn(
            "p", vector_to_array("probability"))
        classes = F.array(*[F.struct(
            (F.col("p")[i] * (total / counts[label])).alias("lift"),
            F.col("p")[i].alias("probability"), F.lit(label).alias("label"))
            for i, label in enumerate(model.stages[0].labels)])
        return scored.select(*PERSON_KEY, "PRSN_INJRY_SEV_ID", F.array_max(classes).alias("best"))

    surest = F.max(F.struct("best", "PRSN_INJRY_SEV_ID")).alias("row")
    return score_halves(feats, fit_severity_model, score, model_path).groupBy(*PERSON_KEY).agg(
        surest).select(*PERSON_KEY, "row.PRSN_INJRY_SEV_ID",
                       F.col("row.best.label").alias("predicted_severity"),
                       F.col("row.best.probability").alias("predicted_probability"))


UNIT_CATEGORIES = ("unit_kind", "body_style", "motorcycle", "model_year_band", "factor",
                   "driver_age_band", "driver_gender", "driver_alcohol", "driver_licence",
                   "speed_band", "weather", "light", "hour")


def unit_features(units: DataFrame, persons: DataFrame, crashes: DataFrame) -> DataFrame:
    """One row per unit key with vehicle, driver (person 1) and crash features and its casualties."""
    target = units.groupBy(*KEY).agg(
        F.max(F.col("TOT_INJRY_CNT") + F.col("DEATH_CNT")).alias("casualties"))
    driver = best_versions(
        persons.where(F.col("CRASH_ID").isNotNull() & (F.col("PRSN_NBR") == 1))
        .select(*KEY, "PRSN_AGE", "PRSN_GNDR_ID", "PRSN_ALC_RSLT_ID", "DRVR_LIC_CLS_ID"), KEY,
        [F.col("PRSN_AGE"), F.col("PRSN_GNDR_ID"), F.col("PRSN_ALC_RSLT_ID"),
         F.col("DRVR_LIC_CLS_ID")])
    driver = driver.select(*KEY, _band("PRSN_AGE", 10, lo=1, hi=120).alias("driver_age_band"),
                           _text("PRSN_GNDR_ID").alias("driver_gender"),
                           _text("PRSN_ALC_RSLT_ID").alias("driver_alcohol"),
                           _text("DRVR_LIC_CLS_ID").alias("driver_licence"))
    joined = (target.join(unit_context(units), KEY, "left").join(driver, KEY, "left")
              .join(crash_context(crashes), "CRASH_ID", "left"))
    return joined.fillna(MISSING, subset=list(UNIT_CATEGORIES))


def fit_casualty_model(features: DataFrame) -> PipelineModel:
    """Poisson regression (log link) of casualties per unit on unit features.

    Every iteration of the fit reads all rows, so they are encoded once and kept.
    Columns that are zero throughout would make its equations singular; they are
    then solved only roughly, and the fit does not settle within its iterations.
    """
    train = features.where(F.col("casualties").isNotNull()).withColumn(
        "label", F.col("casualties").cast("double"))
    encoder = Pipeline(stages=_encoder(UNIT_CATEGORIES, unseen_column=False)).fit(train)
    glm = GeneralizedLinearRegression(family="poisson", link="log", maxIter=50, regParam=1e-3,
                                      featuresCol="features", labelCol="label")
    encoded = encoder.transform(train).select("features", "label").persist()
    try:
        return PipelineModel([*encoder.stages, glm.fit(encoded)])
    finally:
        encoded.unpersist()


def unit_casualty_regression(units: DataFrame, persons: DataFrame, crashes: DataFrame,
                             model_path: str | None = None) -> DataFrame:
    """Predicted injuries plus deaths of each unit, with or without a known count.

    A Poisson regression with log link, as counts are small and skewed. Units
    without a crash number are scored as units of which nothing is known.
    """
    def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
        return model.transform(rows).select(
            *KEY, "casualties", F.col("prediction").alias("predicted_casualties"))

    feats = stored(unit_features(units, persons, crashes), "features")
    return score_halves(feats, fit_casualty_model, score, model_path)


def crash_location_clusters(crashes: DataFrame, k: int = 25, seed: int = 7,
                            model_path: str | None = None) -> DataFrame:
    """Crash locations clustered into ``k`` hotspots; each crash gets its hotspot.

    k-means (k-means|| start) over latitude and longitude of each crash's
    current version. Crashes without coordinates have no hotspot.
    """
    every = latest_versions(crashes, cols=["LATITUDE", "LONGITUDE"])
    located = F.coalesce(~F.isnan(F.col("LATITUDE") + F.col("LONGITUDE"))
                         & (F.col("LATITUDE") + F.col("LONGITUDE")).isNotNull(), F.lit(False))
    cur = every.where(located)
    pipe = Pipeline(stages=[VectorAssembler(inputCols=["LATITUDE", "LONGITUDE"], outputCol="xy"),
                            KMeans(k=k, seed=seed, featuresCol="xy", predictionCol="hotspot")])
    model = pipe.fit(cur)
    if model_path:
        model.save(model_path)
    centers = model.stages[-1].clusterCenters()
    lat = F.array(*[F.lit(float(c[0])) for c in centers])
    lon = F.array(*[F.lit(float(c[1])) for c in centers])
    out = model.transform(cur).unionByName(every.where(~located), allowMissingColumns=True)
    return out.select("CRASH_ID", F.col("hotspot").cast("int"), "LATITUDE", "LONGITUDE",
                      F.element_at(lat, F.col("hotspot") + 1).alias("hotspot_latitude"),
                      F.element_at(lon, F.col("hotspot") + 1).alias("hotspot_longitude"))
