"""Estimating missing planet physics and habitable-zone status with Spark ML.

All models train and predict as distributed Spark ML pipelines over the
imputation feature table:
* mass from radius and context, and radius from mass and context: random
  forests on log-scaled features, predicting the log of the target;
* equilibrium temperature: a linear model in log space on log luminosity and
  log semi-major axis (the radiative-balance law T ~ L^(1/4) / sqrt(a)), with
  its coefficients learned from the catalog;
* the supplement's habitable-zone status: a random-forest classifier on the
  orbit's position relative to the bounds calculated from the star.
Missing feature values are replaced by a sentinel the trees can split on.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexer, TargetEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skycatalog.functions import astro

MISSING = -99.0
HZ_LABELS = ("Conservative", "Optimistic", "Outside")
SEED = 7


def _log10_pos(c: Column) -> Column:
    return F.when(c > 0, F.log10(c.cast("double")))


def _filled(c: Column) -> Column:
    return F.coalesce(c, F.lit(MISSING))


def with_model_features(features: DataFrame) -> DataFrame:
    """Numeric model inputs derived from the imputation feature table."""
    c = F.col
    axis, lum = c("orbit_semi_major_axis_au"), c("st_lum")
    calc = {b: astro.hz_bound(lum, b) for b in astro.HZ_FLUX}
    derived = {
        "f_log_radius": _log10_pos(c("planet_radius_earth_radii")),
        "f_log_mass": _log10_pos(c("planet_mass_earth_masses")),
        "f_log_axis": _log10_pos(axis),
        "f_log_period": _log10_pos(c("orbital_period_days")),
        "f_log_insol": _log10_pos(c("insolation_flux_earth_flux")),
        "f_log_temp": _log10_pos(c("equilibrium_temperature_k")),
        "f_ecc": c("orbit_eccentricity").cast("double"),
        "f_teff": c("st_teff").cast("double"),
        "f_lum": lum.cast("double"),
        "f_year": c("discovery_year").cast("double"),
    }
    for b, v in calc.items():
        derived[f"f_pos_{b}"] = F.when((axis > 0) & (v > 0), F.log10(axis.cast("double") / v.cast("double")))
    out = features
    for name, expr in derived.items():
        out = out.withColumn(name, expr)
    return out.withColumn("f_method", F.coalesce(c("method_name"), F.lit("(none)")))


def _filled_names(inputs: list[str]) -> list[str]:
    return [f"{i}_filled" for i in inputs]


def with_filled_inputs(df: DataFrame, inputs: list[str]) -> DataFrame:
    """Adds `<input>_filled` columns, where a number the trees can split on stands for a missing value."""
    for i in inputs:
        df = df.withColumn(f"{i}_filled", _filled(F.col(i)))
    return df


def for_forest(train: DataFrame) -> DataFrame:
    """The rows in at most one partition per core.

    For every level of its trees a forest shuffles a full set of histograms per partition, however few rows that has.
    """
    return train.coalesce(train.sparkSession.sparkContext.defaultParallelism)


def fit_forest_regressor(train: DataFrame, inputs: list[str], label: str, trees: int = 60,
                         depth: int = 8) -> PipelineModel:
    indexer = StringIndexer(inputCol="f_method", outputCol="f_method_idx", handleInvalid="keep")
    # A method counts by its mean target, a number, so any number of methods fits.
    encoder = TargetEncoder(inputCols=["f_method_idx"], outputCols=["f_method_mean"], labelCol=label,
                            targetType="continuous", smoothing=5.0, handleInvalid="keep")
    # The encoder's column is still marked as categorical; a computed copy is a plain number.
    number = SQLTransformer(statement="SELECT *, f_method_mean + 0D AS f_method_value FROM __THIS__")
    assembler = VectorAssembler(inputCols=_filled_names(inputs) + ["f_method_value"], outputCol="features")
    # One input says most (mass of radius and the reverse), so every split may look at all of them.
    forest = RandomForestRegressor(featuresCol="features", labelCol=label, numTrees=trees, maxDepth=depth,
                                   seed=SEED, maxBins=64, featureSubsetStrategy="all", minInstancesPerNode=5,
                                   cacheNodeIds=True)
    return Pipeline(stages=[indexer, encoder, number, assembler, forest]).fit(for_forest(with_filled_inputs(train, inputs)))


def predict(model: PipelineModel, rows: DataFrame, inputs: list[str]) -> DataFrame:
    return model.transform(with_filled_inputs(rows, inputs))


MASS_INPUTS = ["f_log_radius", "f_log_axis", "f_log_period", "f_log_insol", "f_log_temp", "f_ecc",
               "f_teff", "f_lum", "f_year"]
RADIUS_INPUTS = ["f_log_mass", "f_log_axis", "f_log_period", "f_log_insol", "f_log_temp", "f_ecc",
                 "f_teff", "f_lum", "f_year"]


def _both_positive(df: DataFrame) -> DataFrame:
    return df.where((F.col("planet_radius_earth_radii") > 0) & (F.col("planet_mass_earth_masses") > 0))


def mass_model(features: DataFrame) -> PipelineModel:
    train = _both_positive(with_model_features(features))
    return fit_forest_regressor(train, MASS_INPUTS, "f_log_mass")


def impute_planet_mass(features: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """mass_imputed for planets with NULL mass and positive radius."""
    model = model or mass_model(features)
    todo = with_model_features(features).where(
        F.col("planet_mass_earth_masses").isNull() & (F.col("planet_radius_earth_radii") > 0))
    return predict(model, todo, MASS_INPUTS).select(
        "pl_name", F.pow(F.lit(10.0), F.col("prediction")).alias("mass_imputed"))


def radius_model(features: DataFrame) -> PipelineModel:
    train = _both_positive(with_model_features(features))
    return fit_forest_regressor(train, RADIUS_INPUTS, "f_log_radius")


def impute_planet_radius(features: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """radius_imputed for planets with NULL radius and positive mass."""
    model = model or radius_model(features)
    todo = with_model_features(features).where(
        F.col("planet_radius_earth_radii").isNull() & (F.col("planet_mass_earth_masses") > 0))
    return predict(model, todo, RADIUS_INPUTS).select(
        "pl_name", F.pow(F.lit(10.0), F.col("prediction")).alias("radius_imputed"))


def _temperature_rows(features: DataFrame) -> DataFrame:
    df = with_model_features(features)
    return df.where(F.col("orbit_semi_major_axis_au").isNotNull() & F.col("f_lum").isNotNull())


def temperature_model(features: DataFrame, inputs: tuple[str, ...] = ("f_lum", "f_log_axis")) -> PipelineModel:
    train = _temperature_rows(features).where(F.col("f_log_temp").isNotNull()).dropna(subset=list(inputs))
    assembler = VectorAssembler(inputCols=list(inputs), outputCol="features")
    reg = LinearRegression(featuresCol="features", labelCol="f_log_temp", loss="huber", maxIter=100)
    return Pipeline(stages=[assembler, reg]).fit(train)


def impute_equilibrium_temperature(features: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """temperature_imputed (K) for planets with NULL temperature and known axis and luminosity.

    An axis that is not positive says nothing, so those planets are estimated from luminosity alone.
    """
    model = model or temperature_model(features)
    todo = _temperature_rows(features).where(F.col("equilibrium_temperature_k").isNull())
    placed, loose = todo.where(F.col("f_log_axis").isNotNull()), todo.where(F.col("f_log_axis").isNull())
    scored = model.transform(placed)
    if not loose.isEmpty():
        scored = scored.unionByName(temperature_model(features, ("f_lum",)).transform(loose))
    return scored.select(
        "pl_name", F.pow(F.lit(10.0), F.col("prediction")).alias("temperature_imputed"))


HZ_INPUTS = ["f_log_axis", "f_lum", "f_teff", "f_pos_hz_conservative_inner_au", "f_pos_hz_conservative_outer_au",
             "f_pos_hz_optimistic_inner_au", "f_pos_hz_optimistic_outer_au"]


def _hz_rows(features: DataFrame) -> DataFrame:
    df = with_model_features(features)
    return df.where(F.col("orbit_semi_major_axis_au").isNotNull() & F.col("st_lum").isNotNull())


def hz_status_model(features: DataFrame) -> PipelineModel:
    train = _hz_rows(features).where(F.col("hz_status_from_csv").isin(*HZ_LABELS))
    label = StringIndexer(inputCol="hz_status_from_csv", outputCol="label").fit(train)
    assembler = VectorAssembler(inputCols=_filled_names(HZ_INPUTS), outputCol="features")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=60, maxDepth=8,
                                    seed=SEED, maxBins=64, cacheNodeIds=True)
    back = IndexToString(inputCol="prediction", outputCol="predicted_status", labels=label.labels)
    return Pipeline(stages=[label, assembler, forest, back]).fit(for_forest(with_filled_inputs(train, HZ_INPUTS)))


def predict_hz_status(features: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """predicted_status for planets whose supplement status is Unknown but whose axis and star are known."""
    model = model or hz_status_model(features)
    todo = _hz_rows(features).where(F.col("hz_status_from_csv") == "Unknown")
    scored = model.stages[1].transform(with_filled_inputs(todo, HZ_INPUTS))
    for stage in model.stages[2:]:
        scored = stage.transform(scored)
    return scored.select("pl_name", "predicted_status")
