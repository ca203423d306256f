"""Complete planets: an estimate with a 90% range for every missing radius, mass and temperature.

Each quantity has two models, tried in this order: one that needs its closest relative (mass and
radius of each other; orbit and luminosity for the temperature) and one for planets without it.
Three quarters of the known planets train a model.  The errors on the last quarter, taken per
size of the estimate, give the range (split conformal prediction).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skycatalog.functions import astro
from skycatalog.plans import imputation
from skycatalog.schemas import PAGE_KEYWORD_LABELS, UNKNOWN

STORED = {"radius": "planet_radius_earth_radii", "mass": "planet_mass_earth_masses",
          "temperature": "equilibrium_temperature_k"}
LOGS = {"radius": "f_log_radius", "mass": "f_log_mass", "temperature": "f_log_temp"}
CONTEXT = ["f_log_axis", "f_log_period", "f_log_insol", "f_ecc", "f_teff", "f_lum", "f_year"]
# What the first model of each quantity needs to know.
RELATIVES = {"radius": ["f_log_mass"], "mass": ["f_log_radius"], "temperature": ["f_lum", "f_log_axis"]}
# Without any planet to learn from, an estimate is Earth's value, with a factor of ten either way.
EARTH = {"radius": 1.0, "mass": 1.0, "temperature": astro.DEFAULT_EARTH_TEMPERATURE_K}
NO_MODEL_RANGE = 1.0
STEP = {"radius": 0.25, "mass": 0.5, "temperature": 0.1}  # width of a size class, in powers of ten
MIN_CLASS = 20  # known planets a size class needs for a range of its own
RANGE = (0.05, 0.95)
DRAWS = 40  # values drawn for each unknown quantity of a planet


def estimates(features: DataFrame) -> DataFrame:
    """pl_name, parameter, value, lower, upper for each quantity that is not stored as a positive number."""
    return estimated_quantiles(features, RANGE).select(
        "pl_name", "parameter", "value", F.col("quantiles")[0].alias("lower"), F.col("quantiles")[1].alias("upper"))


def estimated_quantiles(features: DataFrame, levels: Sequence[float]) -> DataFrame:
    """pl_name, parameter, value and, for each level, the number below which the true value lies that often."""
    rows = imputation.with_model_features(features)
    return reduce(DataFrame.unionByName, [_estimates_of(rows, name, levels) for name in STORED])


def _estimates_of(rows: DataFrame, name: str, levels: Sequence[float]) -> DataFrame:
    log, relatives = LOGS[name], RELATIVES[name]
    related = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in relatives])
    due, known = rows.where(F.col(log).isNull()), rows.where(F.col(log).isNotNull())
    parts = [_with_quantiles(known.where(related), due.where(related), name, relatives, levels),
             _with_quantiles(known, due.where(~related), name, [], levels)]
    factors = F.transform("errors", lambda error: F.pow(F.lit(10.0), error))
    return (parts[0].unionByName(parts[1])
            .select("pl_name", F.lit(name).alias("parameter"), F.pow(F.lit(10.0), F.col("value")).alias("value"), factors.alias("factors"))
            .select("pl_name", "parameter", "value", F.transform("factors", lambda f: f * F.col("value")).alias("quantiles")))


def _with_quantiles(known: DataFrame, due: DataFrame, name: str, relatives: list[str], levels: Sequence[float]) -> DataFrame:
    """pl_name with value, as a power of ten, and the error at each level."""
    no_model = [NO_MODEL_RANGE * (level - 0.5) / (RANGE[1] - 0.5) for level in levels]
    constant = lambda errors: F.array(*[F.lit(float(e)) for e in errors])
    held_out = F.pmod(F.xxhash64("pl_name"), F.lit(4)) == 0
    train = known.where(~held_out)
    if train.isEmpty():
        value = F.log10(F.lit(EARTH[name]))
        return due.select("pl_name", value.alias("value"), constant(no_model).alias("errors"))
    model, inputs = _fit(train, name, relatives)
    size = F.round(F.col("prediction") / STEP[name]).alias("size")
    errors = imputation.predict(model, known.where(held_out), inputs).select(
        size, (F.col(LOGS[name]) - F.col("prediction")).alias("error"))
    ends = F.percentile_approx("error", list(levels), 10_000)
    by_size = errors.groupBy("size").agg(ends.alias("own"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_CLASS)
    overall = errors.agg(ends.alias("ends")).first().ends or no_model
    found = imputation.predict(model, due, inputs).select("pl_name", F.col("prediction").alias("value"), size)
    return found.join(by_size, "size", "left").select("pl_name", "value", F.coalesce("own", constant(overall)).alias("errors"))


def _fit(train: DataFrame, name: str, relatives: list[str]) -> tuple[PipelineModel, list[str]]:
    if name == "temperature" and relatives:  # radiative balance is a line in powers of ten
        return imputation.temperature_model(train), relatives
    inputs = relatives + [c for c in CONTEXT if c not in relatives]
    return imputation.fit_forest_regressor(train, inputs, LOGS[name], trees=40), inputs


def complete_habitability(features: DataFrame) -> DataFrame:
    """Every planet with a positive radius, mass and temperature, which of them are estimates, and its ESI."""
    return with_estimates(features, estimates(features))


def with_estimates(features: DataFrame, found: DataFrame) -> DataFrame:
    """The stored values where positive, and the estimates `found` in place of the others."""
    found = found.groupBy("pl_name").agg(*[
        F.max(F.when(F.col("parameter") == name, F.col("value"))).alias(f"_{name}") for name in STORED])
    joined = features.select("pl_name", *STORED.values()).join(found, "pl_name", "left")
    stored = {name: F.when(F.col(c) > 0, F.col(c).cast("double")) for name, c in STORED.items()}
    full = joined.select("pl_name", *[F.coalesce(c, F.col(f"_{name}")).alias(name) for name, c in stored.items()],
                         *[c.isNull().alias(f"{name}_imputed") for name, c in stored.items()])
    return full.withColumn("esi_completed", astro.esi_score(F.col("radius"), F.col("mass"), F.col("temperature")))


def imputation_intervals(features: DataFrame) -> DataFrame:
    """The 90% range of each estimated radius, mass and temperature."""
    return estimates(features).select("pl_name", "parameter", "lower", "upper")


def esi_intervals(features: DataFrame) -> DataFrame:
    """The 90% range of each planet's Earth Similarity Index, and how many of its three inputs are missing.

    DRAWS values stand for each unknown quantity, evenly spread over what its estimate leaves open, and
    the index is computed from each draw.  A planet larger than expected is heavier than expected too, so
    unknown radius and mass are drawn from the same level, and the temperature from another one.  With all
    inputs stored, both ends are the index itself.
    """
    levels = [(i + 0.5) / DRAWS for i in range(DRAWS)]
    drawn = estimated_quantiles(features, levels).groupBy("pl_name").agg(*[
        F.max(F.when(F.col("parameter") == name, F.col("quantiles"))).alias(f"_{name}") for name in STORED])
    joined = features.select("pl_name", "esi_computed", *STORED.values()).join(drawn, "pl_name", "left")
    unknown = {name: ~F.coalesce(F.col(c) > 0, F.lit(False)) for name, c in STORED.items()}

    def draw(i: Column) -> Column:
        at = {"radius": i, "mass": i, "temperature": (i * 17 + 5) % DRAWS}
        return astro.esi_score(*[F.when(unknown[name], F.get(f"_{name}", at[name])).otherwise(F.col(c).cast("double"))
                                 for name, c in STORED.items()])

    scores = F.sort_array(F.transform(F.sequence(F.lit(0), F.lit(DRAWS - 1)), draw))
    cut = round(RANGE[0] * DRAWS)  # draws beyond either end
    ends = {"lower": (F.get("_scores", F.lit(cut - 1)) + F.get("_scores", F.lit(cut))) / 2,
            "upper": (F.get("_scores", F.lit(DRAWS - cut - 1)) + F.get("_scores", F.lit(DRAWS - cut))) / 2}
    missing = sum((u.cast("int") for u in unknown.values()), F.lit(0))
    return (joined.withColumn("inputs_missing", missing).withColumn("_scores", F.when(missing > 0, scores))
            .select("pl_name", *[F.when(F.col("inputs_missing") == 0, F.col("esi_computed"))
                                 .otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), end))).alias(name)
                                 for name, end in ends.items()], "inputs_missing"))


def predict_planet_types(features: DataFrame) -> DataFrame:
    """predicted_type for planets of unknown type with a positive radius or mass (features with planet_type)."""
    inputs = ["f_log_radius", "f_log_mass", "f_log_temp", *CONTEXT]
    filled = imputation.with_filled_inputs(imputation.with_model_features(features), inputs)
    train = filled.where(F.col("planet_type").isin(*PAGE_KEYWORD_LABELS))
    due = filled.where((F.col("planet_type") == UNKNOWN)
                       & (F.col("f_log_radius").isNotNull() | F.col("f_log_mass").isNotNull()))
    labels = StringIndexer(inputCol="planet_type", outputCol="label").fit(train)
    if len(labels.labels) < 2:  # one known type, or none: nothing to tell apart
        return due.select("pl_name", F.lit((labels.labels or PAGE_KEYWORD_LABELS)[0]).alias("predicted_type"))
    assembler = VectorAssembler(inputCols=[f"{c}_filled" for c in inputs], outputCol="features")
    forest = RandomForestClassifier(numTrees=60, maxDepth=8, seed=imputation.SEED, featureSubsetStrategy="0.6",
                                    cacheNodeIds=True)
    model = forest.fit(assembler.transform(labels.transform(imputation.for_forest(train))))
    back = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels.labels)
    return back.transform(model.transform(assembler.transform(due))).select("pl_name", "predicted_type")
