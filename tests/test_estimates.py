"""Held-out quality of the estimates, and rows that an estimate must not lose."""

from __future__ import annotations

import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from skycatalog import jobs
from skycatalog.plans import analytics, imputation
from skycatalog.session import checkpointed


@pytest.fixture(scope="module")
def features(spark, medium):
    return checkpointed(jobs.imputation_features(spark, medium))


def _held_out(features, column, impute):
    """Median error, in powers of ten, of a fifth of the known values after hiding them."""
    hidden = (F.pmod(F.xxhash64("pl_name"), F.lit(5)) == 0) & (F.col(column) > 0)
    known = features.where(hidden).select("pl_name", F.col(column).alias("truth"))
    rows = features.withColumn(column, F.when(hidden, None).otherwise(F.col(column)))
    found = impute(rows).join(known, "pl_name")
    guess = next(c for c in found.columns if c.endswith("_imputed"))
    return found.select(F.median(F.abs(F.log10(guess) - F.log10("truth")))).first()[0]


def test_estimates_come_close_to_hidden_values(features):
    assert _held_out(features, "planet_mass_earth_masses", imputation.impute_planet_mass) < 0.25
    assert _held_out(features, "planet_radius_earth_radii", imputation.impute_planet_radius) < 0.15
    assert _held_out(features, "equilibrium_temperature_k", imputation.impute_equilibrium_temperature) < 0.10


def test_forests_learn_in_one_partition_per_core(spark, features, monkeypatch):
    partitions, fit = [], RandomForestRegressor.fit

    def noted_fit(forest, rows, params=None):
        partitions.append(rows.rdd.getNumPartitions())
        return fit(forest, rows, params)

    monkeypatch.setattr(RandomForestRegressor, "fit", noted_fit)
    imputation.mass_model(features.repartition(50))
    assert partitions == [spark.sparkContext.defaultParallelism]


def test_any_number_of_methods_can_be_learned(features):
    many = features.withColumn("method_name", F.concat(F.lit("method "), F.pmod(F.xxhash64("pl_name"), F.lit(90)).cast("string")))
    assert imputation.impute_planet_mass(many).count() == imputation.impute_planet_mass(features).count() > 0


def test_a_planet_without_a_usable_axis_gets_a_temperature(features):
    flat = features.withColumn("orbit_semi_major_axis_au", F.when(
        F.col("equilibrium_temperature_k").isNull(), F.lit(0.0).cast("float")).otherwise(F.col("orbit_semi_major_axis_au")))
    due = flat.where(F.col("equilibrium_temperature_k").isNull() & F.col("st_lum").isNotNull()).count()
    found = imputation.impute_equilibrium_temperature(flat)
    assert found.count() == due > 0 and found.where(F.col("temperature_imputed") > 0).count() == due


def test_types_without_any_density_keep_their_row(spark):
    planets = spark.createDataFrame([("terrestrial", 1.0, 1.0), ("Unknown", None, 1.0)],
                                    "planet_type string, planet_radius_earth_radii float, planet_mass_earth_masses float")
    got = {r.planet_type: (r.with_density, r.p50) for r in analytics.approx_density_quantiles(planets).collect()}
    assert got["Unknown"] == (0, None) and got["terrestrial"][0] == 1
