"""Analyses over the stored tables: ESI, completeness, habitable zones, discovery statistics.

Planets come with the names of their method and facility, not with ids.
Each function takes the built tables (or the details view) and returns a result
DataFrame.  Grouped results aggregate with map-side partial aggregation; top-k
reports sort only to their limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skycatalog.functions import astro
from skycatalog.operators.relational import top_k
from skycatalog.plans.details import AXIS, with_star_and_system
from skycatalog.schemas import HZ_BOUNDS

DOUBLE = T.DoubleType()
RADIUS, MASS, TEMP = "planet_radius_earth_radii", "planet_mass_earth_masses", "equilibrium_temperature_k"
HZ_STATUS_KNOWN = ("Conservative", "Optimistic", "Outside")


def _esi(earth_temp: float = astro.DEFAULT_EARTH_TEMPERATURE_K):
    return astro.esi_score(F.col(RADIUS), F.col(MASS), F.col(TEMP), earth_temp)


def esi_components(planets: DataFrame) -> DataFrame:
    return planets.select(
        "pl_name",
        astro.relative_density(F.col(MASS), F.col(RADIUS)).alias("relative_density"),
        astro.escape_velocity(F.col(MASS), F.col(RADIUS)).alias("escape_velocity"))


def esi_score(planets: DataFrame, earth_temp: float = astro.DEFAULT_EARTH_TEMPERATURE_K) -> DataFrame:
    return planets.select("pl_name", _esi(earth_temp).alias("esi_computed"))


def missing_flags() -> list:
    return [F.col(RADIUS).isNull().alias("radius_missing"), F.col(MASS).isNull().alias("mass_missing"),
            F.col(TEMP).isNull().alias("temperature_missing")]


def esi_completeness(planets: DataFrame) -> DataFrame:
    return planets.groupBy(*missing_flags()).agg(F.count(F.lit(1)).alias("planets"))


def _missing_rate(c: str):
    return F.avg(F.col(c).isNull().cast(DOUBLE))


def _missing_rates(df: DataFrame, group: str) -> DataFrame:
    rate = _missing_rate
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("planets"), rate(RADIUS).alias("radius_missing_rate"),
        rate(MASS).alias("mass_missing_rate"), rate(TEMP).alias("temperature_missing_rate"))


def method_bias(planets: DataFrame) -> DataFrame:
    return _missing_rates(planets, "method_name")


def completeness_by_facility(planets: DataFrame) -> DataFrame:
    return _missing_rates(planets, "facility_name")


def completeness_cube(planets: DataFrame) -> DataFrame:
    """Missing rates by method, facility and discovery year at all eight levels, from all three down to the total.

    The by_ columns tell a level's own grouping, since a NULL name or year forms a group of its own.
    """
    levels = {"by_method": "method_name", "by_facility": "facility_name", "by_year": "discovery_year"}
    some = F.greatest(*[F.col(c).isNull().cast(DOUBLE) for c in (RADIUS, MASS, TEMP)])
    return planets.cube(*levels.values()).agg(
        *[(F.grouping(c) == 0).alias(by) for by, c in levels.items()], F.count(F.lit(1)).alias("planets"),
        _missing_rate(RADIUS).alias("radius_missing_rate"), _missing_rate(MASS).alias("mass_missing_rate"),
        _missing_rate(TEMP).alias("temperature_missing_rate"), F.avg(some).alias("any_missing_rate"),
    ).select(*levels, *levels.values(), "planets", "radius_missing_rate", "mass_missing_rate", "temperature_missing_rate",
             "any_missing_rate")


def parameter_consistency(planets: DataFrame, stars: DataFrame) -> DataFrame:
    """Stored insolation, temperature and period beside what physics predicts: pl_name, law, stored, expected, ratio.

    Insolation and temperature follow from the star's luminosity and the planet's distance.  By Kepler's third
    law the planets of a star share one period over distance^1.5, taken as the median of at least three.
    """
    def usable(c: Column) -> Column:
        return (c > 0) & (c < float("inf"))

    axis, period = F.col(AXIS).cast(DOUBLE), F.col("orbital_period_days").cast(DOUBLE)
    light = F.pow(F.lit(10.0), F.col("st_lum").cast(DOUBLE))
    kepler = period / F.pow(axis, F.lit(1.5))
    usual = (planets.where(F.col("star_name").isNotNull() & usable(axis) & usable(period)).groupBy("star_name")
             .agg(F.percentile(kepler, F.lit(0.5)).alias("_usual"), F.count(F.lit(1)).alias("_n")).where("_n >= 3"))
    joined = (planets.where(usable(axis)).join(stars.select("star_name", "st_lum"), "star_name", "left")
              .join(usual, "star_name", "left"))
    laws = {"insolation": (F.col("insolation_flux_earth_flux"), light / (axis * axis)),
            "temperature": (F.col(TEMP), 278.3 * F.pow(light, F.lit(0.25)) / F.sqrt(axis)),
            "period": (period, F.pow(axis, F.lit(1.5)) * F.col("_usual"))}
    rows = F.array(*[F.struct(F.lit(law).alias("law"), stored.cast(DOUBLE).alias("stored"), expected.alias("expected"))
                     for law, (stored, expected) in laws.items()])
    return (joined.select("pl_name", F.inline(rows)).where(usable(F.col("stored")) & usable(F.col("expected")))
            .withColumn("ratio", F.col("stored") / F.col("expected")))


def imputation_features(planets: DataFrame, stars: DataFrame, systems: DataFrame) -> DataFrame:
    """Physical, habitable-zone and ESI columns with discovery context and missing flags.

    planet_type is added if the planets carry it.
    """
    joined = with_star_and_system(planets, stars, systems, ["st_teff", "st_lum"], list(HZ_BOUNDS))
    return joined.select(
        "pl_name", "method_name", "facility_name", "discovery_year", RADIUS, MASS, TEMP, AXIS,
        "orbital_period_days", "orbit_eccentricity", "insolation_flux_earth_flux", "st_teff", "st_lum",
        astro.relative_density(F.col(MASS), F.col(RADIUS)).alias("relative_density"),
        astro.escape_velocity(F.col(MASS), F.col(RADIUS)).alias("escape_velocity"),
        "esi", _esi().alias("esi_computed"),
        astro.hz_status_catalog(F.col(AXIS), *[F.col(b) for b in HZ_BOUNDS]).alias("hz_status_from_csv"),
        astro.hz_status_calculated(F.col(AXIS), F.col("st_lum")).alias("hz_status_calculated"),
        *missing_flags(), *[c for c in planets.columns if c == "planet_type"])


def _unknown(c):
    return c.startswith("Unknown")


def hz_status_comparison(details: DataFrame) -> DataFrame:
    a, b = F.col("hz_status_from_csv"), F.col("hz_status_calculated")
    counts = details.groupBy("hz_status_from_csv", "hz_status_calculated").agg(F.count(F.lit(1)).alias("planets"))
    return counts.withColumn("agree", F.when(~(_unknown(a) | _unknown(b)), a == b))


def hz_status_disagreements(details: DataFrame) -> DataFrame:
    a, b = F.col("hz_status_from_csv"), F.col("hz_status_calculated")
    lum = F.col("star_luminosity_logsol")
    return details.where(~_unknown(a) & ~_unknown(b) & (a != b)).select(
        "pl_name", "star_name", AXIS, "hz_status_from_csv", "hz_status_calculated",
        "hz_conservative_inner_au", "hz_conservative_outer_au",
        astro.hz_bound(lum, "hz_conservative_inner_au").alias("calc_conservative_inner_au"),
        astro.hz_bound(lum, "hz_conservative_outer_au").alias("calc_conservative_outer_au"))


def earth_like_top_k(planets: DataFrame, stars: DataFrame, systems: DataFrame, k: int = 10) -> DataFrame:
    """The k planets with the greatest computed ESI (ties by name), with their distance in ly."""
    scored = planets.select("pl_name", "star_name", "planet_type", _esi().alias("esi_computed")).where(
        F.col("esi_computed").isNotNull())
    best = top_k(scored, k, [F.desc("esi_computed"), F.asc("pl_name")])
    placed = with_star_and_system(best, stars, systems, [], ["distance_pc"])
    return placed.select("rank", "pl_name", "esi_computed", "planet_type",
                         astro.parsec_to_ly(F.col("distance_pc")).alias("distance_ly"))


def planets_per_system(planets: DataFrame, stars: DataFrame) -> DataFrame:
    """Stored planets counted on the system their star belongs to."""
    return (planets.select("star_name").join(stars.select("star_name", "system_key"), "star_name")
            .where(F.col("system_key").isNotNull())
            .groupBy("system_key").agg(F.count(F.lit(1)).alias("planets")))


def nearest_systems_top_k(systems: DataFrame, stars: DataFrame, planets: DataFrame, k: int = 10) -> DataFrame:
    near = top_k(systems.where(F.col("distance_pc").isNotNull()).select("system_key", "distance_pc"), k,
                 [F.asc("distance_pc"), F.asc("system_key")])
    counts = planets_per_system(planets, stars)
    return (near.join(counts, "system_key", "left")
            .select("rank", "system_key", "distance_pc", astro.parsec_to_ly(F.col("distance_pc")).alias("distance_ly"),
                    F.coalesce(F.col("planets"), F.lit(0)).cast(T.LongType()).alias("planets")))


def habitable_zone_candidates(details: DataFrame) -> DataFrame:
    return details.where(F.col("hz_status_calculated") == "Conservative").select(
        "pl_name", "star_name", AXIS, "planet_type", "esi", "density_kgm3", "hz_status_from_csv")


def planet_type_by_method(planets: DataFrame) -> DataFrame:
    return planets.groupBy("method_name", "planet_type").agg(F.count(F.lit(1)).alias("planets"))


def spectral_class_distribution(details: DataFrame) -> DataFrame:
    return details.groupBy("star_spectral_class_approx", "planet_type").agg(F.count(F.lit(1)).alias("planets"))


def discovery_timeline(planets: DataFrame) -> DataFrame:
    """Planets per (year, method) with the running total per method over known years."""
    counts = planets.groupBy("discovery_year", "method_name").agg(F.count(F.lit(1)).alias("planets"))
    known = F.col("discovery_year").isNotNull()
    running = Window.partitionBy("method_name").orderBy(F.asc_nulls_first("discovery_year")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cumulative = F.sum(F.when(known, F.col("planets")).otherwise(F.lit(0))).over(running)
    return counts.withColumn("cumulative_planets", F.when(known, cumulative).cast(T.LongType()))


def multi_planet_systems(planets: DataFrame, stars: DataFrame) -> DataFrame:
    groups = (planets.where(F.col("star_name").isNotNull()).groupBy("star_name").agg(
        F.count(F.lit(1)).alias("planets"), F.count(AXIS).alias("planets_with_axis"),
        F.min(AXIS).alias("min_axis_au"), F.max(AXIS).alias("max_axis_au"))
        .where(F.col("planets") >= 2))
    return groups.join(stars.select("star_name", "system_key"), "star_name", "left").select(
        "star_name", "system_key", "planets", "planets_with_axis", "min_axis_au", "max_axis_au")


def _density():
    return astro.planet_density(F.col(RADIUS), F.col(MASS))


def density_stats_by_type(planets: DataFrame) -> DataFrame:
    d = planets.select("planet_type", _density().cast(DOUBLE).alias("d"))
    return d.groupBy("planet_type").agg(
        F.count(F.lit(1)).alias("planets"), F.count("d").alias("with_density"),
        F.avg("d").alias("mean_density"), F.min("d").alias("min_density"), F.max("d").alias("max_density"))


def esi_catalog_vs_computed(planets: DataFrame) -> DataFrame:
    scored = planets.select("pl_name", "esi", _esi().alias("esi_computed"))
    return (scored.where(F.col("esi").isNotNull() & F.col("esi_computed").isNotNull())
            .withColumn("difference", F.col("esi_computed") - F.col("esi").cast(DOUBLE)))


def hz_bounds_comparison(stars: DataFrame, systems: DataFrame) -> DataFrame:
    joined = stars.select("star_name", "system_key", "st_lum").join(
        systems.select("system_key", F.col("hz_conservative_inner_au").alias("csv_inner_au"),
                       F.col("hz_conservative_outer_au").alias("csv_outer_au")), "system_key")
    calc_in = astro.hz_bound(F.col("st_lum"), "hz_conservative_inner_au")
    calc_out = astro.hz_bound(F.col("st_lum"), "hz_conservative_outer_au")
    with_calc = joined.withColumn("calc_inner_au", calc_in).withColumn("calc_outer_au", calc_out)

    def ratio(num, den):
        return F.when(num.isNotNull() & den.isNotNull() & (den != 0), num.cast(DOUBLE) / den.cast(DOUBLE))

    return with_calc.select(
        "star_name", "system_key", "csv_inner_au", "csv_outer_au", "calc_inner_au", "calc_outer_au",
        ratio(F.col("calc_inner_au"), F.col("csv_inner_au")).alias("inner_ratio"),
        ratio(F.col("calc_outer_au"), F.col("csv_outer_au")).alias("outer_ratio"))


def constellation_summary(systems: DataFrame, stars: DataFrame, planets: DataFrame) -> DataFrame:
    per_group = systems.groupBy("constellation_en").agg(
        F.count(F.lit(1)).alias("systems"), F.min("distance_pc").alias("nearest_pc"))
    reached = (planets_per_system(planets, stars)
               .join(systems.select("system_key", "constellation_en"), "system_key")
               .groupBy("constellation_en").agg(F.sum("planets").alias("_planets")))
    joined = per_group.join(reached, per_group["constellation_en"].eqNullSafe(reached["constellation_en"]), "left")
    return joined.select(per_group["constellation_en"], "systems",
                         F.coalesce(F.col("_planets"), F.lit(0)).cast(T.LongType()).alias("planets"),
                         "nearest_pc")


def approx_density_quantiles(planets: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of density per type (rank error about n / accuracy)."""
    d = planets.select("planet_type", _density().cast(DOUBLE).alias("d"))
    q = d.groupBy("planet_type").agg(
        F.count("d").alias("with_density"),
        F.percentile_approx("d", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return q.select("planet_type", "with_density", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75"))


def approx_distinct_stars_per_method(planets: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct host stars per method from mergeable HLL sketches (exact coupon counts for small groups)."""
    return planets.groupBy("method_name").agg(
        F.count(F.lit(1)).alias("planets"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("star_name"), lg_k)).alias("distinct_stars"))
