"""Astronomy column functions: density, distance, spectral class, habitable zones, ESI.

The stored tables keep 32-bit floats, and the catalog's own definitions compute in
32-bit: constants, intermediate values and results are floats.  Each function
below casts where the definition assigns, so that inclusive bounds compare exactly
as stored.  Division of floats is done in double and rounded once to float, which
gives the correctly rounded float quotient.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOAT = T.FloatType()
DOUBLE = T.DoubleType()

EARTH_RADIUS_M = 6371000.0
EARTH_MASS_KG = 5.972e24
PARSEC_TO_LIGHT_YEARS = 3.26156

# Spectral classes by minimum effective temperature in kelvin, hottest first.
SPECTRAL_CLASSES = (("O", 30000), ("B", 10000), ("A", 7500), ("F", 6000),
                    ("G", 5200), ("K", 3700), ("M", 2400))
COOLER_THAN_M = "Cooler than M"

# Effective stellar flux limits of the habitable zone (inner and outer edges).
HZ_FLUX = {
    "hz_conservative_inner_au": 1.1,
    "hz_conservative_outer_au": 0.53,
    "hz_optimistic_inner_au": 1.78,
    "hz_optimistic_outer_au": 0.4,
}

# Earth Similarity Index: (Earth value, weight) per input.
ESI_RADIUS_WEIGHT = 0.57
ESI_DENSITY_WEIGHT = 1.07
ESI_VELOCITY_WEIGHT = 0.70
ESI_TEMPERATURE_WEIGHT = 5.58
DEFAULT_EARTH_TEMPERATURE_K = 255.0


def f32(c: Column | float) -> Column:
    """Round to a 32-bit float."""
    return (c if isinstance(c, Column) else F.lit(c)).cast(FLOAT)


def planet_density(radius_earth: Column, mass_earth: Column) -> Column:
    """Bulk density in kg/m^3 (float); NULL when either input is NULL, zero or negative."""
    r, m = f32(radius_earth), f32(mass_earth)
    radius_m = r * f32(EARTH_RADIUS_M)
    mass_kg = m * f32(EARTH_MASS_KG)
    volume = f32(F.lit(4.0 / 3.0) * F.lit(math.pi) * F.pow(radius_m, 3))
    density = f32(F.try_divide(mass_kg.cast(DOUBLE), volume.cast(DOUBLE)))
    return F.when((r > 0) & (m > 0), density)


def parsec_to_ly(distance_pc: Column) -> Column:
    """Distance in light years (float); NULL stays NULL."""
    return f32(distance_pc) * f32(PARSEC_TO_LIGHT_YEARS)


def spectral_class(teff: Column) -> Column:
    """Approximate spectral class from effective temperature; 'Unknown' for NULL."""
    t = f32(teff)
    expr = F.when(t.isNull(), F.lit("Unknown"))
    for label, minimum in SPECTRAL_CLASSES:
        expr = expr.when(t >= minimum, F.lit(label))
    return expr.otherwise(F.lit(COOLER_THAN_M))


def linear_luminosity(log_lum: Column) -> Column:
    """10^log_lum as a float."""
    return f32(F.pow(F.lit(10.0), f32(log_lum)))


def hz_distance(lum: Column, seff: float) -> Column:
    """sqrt(L) / S as a float; NULL when L is NULL or negative (S is a positive constant)."""
    s = f32(seff)
    return F.when(lum.isNotNull() & (lum >= 0), f32(F.sqrt(lum.cast(DOUBLE)) / s.cast(DOUBLE)))


def hz_bound(log_lum: Column, bound: str) -> Column:
    """One habitable-zone bound in AU computed from log10 luminosity, as defined (sqrt(L)/S)."""
    return F.when(log_lum.isNotNull(), hz_distance(linear_luminosity(log_lum), HZ_FLUX[bound]))


def hz_bounds(log_lum: Column) -> dict[str, Column]:
    """All four calculated bounds, keyed by bound column name."""
    return {name: hz_bound(log_lum, name) for name in HZ_FLUX}


def hz_status_catalog(axis: Column, con_inner: Column, con_outer: Column,
                      opt_inner: Column, opt_outer: Column) -> Column:
    """Status against stored bounds: Unknown / Conservative / Optimistic / Outside."""
    a = f32(axis)
    ci, co, oi, oo = f32(con_inner), f32(con_outer), f32(opt_inner), f32(opt_outer)
    return (F.when(a.isNull() | ci.isNull(), F.lit("Unknown"))
            .when(a.between(ci, co), F.lit("Conservative"))
            .when(a.between(oi, oo), F.lit("Optimistic"))
            .otherwise(F.lit("Outside")))


def hz_status_calculated(axis: Column, log_lum: Column) -> Column:
    """Status against bounds calculated from the star's log luminosity."""
    a = f32(axis)
    b = hz_bounds(f32(log_lum))
    ci, co = b["hz_conservative_inner_au"], b["hz_conservative_outer_au"]
    oi, oo = b["hz_optimistic_inner_au"], b["hz_optimistic_outer_au"]
    return (F.when(a.isNull() | log_lum.isNull(), F.lit("Unknown (Input Missing)"))
            .when(ci.isNull(), F.lit("Unknown (HZ Calc Failed)"))
            .when(a.between(ci, co), F.lit("Conservative"))
            .when(a.between(oi, oo), F.lit("Optimistic"))
            .otherwise(F.lit("Outside")))


def _positive(*cols: Column) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & c.isNotNull() & (c > 0)
    return cond


def relative_density(mass_earth: Column, radius_earth: Column) -> Column:
    """M / R^3 in Earth units (double); NULL unless both are positive."""
    m, r = mass_earth.cast(DOUBLE), radius_earth.cast(DOUBLE)
    return F.when(_positive(m, r), m / F.pow(r, 3))


def escape_velocity(mass_earth: Column, radius_earth: Column) -> Column:
    """sqrt(M / R) in Earth units (double); NULL unless both are positive."""
    m, r = mass_earth.cast(DOUBLE), radius_earth.cast(DOUBLE)
    return F.when(_positive(m, r), F.sqrt(m / r))


def _similarity(x: Column, earth: float, weight: float) -> Column:
    return F.pow(F.lit(1.0) - F.abs((x - F.lit(earth)) / (x + F.lit(earth))), F.lit(weight))


def esi_score(radius_earth: Column, mass_earth: Column, temperature_k: Column,
              earth_temp: float = DEFAULT_EARTH_TEMPERATURE_K) -> Column:
    """Earth Similarity Index from radius, density, escape velocity and temperature (double)."""
    r, m, t = radius_earth.cast(DOUBLE), mass_earth.cast(DOUBLE), temperature_k.cast(DOUBLE)
    product = (_similarity(r, 1.0, ESI_RADIUS_WEIGHT)
               * _similarity(m / F.pow(r, 3), 1.0, ESI_DENSITY_WEIGHT)
               * _similarity(F.sqrt(m / r), 1.0, ESI_VELOCITY_WEIGHT)
               * _similarity(t, float(earth_temp), ESI_TEMPERATURE_WEIGHT))
    return F.when(_positive(r, m, t), F.pow(product, F.lit(0.25)))
