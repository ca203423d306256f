"""Small raw source tables built in the tests (all names and values are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from skycatalog.sources.tables import Sources

CATALOG_SCHEMA = ("row_no long, hostname string, pl_name string, disc_year int, pl_orbper double, "
                  "pl_orbsmax double, pl_rade double, pl_masse double, pl_orbeccen double, pl_eqt double, "
                  "pl_insol double, rowupdate timestamp")
SUPPLEMENT_COLUMNS = ["P_NAME", "P_STATUS", "P_MASS", "P_RADIUS", "P_DETECTION", "P_DISCOVERY_FACILITY", "P_ESI",
                      "S_TYPE", "S_CONSTELLATION_ENG", "S_DISTANCE", "S_HZ_CON_MIN", "S_HZ_CON_MAX",
                      "S_HZ_OPT_MIN", "S_HZ_OPT_MAX"]
SUPPLEMENT_SCHEMA = "row_no long, " + ", ".join(f"{c} string" for c in SUPPLEMENT_COLUMNS)
STELLAR_SCHEMA = ("hostname string, sy_name string, st_teff double, st_lum double, st_age double, "
                  "st_met double, st_refname string")
CACHE_SCHEMA = "row_no long, pl_name string, planet_type string"
PAGES_SCHEMA = "url string, status int, html string, fetched_at timestamp"
EDITS_SCHEMA = ("edit_id long, edited_at timestamp, target string, op string, name string, new_name string, "
                "reason string")
T0 = dt.datetime(2020, 1, 1)
BASE = "https://catalog.example/exoplanet-catalog/"


def planet(row_no, host, name, axis=1.0, radius=1.0, mass=1.0, temp=255.0, year=2020, updated=T0):
    return (row_no, host, name, year, 10.0, axis, radius, mass, 0.1, temp, 1.0, updated)


def supp(row_no, name, method="Transit", facility="Scope", esi="0.5", distance="10", con=("0.5", "1.5"),
         opt=("0.4", "2.0"), constellation="Lyra"):
    return (row_no, name, "3", "", "", method, facility, esi, "G", constellation, distance, con[0], con[1],
            opt[0], opt[1])


def star(host, system, teff=5800.0, lum=0.0):
    return (host, system, teff, lum, 4.5, 0.0, "ref")


def page(name, text, status=200, at=T0):
    url = BASE + name.lower().replace(" ", "-") + "/"
    html = None if status >= 500 else f'<div class="custom-field"><span>{text}</span></div>'
    return (url, status, html, at)


def sources(spark: SparkSession, catalog, supplement=(), stellar=(), cache=(), pages=(), edits=()) -> Sources:
    return Sources(
        planet_catalog=spark.createDataFrame(list(catalog), CATALOG_SCHEMA),
        stellar_hosts=spark.createDataFrame(list(stellar), STELLAR_SCHEMA),
        habitability_supplement=spark.createDataFrame(list(supplement), SUPPLEMENT_SCHEMA),
        type_cache=spark.createDataFrame(list(cache), CACHE_SCHEMA),
        planet_pages=spark.createDataFrame(list(pages), PAGES_SCHEMA),
        catalog_edits=spark.createDataFrame(list(edits), EDITS_SCHEMA),
    )
