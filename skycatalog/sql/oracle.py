"""DuckDB statements that state the results of catalog jobs over the raw tables.

Each constant is one query's result, written independently of the Spark code as
plain SQL over the raw tables (planet_catalog, stellar_hosts,
habitability_supplement, type_cache, planet_pages, catalog_edits, type_cache_later
and host_positions registered as views).  They share `STORED_TABLES_SQL`, a WITH clause that rebuilds the five
stored tables.  Page labels use a regular-expression reading of the description
element that holds for the markup of the fetched catalog pages; the Spark job uses
a real HTML tokenizer.
"""

from __future__ import annotations

_NA = ", ".join("'" + t.replace("'", "''") + "'" for t in (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
    "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"))
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Python's white space (str.isspace) in RE2 terms, plus the hyphen.
_KEY = r"[\s\p{Z}\x0b\x1c-\x1f\x85-]+"


def _text(col: str, out: str) -> str:
    return f"CASE WHEN {col} IN ({_NA}) THEN NULL ELSE {col} END AS {out}"


def _num(col: str, out: str) -> str:
    return (f"CASE WHEN {col} NOT IN ({_NA}) AND regexp_full_match({col}, '{_NUMBER}') "
            f"THEN CAST({col} AS DOUBLE) END AS {out}")


def _nonan(col: str, out: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END AS {out}"


def _key(col: str) -> str:
    return f"regexp_replace(lower({col}), '{_KEY}', '', 'g')"


_F = "CAST({} AS FLOAT)"

_MEASURES = ["orbital_period_days", "orbit_semi_major_axis_au", "planet_radius_earth_radii",
             "planet_mass_earth_masses", "orbit_eccentricity", "equilibrium_temperature_k",
             "insolation_flux_earth_flux"]
_HZ = ["hz_conservative_inner_au", "hz_conservative_outer_au", "hz_optimistic_inner_au", "hz_optimistic_outer_au"]
_FLUX = {"hz_conservative_inner_au": 1.1, "hz_conservative_outer_au": 0.53,
         "hz_optimistic_inner_au": 1.78, "hz_optimistic_outer_au": 0.4}
_KEYWORDS = [("neptune-like", "Neptune-like"), ("terrestrial", "terrestrial"), ("gas giant", "gas giant"),
             ("super earth", "super Earth")]


def density_sql(r: str, m: str) -> str:
    """Bulk density in kg/m^3, 32-bit as stored."""
    radius_m = f"CAST(CAST({r} AS FLOAT) * CAST(6371000.0 AS FLOAT) AS FLOAT)"
    mass_kg = f"CAST(CAST({m} AS FLOAT) * CAST(5.972e24 AS FLOAT) AS FLOAT)"
    volume = f"CAST(CAST(4.0 AS DOUBLE) / 3.0 * pi() * pow(CAST({radius_m} AS DOUBLE), 3) AS FLOAT)"
    return f"CASE WHEN {r} > 0 AND {m} > 0 THEN CAST(CAST({mass_kg} AS DOUBLE) / CAST({volume} AS DOUBLE) AS FLOAT) END"


def ly_sql(d: str) -> str:
    return f"CAST(CAST({d} AS FLOAT) * CAST(3.26156 AS FLOAT) AS FLOAT)"


def spectral_sql(t: str) -> str:
    t = f"CAST({t} AS FLOAT)"
    return (f"CASE WHEN {t} IS NULL THEN 'Unknown' WHEN {t} >= 30000 THEN 'O' WHEN {t} >= 10000 THEN 'B' "
            f"WHEN {t} >= 7500 THEN 'A' WHEN {t} >= 6000 THEN 'F' WHEN {t} >= 5200 THEN 'G' "
            f"WHEN {t} >= 3700 THEN 'K' WHEN {t} >= 2400 THEN 'M' ELSE 'Cooler than M' END")


def hz_sql(lum: str, bound: str) -> str:
    linear = f"CAST(pow(10.0, CAST(CAST({lum} AS FLOAT) AS DOUBLE)) AS FLOAT)"
    s = f"CAST(CAST({_FLUX[bound]} AS FLOAT) AS DOUBLE)"
    return (f"CASE WHEN {lum} IS NULL OR {linear} < 0 THEN NULL "
            f"ELSE CAST(sqrt(CAST({linear} AS DOUBLE)) / {s} AS FLOAT) END")


def hz_catalog_sql(a: str, ci: str, co: str, oi: str, oo: str) -> str:
    return (f"CASE WHEN {a} IS NULL OR {ci} IS NULL THEN 'Unknown' WHEN {a} BETWEEN {ci} AND {co} "
            f"THEN 'Conservative' WHEN {a} BETWEEN {oi} AND {oo} THEN 'Optimistic' ELSE 'Outside' END")


def hz_calculated_sql(a: str, lum: str) -> str:
    ci, co = hz_sql(lum, "hz_conservative_inner_au"), hz_sql(lum, "hz_conservative_outer_au")
    oi, oo = hz_sql(lum, "hz_optimistic_inner_au"), hz_sql(lum, "hz_optimistic_outer_au")
    return (f"CASE WHEN {a} IS NULL OR {lum} IS NULL THEN 'Unknown (Input Missing)' "
            f"WHEN {ci} IS NULL THEN 'Unknown (HZ Calc Failed)' "
            f"WHEN {a} BETWEEN {ci} AND {co} THEN 'Conservative' "
            f"WHEN {a} BETWEEN {oi} AND {oo} THEN 'Optimistic' ELSE 'Outside' END")


def _similarity(x: str, earth: str, w: float) -> str:
    return f"pow(1.0 - abs(({x} - {earth}) / ({x} + {earth})), {w})"


def esi_sql(r: str, m: str, t: str, earth_temp: float = 255.0) -> str:
    r, m, t = f"CAST({r} AS DOUBLE)", f"CAST({m} AS DOUBLE)", f"CAST({t} AS DOUBLE)"
    prod = " * ".join([_similarity(r, "1.0", 0.57), _similarity(f"({m} / pow({r}, 3))", "1.0", 1.07),
                       _similarity(f"sqrt({m} / {r})", "1.0", 0.70), _similarity(t, f"{earth_temp}", 5.58)])
    return f"CASE WHEN {r} > 0 AND {m} > 0 AND {t} > 0 THEN pow({prod}, 0.25) END"


_DESCRIPTION = r"""
    CASE WHEN status = 200 AND regexp_matches(body,
           '(?s)<div\b[^>]*\bclass\s*=\s*"([^"]*\s)?custom-field(\s[^"]*)?"[^>]*>.*?<span\b.*?</div>')
    THEN lower(trim(regexp_replace(
           regexp_extract(regexp_extract(body,
             '(?s)<div\b[^>]*\bclass\s*=\s*"([^"]*\s)?custom-field(\s[^"]*)?"[^>]*>(.*?)</div>', 3),
             '(?s)<span\b[^>]*>(.*?)</span>', 1),
           '\s*<[^>]*>\s*', '', 'g')))
    END"""

STORED_TABLES_SQL = f"""
WITH
catalog AS (
  SELECT row_no, hostname AS star_name_api, pl_name, CAST(disc_year AS INTEGER) AS discovery_year,
    {_nonan('pl_orbper', 'orbital_period_days')}, {_nonan('pl_orbsmax', 'orbit_semi_major_axis_au')},
    {_nonan('pl_rade', 'planet_radius_earth_radii')}, {_nonan('pl_masse', 'planet_mass_earth_masses')},
    {_nonan('pl_orbeccen', 'orbit_eccentricity')}, {_nonan('pl_eqt', 'equilibrium_temperature_k')},
    {_nonan('pl_insol', 'insolation_flux_earth_flux')}
  FROM planet_catalog),
supplement AS (
  SELECT row_no, {_text('P_NAME', 'pl_name_local')}, {_text('P_DETECTION', 'detection_method_name')},
    {_text('P_DISCOVERY_FACILITY', 'facility_name')}, {_text('S_CONSTELLATION_ENG', 'constellation_en')},
    {_num('P_ESI', 'esi')}, {_num('S_DISTANCE', 'distance_pc')},
    {_num('S_HZ_CON_MIN', 'hz_conservative_inner_au')}, {_num('S_HZ_CON_MAX', 'hz_conservative_outer_au')},
    {_num('S_HZ_OPT_MIN', 'hz_optimistic_inner_au')}, {_num('S_HZ_OPT_MAX', 'hz_optimistic_outer_au')}
  FROM habitability_supplement),
cat_keyed AS (SELECT *, {_key('pl_name')} AS k FROM catalog),
sup_keyed AS (SELECT *, {_key('pl_name_local')} AS k FROM supplement),
merged AS (
  SELECT c.row_no, s.row_no AS supp_row_no, c.star_name_api, c.pl_name, c.discovery_year,
    {', '.join('c.' + m for m in _MEASURES)},
    s.esi, s.detection_method_name, s.facility_name, s.constellation_en, s.distance_pc,
    {', '.join('s.' + h for h in _HZ)}
  FROM cat_keyed c LEFT JOIN sup_keyed s ON c.k = s.k),
method_firsts AS (
  SELECT detection_method_name AS method_name, row_no, supp_row_no,
    row_number() OVER (PARTITION BY detection_method_name ORDER BY row_no, supp_row_no) AS rn
  FROM merged WHERE detection_method_name IS NOT NULL),
detection_methods AS (
  SELECT CAST(row_number() OVER (ORDER BY row_no, supp_row_no) AS INTEGER) AS method_id, method_name
  FROM method_firsts WHERE rn = 1),
facility_firsts AS (
  SELECT facility_name, row_no, supp_row_no,
    row_number() OVER (PARTITION BY facility_name ORDER BY row_no, supp_row_no) AS rn
  FROM merged WHERE facility_name IS NOT NULL),
discovery_facilities AS (
  SELECT CAST(row_number() OVER (ORDER BY row_no, supp_row_no) AS INTEGER) AS facility_id, facility_name
  FROM facility_firsts WHERE rn = 1),
systems AS (
  SELECT system_key, constellation_en, CAST(distance_pc AS FLOAT) AS distance_pc,
    {', '.join(f'CAST({h} AS FLOAT) AS {h}' for h in _HZ)}
  FROM (SELECT star_name_api AS system_key, *,
          row_number() OVER (PARTITION BY star_name_api ORDER BY row_no, supp_row_no) AS rn
        FROM merged WHERE star_name_api IS NOT NULL) WHERE rn = 1),
star_rows AS (
  SELECT sy_name AS system_key, hostname AS star_name,
    avg(CASE WHEN isnan(st_teff) THEN NULL ELSE st_teff END) AS st_teff,
    avg(CASE WHEN isnan(st_lum) THEN NULL ELSE st_lum END) AS st_lum,
    avg(CASE WHEN isnan(st_age) THEN NULL ELSE st_age END) AS st_age,
    avg(CASE WHEN isnan(st_met) THEN NULL ELSE st_met END) AS st_met
  FROM stellar_hosts GROUP BY sy_name, hostname),
stars AS (
  SELECT star_name, system_key, CAST(st_teff AS FLOAT) AS st_teff, CAST(st_lum AS FLOAT) AS st_lum,
    CAST(st_age AS FLOAT) AS st_age, CAST(st_met AS FLOAT) AS st_met
  FROM (SELECT *, row_number() OVER (PARTITION BY star_name ORDER BY system_key) AS rn
        FROM star_rows WHERE star_name IS NOT NULL AND system_key IN (SELECT system_key FROM systems))
  WHERE rn = 1),
first_planets AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pl_name ORDER BY row_no, supp_row_no) AS rn
                 FROM merged WHERE pl_name IS NOT NULL) WHERE rn = 1),
planet_core AS (
  SELECT p.pl_name, p.star_name_api AS star_name, m.method_id, f.facility_id, p.discovery_year,
    {', '.join(f'CAST(p.{c} AS FLOAT) AS {c}' for c in _MEASURES)}, CAST(p.esi AS FLOAT) AS esi,
    'https://eyes.nasa.gov/apps/exo/#/planet/' || replace(p.pl_name, ' ', '_') AS visualization_url
  FROM first_planets p
  LEFT JOIN detection_methods m ON m.method_name = p.detection_method_name
  LEFT JOIN discovery_facilities f ON f.facility_name = p.facility_name
  WHERE p.star_name_api IN (SELECT star_name FROM stars)),
cache AS (
  SELECT pl_name, coalesce(planet_type, 'Unknown') AS planet_type
  FROM (SELECT *, row_number() OVER (PARTITION BY pl_name ORDER BY row_no DESC) AS rn
        FROM type_cache WHERE pl_name IS NOT NULL) WHERE rn = 1),
latest_pages AS (
  SELECT url, status, html
  FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) AS rn FROM planet_pages)
  WHERE rn = 1),
cleaned_pages AS (
  SELECT url, status,
    regexp_replace(regexp_replace(regexp_replace(html,
      '(?s)<!--.*?-->', '<!>', 'g'),
      '(?s)<script\\b[^>]*>.*?</script\\s*>', '<!>', 'g'),
      '(?s)<style\\b[^>]*>.*?</style\\s*>', '<!>', 'g') AS body
  FROM latest_pages),
judged_pages AS (
  SELECT url, status, description,
    CASE {' '.join(f"WHEN contains(description, '{k}') THEN '{label}'" for k, label in _KEYWORDS)}
    ELSE 'Unknown' END AS planet_type
  FROM (SELECT url, status, {_DESCRIPTION} AS description FROM cleaned_pages)),
names AS (SELECT DISTINCT pl_name FROM planet_catalog WHERE pl_name IS NOT NULL AND pl_name <> ''),
labels AS (
  SELECT n.pl_name, c.planet_type, TRUE AS from_cache, CAST(NULL AS INTEGER) AS status
  FROM names n JOIN cache c ON c.pl_name = n.pl_name
  UNION ALL
  SELECT n.pl_name, coalesce(j.planet_type, 'Unknown'), FALSE, j.status
  FROM names n LEFT JOIN judged_pages j
    ON j.url = 'https://catalog.example/exoplanet-catalog/' || replace(lower(n.pl_name), ' ', '-') || '/'
  WHERE n.pl_name NOT IN (SELECT pl_name FROM cache)),
planets AS (
  SELECT p.pl_name, p.star_name, p.method_id, p.facility_id, coalesce(l.planet_type, 'Unknown') AS planet_type,
    p.discovery_year, {', '.join('p.' + c for c in _MEASURES)}, p.esi, p.visualization_url
  FROM planet_core p LEFT JOIN labels l ON l.pl_name = p.pl_name),
details AS (
  SELECT p.pl_name, p.planet_type, p.discovery_year, {', '.join('p.' + c for c in _MEASURES)}, p.esi,
    p.visualization_url,
    {density_sql('p.planet_radius_earth_radii', 'p.planet_mass_earth_masses')} AS density_kgm3,
    CAST(CASE WHEN p.star_name IS NOT NULL THEN row_number() OVER (PARTITION BY p.star_name
      ORDER BY p.orbit_semi_major_axis_au ASC NULLS LAST, p.pl_name) END AS INTEGER) AS planet_order_in_system,
    {hz_catalog_sql('p.orbit_semi_major_axis_au', *['sy.' + h for h in _HZ])} AS hz_status_from_csv,
    {hz_calculated_sql('p.orbit_semi_major_axis_au', 's.st_lum')} AS hz_status_calculated,
    m.method_name AS detection_method, f.facility_name AS discovery_facility,
    s.star_name, s.st_teff AS star_temperature_k, {spectral_sql('s.st_teff')} AS star_spectral_class_approx,
    s.st_lum AS star_luminosity_logsol, s.st_age AS star_age_gyr, s.st_met AS star_metallicity_dex,
    sy.system_key, sy.constellation_en AS constellation, sy.distance_pc, {ly_sql('sy.distance_pc')} AS distance_ly,
    {', '.join('sy.' + h for h in _HZ)}
  FROM planets p
  LEFT JOIN stars s ON s.star_name = p.star_name
  LEFT JOIN systems sy ON sy.system_key = s.system_key
  LEFT JOIN detection_methods m ON m.method_id = p.method_id
  LEFT JOIN discovery_facilities f ON f.facility_id = p.facility_id)
"""


def _with(select: str) -> str:
    return STORED_TABLES_SQL + select


INGEST_PLANET_CATALOG_SQL = _with("SELECT * FROM catalog")
INGEST_SUPPLEMENT_SQL = _with("SELECT * FROM supplement")
INGEST_STELLAR_HOSTS_SQL = _with("SELECT * FROM star_rows")
INGEST_TYPE_CACHE_SQL = _with("SELECT * FROM cache")
MERGE_PLANET_SOURCES_SQL = _with("SELECT * FROM merged")
FIRST_N_PLANETS_SQL = _with("SELECT * FROM catalog ORDER BY row_no LIMIT 100")
BUILD_DETECTION_METHODS_SQL = _with("SELECT * FROM detection_methods")
BUILD_DISCOVERY_FACILITIES_SQL = _with("SELECT * FROM discovery_facilities")
BUILD_SYSTEMS_SQL = _with("SELECT * FROM systems")
BUILD_STARS_SQL = _with("SELECT * FROM stars")
BUILD_PLANETS_SQL = _with("SELECT * FROM planets")
CLASSIFY_PAGES_SQL = _with("SELECT url, status, description, planet_type FROM judged_pages")
ENRICH_PLANET_TYPES_SQL = _with("SELECT pl_name, planet_type, from_cache FROM labels")
WRITE_TYPE_CACHE_SQL = _with("""
SELECT pl_name, planet_type FROM cache
UNION ALL SELECT pl_name, planet_type FROM labels WHERE NOT from_cache AND status IN (200, 404)""")
FETCH_WORKLIST_SQL = _with("""
SELECT pl_name, 'https://catalog.example/exoplanet-catalog/' || replace(lower(pl_name), ' ', '-') || '/' AS url
FROM names WHERE pl_name NOT IN (SELECT pl_name FROM cache) ORDER BY pl_name""")
PLANET_DETAILS_SQL = _with("SELECT * FROM details")
SQL_PLANET_REPORT_SQL = _with("""
SELECT d.pl_name, d.planet_order_in_system, d.density_kgm3, d.hz_status_from_csv, d.hz_status_calculated,
       d.star_spectral_class_approx, d.distance_ly,
       CAST((SELECT count(*) FROM planets q WHERE q.method_id = p.method_id) AS INTEGER) AS method_planet_count,
       CAST((SELECT count(*) FROM planets q WHERE q.facility_id = p.facility_id) AS INTEGER)
         AS facility_planet_count
FROM details d JOIN planets p ON p.pl_name = d.pl_name""")
DISCOVERY_SUMMARY_SQL = _with("""
SELECT m.method_name, f.facility_name, count(p.pl_name) AS number_of_planets, avg(p.esi) AS average_esi,
  avg(p.orbit_semi_major_axis_au) AS average_sma_au, avg(sy.distance_pc) AS average_distance_pc
FROM planet_core p
LEFT JOIN detection_methods m ON m.method_id = p.method_id
LEFT JOIN discovery_facilities f ON f.facility_id = p.facility_id
LEFT JOIN stars s ON s.star_name = p.star_name
LEFT JOIN systems sy ON sy.system_key = s.system_key
GROUP BY m.method_name, f.facility_name
ORDER BY number_of_planets DESC, m.method_name NULLS FIRST, f.facility_name NULLS FIRST""")
PLANET_DENSITIES_SQL = _with(
    f"SELECT pl_name, {density_sql('planet_radius_earth_radii', 'planet_mass_earth_masses')} AS density_kgm3 "
    "FROM planet_core")
SYSTEM_DISTANCES_LY_SQL = _with(f"SELECT system_key, distance_pc, {ly_sql('distance_pc')} AS distance_ly FROM systems")
STAR_SPECTRAL_CLASSES_SQL = _with(f"SELECT star_name, st_teff, {spectral_sql('st_teff')} AS spectral_class FROM stars")
STAR_HABITABLE_ZONES_SQL = _with(
    "SELECT star_name, st_lum, " + ", ".join(f"{hz_sql('st_lum', h)} AS {h}" for h in _HZ) + " FROM stars")
PLANET_ORDER_IN_STAR_SQL = _with("SELECT pl_name, star_name, planet_order_in_system FROM details")
HZ_STATUS_CATALOG_SQL = _with("SELECT pl_name, hz_status_from_csv FROM details")
HZ_STATUS_CALCULATED_SQL = _with("SELECT pl_name, hz_status_calculated FROM details")
FACILITY_PLANET_COUNT_SQL = _with("""
SELECT f.facility_id, f.facility_name, CAST(count(p.pl_name) AS BIGINT) AS planet_count
FROM discovery_facilities f LEFT JOIN planet_core p ON p.facility_id = f.facility_id
GROUP BY f.facility_id, f.facility_name""")
METHOD_PLANET_COUNT_SQL = _with("""
SELECT m.method_id, m.method_name, CAST(count(p.pl_name) AS BIGINT) AS planet_count
FROM detection_methods m LEFT JOIN planet_core p ON p.method_id = m.method_id
GROUP BY m.method_id, m.method_name""")
ESI_COMPONENTS_SQL = _with("""
SELECT pl_name,
  CASE WHEN planet_mass_earth_masses > 0 AND planet_radius_earth_radii > 0 THEN
    CAST(planet_mass_earth_masses AS DOUBLE) / pow(CAST(planet_radius_earth_radii AS DOUBLE), 3) END
    AS relative_density,
  CASE WHEN planet_mass_earth_masses > 0 AND planet_radius_earth_radii > 0 THEN
    sqrt(CAST(planet_mass_earth_masses AS DOUBLE) / CAST(planet_radius_earth_radii AS DOUBLE)) END
    AS escape_velocity
FROM planet_core""")
_ESI = esi_sql("planet_radius_earth_radii", "planet_mass_earth_masses", "equilibrium_temperature_k")
ESI_SCORE_SQL = _with(f"SELECT pl_name, {_ESI} AS esi_computed FROM planet_core")
ESI_COMPLETENESS_SQL = _with("""
SELECT planet_radius_earth_radii IS NULL AS radius_missing, planet_mass_earth_masses IS NULL AS mass_missing,
  equilibrium_temperature_k IS NULL AS temperature_missing, count(*) AS planets
FROM planet_core GROUP BY ALL""")


def _rates(group_sql: str, join_sql: str, name: str) -> str:
    return _with(f"""
SELECT {group_sql} AS {name}, count(*) AS planets,
  avg(CASE WHEN p.planet_radius_earth_radii IS NULL THEN 1.0 ELSE 0.0 END) AS radius_missing_rate,
  avg(CASE WHEN p.planet_mass_earth_masses IS NULL THEN 1.0 ELSE 0.0 END) AS mass_missing_rate,
  avg(CASE WHEN p.equilibrium_temperature_k IS NULL THEN 1.0 ELSE 0.0 END) AS temperature_missing_rate
FROM planet_core p {join_sql} GROUP BY 1""")


METHOD_BIAS_SQL = _rates("m.method_name", "LEFT JOIN detection_methods m ON m.method_id = p.method_id",
                         "method_name")
COMPLETENESS_BY_FACILITY_SQL = _rates(
    "f.facility_name", "LEFT JOIN discovery_facilities f ON f.facility_id = p.facility_id", "facility_name")
HZ_STATUS_COMPARISON_SQL = _with("""
SELECT hz_status_from_csv, hz_status_calculated, count(*) AS planets,
  CASE WHEN starts_with(hz_status_from_csv, 'Unknown') OR starts_with(hz_status_calculated, 'Unknown') THEN NULL
       ELSE hz_status_from_csv = hz_status_calculated END AS agree
FROM details GROUP BY 1, 2""")
HZ_STATUS_DISAGREEMENTS_SQL = _with(f"""
SELECT pl_name, star_name, orbit_semi_major_axis_au, hz_status_from_csv, hz_status_calculated,
  hz_conservative_inner_au, hz_conservative_outer_au,
  {hz_sql('star_luminosity_logsol', 'hz_conservative_inner_au')} AS calc_conservative_inner_au,
  {hz_sql('star_luminosity_logsol', 'hz_conservative_outer_au')} AS calc_conservative_outer_au
FROM details
WHERE NOT starts_with(hz_status_from_csv, 'Unknown') AND NOT starts_with(hz_status_calculated, 'Unknown')
  AND hz_status_from_csv <> hz_status_calculated""")
HABITABLE_ZONE_CANDIDATES_SQL = _with("""
SELECT pl_name, star_name, orbit_semi_major_axis_au, planet_type, esi, density_kgm3, hz_status_from_csv
FROM details WHERE hz_status_calculated = 'Conservative'""")
PLANET_TYPE_BY_METHOD_SQL = _with("""
SELECT m.method_name, p.planet_type, count(*) AS planets
FROM planets p LEFT JOIN detection_methods m ON m.method_id = p.method_id GROUP BY 1, 2""")
SPECTRAL_CLASS_DISTRIBUTION_SQL = _with(
    "SELECT star_spectral_class_approx, planet_type, count(*) AS planets FROM details GROUP BY 1, 2")
MULTI_PLANET_SYSTEMS_SQL = _with("""
SELECT p.star_name, s.system_key, count(*) AS planets, count(p.orbit_semi_major_axis_au) AS planets_with_axis,
  min(p.orbit_semi_major_axis_au) AS min_axis_au, max(p.orbit_semi_major_axis_au) AS max_axis_au
FROM planet_core p LEFT JOIN stars s ON s.star_name = p.star_name
WHERE p.star_name IS NOT NULL GROUP BY p.star_name, s.system_key HAVING count(*) >= 2""")
DENSITY_STATS_BY_TYPE_SQL = _with(f"""
SELECT planet_type, count(*) AS planets, count(d) AS with_density, avg(d) AS mean_density,
  min(d) AS min_density, max(d) AS max_density
FROM (SELECT planet_type, CAST({density_sql('planet_radius_earth_radii', 'planet_mass_earth_masses')} AS DOUBLE) AS d
      FROM planets) GROUP BY planet_type""")
ESI_CATALOG_VS_COMPUTED_SQL = _with(f"""
SELECT pl_name, esi, e AS esi_computed, e - CAST(esi AS DOUBLE) AS difference
FROM (SELECT pl_name, esi, {_ESI} AS e FROM planet_core) WHERE esi IS NOT NULL AND e IS NOT NULL""")
HZ_BOUNDS_COMPARISON_SQL = _with(f"""
SELECT star_name, system_key, csv_inner_au, csv_outer_au, calc_inner_au, calc_outer_au,
  CASE WHEN calc_inner_au IS NOT NULL AND csv_inner_au IS NOT NULL AND csv_inner_au <> 0
       THEN CAST(calc_inner_au AS DOUBLE) / CAST(csv_inner_au AS DOUBLE) END AS inner_ratio,
  CASE WHEN calc_outer_au IS NOT NULL AND csv_outer_au IS NOT NULL AND csv_outer_au <> 0
       THEN CAST(calc_outer_au AS DOUBLE) / CAST(csv_outer_au AS DOUBLE) END AS outer_ratio
FROM (SELECT s.star_name, s.system_key, sy.hz_conservative_inner_au AS csv_inner_au,
        sy.hz_conservative_outer_au AS csv_outer_au,
        {hz_sql('s.st_lum', 'hz_conservative_inner_au')} AS calc_inner_au,
        {hz_sql('s.st_lum', 'hz_conservative_outer_au')} AS calc_outer_au
      FROM stars s JOIN systems sy ON sy.system_key = s.system_key)""")
CONSTELLATION_SUMMARY_SQL = _with("""
SELECT sy.constellation_en, count(*) AS systems, CAST(coalesce(sum(n.planets), 0) AS BIGINT) AS planets,
  min(sy.distance_pc) AS nearest_pc
FROM systems sy LEFT JOIN (
  SELECT s.system_key, count(*) AS planets FROM planet_core p JOIN stars s ON s.star_name = p.star_name
  GROUP BY s.system_key) n ON n.system_key = sy.system_key
GROUP BY sy.constellation_en""")
NEAREST_SYSTEMS_TOP_K_SQL = _with(f"""
SELECT CAST(rank AS INTEGER) AS rank, t.system_key, t.distance_pc, {ly_sql('t.distance_pc')} AS distance_ly,
  CAST(coalesce(n.planets, 0) AS BIGINT) AS planets
FROM (SELECT system_key, distance_pc, row_number() OVER (ORDER BY distance_pc, system_key) AS rank
      FROM systems WHERE distance_pc IS NOT NULL ORDER BY distance_pc, system_key LIMIT 10) t
LEFT JOIN (SELECT s.system_key, count(*) AS planets FROM planet_core p JOIN stars s ON s.star_name = p.star_name
           GROUP BY s.system_key) n ON n.system_key = t.system_key""")
EARTH_LIKE_TOP_K_SQL = _with(f"""
SELECT CAST(row_number() OVER (ORDER BY e DESC, pl_name) AS INTEGER) AS rank, pl_name, e AS esi_computed,
  planet_type, distance_ly
FROM (SELECT pl_name, planet_type, distance_ly, {_ESI} AS e FROM details)
WHERE e IS NOT NULL ORDER BY e DESC, pl_name LIMIT 10""")
DISCOVERY_TIMELINE_SQL = _with("""
SELECT discovery_year, method_name, planets,
  CASE WHEN discovery_year IS NOT NULL THEN CAST(sum(CASE WHEN discovery_year IS NOT NULL THEN planets ELSE 0 END)
    OVER (PARTITION BY method_name ORDER BY discovery_year NULLS FIRST
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) END AS cumulative_planets
FROM (SELECT p.discovery_year, m.method_name, count(*) AS planets
      FROM planet_core p LEFT JOIN detection_methods m ON m.method_id = p.method_id GROUP BY 1, 2)""")
STAR_MEASUREMENT_SPREAD_SQL = """
SELECT sy_name AS system_key, hostname AS star_name, count(*) AS rows, count(t) AS teff_values,
  count(l) AS lum_values, min(t) AS teff_min, max(t) AS teff_max, stddev_samp(t) AS teff_stddev,
  min(l) AS lum_min, max(l) AS lum_max
FROM (SELECT sy_name, hostname, CASE WHEN isnan(st_teff) THEN NULL ELSE st_teff END AS t,
        CASE WHEN isnan(st_lum) THEN NULL ELSE st_lum END AS l FROM stellar_hosts)
GROUP BY sy_name, hostname"""
CATALOG_DUPLICATE_NAMES_SQL = """
SELECT g.pl_name, g.rows, g.kept_row_no, c.hostname AS kept_hostname, g.hostnames
FROM (SELECT pl_name, count(*) AS rows, min(row_no) AS kept_row_no, count(DISTINCT hostname) AS hostnames
      FROM planet_catalog WHERE pl_name IS NOT NULL GROUP BY pl_name HAVING count(*) >= 2) g
JOIN planet_catalog c ON c.row_no = g.kept_row_no"""
DROPPED_ROWS_REPORT_SQL = _with("""
SELECT 'star' AS entity, star_name AS name, system_key AS parent, 'unknown_system' AS reason
FROM star_rows WHERE system_key IS NULL OR system_key NOT IN (SELECT system_key FROM systems)
UNION ALL
SELECT 'planet', pl_name, star_name_api, 'unknown_star'
FROM first_planets WHERE star_name_api IS NULL OR star_name_api NOT IN (SELECT star_name FROM stars)""")
SUPPLEMENT_FANOUT_SQL = _with("""
SELECT row_no, any_value(pl_name) AS pl_name, count(*) AS matches, min(supp_row_no) AS first_supp_row_no
FROM merged WHERE supp_row_no IS NOT NULL GROUP BY row_no HAVING count(*) >= 2""")
STALE_CACHE_ENTRIES_SQL = _with("""
SELECT pl_name, planet_type,
  planet_type IN ('Neptune-like', 'terrestrial', 'gas giant', 'super Earth', 'Unknown') AS valid
FROM cache WHERE pl_name NOT IN (SELECT pl_name FROM planet_catalog WHERE pl_name IS NOT NULL)""")
PAGE_REFETCH_CHANGES_SQL = """
SELECT url, count(*) AS fetches, arg_min(status, fetched_at) AS first_status,
  arg_max(status, fetched_at) AS latest_status, arg_min(status, fetched_at) <> arg_max(status, fetched_at) AS changed
FROM (SELECT DISTINCT url, fetched_at, status FROM planet_pages) GROUP BY url HAVING count(*) >= 2"""
CHECK_PLANET_TYPE_ENUM_SQL = _with("""
SELECT pl_name, planet_type FROM planets
WHERE planet_type IS NOT NULL
  AND planet_type NOT IN ('Neptune-like', 'terrestrial', 'gas giant', 'super Earth', 'Unknown')""")
LABEL_SOURCE_COUNTS_SQL = _with("""
SELECT CASE WHEN from_cache THEN 'cache' WHEN status IN (200, 404) THEN 'page' ELSE 'none' END AS source,
  planet_type, count(*) AS names
FROM labels GROUP BY 1, 2""")


PLANET_TYPE_TRANSITIONS_SQL = """
WITH a AS (SELECT pl_name, coalesce(last(planet_type ORDER BY row_no), 'Unknown') AS old_type FROM type_cache GROUP BY 1),
b AS (SELECT pl_name, coalesce(last(planet_type ORDER BY row_no), 'Unknown') AS new_type FROM type_cache_later GROUP BY 1)
SELECT old_type, new_type, count(*) AS planets FROM a JOIN b USING (pl_name) WHERE old_type <> new_type GROUP BY 1, 2"""

STAR_NEIGHBOURHOOD_COUNTS_SQL = _with("""
SELECT s.system_key, n.neighbours FROM systems s LEFT JOIN (
  WITH placed AS (
    SELECT system_key, CAST(distance_pc AS DOUBLE) * 3.26156 AS d, radians(ra) AS ra, radians(dec) AS de
    FROM systems JOIN host_positions ON hostname = system_key
    WHERE distance_pc > 0 AND NOT isnan(ra) AND NOT isnan(dec)),
  points AS (SELECT system_key, d * cos(de) * cos(ra) AS x, d * cos(de) * sin(ra) AS y, d * sin(de) AS z FROM placed)
  SELECT p.system_key, count(*) - 1 AS neighbours FROM points p JOIN points q
  ON sqrt((p.x - q.x) ** 2 + (p.y - q.y) ** 2 + (p.z - q.z) ** 2) <= 10 GROUP BY 1) n ON n.system_key = s.system_key""")


def statements() -> dict[str, str]:
    """Job name -> DuckDB statement."""
    return {
        "ingest_planet_catalog": INGEST_PLANET_CATALOG_SQL,
        "ingest_supplement": INGEST_SUPPLEMENT_SQL,
        "ingest_stellar_hosts": INGEST_STELLAR_HOSTS_SQL,
        "ingest_type_cache": INGEST_TYPE_CACHE_SQL,
        "first_n_planets": FIRST_N_PLANETS_SQL,
        "merge_planet_sources": MERGE_PLANET_SOURCES_SQL,
        "build_detection_methods": BUILD_DETECTION_METHODS_SQL,
        "build_discovery_facilities": BUILD_DISCOVERY_FACILITIES_SQL,
        "build_systems": BUILD_SYSTEMS_SQL,
        "build_stars": BUILD_STARS_SQL,
        "build_planets": BUILD_PLANETS_SQL,
        "classify_pages": CLASSIFY_PAGES_SQL,
        "enrich_planet_types": ENRICH_PLANET_TYPES_SQL,
        "write_type_cache": WRITE_TYPE_CACHE_SQL,
        "fetch_worklist": FETCH_WORKLIST_SQL,
        "planet_details": PLANET_DETAILS_SQL,
        "sql_planet_report": SQL_PLANET_REPORT_SQL,
        "discovery_summary": DISCOVERY_SUMMARY_SQL,
        "planet_densities": PLANET_DENSITIES_SQL,
        "system_distances_ly": SYSTEM_DISTANCES_LY_SQL,
        "star_spectral_classes": STAR_SPECTRAL_CLASSES_SQL,
        "star_habitable_zones": STAR_HABITABLE_ZONES_SQL,
        "planet_order_in_star": PLANET_ORDER_IN_STAR_SQL,
        "hz_status_catalog": HZ_STATUS_CATALOG_SQL,
        "hz_status_calculated": HZ_STATUS_CALCULATED_SQL,
        "facility_planet_count": FACILITY_PLANET_COUNT_SQL,
        "method_planet_count": METHOD_PLANET_COUNT_SQL,
        "esi_components": ESI_COMPONENTS_SQL,
        "esi_score": ESI_SCORE_SQL,
        "esi_completeness": ESI_COMPLETENESS_SQL,
        "method_bias": METHOD_BIAS_SQL,
        "completeness_by_facility": COMPLETENESS_BY_FACILITY_SQL,
        "hz_status_comparison": HZ_STATUS_COMPARISON_SQL,
        "hz_status_disagreements": HZ_STATUS_DISAGREEMENTS_SQL,
        "habitable_zone_candidates": HABITABLE_ZONE_CANDIDATES_SQL,
        "planet_type_by_method": PLANET_TYPE_BY_METHOD_SQL,
        "spectral_class_distribution": SPECTRAL_CLASS_DISTRIBUTION_SQL,
        "multi_planet_systems": MULTI_PLANET_SYSTEMS_SQL,
        "density_stats_by_type": DENSITY_STATS_BY_TYPE_SQL,
        "esi_catalog_vs_computed": ESI_CATALOG_VS_COMPUTED_SQL,
        "hz_bounds_comparison": HZ_BOUNDS_COMPARISON_SQL,
        "constellation_summary": CONSTELLATION_SUMMARY_SQL,
        "nearest_systems_top_k": NEAREST_SYSTEMS_TOP_K_SQL,
        "earth_like_top_k": EARTH_LIKE_TOP_K_SQL,
        "discovery_timeline": DISCOVERY_TIMELINE_SQL,
        "star_measurement_spread": STAR_MEASUREMENT_SPREAD_SQL,
        "catalog_duplicate_names": CATALOG_DUPLICATE_NAMES_SQL,
        "dropped_rows_report": DROPPED_ROWS_REPORT_SQL,
        "supplement_fanout": SUPPLEMENT_FANOUT_SQL,
        "stale_cache_entries": STALE_CACHE_ENTRIES_SQL,
        "page_refetch_changes": PAGE_REFETCH_CHANGES_SQL,
        "check_planet_type_enum": CHECK_PLANET_TYPE_ENUM_SQL,
        "planet_type_transitions": PLANET_TYPE_TRANSITIONS_SQL,
        "star_neighbourhood_counts": STAR_NEIGHBOURHOOD_COUNTS_SQL,
        "label_source_counts": LABEL_SOURCE_COUNTS_SQL,
    }
