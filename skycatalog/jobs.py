"""Runnable jobs: each takes a Spark session and a source folder and returns a DataFrame.

A source folder holds the raw tables (planet_catalog, stellar_hosts,
habitability_supplement, type_cache, planet_pages, catalog_edits) as Parquet.
Jobs that publish or keep progress write below the session's shared work folder
(`spark.checkpoint.dir`).  Parameters beyond the folder have keyword defaults.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skycatalog.functions.catalog_sql import planet_sql_report
from skycatalog.operators import dependencies
from skycatalog.plans import (
    analytics, changes, completion, dashboards, details, edits, enrich, hierarchy, history, imputation, merge,
    neighbourhood, quality, resonances, running_summary)
from skycatalog.plans.build import CatalogBuild, PublishedCatalog, check_planet_type_enum as _enum_violations
from skycatalog.plans.refresh import run_full_refresh as _refresh, stage_merged_and_labels
from skycatalog.schemas import EXAMPLE_PAGE_BASE
from skycatalog.session import checkpointed, scratch_path, work_dir
from skycatalog.sinks.snapshot import (
    latest_complete, new_version_name, publish_tables, read_answers, read_cache_version, read_version, remove_own_folder,
    write_cache_version)
from skycatalog.sources.ingest import first_n_rows, ingest_type_cache as ingest_type_cache_lines
from skycatalog.sources.tables import load_sources, read_optional, read_table

EDITS_SCHEMA = ("edit_id bigint, edited_at timestamp, target string, op string, name string, "
                "new_name string, reason string")
DEFAULT_CUTOFF = "2024-01-01 00:00:00"


def catalog_build(spark: SparkSession, folder: str, page_base: str = EXAMPLE_PAGE_BASE) -> CatalogBuild:
    """The tables of a folder: those last published there, if it is the output of a refresh, or else
    tables to be built from its sources."""
    snapshot = latest_complete(spark, f"{folder}/snapshots")
    if snapshot:
        return PublishedCatalog(read_version(spark, snapshot), read_optional(spark, folder, "catalog_edits"))
    return CatalogBuild(load_sources(spark, folder), page_base=page_base)


def _typed_details(b: CatalogBuild) -> DataFrame:
    return details.unranked_details(b.typed_planets, b.stars, b.systems)


def _untyped_details(b: CatalogBuild) -> DataFrame:
    return details.unranked_details(b.named_planets, b.stars, b.systems)


def _merged_once(b: CatalogBuild) -> CatalogBuild:
    """The build over written merged rows and labels, for reports that read many of its tables."""
    if isinstance(b, PublishedCatalog):
        return b
    return CatalogBuild(b.sources, b.page_base, merged=checkpointed(b.merged), enrichment=checkpointed(b.enrichment))


# Whole runs ---------------------------------------------------------------------------------

def _own_place(spark: SparkSession, folder: str, purpose: str) -> str:
    """A place below the session's work folder that later runs on the same source folder find again."""
    return f"{work_dir(spark)}/{purpose}-{uuid.uuid5(uuid.NAMESPACE_URL, folder).hex}"


def run_full_refresh(spark: SparkSession, folder: str, out_root: str | None = None, limit: int | None = None,
                     page_base: str = EXAMPLE_PAGE_BASE) -> DataFrame:
    """Publish the five tables and a new type-cache version; one row per published table.

    Without out_root, each source folder has its own place, so a second run finds the answers of the
    first.  `limit` takes only the first catalog rows; page_base is the address that planet pages start with.
    """
    return _refresh(load_sources(spark, folder), out_root or _own_place(spark, folder, "refresh"), page_base, limit)


def publish_dashboards(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Publish the tables, then write the habitability dashboards computed from the published tables alone.

    Each dashboard is a table below out_root/dashboards; returned are the figures of all of them.
    """
    root = out_root or scratch_path(spark, "dashboards")
    _refresh(load_sources(spark, folder), root)
    snapshot = latest_complete(spark, f"{root}/snapshots")
    if snapshot is None:
        return spark.createDataFrame([], dashboards.FIGURES_SCHEMA)
    version = f"{root}/dashboards/{new_version_name()}"
    figures = dashboards.dashboards(PublishedCatalog(read_version(spark, snapshot)))
    for name, rows in figures.items():
        rows.write.parquet(f"{version}/{name}")
    return spark.read.schema(dashboards.FIGURES_SCHEMA).parquet(*[f"{version}/{name}" for name in figures])


def _two_snapshots(spark: SparkSession, folder: str, root: str, cutoff: str) -> tuple[dict | None, dict]:
    """Publish the catalog as of the cutoff, then all of it with the curation edits; the tables of both snapshots.

    The second publish looks up only the pages of planets that the first one has no answer for.
    """
    sources = load_sources(spark, folder)
    before = sources.planet_catalog.where(F.col("rowupdate").cast("timestamp") < F.to_timestamp(F.lit(cutoff)))
    _refresh(replace(sources, planet_catalog=before), root)
    earlier = latest_complete(spark, f"{root}/snapshots")
    later = _publish_edited(spark, folder, root, "edits", _apply_edits, read_answers(spark, f"{root}/type_cache"))
    return read_version(spark, earlier) if earlier else None, read_version(spark, later)


def snapshot_diff(spark: SparkSession, folder: str, cutoff: str = "2026-01-01 00:00:00") -> DataFrame:
    """The differences between the catalog as of the cutoff and all of it with the curation edits."""
    return changes.snapshot_diff(*_two_snapshots(spark, folder, scratch_path(spark, "snapshot-diff"), cutoff))


def update_discovery_summary(spark: SparkSession, folder: str, cutoff: str = "2026-01-01 00:00:00",
                             out_root: str | None = None) -> DataFrame:
    """Store the discovery summary as of the cutoff, then update it from what changed since; both states stay."""
    root = out_root or scratch_path(spark, "summary")
    earlier, later = _two_snapshots(spark, folder, root, cutoff)
    earlier = earlier or {name: table.limit(0) for name, table in later.items()}
    states = []
    for state in (lambda: running_summary.summary_state(earlier), lambda: running_summary.updated_state(states[0], earlier, later)):
        path = f"{root}/discovery_summary/{new_version_name()}"
        state().write.parquet(path)
        states.append(spark.read.parquet(path))
    return running_summary.update_discovery_summary(*states)


def planet_history(spark: SparkSession, folder: str, refreshes: Sequence[str] = history.MONTHLY,
                   out_root: str | None = None) -> DataFrame:
    """Write every version of each published planet with its period of validity; see history.planets_at."""
    path = f"{out_root or scratch_path(spark, 'history')}/planet_history/{new_version_name()}"
    b = CatalogBuild(load_sources(spark, folder))
    history.planet_history(b, _edits(spark, b), refreshes).write.parquet(path)
    return spark.read.parquet(path)


# Sources ------------------------------------------------------------------------------------

def ingest_planet_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_build(spark, folder).catalog


def ingest_stellar_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_build(spark, folder).star_rows


def ingest_supplement(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_build(spark, folder).supplement


def ingest_type_cache(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_build(spark, folder).cache


def first_n_planets(spark: SparkSession, folder: str, n: int | None = 100) -> DataFrame:
    return first_n_rows(catalog_build(spark, folder).catalog, n)


def source_status(spark: SparkSession, folder: str) -> DataFrame:
    return quality.source_status(load_sources(spark, folder))


# Merge and labels ---------------------------------------------------------------------------

def merge_planet_sources(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_build(spark, folder).merged


def classify_pages(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.classify_pages(catalog_build(spark, folder).pages)


def fetch_worklist(spark: SparkSession, folder: str, page_base: str = EXAMPLE_PAGE_BASE) -> DataFrame:
    b = catalog_build(spark, folder, page_base)
    return enrich.fetch_worklist(b.catalog, b.cache, page_base)


def enrich_planet_types(spark: SparkSession, folder: str, out_root: str | None = None,
                        page_base: str = EXAMPLE_PAGE_BASE) -> DataFrame:
    """Label every planet name and write a new cache version; pages that an earlier run read are not read again."""
    root = out_root or _own_place(spark, folder, "type-cache")
    answers = read_answers(spark, root)
    b = CatalogBuild(load_sources(spark, folder), page_base, answers=answers)
    b = CatalogBuild(b.sources, page_base, enrichment=checkpointed(b.enrichment), answers=answers)
    write_cache_version(enrich.write_type_cache_rows(b.cache, b.enrichment), root, enrich.next_answers(answers, b.enrichment))
    return b.labels


def repair_type_cache(spark: SparkSession, folder: str, out_root: str | None = None,
                      page_base: str = EXAMPLE_PAGE_BASE) -> DataFrame:
    """Write a repaired type cache as a new version, which later refreshes into the same place respect."""
    root = f"{out_root or _own_place(spark, folder, 'refresh')}/type_cache"
    sources, answers = load_sources(spark, folder), read_answers(spark, root)
    b = CatalogBuild(sources, page_base)
    repaired = checkpointed(enrich.repair_type_cache(b.cache, b.pages, page_base))
    repairs = repaired.where("planet_type <> old_type").withColumn("status", F.lit(None).cast("int"))
    if answers is not None:
        repairs = repairs.unionByName(answers.where("old_type is null"))
    write_cache_version(repaired.select("pl_name", "planet_type"), root, repairs)
    return repaired


def write_type_cache(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Write a new cache version and return it as it reads back."""
    b = catalog_build(spark, folder)
    root = out_root or scratch_path(spark, "type-cache")
    write_cache_version(enrich.write_type_cache_rows(b.cache, b.enrichment), root)
    return read_cache_version(spark, root).drop("row_no")


def planet_type_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Label revisions between the type cache and its later version."""
    later = ingest_type_cache_lines(read_table(spark, folder, "type_cache_later"))
    return changes.planet_type_transitions(catalog_build(spark, folder).cache, later)


def label_source_counts(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.label_source_counts(catalog_build(spark, folder).enrichment)


def cache_page_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    b = catalog_build(spark, folder)
    return enrich.cache_page_conflicts(b.cache, b.pages)


def stale_cache_entries(spark: SparkSession, folder: str) -> DataFrame:
    b = catalog_build(spark, folder)
    return enrich.stale_cache_entries(b.cache, b.catalog)


def page_refetch_changes(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.page_refetch_changes(catalog_build(spark, folder).pages)


# The five tables ----------------------------------------------------------------------------

def build_detection_methods(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_build(spark, folder).detection_methods


def build_discovery_facilities(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_build(spark, folder).discovery_facilities


def build_systems(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_build(spark, folder).systems


def build_stars(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_build(spark, folder).stars


def build_planets(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_build(spark, folder).planets


def check_planet_type_enum(spark: SparkSession, folder: str) -> DataFrame:
    return _enum_violations(catalog_build(spark, folder).planets_unchecked)


def audit_table_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.audit_table_keys(_merged_once(catalog_build(spark, folder)).tables())


def load_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return quality.load_metrics(_merged_once(catalog_build(spark, folder)))


# Views and per-table derivations ------------------------------------------------------------

def planet_details(spark: SparkSession, folder: str) -> DataFrame:
    b = catalog_build(spark, folder)
    return details.planet_details(b.typed_planets, b.stars, b.systems)


def discovery_summary(spark: SparkSession, folder: str) -> DataFrame:
    b = catalog_build(spark, folder)
    return details.discovery_summary(b.named_planets, b.stars, b.systems)


def lookup_planet(spark: SparkSession, folder: str, name: str = "Brannoc 4 b") -> DataFrame:
    b = catalog_build(spark, folder)
    return details.lookup_planet(b.typed_planets, b.stars, b.systems, name)


def sql_planet_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per planet, the catalog's SQL functions over the registered details view and planets table."""
    b = catalog_build(spark, folder)
    if not isinstance(b, PublishedCatalog):  # the views and functions read every table many times
        root = scratch_path(spark, "sql-report")
        stage_merged_and_labels(b, f"{root}/staging").write_tables(f"{root}/tables")
        b = PublishedCatalog(read_version(spark, f"{root}/tables"))
    return planet_sql_report(spark, b.tables())


def planet_order_in_star(spark: SparkSession, folder: str) -> DataFrame:
    return details.planet_order_in_star(catalog_build(spark, folder).named_planets)


def star_spectral_classes(spark: SparkSession, folder: str) -> DataFrame:
    return details.star_spectral_classes(catalog_build(spark, folder).stars)


def star_habitable_zones(spark: SparkSession, folder: str) -> DataFrame:
    return details.star_habitable_zones(catalog_build(spark, folder).stars)


def planet_densities(spark: SparkSession, folder: str) -> DataFrame:
    return details.planet_densities(catalog_build(spark, folder).named_planets)


def system_distances_ly(spark: SparkSession, folder: str) -> DataFrame:
    return details.system_distances_ly(catalog_build(spark, folder).systems)


def hz_status_catalog(spark: SparkSession, folder: str) -> DataFrame:
    b = catalog_build(spark, folder)
    return details.hz_status_catalog(b.named_planets, b.stars, b.systems)


def hz_status_calculated(spark: SparkSession, folder: str) -> DataFrame:
    b = catalog_build(spark, folder)
    return details.hz_status_calculated(b.named_planets, b.stars)


def facility_planet_count(spark: SparkSession, folder: str) -> DataFrame:
    b = catalog_build(spark, folder)
    return details.planet_counts(b.named_planets, b.discovery_facilities, "facility_id", "facility_name")


def method_planet_count(spark: SparkSession, folder: str) -> DataFrame:
    b = catalog_build(spark, folder)
    return details.planet_counts(b.named_planets, b.detection_methods, "method_id", "method_name")


# Analyses -----------------------------------------------------------------------------------

def esi_components(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.esi_components(catalog_build(spark, folder).named_planets)


def esi_score(spark: SparkSession, folder: str, earth_temp: float = 255.0) -> DataFrame:
    return analytics.esi_score(catalog_build(spark, folder).named_planets, earth_temp)


def esi_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.esi_completeness(catalog_build(spark, folder).named_planets)


def method_bias(spark: SparkSession, folder: str) -> DataFrame:
    b = catalog_build(spark, folder)
    return analytics.method_bias(b.named_planets)


def completeness_by_facility(spark: SparkSession, folder: str) -> DataFrame:
    b = catalog_build(spark, folder)
    return analytics.completeness_by_facility(b.named_planets)


def completeness_cube(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.completeness_cube(catalog_build(spark, folder).named_planets)


def parameter_consistency(spark: SparkSession, folder: str) -> DataFrame:
    b = catalog_build(spark, folder)
    return analytics.parameter_consistency(b.named_planets, b.stars)


def orbital_resonances(spark: SparkSession, folder: str) -> DataFrame:
    return resonances.orbital_resonances(catalog_build(spark, folder).named_planets)


def imputation_features(spark: SparkSession, folder: str) -> DataFrame:
    b = catalog_build(spark, folder)
    return analytics.imputation_features(b.named_planets, b.stars, b.systems)


def hz_status_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.hz_status_comparison(_untyped_details(catalog_build(spark, folder)))


def hz_status_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.hz_status_disagreements(_untyped_details(catalog_build(spark, folder)))


def earth_like_top_k(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    b = catalog_build(spark, folder)
    return analytics.earth_like_top_k(b.typed_planets, b.stars, b.systems, k)


def nearest_systems_top_k(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    b = catalog_build(spark, folder)
    return analytics.nearest_systems_top_k(b.systems, b.stars, b.named_planets, k)


def habitable_zone_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.habitable_zone_candidates(_typed_details(catalog_build(spark, folder)))


def planet_type_by_method(spark: SparkSession, folder: str) -> DataFrame:
    b = catalog_build(spark, folder)
    return analytics.planet_type_by_method(b.typed_planets)


def spectral_class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.spectral_class_distribution(_typed_details(catalog_build(spark, folder)))


def discovery_timeline(spark: SparkSession, folder: str) -> DataFrame:
    b = catalog_build(spark, folder)
    return analytics.discovery_timeline(b.named_planets)


def multi_planet_systems(spark: SparkSession, folder: str) -> DataFrame:
    b = catalog_build(spark, folder)
    return analytics.multi_planet_systems(b.named_planets, b.stars)


def density_stats_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.density_stats_by_type(catalog_build(spark, folder).typed_planets)


def esi_catalog_vs_computed(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.esi_catalog_vs_computed(catalog_build(spark, folder).named_planets)


def hz_bounds_comparison(spark: SparkSession, folder: str) -> DataFrame:
    b = catalog_build(spark, folder)
    return analytics.hz_bounds_comparison(b.stars, b.systems)


def constellation_summary(spark: SparkSession, folder: str) -> DataFrame:
    b = catalog_build(spark, folder)
    return analytics.constellation_summary(b.systems, b.stars, b.named_planets)


def approx_density_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_density_quantiles(catalog_build(spark, folder).typed_planets)


def approx_distinct_stars_per_method(spark: SparkSession, folder: str) -> DataFrame:
    b = catalog_build(spark, folder)
    return analytics.approx_distinct_stars_per_method(b.named_planets)


def star_neighbourhood_counts(spark: SparkSession, folder: str, radius_ly: float = 10.0) -> DataFrame:
    return neighbourhood.star_neighbourhood_counts(
        catalog_build(spark, folder).systems, read_table(spark, folder, "host_positions"), radius_ly)


def nearest_neighbour_systems(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return neighbourhood.nearest_neighbour_systems(
        catalog_build(spark, folder).systems, read_table(spark, folder, "host_positions"), k)


# Quality reports ----------------------------------------------------------------------------

def star_measurement_spread(spark: SparkSession, folder: str) -> DataFrame:
    return quality.star_measurement_spread(load_sources(spark, folder).stellar_hosts)


def catalog_duplicate_names(spark: SparkSession, folder: str) -> DataFrame:
    return quality.catalog_duplicate_names(load_sources(spark, folder).planet_catalog)


def dropped_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dropped_rows_report(catalog_build(spark, folder))


def supplement_match_report(spark: SparkSession, folder: str) -> DataFrame:
    b = catalog_build(spark, folder)
    return merge.supplement_match_report(b.catalog, b.supplement)


def match_near_names(spark: SparkSession, folder: str, max_edits: int = 2) -> DataFrame:
    b = catalog_build(spark, folder)
    return merge.match_near_names(b.catalog, b.supplement, max_edits)


def column_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of the merged rows determine which others, and how many rows break each rule."""
    return dependencies.column_dependencies(catalog_build(spark, folder).merged.drop("row_no", "supp_row_no"))


def name_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return merge.name_key_collisions(catalog_build(spark, folder).catalog)


def supplement_fanout(spark: SparkSession, folder: str) -> DataFrame:
    return merge.supplement_fanout(catalog_build(spark, folder).merged)


# Curation edits and incremental loads -------------------------------------------------------

def _edits(spark: SparkSession, b: CatalogBuild) -> DataFrame:
    feed = b.catalog_edits
    return feed if feed is not None else spark.createDataFrame([], EDITS_SCHEMA)


def _publish_edited(spark: SparkSession, folder: str, out_root: str | None, purpose: str,
                    edit: Callable[[SparkSession, CatalogBuild], dict[str, DataFrame]], answers: DataFrame | None = None) -> str:
    """Build the tables once, apply `edit` to what was written, publish all five.

    The staging folder is this run's own and is removed after the publish.  Tables that are already
    published are edited as they are.  answers: page look-ups of an earlier run that need not be repeated.
    """
    root = out_root or scratch_path(spark, purpose)
    built = catalog_build(spark, folder)
    if isinstance(built, PublishedCatalog):
        return publish_tables({**built.tables(), **edit(spark, built)}, f"{root}/snapshots")
    staging = f"{root}/staging/{new_version_name()}"
    try:
        built.answers = answers
        stage_merged_and_labels(built, staging).write_tables(f"{staging}/tables")
        b = PublishedCatalog(read_version(spark, f"{staging}/tables"), built.catalog_edits)
        return publish_tables({**b.tables(), **edit(spark, b)}, f"{root}/snapshots")
    finally:
        remove_own_folder(spark, staging)


def _apply_edits(spark: SparkSession, b: CatalogBuild) -> dict[str, DataFrame]:
    return edits.apply_catalog_edits(b.systems, b.stars, b.planets, _edits(spark, b))


def apply_catalog_edits(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Apply the edit feed and publish systems, stars and planets after it; return the planets."""
    snapshot = _publish_edited(spark, folder, out_root, "edits", _apply_edits)
    return spark.read.parquet(f"{snapshot}/planets")


def edit_published_tables(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Publish the tables, apply the edit feed to what is published, and publish the result as a new snapshot.

    The snapshot from before the edits stays.  Returned is the log of all edits, which is also written
    below out_root/edit_log.  A folder that already holds published tables is edited as it is.
    """
    root = out_root or scratch_path(spark, "published-edits")
    before = latest_complete(spark, f"{folder}/snapshots")
    if before is None:
        _refresh(load_sources(spark, folder), root)
        before = latest_complete(spark, f"{root}/snapshots")
    feed = read_optional(spark, folder, "catalog_edits")
    feed = feed if feed is not None else spark.createDataFrame([], EDITS_SCHEMA)
    tables = read_version(spark, before) if before else CatalogBuild(load_sources(spark, folder)).tables()
    edited, log = edits.apply_edits_with_log(tables["systems"], tables["stars"], tables["planets"], feed)
    publish_tables({**tables, **edited}, f"{root}/snapshots")
    path = f"{root}/edit_log/{new_version_name()}"
    log.write.parquet(path)
    return spark.read.parquet(path)


def delete_stars_set_null(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Delete the stars named by delete edits; publish; return planets with NULL star references."""
    snapshot = _publish_edited(spark, folder, out_root, "delete-stars", lambda s, b: edits.delete_stars_set_null(
        b.stars, b.planets, _edits(s, b)))
    return spark.read.parquet(f"{snapshot}/planets")


def delete_systems_set_null(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Delete the systems named by delete edits; publish; return stars with NULL system references."""
    snapshot = _publish_edited(spark, folder, out_root, "delete-systems",
                               lambda s, b: edits.delete_systems_set_null(b.systems, b.stars, _edits(s, b)))
    return spark.read.parquet(f"{snapshot}/stars")


def rename_planets(spark: SparkSession, folder: str) -> DataFrame:
    b = catalog_build(spark, folder)
    return edits.rename_planets(b.planets, _edits(spark, b), planet_names=b.named_planets.select("pl_name"))


def insert_new_planets(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Planets built from rows updated before cutoff, plus new names from the later rows."""
    full = catalog_build(spark, folder)
    sources = full.sources
    at = F.to_timestamp(F.lit(cutoff))
    earlier = CatalogBuild(sources, catalog_where=F.col("rowupdate") < at, lookups_from=full)
    later = CatalogBuild(sources, catalog_where=F.col("rowupdate") >= at, lookups_from=full)
    return edits.insert_new_planets(earlier.planets, later.planets)


def resolve_root_systems(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy.resolve_root_systems(catalog_build(spark, folder).stars)


# Imputation and prediction ------------------------------------------------------------------

def _features(spark: SparkSession, folder: str) -> DataFrame:
    """The imputation features, written once, since training reads them many times."""
    return checkpointed(imputation_features(spark, folder))


def impute_planet_mass(spark: SparkSession, folder: str) -> DataFrame:
    return imputation.impute_planet_mass(_features(spark, folder))


def impute_planet_radius(spark: SparkSession, folder: str) -> DataFrame:
    return imputation.impute_planet_radius(_features(spark, folder))


def impute_equilibrium_temperature(spark: SparkSession, folder: str) -> DataFrame:
    return imputation.impute_equilibrium_temperature(_features(spark, folder))


def predict_hz_status(spark: SparkSession, folder: str) -> DataFrame:
    return imputation.predict_hz_status(_features(spark, folder))


def predict_planet_types(spark: SparkSession, folder: str) -> DataFrame:
    b = catalog_build(spark, folder)
    return completion.predict_planet_types(checkpointed(analytics.imputation_features(
        b.typed_planets, b.stars, b.systems)))


def complete_habitability(spark: SparkSession, folder: str) -> DataFrame:
    return completion.complete_habitability(_features(spark, folder))


def imputation_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return completion.imputation_intervals(_features(spark, folder))


def esi_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return completion.esi_intervals(_features(spark, folder))
