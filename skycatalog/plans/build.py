"""Building the five normalised tables from the merged, labelled catalog rows.

`CatalogBuild` wires the sources into lazily built DataFrames: the merged rows,
the planet labels, the two lookup tables, systems, stars and planets.  Each
attribute is built once per instance, so a job that needs several tables shares
one plan for their common inputs.

The order of the steps is part of the result:
  * lookups number every method and facility of the merged rows, before any
    dedup or orphan removal, so a method used only by dropped rows keeps an id;
  * systems take the first merged row of each planet host name;
  * stars are filtered to known systems first, then one row is kept per star;
  * planets keep the first merged row per name first, then drop unknown stars.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skycatalog.functions.names import visualization_url
from skycatalog.operators.relational import broadcast_within, first_per_key, number_by_first_appearance, rank_within_groups
from skycatalog.plans.details import with_lookup_names
from skycatalog.plans.enrich import corrected_cache, enrichment_detail
from skycatalog.plans.merge import MERGE_ORDER, merge_planet_sources
from skycatalog.schemas import (
    CATALOG_MEASURES, EXAMPLE_PAGE_BASE, HZ_BOUNDS, PLANET_TYPES, STELLAR_MEASURES, TABLE_ORDER, UNKNOWN)
from skycatalog.sources.ingest import (
    first_n_rows, ingest_planet_catalog, ingest_stellar_hosts, ingest_supplement, ingest_type_cache, pages_table)
from skycatalog.sources.tables import Sources

FLOAT = T.FloatType()


class InvalidPlanetTypeError(RuntimeError):
    """A planet would be stored with a label outside the allowed planet types."""


def valid_planet_type(c):
    return c.isNull() | c.isin(*PLANET_TYPES)


def allowed_planet_type(c):
    """A row condition that is true for NULL and the allowed labels and fails on any other.

    It belongs in a `where`: a failing column would be pruned by queries that don't read it.
    """
    return F.when(valid_planet_type(c), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("planet type outside the allowed labels: "), c)).cast("boolean"))


def build_lookup(merged: DataFrame, name: str, id_col: str, name_out: str) -> DataFrame:
    """Ids 1.. for the distinct non-NULL names of the merged rows, by first row in merge order."""
    return number_by_first_appearance(merged, name, list(MERGE_ORDER), id_col, name_out)


def build_lookups(merged: DataFrame) -> DataFrame:
    """Both lookups in one pass over the merged rows: `of` (the name's column), id and name."""
    columns = ("detection_method_name", "facility_name")
    named = merged.select(*MERGE_ORDER, F.inline(F.array(*[F.struct(F.lit(c).alias("of"), F.col(c).alias("name")) for c in columns])))
    firsts = named.where(F.col("name").isNotNull()).groupBy("of", "name").agg(F.min(F.struct(*MERGE_ORDER)).alias("_first"))
    return rank_within_groups(firsts, "of", [F.col("_first")], "id")


def build_systems(merged: DataFrame) -> DataFrame:
    """One system per planet host name with the attributes of its first merged row."""
    attrs = ["constellation_en", "distance_pc", *HZ_BOUNDS]
    keyed = merged.where(F.col("star_name_api").isNotNull()).withColumnRenamed("star_name_api", "system_key")
    first = first_per_key(keyed, ["system_key"], list(MERGE_ORDER), attrs)
    return first.select("system_key", "constellation_en",
                        *[F.col(c).cast(FLOAT).alias(c) for c in ["distance_pc", *HZ_BOUNDS]])


def build_stars(star_rows: DataFrame, systems: DataFrame) -> DataFrame:
    """Stars of known systems: filter to known system keys, then keep the smallest system_key per star."""
    known = (star_rows.where(F.col("star_name").isNotNull())
             .join(systems.select("system_key"), "system_key", "left_semi"))
    first = first_per_key(known, ["star_name"], ["system_key"], ["system_key", *STELLAR_MEASURES])
    return first.select("star_name", "system_key", *[F.col(c).cast(FLOAT).alias(c) for c in STELLAR_MEASURES])


def first_planet_rows(merged: DataFrame) -> DataFrame:
    """The first merged row of each non-NULL planet name, its host named star_name."""
    cols = ["star_name_api", "detection_method_name", "facility_name", "discovery_year",
            *CATALOG_MEASURES, "esi"]
    first = first_per_key(merged.where(F.col("pl_name").isNotNull()), ["pl_name"], list(MERGE_ORDER), cols)
    return first.withColumnRenamed("star_name_api", "star_name")


def build_named_planets(merged: DataFrame, stars: DataFrame) -> DataFrame:
    """Stored planets without their label: first row per name, known stars only.

    They carry the names of their method and facility; `with_lookup_ids` turns these into ids.
    """
    return stored_planet_columns(first_planet_rows(merged).join(stars.select("star_name"), "star_name", "left_semi"))


def stored_planet_columns(rows: DataFrame, *more: str) -> DataFrame:
    """First merged rows of planets as they are stored, with further columns of theirs."""
    return rows.select(
        "pl_name", "star_name", F.col("detection_method_name").alias("method_name"), "facility_name",
        F.col("discovery_year").cast(T.IntegerType()),
        *[F.col(c).cast(FLOAT).alias(c) for c in CATALOG_MEASURES],
        F.col("esi").cast(FLOAT).alias("esi"),
        visualization_url(F.col("pl_name")).alias("visualization_url"), *more)


def with_lookup_ids(planets: DataFrame, methods: DataFrame, facilities: DataFrame) -> DataFrame:
    """Planets with method_id and facility_id in place of the names.

    Most planets share a few methods, so a shuffle by name would be uneven; the lookups are
    broadcast while their measured size allows it.
    """
    joined = (planets.join(broadcast_within(methods), "method_name", "left")
              .join(broadcast_within(facilities), "facility_name", "left"))
    ids = {"method_name": F.col("method_id").cast(T.IntegerType()),
           "facility_name": F.col("facility_id").cast(T.IntegerType())}
    return joined.select(*[ids.get(c, F.col(c)) for c in planets.columns])


def label_planets(core: DataFrame, labels: DataFrame, check: bool = True) -> DataFrame:
    """Attach each planet's label ('Unknown' without one); fail on a label outside the allowed ones."""
    labelled = core.join(labels.select("pl_name", F.col("planet_type").alias("_label")), "pl_name", "left")
    labelled = labelled.withColumn("planet_type", F.coalesce(F.col("_label"), F.lit(UNKNOWN)))
    if check:
        labelled = labelled.where(allowed_planet_type(F.col("planet_type")))
    at = core.columns.index("discovery_year")
    return labelled.select(*core.columns[:at], "planet_type", *core.columns[at:])


class CatalogBuild:
    """The lazily built tables of one run over a set of sources."""

    def __init__(self, sources: Sources, page_base: str = EXAMPLE_PAGE_BASE, catalog_limit: int | None = None,
                 catalog_where: Column | None = None, lookups_from: CatalogBuild | None = None,
                 merged: DataFrame | None = None, enrichment: DataFrame | None = None,
                 answers: DataFrame | None = None):
        """catalog_limit keeps the first n catalog rows; catalog_where filters the raw catalog
        rows; lookups_from takes the method and facility ids from another build; merged and
        enrichment, when given, replace the computed merged rows and labels (for example
        tables already written by an earlier step of the same run); answers are page look-ups
        and cache repairs of earlier runs."""
        self.sources = sources
        self.page_base = page_base
        self.catalog_limit = catalog_limit
        self.catalog_where = catalog_where
        self.lookups_from = lookups_from
        self._merged = merged
        self._enrichment = enrichment
        self.answers = answers

    @property
    def spark(self):
        return self.sources.spark

    @cached_property
    def catalog_edits(self) -> DataFrame | None:
        return self.sources.catalog_edits

    @cached_property
    def catalog(self) -> DataFrame:
        raw = self.sources.planet_catalog
        if self.catalog_where is not None:
            raw = raw.where(self.catalog_where)
        return first_n_rows(ingest_planet_catalog(raw), self.catalog_limit)

    @cached_property
    def supplement(self) -> DataFrame:
        return ingest_supplement(self.sources.habitability_supplement, self.spark)

    @cached_property
    def star_rows(self) -> DataFrame:
        return ingest_stellar_hosts(self.sources.stellar_hosts)

    @cached_property
    def cache(self) -> DataFrame:
        delivered = ingest_type_cache(self.sources.type_cache, self.spark)
        return delivered if self.answers is None else corrected_cache(delivered, self.answers)

    @cached_property
    def pages(self) -> DataFrame | None:
        raw = self.sources.planet_pages
        return None if raw is None else pages_table(raw)

    @cached_property
    def merged(self) -> DataFrame:
        if self._merged is not None:
            return self._merged
        return merge_planet_sources(self.catalog, self.supplement)

    @cached_property
    def enrichment(self) -> DataFrame:
        """pl_name, planet_type, from_cache, status (of the page a miss was judged on)."""
        if self._enrichment is not None:
            return self._enrichment
        return enrichment_detail(self.catalog, self.cache, self.pages, self.page_base, self.answers)

    @cached_property
    def labels(self) -> DataFrame:
        return self.enrichment.select("pl_name", "planet_type", "from_cache")

    @cached_property
    def detection_methods(self) -> DataFrame:
        if self.lookups_from is not None:
            return self.lookups_from.detection_methods
        return self._lookup("detection_method_name", "method_id", "method_name")

    @cached_property
    def discovery_facilities(self) -> DataFrame:
        if self.lookups_from is not None:
            return self.lookups_from.discovery_facilities
        return self._lookup("facility_name", "facility_id", "facility_name")

    @cached_property
    def _lookups(self) -> DataFrame:
        return build_lookups(self.merged)

    def _lookup(self, column: str, id_col: str, name_out: str) -> DataFrame:
        return self._lookups.where(F.col("of") == column).select(F.col("id").alias(id_col), F.col("name").alias(name_out))

    @cached_property
    def systems(self) -> DataFrame:
        return build_systems(self.merged)

    @cached_property
    def stars(self) -> DataFrame:
        return build_stars(self.star_rows, self.systems)

    @cached_property
    def named_planets(self) -> DataFrame:
        """Stored planets with method and facility names, without planet_type (no ids are built)."""
        return build_named_planets(self.merged, self.stars)

    @cached_property
    def typed_planets(self) -> DataFrame:
        """Named planets with planet_type; a label outside the allowed ones fails."""
        return label_planets(self.named_planets, self.labels, check=True)

    @cached_property
    def planets_unchecked(self) -> DataFrame:
        unchecked = label_planets(self.named_planets, self.labels, check=False)
        return with_lookup_ids(unchecked, self.detection_methods, self.discovery_facilities)

    @cached_property
    def planets(self) -> DataFrame:
        """Stored planets; evaluating a planet with a label outside the allowed ones fails."""
        return with_lookup_ids(self.typed_planets, self.detection_methods, self.discovery_facilities)

    def tables(self, checked: bool = True) -> dict[str, DataFrame]:
        """The five tables; with checked=False planets carry labels unchecked (see planets_unchecked)."""
        return {
            "detection_methods": self.detection_methods,
            "discovery_facilities": self.discovery_facilities,
            "systems": self.systems,
            "stars": self.stars,
            "planets": self.planets if checked else self.planets_unchecked,
        }

    def write_tables(self, folder: str, checked: bool = True) -> None:
        """Write the five tables below folder, parents first, each from what is already written.

        Stars need the systems and planets need the stars, so a plan of its own for every table would
        average the stellar measurements and merge the systems again.
        """
        for name in TABLE_ORDER:
            table = getattr(self, name if checked or name != "planets" else "planets_unchecked")
            table.write.mode("errorifexists").parquet(f"{folder}/{name}")
            setattr(self, name, self.spark.read.parquet(f"{folder}/{name}"))


class PublishedCatalog(CatalogBuild):
    """The five tables of a published snapshot, offered like a build's but read instead of computed."""

    def __init__(self, tables: dict[str, DataFrame], catalog_edits: DataFrame | None = None):
        self.catalog_edits = catalog_edits
        self.detection_methods = tables["detection_methods"]
        self.discovery_facilities = tables["discovery_facilities"]
        self.systems = tables["systems"]
        self.stars = tables["stars"]
        self.planets = self.planets_unchecked = tables["planets"]
        self.named_planets = self.typed_planets = with_lookup_names(
            self.planets, self.detection_methods, self.discovery_facilities)


def check_planet_type_enum(planets_unchecked: DataFrame) -> DataFrame:
    """Stored planets whose label is not NULL and not exactly one of the allowed labels."""
    return planets_unchecked.where(~valid_planet_type(F.col("planet_type"))).select("pl_name", "planet_type")
