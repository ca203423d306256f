"""Incremental planet-type labelling from the type cache and the fetched catalog pages.

A planet name keeps its cached label.  Names the cache does not know form the
worklist; each is looked up in the pages table by its page address, judged on the
latest fetch, and classified from its description element.  Only worklist pages
reach the HTML parser.  The new cache version adds the answers of pages that
answered (status 200 or 404), so names whose fetch failed are tried again later.

Runs remember answers: what to take as a name's type (`planet_type`) as long as the
delivered cache gives it the label `old_type`, which is NULL for a name it lacks.  So a
run looks up no page twice, and a label corrected in the delivered cache always counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skycatalog.functions.names import page_url
from skycatalog.functions.pages import classify_description, extract_description
from skycatalog.schemas import EXAMPLE_PAGE_BASE, PLANET_TYPES, UNKNOWN

ANSWERED_STATUSES = (200, 404)


def latest_fetches(pages: DataFrame) -> DataFrame:
    """The latest fetch (greatest fetched_at) of each url: url, status, html; copies of it stay.

    The time is found on narrow columns and hashed for the join, so no HTML is ever sorted.  Only the url is
    a join key, so pages that already lie together by url are not shuffled again.
    """
    known = pages.where(F.col("url").isNotNull())
    newest = known.groupBy("url").agg(F.max("fetched_at").alias("_newest")).withColumnRenamed("url", "_url")
    is_newest = F.coalesce(F.col("fetched_at") >= F.col("_newest"), F.col("_newest").isNull())
    return known.join(newest.hint("shuffle_hash"), (F.col("url") == F.col("_url")) & is_newest).select("url", "status", "html")


def classify_fetches(latest: DataFrame) -> DataFrame:
    """One row per url: description and planet type of its fetch; the description is NULL unless status 200."""
    described = latest.withColumn(
        "description", extract_description(F.when(F.col("status") == 200, F.col("html"))))
    return described.select("url", "status", "description", classify_description(F.col("description")).alias(
        "planet_type")).dropDuplicates(["url"])


def classify_pages(pages: DataFrame) -> DataFrame:
    """One row per url, judged on its latest fetch: status, description, planet_type."""
    return classify_fetches(latest_fetches(pages))


def catalog_names(catalog: DataFrame) -> DataFrame:
    """Distinct non-NULL, non-empty planet names of the catalog."""
    return (catalog.select("pl_name")
            .where(F.col("pl_name").isNotNull() & (F.col("pl_name") != ""))
            .distinct())


def fetch_worklist(catalog: DataFrame, cache: DataFrame, page_base: str = EXAMPLE_PAGE_BASE) -> DataFrame:
    """Catalog names the cache does not know, with their page address, sorted by name."""
    return unsorted_worklist(catalog, cache, page_base).orderBy("pl_name")


def unsorted_worklist(catalog: DataFrame, cache: DataFrame, page_base: str = EXAMPLE_PAGE_BASE) -> DataFrame:
    misses = catalog_names(catalog).join(cache.select("pl_name"), "pl_name", "left_anti")
    return misses.withColumn("url", page_url(F.col("pl_name"), page_base))


def lookup_worklist(worklist: DataFrame, pages: DataFrame | None) -> DataFrame:
    """Worklist names with the classification of their page: pl_name, url, status, planet_type.

    Pages are cut down to worklist addresses before the latest-fetch aggregate and
    the parser, so the cost grows with the misses, not with the page archive.
    """
    if pages is None:
        return worklist.select("pl_name", "url", F.lit(None).cast(T.IntegerType()).alias("status"),
                               F.lit(UNKNOWN).alias("planet_type"))
    wanted = pages.join(worklist.select("url").distinct().hint("shuffle_hash"), "url", "left_semi")
    judged = classify_fetches(latest_fetches(wanted)).select("url", "status", "planet_type")
    return (worklist.join(judged, "url", "left")
            .select("pl_name", "url", "status",
                    F.coalesce(F.col("planet_type"), F.lit(UNKNOWN)).alias("planet_type")))


def corrected_cache(cache: DataFrame, answers: DataFrame) -> DataFrame:
    """The cache with the answers for labels that it still has."""
    better = answers.where(F.col("old_type").isNotNull()).select("pl_name", F.col("old_type").alias("planet_type"),
                                                                 F.col("planet_type").alias("_better"))
    return (cache.join(better, ["pl_name", "planet_type"], "left")
            .select("pl_name", F.coalesce("_better", "planet_type").alias("planet_type")))


def next_answers(answers: DataFrame | None, detail: DataFrame) -> DataFrame:
    """The answers for later runs: those of this run, and earlier ones about other names."""
    fresh = (detail.where(~F.col("from_cache") & F.col("status").isin(*ANSWERED_STATUSES))
             .select("pl_name", F.lit(None).cast("string").alias("old_type"), "planet_type", "status"))
    if answers is None:
        return fresh
    looked_up = F.col("old_type").isNull()
    return (fresh.unionByName(answers.where(looked_up).join(fresh.select("pl_name"), "pl_name", "left_anti"))
            .unionByName(answers.where(~looked_up)))


def enrich_planet_types(catalog: DataFrame, cache: DataFrame, pages: DataFrame | None,
                        page_base: str = EXAMPLE_PAGE_BASE) -> DataFrame:
    """One label per catalog name: pl_name, planet_type, from_cache."""
    return enrichment_detail(catalog, cache, pages, page_base).select("pl_name", "planet_type", "from_cache")


def enrichment_detail(catalog: DataFrame, cache: DataFrame, pages: DataFrame | None,
                      page_base: str = EXAMPLE_PAGE_BASE, answers: DataFrame | None = None) -> DataFrame:
    """Labels with their provenance: pl_name, planet_type, from_cache, status of the page used.

    Names that an earlier run looked up, given in `answers`, are not looked up again.
    """
    names = catalog_names(catalog)
    cached = (names.join(cache, "pl_name", "inner")
              .select("pl_name", "planet_type", F.lit(True).alias("from_cache"),
                      F.lit(None).cast(T.IntegerType()).alias("status")))
    worklist = unsorted_worklist(catalog, cache, page_base)
    if answers is not None:
        known = answers.where(F.col("old_type").isNull()).select("pl_name", "planet_type", F.lit(False).alias("from_cache"), "status")
        cached = cached.unionByName(known.join(worklist.select("pl_name"), "pl_name", "left_semi"))
        worklist = worklist.join(known.select("pl_name"), "pl_name", "left_anti")
    fresh = lookup_worklist(worklist, pages).select("pl_name", "planet_type", F.lit(False).alias("from_cache"), "status")
    return cached.unionByName(fresh)


def new_cache_entries(detail: DataFrame) -> DataFrame:
    """Looked-up names whose page answered, with the label to cache."""
    return (detail.where(~F.col("from_cache") & F.col("status").isin(*ANSWERED_STATUSES))
            .select("pl_name", "planet_type"))


def write_type_cache_rows(cache: DataFrame, detail: DataFrame) -> DataFrame:
    """The next cache version: every old entry unchanged plus the new answers (keys are disjoint)."""
    return cache.select("pl_name", "planet_type").unionByName(new_cache_entries(detail))


def repair_type_cache(cache: DataFrame, pages: DataFrame | None, page_base: str = EXAMPLE_PAGE_BASE) -> DataFrame:
    """A label for each cached name that no later run can reject: pl_name, old_type, planet_type.

    A label that is valid but for its case gets the right case.  Any other invalid label, and Unknown, gives
    way to the type on the name's page, if that page answered with status 200, or else to Unknown.
    """
    folded = F.lower("planet_type")
    valid = F.coalesce(*[F.when(folded == label.lower(), label) for label in PLANET_TYPES if label != UNKNOWN])
    named = cache.select("pl_name", F.col("planet_type").alias("old_type"), valid.alias("_valid"))
    doubtful = named.where(F.col("_valid").isNull())
    judged = lookup_worklist(doubtful.select("pl_name", page_url(F.col("pl_name"), page_base).alias("url")), pages)
    page_type = F.when(F.col("status") == 200, F.col("planet_type"))
    repaired = doubtful.join(judged.select("pl_name", page_type.alias("_page")), "pl_name", "left")
    return (named.where(F.col("_valid").isNotNull()).select("pl_name", "old_type", F.col("_valid").alias("planet_type"))
            .unionByName(repaired.select("pl_name", "old_type", F.coalesce("_page", F.lit(UNKNOWN)).alias("planet_type"))))


def label_source_counts(detail: DataFrame) -> DataFrame:
    """Names per (source, planet_type): 'cache', 'page' (status 200 or 404) or 'none'."""
    source = (F.when(F.col("from_cache"), F.lit("cache"))
              .when(F.col("status").isin(*ANSWERED_STATUSES), F.lit("page"))
              .otherwise(F.lit("none")))
    return (detail.groupBy(source.alias("source"), "planet_type")
            .agg(F.count(F.lit(1)).alias("names")))


def cache_page_conflicts(cache: DataFrame, pages: DataFrame, page_base: str = EXAMPLE_PAGE_BASE) -> DataFrame:
    """Cached labels that differ from the label of the name's latest page (status 200)."""
    keyed = cache.withColumn("url", page_url(F.col("pl_name"), page_base))
    wanted = pages.join(keyed.select("url").distinct(), "url", "left_semi")
    judged = classify_fetches(latest_fetches(wanted)).where(F.col("status") == 200)
    return (keyed.join(judged.select("url", F.col("planet_type").alias("page_type")), "url")
            .where(F.col("planet_type") != F.col("page_type"))
            .select("pl_name", F.col("planet_type").alias("cached_type"), "page_type"))


def stale_cache_entries(cache: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cache entries no catalog row names, and whether their label is a valid one."""
    names = catalog.select("pl_name").where(F.col("pl_name").isNotNull()).distinct()
    return (cache.join(names, "pl_name", "left_anti")
            .select("pl_name", "planet_type",
                    F.coalesce(F.col("planet_type").isin(*PLANET_TYPES), F.lit(False)).alias("valid")))


def page_refetch_changes(pages: DataFrame) -> DataFrame:
    """Urls fetched at two or more distinct times, with first and latest status."""
    fetches = pages.select("url", "fetched_at", "status").where(F.col("url").isNotNull()).dropDuplicates(
        ["url", "fetched_at"])
    per_url = fetches.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min(F.struct("fetched_at", "status")).alias("_first"),
        F.max(F.struct("fetched_at", "status")).alias("_last"))
    return (per_url.where(F.col("fetches") >= 2)
            .select("url", "fetches", F.col("_first.status").alias("first_status"),
                    F.col("_last.status").alias("latest_status"))
            .withColumn("changed", F.col("first_status") != F.col("latest_status")))
