"""The habitability dashboards as one long table: a row per figure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skycatalog.plans import analytics
from skycatalog.plans.build import CatalogBuild
from skycatalog.plans.details import unranked_details

FIGURES_SCHEMA = "dashboard string, group_1 string, group_2 string, group_3 string, measure string, value double"


def dashboards(catalog: CatalogBuild) -> dict[str, DataFrame]:
    """The three dashboards over the tables of a catalog, each with the columns of FIGURES_SCHEMA."""
    planets = catalog.named_planets
    wide = unranked_details(planets, catalog.stars, catalog.systems)
    return {
        "hz_comparison": _figures("hz_comparison", analytics.hz_status_comparison(wide),
                                  ["hz_status_from_csv", "hz_status_calculated"], ["planets"]),
        "esi_completeness": _figures("esi_completeness", analytics.esi_completeness(planets),
                                     ["radius_missing", "mass_missing", "temperature_missing"], ["planets"]),
        "method_bias": _figures("method_bias", analytics.method_bias(planets), ["method_name"],
                                ["planets", "radius_missing_rate", "mass_missing_rate", "temperature_missing_rate"]),
    }


def _figures(dashboard: str, rows: DataFrame, groups: list[str], measures: list[str]) -> DataFrame:
    padded = [F.col(g).cast("string") for g in groups] + [F.lit(None).cast("string")] * (3 - len(groups))
    figures = F.explode(F.create_map(*[part for m in measures for part in (F.lit(m), F.col(m).cast("double"))]))
    return rows.select(F.lit(dashboard).alias("dashboard"), *[g.alias(f"group_{i}") for i, g in enumerate(padded, 1)],
                       figures.alias("measure", "value"))
