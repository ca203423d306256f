"""What a load stores, drops and refuses, on the small invented catalog."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skycatalog.plans import details, edits
from skycatalog.plans.build import check_planet_type_enum
from skycatalog.sinks.snapshot import publish_tables, read_published
from tests.fixture import PLANETS, STARS, load, planet

EDITS = "edit_id long, edited_at timestamp, target string, op string, name string, new_name string, reason string"


@pytest.fixture(scope="module")
def tables(spark):
    return load(spark)


def keyed(df):
    return {r[0]: r for r in df.collect()}


def feed(spark, *rows):
    return spark.createDataFrame([(i, None, *row, "") for i, row in enumerate(rows)], EDITS)


def test_every_row_finds_its_table(tables):
    sizes = {name: df.count() for name, df in tables.items()}
    assert sizes == {"detection_methods": 2, "discovery_facilities": 2, "systems": 3, "stars": 4, "planets": 5}
    assert {r.method_id: r.method_name for r in tables["detection_methods"].collect()} == {1: "Imaging", 2: "Microlensing"}
    lensed = keyed(tables["planets"])["Velmar A b"]
    assert (lensed.method_id, lensed.facility_id, lensed.planet_type) == (2, 2, "Unknown")
    assert lensed.visualization_url.endswith("Velmar_A_b") and lensed.planet_mass_earth_masses is None


def test_children_outlive_deleted_parents(spark, tables):
    gone = feed(spark, ("star", "delete", "Quorl", None), ("system", "delete", "Velmar A", None))
    after = edits.apply_catalog_edits(tables["systems"], tables["stars"], tables["planets"], gone)
    assert set(keyed(after["stars"])) == {"Ostrin 12", "Velmar A", "Velmar B"}
    assert {name: r.system_key for name, r in keyed(after["stars"]).items() if "Velmar" in name} == {"Velmar A": None, "Velmar B": None}
    planets = keyed(after["planets"])
    assert len(planets) == 5 and planets["Quorl b"].star_name is None and planets["Velmar A b"].star_name == "Velmar A"


def test_a_second_load_replaces_the_first(spark, tables, tmp_path):
    for _ in range(2):
        publish_tables(tables, str(tmp_path))
    assert read_published(spark, str(tmp_path))["planets"].count() == len(PLANETS)


@pytest.mark.parametrize("planets,stars", [([], STARS), (PLANETS, {}), ([], {})])
def test_nothing_in_nothing_out(spark, planets, stars):
    assert load(spark, planets, stars)["planets"].count() == 0


def test_planets_need_a_stored_star_and_stars_a_stored_system(spark):
    lost = planet("Drift b", "Drift")
    built = load(spark, [*PLANETS, lost], {**STARS, "Drift": ("Elsewhere", 5000.0, 0.0)})
    assert "Drift" in keyed(built["systems"]) and "Drift" not in keyed(built["stars"])
    assert "Drift b" not in keyed(built["planets"])


def test_an_unknown_label_stops_the_load(spark, tmp_path):
    planets = [*PLANETS, planet("Quorl c", "Quorl", type="ice cube")]
    found = check_planet_type_enum(load(spark, planets, check=False)["planets"]).collect()
    assert [tuple(r) for r in found] == [("Quorl c", "ice cube")]
    built = load(spark, planets)
    for read in (lambda p: p.count(), lambda p: p.select("pl_name").collect(), lambda p: p.select("esi").collect()):
        with pytest.raises(PySparkException, match="ice cube"):
            read(built["planets"])
    with pytest.raises(PySparkException):
        publish_tables(built, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path))


def test_a_new_name_brings_a_new_address(spark, tables):
    planets = keyed(edits.rename_planets(tables["planets"], feed(spark, ("planet", "rename", "Quorl b", "Big Quorl"))))
    assert "Quorl b" not in planets and planets["Big Quorl"].visualization_url.endswith("Big_Quorl")


def test_a_taken_name_stops_the_rename(spark, tables):
    taken = edits.rename_planets(tables["planets"], feed(spark, ("planet", "rename", "Quorl b", "Velmar A b")))
    for read in (lambda p: p.count(), lambda p: p.select("esi").collect()):
        with pytest.raises(PySparkException, match=edits.COLLISION_MESSAGE):
            read(taken)


def _named(t):
    return details.with_lookup_names(t["planets"], t["detection_methods"], t["discovery_facilities"])


def test_details_derive_what_the_tables_do_not_store(tables):
    t = tables
    found = {r.pl_name: r for r in details.planet_details(_named(t), t["stars"], t["systems"]).collect()}
    # Twice Earth's radius with 8 and 16 times its mass: once and twice its density of 5513.26 kg/m3.
    assert found["Ostrin 12 b"].density_kgm3 == pytest.approx(5513.26, rel=1e-5)
    assert found["Ostrin 12 d"].density_kgm3 == pytest.approx(2 * 5513.26, rel=1e-5)
    assert {n[-1]: r.planet_order_in_system for n, r in found.items() if n.startswith("Ostrin")} == {"b": 1, "c": 2, "d": 3}
    # At the Sun's luminosity the zone reaches from 0.91 to 1.89 AU, and optimistically to 2.5.
    assert found["Ostrin 12 c"].hz_status_calculated == "Conservative" and found["Ostrin 12 d"].hz_status_calculated == "Optimistic"
    assert found["Velmar A b"].hz_status_calculated == "Outside"
    assert [found[n].star_spectral_class_approx for n in ("Ostrin 12 b", "Velmar A b", "Quorl b")] == ["F", "K", "A"]
    assert found["Ostrin 12 b"].distance_ly == pytest.approx(326.156)


def test_summary_puts_the_busiest_pair_first(tables):
    t = tables
    first, second = details.discovery_summary(_named(t), t["stars"], t["systems"]).collect()
    assert (first.method_name, first.number_of_planets, first.average_esi) == ("Imaging", 4, 0.5)
    assert (second.facility_name, second.average_sma_au, second.average_distance_pc) == ("Halden Array", 0.5, 8.0)
    counts = details.planet_counts(t["planets"].where(F.col("method_id") == 1), t["detection_methods"], "method_id", "method_name")
    assert {r.method_name: r.planet_count for r in counts.collect()} == {"Imaging": 4, "Microlensing": 0}
