"""Column functions: name transforms, page descriptions, physics, CSV cell parsing."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skycatalog.functions import astro
from skycatalog.functions.names import name_key, page_url, visualization_url
from skycatalog.functions.pages import DescriptionParser, classify_description, extract_description, extract_description_text
from skycatalog.sources.ingest import ingest_supplement


def one(spark, expr, schema="x double", rows=((1.0,),)):
    return [r[0] for r in spark.createDataFrame(list(rows), schema).select(expr.alias("y")).collect()]


def test_name_key_folds_case_spaces_and_hyphens(spark):
    names = [("Kepler-22 b",), ("KEPLER 22-B",), ("Kepler 22 b",), ("kepler\x1c22 b",), (None,)]
    got = one(spark, name_key(F.col("x")), "x string", names)
    assert got == ["kepler22b"] * 4 + [None]


def test_page_and_visualization_addresses(spark):
    got = spark.createDataFrame([("Kepler-22 b",)], "n string").select(
        page_url(F.col("n"), "https://base/"), visualization_url(F.col("n"))).first()
    assert got[0] == "https://base/kepler-22-b/"
    assert got[1] == "https://eyes.nasa.gov/apps/exo/#/planet/Kepler-22_b"


# Pages below are made up for the test.
PAGE = '<html><head><style>.custom-field span{{x}}</style></head><body>{}</body></html>'


@pytest.mark.parametrize("body,expected", [
    ('<div class="custom-field"><span>A gas giant, not Neptune-like</span></div>', "Neptune-like"),
    ('<div class="custom-field"><span>a super-Earth world</span></div>', "Unknown"),
    ('<div class="custom-field"><span>a gas <b>giant</b> world</span></div>', "Unknown"),
    ('<div class="custom-field"><span>plain</span><span>a terrestrial world</span></div>', "Unknown"),
    ('<div class="meta custom-field wide"><p><em>x</em></p><p><span>A Super Earth</span></p></div>',
     "super Earth"),
    ('<!-- <div class="custom-field"><span>gas giant</span></div> --><div class="x"><span>gas giant</span></div>',
     "Unknown"),
    ('<div class="summary"><span>terrestrial</span></div>', "Unknown"),
    ('<div class="custom-field"><span>Ein terrestrial Planet &amp; Ümlaut</span></div>', "terrestrial"),
])
def test_page_classification(spark, body, expected):
    df = spark.createDataFrame([(PAGE.format(body),)], "html string")
    got = df.select(classify_description(extract_description(F.col("html")))).first()[0]
    assert got == expected


def test_description_text_rules():
    html = '<div class="custom-field"><span> Foo <!-- gas giant --> bar <i> baz </i></span></div>'
    assert extract_description_text(html) == "foobarbaz"
    assert extract_description_text('<div class="custom-field"><p>no span</p></div>') is None
    assert extract_description_text(None) is None
    assert extract_description_text('<div class="custom-field"><span>A &lt;b&gt; Q</span></div>') == "a <b> q"


@pytest.mark.parametrize("start, left", [
    ("<!DOCTYPE html><title>A &amp; B</title><style>p{}</style><p class=\"x\">Q &lt; R</p>", ""),
    ("<p>a</p><br/><p>b</p>", "<br/><p>b</p>"),
    ("<script>if (a<b) {}</script>", "<script>if (a<b) {}</script>"),
    ("<textarea><div></textarea>", "<textarea><div></textarea>"),
    ("<p title='x'>", "<p title='x'>"),
])
def test_plain_markup_is_read_without_the_general_parser(start, left):
    fed = []

    class Recording(DescriptionParser):
        def feed(self, data):
            fed.append(data)
            super().feed(data)

    Recording().feed_page(start)
    assert fed == [left]
    page = start + '<div class="custom-field"><span>A &amp; B<b> c</b></span></div>'
    assert extract_description_text(page) == "a & bc"


def test_density_examples_and_guards(spark):
    rows = [(1.0, 1.0), (11.0, 300.0), (0.9, 0.8), (0.0, 1.0), (1.0, -1.0), (None, 1.0)]
    got = one(spark, astro.planet_density(F.col("r"), F.col("m")), "r double, m double", rows)
    assert got[0] == pytest.approx(5513.259, rel=1e-6)
    assert got[1] == pytest.approx(1242.658, rel=1e-6)
    assert got[2] == pytest.approx(6050.216, rel=1e-6)
    assert got[3:] == [None, None, None]


def test_light_years(spark):
    assert one(spark, astro.parsec_to_ly(F.col("x")), rows=((10.5,),))[0] == pytest.approx(34.24638, rel=1e-6)
    assert one(spark, astro.parsec_to_ly(F.col("x")), rows=((None,),))[0] is None


def test_spectral_class_thresholds(spark):
    temps = [(30000.0,), (29999.5,), (10000.0,), (9999.5,), (7500.0,), (6000.0,), (5200.0,), (3700.0,),
             (2400.0,), (2399.5,), (None,)]
    got = one(spark, astro.spectral_class(F.col("x")), rows=temps)
    assert got == ["O", "B", "B", "A", "A", "F", "G", "K", "M", "Cooler than M", "Unknown"]


def test_habitable_zone_bounds_for_solar_luminosity(spark):
    df = spark.createDataFrame([(0.0,)], "l double")
    b = astro.hz_bounds(F.col("l"))
    got = df.select(*[b[k] for k in astro.HZ_FLUX]).first()
    assert list(got) == pytest.approx([0.909091, 1.88679, 0.561798, 2.5], rel=1e-5)


def test_hz_status_catalog_null_bound_falls_through(spark):
    df = spark.createDataFrame([(1.0, 0.8, None, 0.7, 2.0)], "a double, ci double, co double, oi double, oo double")
    got = df.select(astro.hz_status_catalog(*[F.col(c) for c in df.columns])).first()[0]
    assert got == "Optimistic"


def test_orbit_equal_to_each_bound_is_inside(spark):
    rows = [(0.8, 0.8, 1.5, 0.7, 2.0), (1.5, 0.8, 1.5, 0.7, 2.0), (0.7, 0.8, 1.5, 0.7, 2.0),
            (2.0, 0.8, 1.5, 0.7, 2.0), (2.1, 0.8, 1.5, 0.7, 2.0), (None, 0.8, 1.5, 0.7, 2.0)]
    df = spark.createDataFrame(rows, "a float, ci float, co float, oi float, oo float")
    got = [r[0] for r in df.select(astro.hz_status_catalog(*[F.col(c) for c in df.columns])).collect()]
    assert got == ["Conservative", "Conservative", "Optimistic", "Optimistic", "Outside", "Unknown"]


def test_calculated_status_at_computed_bound(spark):
    df = spark.createDataFrame([(0.0,)], "l double")
    inner = df.select(astro.hz_bound(F.col("l"), "hz_conservative_inner_au")).first()[0]
    rows = spark.createDataFrame([(inner, 0.0), (None, 0.0), (1.0, None)], "a float, l double")
    got = [r[0] for r in rows.select(astro.hz_status_calculated(F.col("a"), F.col("l"))).collect()]
    assert got == ["Conservative", "Unknown (Input Missing)", "Unknown (Input Missing)"]


def test_esi_examples(spark):
    rows = [(1.0, 1.0, 255.0), (1.0, 1.0, 288.0), (2.0, 8.0, 300.0), (1.0, None, 255.0), (0.0, 1.0, 255.0)]
    got = one(spark, astro.esi_score(F.col("r"), F.col("m"), F.col("t")), "r double, m double, t double", rows)
    assert got[:3] == pytest.approx([1.0, 0.916251, 0.781381], rel=1e-6)
    assert got[3:] == [None, None]


def test_esi_components_of_earth(spark):
    df = spark.createDataFrame([(1.0, 1.0)], "m double, r double")
    got = df.select(astro.relative_density(F.col("m"), F.col("r")), astro.escape_velocity(F.col("m"), F.col("r")))
    assert list(got.first()) == [1.0, 1.0]


def test_supplement_cells(spark):
    cols = ["row_no", "P_NAME", "P_DETECTION", "P_DISCOVERY_FACILITY", "S_CONSTELLATION_ENG", "P_ESI",
            "S_DISTANCE", "S_HZ_CON_MIN", "S_HZ_CON_MAX", "S_HZ_OPT_MIN", "S_HZ_OPT_MAX"]
    rows = [(1, " X b ", "NA", "Scope ", "Lyra", "1.234E-01", "12.5", "#N/A", "n/a", "abc", "1e3"),
            (2, "", "Transit", "", "", "nan", "", "NULL", "None", "-nan", "+.5")]
    schema = T.StructType([T.StructField("row_no", T.LongType())]
                          + [T.StructField(c, T.StringType()) for c in cols[1:]])
    out = ingest_supplement(spark.createDataFrame(rows, schema)).orderBy("row_no").collect()
    assert out[0]["pl_name_local"] == " X b " and out[0]["detection_method_name"] is None
    assert out[0]["facility_name"] == "Scope " and math.isclose(out[0]["esi"], 0.1234)
    assert out[0]["hz_conservative_inner_au"] is None and out[0]["hz_optimistic_inner_au"] is None
    assert out[0]["hz_optimistic_outer_au"] == 1000.0
    assert out[1]["pl_name_local"] is None and out[1]["esi"] is None and out[1]["hz_optimistic_outer_au"] == 0.5


def test_supplement_missing_column_is_empty(spark):
    df = spark.createDataFrame([(1, "X")], "row_no long, P_NAME string")
    assert ingest_supplement(df).count() == 0
