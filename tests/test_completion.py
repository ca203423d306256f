"""Held-out quality of completed planets, their ranges and predicted types."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skycatalog import jobs
from skycatalog.plans import analytics, completion
from skycatalog.session import checkpointed


def _hidden():
    """A fifth of the planets."""
    return F.pmod(F.xxhash64("pl_name", F.lit("hidden")), F.lit(5)) == 0


@pytest.fixture(scope="module")
def features(spark, medium):
    b = jobs.catalog_build(spark, medium)
    return checkpointed(analytics.imputation_features(b.typed_planets, b.stars, b.systems))


@pytest.mark.parametrize("name, widest", [("mass", 5.0), ("radius", 3.0), ("temperature", 1.5)])
def test_hidden_values_lie_in_their_ranges_and_barely_move_the_score(features, name, widest):
    column = completion.STORED[name]
    complete = F.lit(True)
    for c in completion.STORED.values():
        complete = complete & (F.col(c) > 0)
    truth = features.where(complete & _hidden()).select("pl_name", F.col(column).alias("truth"), "esi_computed")
    blanked = features.withColumn(column, F.when(~F.coalesce(complete & _hidden(), F.lit(False)), F.col(column)))
    found = checkpointed(completion.estimates(blanked))
    held = found.where(F.col("parameter") == name).join(truth, "pl_name")
    covered, width = held.select(F.avg(F.col("truth").between(F.col("lower"), F.col("upper")).cast("int")),
                                 F.median(F.col("upper") / F.col("lower"))).first()
    assert 0.8 <= covered <= 0.98 and width <= widest, (covered, width)
    scored = completion.with_estimates(blanked, found).join(truth, "pl_name")
    change = scored.select(F.median(F.abs(F.col("esi_completed") - F.col("esi_computed")))).first()[0]
    assert change <= 0.03, change
    ranges = completion.esi_intervals(blanked).join(truth, "pl_name")
    held = F.col("esi_computed").between(F.col("lower"), F.col("upper"))
    held_share, width = ranges.select(F.avg(held.cast("int")), F.median(F.col("upper") - F.col("lower"))).first()
    print(name, held_share, width)
    assert 0.8 <= held_share <= 0.98 and width <= 0.15, (held_share, width)


def test_score_ranges_of_stored_and_unknown_planets(features):
    found = completion.esi_intervals(features).join(features.select("pl_name", "esi_computed", *completion.STORED.values()), "pl_name")
    rows = found.collect()
    assert len(rows) == features.count()
    for r in rows:
        missing = sum(not (r[c] or 0) > 0 for c in completion.STORED.values())
        assert r.inputs_missing == missing and 0 <= r.lower <= r.upper <= 1
        assert missing or r.lower == r.upper == r.esi_computed


def test_types_of_hidden_planets_are_found(features):
    hide = _hidden() & (F.col("planet_type") != "Unknown") & (F.col("planet_radius_earth_radii") > 0)
    truth = features.where(hide).select("pl_name", "planet_type")
    blanked = features.withColumn("planet_type", F.when(hide, "Unknown").otherwise(F.col("planet_type")))
    right = completion.predict_planet_types(blanked).join(truth, "pl_name").select(
        F.avg((F.col("predicted_type") == F.col("planet_type")).cast("int")), F.count("*")).first()
    assert right[1] == truth.count() and right[0] >= 0.8, right


def test_planets_without_any_measurement_are_completed(features):
    bare = features.limit(3)
    for c in completion.STORED.values():
        bare = bare.withColumn(c, F.lit(None).cast("float"))
    for r in completion.complete_habitability(bare).collect():
        assert (r.radius, r.mass, r.temperature) == pytest.approx((1, 1, 255)) and r.esi_completed == pytest.approx(1)
    assert completion.complete_habitability(features.limit(0)).count() == 0
    assert completion.predict_planet_types(features.limit(0)).count() == 0
