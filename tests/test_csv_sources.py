"""Sources delivered as CSV extracts."""

from __future__ import annotations

import pytest

from skycatalog import jobs
from skycatalog.operators.relational import MissingColumnsError

# Made-up extracts: columns in any order, quotes, commas, line breaks, outer spaces, missing-value spellings.
CATALOG = '''pl_rade,pl_name,hostname,row_no,disc_year,pl_masse
2.5,"Orb, ""the"" b",Orb,2,2020,NaN
1e-1, Orb c ,Orb,1,2021.0,3
,"two\r\nlines",Orb,3,,N/A
4,NA,Orb,4,2001,5
'''
HOSTS = "sy_name,hostname,st_teff\nOrb,Orb,5800\n"
CACHE = 'planet_type,pl_name\ngas giant," Orb c "\nterrestrial,\n'


def _folder(path, **extracts):
    for name, text in extracts.items():
        (path / f"{name}.csv").write_text(text, encoding="utf-8", newline="")
    return str(path)


def test_cells_survive_and_missing_ones_are_null(spark, tmp_path):
    folder = _folder(tmp_path, planet_catalog=CATALOG, stellar_hosts=HOSTS, type_cache=CACHE)
    planets = {r.pl_name: r for r in jobs.build_planets(spark, folder).collect()}
    assert set(planets) == {'Orb, "the" b', " Orb c ", "two\r\nlines"}
    first = planets[" Orb c "]
    assert (first.discovery_year, first.planet_type, first.planet_mass_earth_masses) == (2021, "gas giant", 3.0)
    assert first.planet_radius_earth_radii == pytest.approx(0.1)
    assert planets['Orb, "the" b'].planet_mass_earth_masses is None
    jobs.run_full_refresh(spark, folder, out_root=str(tmp_path / "out"), limit=1)
    assert [r.pl_name for r in jobs.build_planets(spark, str(tmp_path / "out")).collect()] == [" Orb c "]


def test_an_extract_without_a_required_column_is_named(spark, tmp_path):
    folder = _folder(tmp_path, planet_catalog="pl_name,row_no\nx,1\n", stellar_hosts=HOSTS)
    with pytest.raises(MissingColumnsError, match="planet_catalog.*hostname"):
        jobs.run_full_refresh(spark, folder, out_root=str(tmp_path / "out"))
