"""Tables that are written are read again by what needs them, instead of being built anew."""

from __future__ import annotations

from skycatalog import jobs


def _raw_files(df) -> list[str]:
    return [f for f in df.inputFiles() if "stellar_hosts" in f or "planet_catalog" in f]


def test_planets_are_built_from_the_written_stars(spark, sample, tmp_path):
    b = jobs.catalog_build(spark, sample)
    expected = {name: sorted(map(str, df.collect())) for name, df in jobs.catalog_build(spark, sample).tables().items()}
    b.write_tables(str(tmp_path))
    assert not any("stellar_hosts" in f for f in b.named_planets.inputFiles())
    assert {name: sorted(map(str, df.collect())) for name, df in b.tables().items()} == expected


def test_the_sql_report_reads_written_tables(spark, sample):
    report = jobs.sql_planet_report(spark, sample)
    assert report.count() == jobs.build_planets(spark, sample).count()
    assert _raw_files(report) == []
