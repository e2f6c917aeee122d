"""Indexed lookups against a filter over whole collections."""

import pathlib

import pytest

from ledgerline.plans import queries as Q
from ledgerline.sources import lookups


@pytest.fixture(scope="module")
def stored(spark, data_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("collections"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    Q.store_collections(spark, f"{data_dir}/sf0.01", path)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return path


def plain(spark, path, collection, column, value):
    rows = [r.asDict() for r in spark.read.parquet(f"{path}/{collection}").collect()]
    return sorted(str((collection, column, value, r.get("adsh"), r.get("tag"), r.get("version"), r["kafka_metadata"]))
                  for r in rows if str(r[column]) == value and r[column] is not None)


def test_default_lookups_find_the_smallest_value_of_every_column(spark, stored):
    wanted = lookups.smallest_values(spark, stored)
    assert sorted((c, n) for c, n, _ in wanted) == sorted((c, n) for c, names in lookups.INDEXED.items() for n in names)
    for collection, column, value in wanted:
        values = [r[0] for r in spark.read.parquet(f"{stored}/{collection}").select(column).collect()]
        assert value == str(min(v for v in values if v is not None))
    expected = sorted(x for w in wanted for x in plain(spark, stored, *w))
    assert sorted(str(tuple(r)) for r in lookups.look_up(spark, stored, wanted + wanted).collect()) == expected


def test_a_lookup_reads_few_files_and_writes_none(spark, stored):
    before = sorted(pathlib.Path(stored).rglob("*"))
    wanted = next(w for w in lookups.smallest_values(spark, stored) if w[:2] == ("num_data", "adsh"))
    found = lookups.look_up(spark, stored, [wanted])
    files = found.inputFiles()
    assert found.count() > 0 and len(files) < len(spark.read.parquet(f"{stored}/num_data").inputFiles())
    assert sorted(pathlib.Path(stored).rglob("*")) == before


def test_unknown_values_and_columns(spark, stored):
    name = next(w[2] for w in lookups.smallest_values(spark, stored) if w[1] == "name")
    assert lookups.look_up(spark, stored, [("sub_data", "name", name + " "), ("num_data", "ddate", None)]).count() == 0
    with pytest.raises(ValueError):
        lookups.look_up(spark, stored, [("num_data", "value", "1")])
