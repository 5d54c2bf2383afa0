"""Stored tables that change in place and lose old versions; all rows are made up for the tests."""

import glob
import random

import pytest

from bouncebook.config import ReportConfig
from bouncebook.plans.nsf_events import nsf_events
from bouncebook.sources import store
from bouncebook.sources.schemas import SOURCE_SCHEMAS
from bouncebook.sources.store import KeyedTable, VersionedTable

SCHEMA = "loan STRING, day INT, amount INT"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def files(folder):
    return glob.glob(f"{folder}/**/*.parquet", recursive=True)


def test_changes_write_only_their_rows_and_merge_to_the_same(spark, scratch):
    rng = random.Random(3)
    table = KeyedTable(spark, f"{scratch}/t", SCHEMA, ("loan",))
    assert table.read().collect() == [] and table.last_batch() is None
    expected = {loan: [(loan, d, 1) for d in range(3)] for loan in [None, *map(str, range(200))]}
    for batch in range(5):
        changed = list(expected) if batch == 0 else rng.sample(list(expected), 4) + [None]
        for loan in changed:
            expected[loan] = [(loan, d, batch) for d in range(rng.randrange(4))]
        new = spark.createDataFrame([r for loan in changed for r in expected[loan]] + [("absent", 1, 1)], SCHEMA)
        keys = spark.createDataFrame([(loan,) for loan in changed], "loan STRING")
        table.upsert(keys, new, batch)
        table.upsert(keys, new.limit(0), batch)  # a replay changes nothing
        if batch:
            written = spark.read.parquet(f"{scratch}/t/changes/b{batch:012d}/rows").count()
            assert written == sum(len(expected[loan]) for loan in set(changed))
        if batch == 2:
            table.merge()
        assert rows(table.read()) == sorted((r for found in expected.values() for r in found), key=str)
    before = rows(table.read())
    table.merge()
    table.merge()
    reader = KeyedTable(spark, f"{scratch}/t", SCHEMA, ("loan",))
    reader.remove_merged()  # removes nothing: it wrote nothing
    assert len(files(f"{scratch}/t/changes")) > 0
    table.remove_merged()
    assert files(f"{scratch}/t/changes") == []
    assert rows(reader.read()) == before and reader.last_batch() == 4


def test_a_stopped_merge_changes_nothing(spark, scratch, monkeypatch):
    table = KeyedTable(spark, f"{scratch}/t", SCHEMA, ("loan",))
    for batch in range(2):
        table.upsert(spark.createDataFrame([("a",)], "loan STRING"), spark.createDataFrame([("a", 1, batch)], SCHEMA), batch)
    with monkeypatch.context() as patch:
        patch.setattr(table, "_commit", lambda *args: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            table.merge()
    table.remove_merged()
    assert rows(table.read()) == [("a", 1, 1)]
    table.merge()
    table.remove_merged()
    assert rows(table.read()) == [("a", 1, 1)]


def test_old_versions_expire_but_never_the_published_one(spark, scratch, monkeypatch):
    table = VersionedTable(spark, f"{scratch}/t", SCHEMA, ("day",))
    data = spark.createDataFrame([("a", 1, 1), ("b", 2, 1)], SCHEMA)
    versions = [table.write(data)]
    table.publish("expiring")
    versions += [table.write(data) for _ in range(3)]
    data.write.partitionBy("day").parquet(table.version_path("stopped"))  # never committed

    # A stop after the first removal: the expired versions are gone for readers, the view still works.
    removed = []
    def stop(session, folder):
        if removed:
            raise RuntimeError("stopped")
        removed.append(folder)
    with monkeypatch.context() as patch:
        patch.setattr(store, "remove_data", stop)
        table.write(data)
        with pytest.raises(RuntimeError):
            table.expire(keep=2)
    assert spark.table("expiring").count() == 2
    table.publish("expiring")
    assert table.expire(keep=2) == [table.version_path(versions[1])]  # the stand-in above removed nothing
    assert table.versions()[-2] == versions[3] and len(table.versions()) == 2
    assert spark.table("expiring").count() == 2 and table.read().count() == 2
    for version in (versions[0], versions[2]):
        assert files(table.version_path(version)) == []
        with pytest.raises(FileNotFoundError):
            table.read(version)
    assert len(files(table.version_path("stopped"))) > 0
    kept = table.versions()
    other = VersionedTable(spark, f"{scratch}/t", SCHEMA, ("day",))
    other.expire(keep=2)
    assert other.versions() == kept
    assert other.expire(keep=1) == [table.version_path(v) for v in (versions[1], kept[0])]


def test_rows_known_to_have_changed_are_written_without_a_lookup(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ("loan",))
    rows = spark.createDataFrame([("a", 1, 0), (None, 2, 0)], SCHEMA)
    keys = rows.select("loan")
    table.upsert(keys, rows, 0, only_changed=True)
    table.upsert(keys.where("loan is null"), rows.where("loan is null").limit(0), 1, only_changed=True)
    assert [tuple(r) for r in table.read().collect()] == [("a", 1, 0)]


@pytest.fixture
def only_asked_broadcasts(spark):
    """Spark broadcasts nothing on its own, as with large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_keys_that_change_again_do_not_make_stored_rows_move(spark, scratch, monkeypatch, capsys, only_asked_broadcasts):
    monkeypatch.setattr(store, "FEW_KEYS", 3)
    table = KeyedTable(spark, f"{scratch}/again", SCHEMA, ("loan",))
    for batch in range(4):
        new = spark.createDataFrame([("a", 1, batch), ("b", 1, batch)], SCHEMA)
        table.upsert(new.select("loan"), new, batch)
    found = table.read()
    assert rows(found) == [("a", 1, 3), ("b", 1, 3)]
    found.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_ledger_postings_stay_where_they_are_for_few_platform_b_bounces(spark, capsys, only_asked_broadcasts):
    sources = [spark.createDataFrame([], SOURCE_SCHEMAS[name]) for name in ("charges_a", "charges_b", "charge_details_b", "ledger")]
    nsf_events(*sources, ReportConfig()).explain(extended=True)
    joins = [line for line in capsys.readouterr().out.splitlines() if "LeftSemi" in line]
    assert any("rightHint=(strategy=broadcast)" in line for line in joins)
