"""Change sets equal full refreshes; concurrent runs and removals leave each file loaded once or gone."""

import os
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from settlekit.operators import reconcile as R
from settlekit.operators import warehouse as W
from settlekit.plans import incremental as IN
from settlekit.plans import loading as LD
from settlekit.sources.changes import ChangingTables
from settlekit.sources.store import TableStore
from settlekit.sources.tables import load

from lines import cents, detail_line, statement_file

RUN_TS = datetime(2025, 8, 1, 12, 0)
DEPOSIT = ["settlement_date", "expected", "n_entries", "bank_id", "received", "difference", "match_status"]


def rows(df, cols=None):
    return Counter(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def file_of(n, day, entries):
    """A made-up statement file; entries are (nsu, entry type, entry date, net)."""
    details = [detail_line(nsu=str(nsu).zfill(12), inst_nsu=str(nsu).zfill(12), entry_type=kind, entry_date=date, sale_net=cents(net))
               for nsu, kind, date, net in entries]
    return statement_file(f"EXTRATO_ACME_100000001_{day}_{n:05d}", day, details)


FILES = {
    "first": file_of(1, "20240110", [(1, "0", "20240201", 99), (2, "0", "20240201", 50), (3, "1", "20240112", 20)]),
    "settles": file_of(2, "20240201", [(1, "1", "20240201", 99), (2, "1", "20240202", 50)]),
    "corrects": file_of(3, "20240203", [(1, "1", "20240202", 98)]),
    "late": file_of(4, "20240105", [(3, "0", "20240111", 20), (4, "0", "20240301", 10)]),
}


@pytest.fixture()
def inputs(spark):
    bank = spark.createDataFrame([(1, "001 000123 12345", datetime(2024, 2, 1, 9), "CRED Triangulo REPASSE", "99.00")],
                                 "line_id long, account string, posted_at timestamp_ntz, description string, amount string")
    overrides = spark.createDataFrame([(4, 0, None, None)], "nsu long, inst_no int, advance_date date, advance_amount decimal(15,2)")
    return bank.withColumn("amount", F.col("amount").cast("decimal(15,2)")), overrides


def lines_of(spark, *names):
    return spark.createDataFrame([row for name in names for row in FILES[name]], "file_name string, line_no int, line string")


def check_full_refresh(store, bank, overrides):
    tables, fact = IN.reconciled_tables(store), store.visible("entries")
    deposits = R.deposit_match(R.expected_deposits(R.latest_entries(fact)), R.bank_deposits(bank), run_ts=RUN_TS)
    assert rows(tables.current("deposits"), DEPOSIT) == rows(deposits, DEPOSIT)
    assert rows(tables.current("master"), R.MASTER_COLUMNS) == rows(R.reconciliation_master(fact, overrides, deposits), R.MASTER_COLUMNS)


def test_changes_follow_loads_retractions_and_reloads(spark, scratch, inputs):
    store = TableStore(spark, os.path.join(scratch, "wh"))
    changed = {}
    for name in FILES:
        LD.load_all(store, lines_of(spark, name), lines_of(spark, name).limit(0), RUN_TS)
        changed[name] = {r.nsu: r for r in IN.refresh_changes(store, *inputs, RUN_TS).collect()}
        check_full_refresh(store, *inputs)
    assert set(changed["first"]) == {1, 2, 3} and changed["first"][1].status_before is None
    assert {n: (r.status_before, r.status) for n, r in changed["settles"].items()} == {
        1: ("Previsão", "Liquidação Normal"), 2: ("Previsão", "Liquidação Normal")}
    assert set(changed["corrects"]) == {1} and str(changed["corrects"][1].net_before) == "99.00"
    assert set(changed["late"]) == {3, 4}  # an old forecast gives 3 its forecast date only
    assert changed["late"][3].status == changed["late"][3].status_before == "Liquidação Normal"

    LD.load_all(store, lines_of(spark, "first"), lines_of(spark, "first").limit(0), RUN_TS)
    assert IN.refresh_changes(store, *inputs, RUN_TS).count() == 0
    corrects = lines_of(spark, "corrects").select("file_name").distinct()
    store.retract(corrects, RUN_TS)
    assert [(r.nsu, str(r.net)) for r in IN.refresh_changes(store, *inputs, RUN_TS).collect()] == [(1, "99.00")]
    check_full_refresh(store, *inputs)
    store.retract(lines_of(spark, "late", "first").select("file_name").distinct(), RUN_TS)
    IN.refresh_changes(store, *inputs, RUN_TS)
    check_full_refresh(store, *inputs)


def test_removal_rewrites_only_folders_with_hidden_rows(spark, scratch, inputs):
    store = TableStore(spark, os.path.join(scratch, "wh"))
    none = lines_of(spark, "first").limit(0)
    for names in (["first", "settles"], ["corrects"]):
        LD.load_all(store, lines_of(spark, *names), none, RUN_TS)
    folders = {r.file_name: r.load_id for r in store.read("entries").select("file_name", "load_id").distinct().collect()}
    first, _, corrects = (FILES[name][0][0] for name in ("first", "settles", "corrects"))
    out = LD.offboard_files(store, lines_of(spark, "first").select("file_name").distinct(), *inputs, RUN_TS)
    assert {r.file_name: (r.rows_before, r.rows_after) for r in out.collect()} == {
        FILES[name][0][0]: (len(FILES[name]) - 2, 0 if name == "first" else len(FILES[name]) - 2) for name in ("first", "settles", "corrects")}
    stored = {r.file_name: r.load_id for r in store.read("entries").select("file_name", "load_id").distinct().collect()}
    assert first not in stored and stored[corrects] == folders[corrects]
    assert folders[first] not in stored.values() and store.current_ledger().where(F.col("file_name") == first).count() == 0
    assert store.latest_snapshot("master").count() == 2

    # Another store object didn't write the folders: it moves the visible rows and leaves deletion to others.
    other = TableStore(spark, store.root)
    other.retract(lines_of(spark, "corrects").select("file_name").distinct(), RUN_TS)
    assert other.remove_hidden(LD.LOADED_TABLES, RUN_TS) == [f"{store.path('entries')}/load_id={folders[corrects]}"]
    assert {r.file_name for r in store.visible("entries").collect()} == {FILES["settles"][0][0]}


def test_concurrent_runs_load_each_file_once(spark, small_dir, scratch):
    t = {n: load(spark, small_dir, n) for n in ["landing_files", "statement_lines", "extract_lines", "bank_lines", "advance_overrides"]}
    ledger = load(spark, small_dir, "load_ledger")
    alone, shared = (LD.new_store(spark, os.path.join(scratch, name), ledger) for name in ("alone", "shared"))
    expected = {r.file_name: (r.status, r.rows_loaded) for r in LD.daily_ingest(alone, *t.values(), RUN_TS).collect()}
    LD.concurrent_ingests([shared, TableStore(spark, shared.root)], *t.values(), run_ts=RUN_TS)
    found = shared.current_ledger().join(LD.visible_rows_per_file(shared), "file_name", "left").collect()
    assert {r.file_name: (r.status, r.rows or 0) for r in found if r.file_name in expected} == expected
    assert len(found) == len({r.file_name for r in found})
    for name in ("entries", "extract_sales"):
        assert rows(shared.visible(name).drop("loaded_at", "load_id")) == rows(alone.visible(name).drop("loaded_at", "load_id"))
    for name, keys in LD.DIMENSIONS.items():
        assert rows(shared.dimension(name, keys)) == rows(alone.dimension(name, keys))
    assert not shared.refresh_due()
    assert rows(shared.latest_snapshot("master")) == rows(alone.latest_snapshot("master"))


def test_of_two_rows_of_one_version_the_success_counts(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "wh"))
    columns = "file_name string, status string, load_id string, version bigint"
    both = [spark.createDataFrame([row], columns) for row in
            [("a", "SUCESSO", "load-1", 3), ("a", "ERRO", None, 3), ("a", "SUCESSO", "load-2", 3)]]
    for row in both:
        store._append_ledger(row)
    assert [(r.status, r.load_id) for r in store.current_ledger().collect()] == [("SUCESSO", "load-2")]
    store.record(both[1].withColumn("version", F.lit(1)))  # based on an older ledger
    assert store.ledger_log().count() == 3


def test_changing_table_merges_its_change_sets(spark, scratch):
    tables = ChangingTables(spark, os.path.join(scratch, "t"), {"rates": ["id"]})
    assert tables.current("rates", "id int, rate int").count() == 0
    expected, folders = {}, []
    for change in range(12):
        rows_now = [(n, change, False) for n in range(40 if change == 0 else 3)] + [(30 + change, 0, True)] * (change > 0)
        expected.update({n: rate for n, rate, gone in rows_now if not gone})
        for n, _, gone in rows_now:
            if gone:
                expected.pop(n, None)
        tables.commit({"rates": spark.createDataFrame(rows_now, "id int, rate int, gone boolean")})
        assert {r.id: r.rate for r in tables.current("rates").collect()} == expected
        folders.append(tables._rows("rates").select("change").distinct().count())
    assert max(folders) <= 4  # readers never have many change sets to go through


def test_stores_keep_the_attributes_of_the_load_that_saw_them_first(spark, small_dir):
    typed = W.accepted_typed(load(spark, small_dir, "statement_backfill"))
    later = F.col("file_ts") >= F.lit("2025-01-01").cast("timestamp_ntz")
    two_loads = W.dim_insert_missing(W.dim_store(typed.where(~later)), W.dim_store(typed.where(later)), ["store_id"])
    assert rows(W.dim_store_in_two_loads(typed, later)) == rows(two_loads) and two_loads.count() > 0
