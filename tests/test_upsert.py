"""Keyed upsert: new keys inserted, listed columns overwritten, the rest kept, update time stamped."""

from datetime import date, datetime
from decimal import Decimal

from settlekit.plans.loading import keyed_upsert

D = Decimal
T0 = datetime(2025, 1, 1)
T1 = datetime(2025, 8, 1, 12)
T2 = datetime(2025, 8, 2, 12)
SCHEMA = "settlement_date date, expected decimal(15,2), match_status string"


def test_upsert_rules_and_repeat(spark):
    target = spark.createDataFrame(
        [(date(2024, 1, 1), D("10.00"), "ok", T0, T0), (date(2024, 1, 2), D("20.00"), "sem_extrato", T0, T0)],
        SCHEMA + ", created_at timestamp_ntz, updated_at timestamp_ntz")
    updates = spark.createDataFrame(
        [(date(2024, 1, 2), D("21.00"), "divergente"), (date(2024, 1, 3), D("30.00"), "ok")], SCHEMA)
    cols = ["expected", "match_status"]
    once = keyed_upsert(target, updates, ["settlement_date"], cols, T1)
    got = {r.settlement_date: tuple(r)[1:] for r in once.collect()}
    assert got == {
        date(2024, 1, 1): (D("10.00"), "ok", T0, T0),
        date(2024, 1, 2): (D("21.00"), "divergente", T0, T1),
        date(2024, 1, 3): (D("30.00"), "ok", T1, T1),
    }
    again = {r.settlement_date: tuple(r)[1:] for r in keyed_upsert(once, updates, ["settlement_date"], cols, T2).collect()}
    for key, row in got.items():
        changed = again[key]
        assert changed[:3] == row[:3]
        assert changed[3] == (T2 if key != date(2024, 1, 1) else T0)
