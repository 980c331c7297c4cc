"""The range-partitioned predecessor scan equals the per-key window, also for a very large key."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from settlekit.operators import reconcile as R
from settlekit.operators import warehouse as W
from settlekit.sources.tables import load


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_history_equals_window_on_real_files(spark, small_dir):
    fact = W.fact_entries(load(spark, small_dir, "statement_lines"))
    assert rows(R.entry_version_history(fact)) == rows(R.entry_version_history_by_window(fact))


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_history_with_one_hot_key_over_many_partitions(spark, partitions):
    # Made-up versions: key (1, 1) holds most rows; entry type and net change now and then.
    base = datetime(2024, 1, 1)
    data = []
    for i in range(300):
        data.append((f"F{i:04d}", 2, base + timedelta(hours=i), 1, 1,
                     "Previsão" if i % 7 else "Liquidação Normal", date(2024, 2, 1) + timedelta(days=i % 5),
                     2, Decimal("10.00"), Decimal(i % 3)))
    for k in range(2, 12):
        for i in range(k % 4 + 1):
            data.append((f"G{i:04d}", k, base + timedelta(days=i), k, 0, "Previsão", date(2024, 3, 1),
                         0, Decimal("1.00"), Decimal("5.00")))
    # An exact copy inside one file is a separate version.
    data.append(("G0000", 3, base, 2, 0, "Previsão", date(2024, 3, 1), 0, Decimal("1.00"), Decimal("5.00")))
    fact = spark.createDataFrame(data, "file_name string, line_no int, file_ts timestamp_ntz, nsu bigint, "
                                       "inst_no int, entry_type string, entry_date date, inst_count int, "
                                       "inst_net decimal(15,2), sale_net decimal(15,2)")
    got = R.entry_version_history(fact, partitions=partitions)
    assert rows(got) == rows(R.entry_version_history_by_window(fact))
    assert max(r.version_no for r in got.filter("nsu = 1").collect()) == 300
