"""Extract (family B) parsing with hand-checked values, CR endings and dirty fields."""

from datetime import date
from decimal import Decimal

import pytest

from settlekit.operators import extract as X

D = Decimal
SCHEMA = "file_name string, line_no int, line string"

SALE_008 = ("00850000001700001231404042024        000000000015387000000000000000990417******0035   3000000000350"
            "300000000035000000000000538000035040652                                                          "
            "      1000000000014849T0000000BRA")
SALE_012 = ("01250000001700001336212042024        000000000005009000000000000000990417******0045   0230000000004"
            "50300000000045000000000000175000045014908                                                        "
            "        2000000000004834                              T0000000BRA")
CREDIT_034 = ("0345000000170000012114804052024000000000014849C341000731004471829          00001231404042024 1000"
              "00000001538700000000000053801/0101500000017")
VENDA_HEADER = ("00205042024MOVIMENT                              MERCADO BOA VISTA LTDA000095100000017DIARIO    "
                "     V3.02               ")


def adjustment(length: int) -> str:
    """A made-up '035' adjustment line padded to ``length`` characters."""
    body = ("035" + "500000017" + "000000077" + "05052024" + "000000000001000" + "D" + "  " + "AJUSTE TARIFA".ljust(28)
            + "990417******0099" + "04042024" + "000012314")
    return body.ljust(length, " ")


@pytest.fixture(scope="module")
def xlines(spark):
    venda = "TRICARD_100000017_20240405_000_VENDA.txt"
    fin = "TRICARD_100000017_20240504_000_FINANCEIRO.txt"
    rows = [
        (venda, 1, VENDA_HEADER), (venda, 2, SALE_008 + "\r"), (venda, 3, SALE_012), (venda, 3, SALE_012),
        (venda, 4, "099000004"),
        (fin, 1, "03004052024MOVIMENT".ljust(125)), (fin, 2, CREDIT_034),
        (fin, 3, adjustment(108)), (fin, 4, adjustment(109)),
        ("TRICARD_1_20240101_000_AJUSTE.txt", 1, "00201012024"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_sales_fields(xlines):
    got = {r.line_no: r for r in X.extract_sales(xlines).collect()}
    assert sorted(got) == [2, 3]
    s = got[2]
    assert (s.record_type, s.outlet, s.summary_no, s.sale_date, s.nsu) == (
        "008", "500000017", "000012314", date(2024, 4, 4), "300000000035")
    assert (s.gross, s.tip, s.fee, s.net) == (D("153.87"), D("0.00"), D("5.38"), D("148.49"))
    assert (s.auth_code, s.sale_time, s.capture_type, s.terminal, s.country, s.inst_count) == (
        "000035", "040652", "1", "T0000000", "BRA", 1)
    i = got[3]
    assert (i.nsu, i.inst_count, i.fee, i.net, i.auth_code) == ("300000000045", 2, D("1.75"), D("48.34"), "000045")


def test_financial_fields_and_optional_adjustment_fields(xlines):
    got = {r.line_no: r for r in X.extract_financial(xlines).collect()}
    c = got[2]
    assert (c.outlet, c.document_no, c.entry_date, c.amount, c.credit_debit) == (
        "500000017", "00000121148", date(2024, 5, 4), D("148.49"), "C")
    assert (c.bank, c.branch, c.account, c.summary_no, c.original_txn_date, c.txn_type) == (
        "341", "000731", "004471829", "000012314", date(2024, 4, 4), "1")
    assert (c.summary_gross, c.fee, c.inst_label, c.credit_status, c.original_outlet) == (
        D("153.87"), D("5.38"), "01/01", "01", "500000017")
    assert c.adjustment_reason is None and c.original_credit is None
    short, long_ = got[3], got[4]
    # A 108-character adjustment is not longer than the summary number's end (108): absent.
    assert short.summary_no is None and long_.summary_no == "000012314"
    assert short.adjustment_reason == "AJUSTE TARIFA" and short.card_number == "990417******0099"
    assert short.bank is None and short.fee is None and short.amount == D("10.00")


def test_headers_and_verdicts(xlines):
    h = {r.file_name: r for r in X.extract_headers(xlines, date(2025, 8, 1)).collect()}
    v = h["TRICARD_100000017_20240405_000_VENDA.txt"]
    assert (v.kind, v.header_type, v.header_ok, v.issued_on, v.literal, v.trade_name, v.version) == (
        "VENDA", "002", True, date(2024, 4, 5), "MOVIMENT", "MERCADO BOA VISTA LTDA", "V3.02")
    assert h["TRICARD_1_20240101_000_AJUSTE.txt"].kind is None
    verdicts = {r.file_name: (r.status, r.rows) for r in X.extract_verdicts(xlines, date(2025, 8, 1)).collect()}
    assert verdicts["TRICARD_100000017_20240405_000_VENDA.txt"] == ("SUCESSO", 2)
    assert verdicts["TRICARD_1_20240101_000_AJUSTE.txt"] == ("ERRO", 0)


def test_dirty_values(spark):
    name = "TRICARD_9_20240101_000_VENDA.txt"
    bad_amount = SALE_008[:37] + "00000000000A387" + SALE_008[52:]
    zero_date = SALE_008[:21] + "00000000" + SALE_008[29:]
    blank_count = SALE_012[:86] + "  " + SALE_012[88:]
    junk_count = SALE_012[:86] + "x1" + SALE_012[88:]
    rows = [(name, 1, VENDA_HEADER), (name, 2, bad_amount), (name, 3, zero_date), (name, 4, blank_count),
            (name, 5, junk_count)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.line_no: r for r in X.extract_sales(df).collect()}
    assert got[2].gross == D("0.00")
    assert got[3].sale_date is None
    assert got[4].inst_count == 1
    assert got[5].inst_count is None
    verdict = X.extract_verdicts(df, date(2025, 8, 1)).first()
    assert verdict.status == "ERRO" and verdict.rows == 0
