"""Statement (family A) parsing, envelope gates and one-mutation-per-rule verdicts."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lines import detail_line, header_line, statement_file, trailer_line
from settlekit.functions import layouts as L
from settlekit.operators import quality as Q
from settlekit.operators import statement as S
from settlekit.operators import warehouse as W

D = Decimal
SCHEMA = "file_name string, line_no int, line string"

# A detail line as delivered in a statement file (blank instalment NSU and receivable operation).
REAL_CV = ('CV01287340500016110000000156020240102154401020240103D5000000142460000000014000000014106473499******'
           '8360   0000            000000000000000000000000000000000341000731004471829  M6SWFK      00200300000'
           '00008400000000056000000000000000000000000000000000000000000000000000000000PED-77172922             '
           '     BRA7000000171000000171287340500016120240103  001560                          00000000000000002')


def test_real_line_slices_and_types(spark):
    name = "EXTRATO_ZETAPAG_100000017_20240103_00002"
    rows = [(name, 1, header_line("20240103", "100000017")), (name, 2, REAL_CV), (name, 3, trailer_line(3))]
    lines = spark.createDataFrame(rows, SCHEMA)
    d = S.statement_details(lines).first()
    assert (d.store_id, d.nsu, d.sale_date, d.sale_time, d.entry_type, d.product_kind) == (
        "012873405000161", "100000001560", "20240102", "154401", "0", "D")
    assert (d.card_number, d.inst_no, d.inst_count, d.inst_nsu, d.auth_code) == (
        "000473499******8360", "00", "00", "000000000000", "000000M6SWFK")
    assert (d.bank, d.branch, d.account, d.brand, d.product, d.order_code) == (
        "341", "000731", "004471829", "002", "003", "PED-77172922")
    assert (d.selling_merchant, d.paying_merchant, d.payee_tax_id, d.origin_nsu, d.record_seq) == (
        "700000017", "100000017", "12873405000161", "001560", "000002")
    assert d.receivable_op_seq == "" and d.receivable_op_no == ""
    t = S.typed_entries(S.statement_details(lines)).first()
    assert (t.nsu, t.sale_date, t.entry_type, t.capture_method, t.brand, t.product) == (
        100000001560, date(2024, 1, 2), "Previsão", "Internet", "Visa", "Visa Débito")
    assert (t.sale_gross, t.sale_fee, t.sale_net, t.interchange_fee, t.inst_nsu) == (
        D("142.46"), D("1.40"), D("141.06"), D("0.84"), 0)
    # A blank receivable operation sequence breaks its two-character rule.
    fields = {r.field for r in Q.field_violations(S.statement_details(lines)).collect()}
    assert fields == {"receivable_op_seq"}


def test_envelope_gates(spark):
    ok = statement_file("EXTRATO_A_100000001_20240110_00001", "20240110", [detail_line()])
    bad_version = [(n, i, line.replace("002.0a", "003.0b") if i == 1 else line)
                   for n, i, line in statement_file("EXTRATO_A_100000001_20240110_00002", "20240110", [detail_line()])]
    wrong_recipient = statement_file("EXTRATO_A_100000001_20240110_00003", "20240110", [detail_line()],
                                     recipient="999999999")
    bad_date = statement_file("EXTRATO_A_100000001_20240110_00004", "20240231", [detail_line()])
    no_trailer = statement_file("EXTRATO_A_100000001_20240110_00005", "20240110", [detail_line()])[:-1]
    blank_last = statement_file("EXTRATO_A_100000001_20240110_00006", "20240110", [detail_line()]) + [
        ("EXTRATO_A_100000001_20240110_00006", 4, "")]
    crlf = [(n, i, line + "\r") for n, i, line in
            statement_file("EXTRATO_A_100000001_20240110_00007", "20240110", [detail_line()])]
    no_details = statement_file("EXTRATO_A_100000001_20240110_00008", "20240110", [])
    rows = ok + bad_version + wrong_recipient + bad_date + no_trailer + blank_last + crlf + no_details
    lines = spark.createDataFrame(rows, SCHEMA)
    gates = {r.file_name[-5:]: r for r in Q.envelope_check(S.statement_envelope(lines)).collect()}
    assert gates["00001"].passed and gates["00007"].passed
    assert not gates["00002"].version_ok and not gates["00003"].recipient_ok
    assert not gates["00004"].date_ok and not gates["00005"].trailer_ok and not gates["00006"].trailer_ok
    verdicts = {r.file_name[-5:]: r.status for r in W.statement_verdicts(lines).collect()}
    assert verdicts == {"00001": "SUCESSO", "00002": "ERRO", "00003": "ERRO", "00004": "ERRO",
                        "00005": "ERRO", "00006": "ERRO", "00007": "SUCESSO", "00008": "ERRO"}
    crlf_ts = [r.file_ts for r in W.statement_verdicts(lines).collect() if r.file_name.endswith("00007")]
    assert crlf_ts == [datetime(2024, 1, 10, 8, 0, 0)]


# One broken value per rule; each file must be rejected for exactly that field.
MUTATIONS = {
    "store_id": {"store_id": "0A2345678000199"},
    "nsu": {"nsu": "00000000001X"},
    "sale_date": {"sale_date": "20240231"},
    "sale_time": {"sale_time": "10:10"},
    "entry_type": {"entry_type": "5"},
    "entry_date": {"entry_date": "2024011"},
    "product_kind": {"product_kind": "X"},
    "capture_method": {"capture_method": "7"},
    "sale_gross": {"sale_gross": "-0000010000"},
    "sale_fee": {"sale_fee": "12"},
    "sale_net": {"sale_net": "000 0009900"},
    "inst_no": {"inst_no": "A1"},
    "inst_count": {"inst_count": "-1"},
    "inst_gross": {"inst_gross": "1.2.3"},
    "bank": {"bank": "01"},
    "branch": {"branch": "123"},
    "account": {"account": ""},
    "brand": {"brand": "003"},
    "product": {"product": "014"},
    "interchange_fee": {"interchange_fee": "ABC"},
    "txn_type": {"txn_type": "01"},
    "country": {"country": "ARG"},
    "selling_merchant": {"selling_merchant": "1234"},
    "payee_tax_id": {"payee_tax_id": "1234567800019"},
    "original_due_date": {"original_due_date": "20241301"},
    "debit_balance_flag": {"debit_balance_flag": "X"},
    "resend_flag": {"resend_flag": "S"},
    "origin_nsu": {"origin_nsu": ""},
    "receivable_op_seq": {"receivable_op_seq": "1"},
    "receivable_op_type": {"receivable_op_type": "Z"},
    "receivable_op_amount": {"receivable_op_amount": "1,00"},
    "record_seq": {"record_seq": "12345"},
}


@pytest.fixture(scope="module")
def mutated(spark):
    rows = statement_file("EXTRATO_M_100000001_20240110_00000", "20240110", [detail_line(), detail_line(record_seq="000003")])
    for i, (field, change) in enumerate(MUTATIONS.items(), start=1):
        name = f"EXTRATO_M_100000001_20240110_{i:05d}"
        rows += statement_file(name, "20240110", [detail_line(), detail_line(**{"record_seq": "000003", **change})])
    return spark.createDataFrame(rows, SCHEMA)


def test_each_mutation_rejects_only_its_file(mutated):
    verdicts = {r.file_name: r.status for r in W.statement_verdicts(mutated).collect()}
    assert verdicts.pop("EXTRATO_M_100000001_20240110_00000") == "SUCESSO"
    assert set(verdicts.values()) == {"ERRO"}
    fact_files = {r.file_name for r in W.fact_entries(mutated).select("file_name").distinct().collect()}
    assert fact_files == {"EXTRATO_M_100000001_20240110_00000"}


def test_each_mutation_breaks_its_rule(mutated):
    details = S.statement_details(mutated)
    found = {}
    for r in Q.field_violations(details).collect():
        found.setdefault(r.file_name, set()).add(r.field)
    typed = S.typed_entries(details)
    for r in Q.constraint_violations(typed, S.REQUIRED_TYPED).collect():
        found.setdefault(r.file_name, set()).add(r.rule)
    for i, field in enumerate(MUTATIONS, start=1):
        got = found.get(f"EXTRATO_M_100000001_20240110_{i:05d}", set())
        assert field in got, field
        assert got <= {field, "not_null", "tax_id"}, (field, got)


def test_duplicate_and_copied_files(spark):
    name = "EXTRATO_D_100000001_20240110_00001"
    base = statement_file(name, "20240110", [detail_line(record_seq="000002"), detail_line(record_seq="000003"),
                                             detail_line(nsu="000000000002", record_seq="000004")])
    lines = spark.createDataFrame(base + base, SCHEMA)
    dups = Q.duplicate_details(S.detail_lines(lines)).collect()
    assert [(d.first_line_no, d.nsu, d.inst_no, d.n_copies, d.line_nos) for d in dups] == [
        (2, "000000000001", "00", 2, [2, 3])]
    assert W.fact_entries(lines).count() == 3
    report = Q.violation_report(Q.field_violations(S.statement_details(lines))).collect()
    assert report == []


def test_accents_keep_positions(spark):
    name = "EXTRATO_E_100000001_20240110_00001"
    cv = detail_line(order_code="PEDIDO-AÇÃO-Ü")
    lines = spark.createDataFrame(statement_file(name, "20240110", [cv]), SCHEMA)
    d = S.statement_details(lines).first()
    assert d.order_code == "PEDIDO-AÇÃO-Ü" and d.country == "BRA"
    assert W.statement_verdicts(lines).first().status == "SUCESSO"
    assert W.fact_entries(lines).select(F.col("order_code")).first()[0] == "PEDIDO-AÇÃO-Ü"


def test_short_amounts_are_cents(spark):
    """Amounts of one or two digits have a value; only fields with a digit rule reject the file for them."""
    rows = [row for name, detail in [("EXTRATO_ACME_100000001_20240110_00001", detail_line(advance_fee="7", cross_border_reducer="12")),
                                     ("EXTRATO_ACME_100000001_20240110_00002", detail_line(sale_fee="12"))]
            for row in statement_file(name, "20240110", [detail])]
    lines = spark.createDataFrame(rows, SCHEMA)
    typed = S.typed_entries(S.statement_details(lines)).orderBy("file_name").collect()
    assert [(t.advance_fee, t.cross_border_reducer, t.sale_fee) for t in typed] == [
        (D("0.07"), D("0.12"), D("1.00")), (D("0.00"), D("0.00"), D("0.12"))]
    assert [(v.status, v.error) for v in W.statement_verdicts(lines).orderBy("file_name").collect()] == [
        ("SUCESSO", None), ("ERRO", "1 invalid records:\ninvalid sale_fee")]


def test_fields_of_ascii_and_other_lines(spark):
    # Made-up lines: digits with blanks, then the same with an accent, a character of four bytes, tabs, or a missing end.
    plain = "CV" + "".join(" " if n % 7 < 2 else str(n % 10) for n in range(420))
    lines = [plain, plain[:30] + "\xe9" + plain[31:], plain[:5] + "\U0001f600" + plain[6:], plain.replace("  ", "\t "), plain[:100] + "\r", "CV"]
    rows = S.slice_details(spark.createDataFrame([("f", n, line) for n, line in enumerate(lines)], "file_name string, line_no int, line string"))
    found = {row.line_no: row.asDict() for row in rows.collect()}
    for n, line in enumerate(lines):
        for name, start, end in L.STATEMENT_DETAIL:
            assert found[n][name] == line[start:end].strip(" \t\r\n").rjust(L.STATEMENT_DETAIL_PADS.get(name, 0), "0"), (n, name)
