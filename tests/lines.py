"""Renders fixed-width statement lines for tests (made-up values, valid by default)."""

from __future__ import annotations

# Widths of the detail fields in layout order; 'reserved' overlaps the
# merchant fields and is not rendered on its own.
DETAIL_WIDTHS = [
    ("record_type", 2), ("store_id", 15), ("nsu", 12), ("sale_date", 8), ("sale_time", 6),
    ("entry_type", 1), ("entry_date", 8), ("product_kind", 1), ("capture_method", 1),
    ("sale_gross", 11), ("sale_fee", 11), ("sale_net", 11), ("card_number", 19), ("inst_no", 2),
    ("inst_count", 2), ("inst_nsu", 12), ("inst_gross", 11), ("inst_fee", 11), ("inst_net", 11),
    ("bank", 3), ("branch", 6), ("account", 11), ("auth_code", 12), ("brand", 3), ("product", 3),
    ("interchange_fee", 11), ("admin_fee", 11), ("inst_interchange_fee", 11), ("inst_admin_fee", 11),
    ("cross_border_reducer", 11), ("advance_fee", 11), ("advance_net", 11), ("txn_type", 2),
    ("order_code", 30), ("country", 3), ("selling_merchant", 9), ("paying_merchant", 9),
    ("payee_tax_id", 14), ("original_due_date", 8), ("debit_balance_flag", 1), ("resend_flag", 1),
    ("origin_nsu", 6), ("reserved_tail", 3), ("receivable_op_no", 20), ("receivable_op_seq", 2),
    ("receivable_op_type", 1), ("receivable_op_amount", 11), ("record_seq", 6),
]

DEFAULTS = {
    "record_type": "CV", "store_id": "012345678000199", "nsu": "000000000001", "sale_date": "20240110",
    "sale_time": "101010", "entry_type": "0", "entry_date": "20240111", "product_kind": "C",
    "capture_method": "2", "sale_gross": "00000010000", "sale_fee": "00000000100", "sale_net": "00000009900",
    "card_number": "411111******1111", "inst_no": "00", "inst_count": "00", "inst_nsu": "000000000001",
    "inst_gross": "00000000000", "inst_fee": "00000000000", "inst_net": "00000000000", "bank": "001",
    "branch": "000123", "account": "12345", "auth_code": "AUTH01", "brand": "002", "product": "001",
    "interchange_fee": "00000000000", "admin_fee": "00000000000", "inst_interchange_fee": "00000000000",
    "inst_admin_fee": "00000000000", "cross_border_reducer": "00000000000", "advance_fee": "00000000000",
    "advance_net": "00000000000", "txn_type": "00", "order_code": "", "country": "BRA",
    "selling_merchant": "100000001", "paying_merchant": "100000001", "payee_tax_id": "12345678000199",
    "original_due_date": "20240111", "debit_balance_flag": "", "resend_flag": "", "origin_nsu": "000001",
    "reserved_tail": "", "receivable_op_no": "OPR00000000000000001", "receivable_op_seq": "01",
    "receivable_op_type": "C", "receivable_op_amount": "00000000000", "record_seq": "000002",
}


def cents(value: float | int | str, width: int = 11) -> str:
    return str(round(float(value) * 100)).zfill(width)


def detail_line(**fields) -> str:
    values = dict(DEFAULTS, **fields)
    out = []
    for name, width in DETAIL_WIDTHS:
        v = str(values[name])
        out.append(v.ljust(width)[:width] if len(v) <= width else v)
    return "".join(out)


def header_line(generated_on: str, recipient: str = "100000001", version: str = "002.0a",
                generated_time: str = "080000") -> str:
    return ("A0" + version + generated_on + generated_time + "000001" + "ACME PAGAMENTOS S.A.".ljust(30)
            + "0077" + recipient + "N" + "000001")


def trailer_line(n: int) -> str:
    return "A9" + str(n).zfill(6) + str(n).zfill(6)


def statement_file(name: str, generated_on: str, details: list[str], recipient: str = "100000001") -> list[tuple]:
    """Rows (file_name, line_no, line) of one well-formed statement file."""
    body = [header_line(generated_on, recipient)] + details + [trailer_line(len(details) + 2)]
    return [(name, i + 1, line) for i, line in enumerate(body)]
