"""Fixed-width record layouts and code tables, declared as data.

Offsets are zero-based and end-exclusive: ``(name, start, end)`` covers
``line[start:end]``.  Parsers in :mod:`settlekit.operators` build one Spark
``select`` from these tuples, so a layout change is a data change, not a code
change.
"""

from __future__ import annotations

# Statement file (family A) header record ``A0``, first line of the file.
STATEMENT_HEADER = [
    ("layout_version", 2, 8),
    ("generated_on", 8, 16),
    ("generated_time", 16, 22),
    ("movement_id", 22, 28),
    ("acquirer_name", 28, 58),
    ("sender", 58, 62),
    ("recipient", 62, 71),
    ("processing_type", 71, 72),
    ("header_seq", 72, 78),
]

# Statement file trailer record ``A9``, last line of the file.
STATEMENT_TRAILER = [
    ("declared_records", 2, 8),
    ("trailer_seq", 8, 14),
]

# Statement detail record ``CV`` (396 characters): the 49 fields in layout order.
# ``reserved`` overlaps the eight fields that follow it; ``record_seq`` is sliced
# seven wide.
STATEMENT_DETAIL = [
    ("record_type", 0, 2),
    ("store_id", 2, 17),
    ("nsu", 17, 29),
    ("sale_date", 29, 37),
    ("sale_time", 37, 43),
    ("entry_type", 43, 44),
    ("entry_date", 44, 52),
    ("product_kind", 52, 53),
    ("capture_method", 53, 54),
    ("sale_gross", 54, 65),
    ("sale_fee", 65, 76),
    ("sale_net", 76, 87),
    ("card_number", 87, 106),
    ("inst_no", 106, 108),
    ("inst_count", 108, 110),
    ("inst_nsu", 110, 122),
    ("inst_gross", 122, 133),
    ("inst_fee", 133, 144),
    ("inst_net", 144, 155),
    ("bank", 155, 158),
    ("branch", 158, 164),
    ("account", 164, 175),
    ("auth_code", 175, 187),
    ("brand", 187, 190),
    ("product", 190, 193),
    ("interchange_fee", 193, 204),
    ("admin_fee", 204, 215),
    ("inst_interchange_fee", 215, 226),
    ("inst_admin_fee", 226, 237),
    ("cross_border_reducer", 237, 248),
    ("advance_fee", 248, 259),
    ("advance_net", 259, 270),
    ("txn_type", 270, 272),
    ("order_code", 272, 302),
    ("country", 302, 305),
    ("reserved", 305, 356),
    ("selling_merchant", 305, 314),
    ("paying_merchant", 314, 323),
    ("payee_tax_id", 323, 337),
    ("original_due_date", 337, 345),
    ("debit_balance_flag", 345, 346),
    ("resend_flag", 346, 347),
    ("origin_nsu", 347, 353),
    ("reserved_tail", 353, 356),
    ("receivable_op_no", 356, 376),
    ("receivable_op_seq", 376, 378),
    ("receivable_op_type", 378, 379),
    ("receivable_op_amount", 379, 390),
    ("record_seq", 390, 397),
]

# Detail fields left-padded with '0' to a width after trimming (never truncated).
STATEMENT_DETAIL_PADS = {
    "store_id": 15,
    "card_number": 19,
    "inst_no": 2,
    "inst_count": 2,
    "inst_nsu": 12,
    "auth_code": 12,
    "brand": 3,
    "product": 3,
}

# Amount fields of the detail record, two implied decimals.
STATEMENT_AMOUNTS = [
    "sale_gross", "sale_fee", "sale_net",
    "inst_gross", "inst_fee", "inst_net",
    "interchange_fee", "admin_fee", "inst_interchange_fee", "inst_admin_fee",
    "cross_border_reducer", "advance_fee", "advance_net",
    "receivable_op_amount",
]

# Amount fields that carry a format rule; the other four are only required
# to be numeric by the fact table's NOT NULL constraint.
STATEMENT_CHECKED_AMOUNTS = [
    "sale_gross", "sale_fee", "sale_net",
    "inst_gross", "inst_fee", "inst_net",
    "interchange_fee", "admin_fee", "inst_interchange_fee",
    "receivable_op_amount",
]

STATEMENT_DATES = ["sale_date", "entry_date", "original_due_date"]

# Code tables of the detail record, code -> label as loaded into the warehouse.
ENTRY_TYPES = {
    "0": "Previsão",
    "1": "Liquidação Normal",
    "2": "Liquidação Antecipada",
}
CAPTURE_METHODS = {
    "1": "Manual",
    "2": "Pos",
    "3": "Pdv",
    "4": "Trn Off",
    "5": "Internet",
    "6": "URA",
    "8": "Indefinido",
    "9": "Outros",
}
# Brand codes, matched on their integer value.
BRANDS = {1: "Master", 2: "Visa", 7: "Elo"}
# Product codes, matched on their integer value; 7 to 13 are all "Outros".
PRODUCTS = {
    1: "Visa Crédito",
    2: "Master Crédito",
    3: "Visa Débito",
    4: "Master Débito",
    5: "Elo Crédito",
    6: "Elo Débito",
    7: "Outros",
    8: "Outros",
    9: "Outros",
    10: "Outros",
    11: "Outros",
    12: "Outros",
    13: "Outros",
}
TXN_TYPES = {"00": "Normal"}
PRODUCT_KINDS = ["C", "D", "V"]
RECEIVABLE_OP_TYPES = ["C", "G", "P", "R", "A", "F", "E", "U", ""]

# Labels used by reconciliation.
FORECAST = "Previsão"
SETTLED = "Liquidação Normal"
SETTLED_EARLY = "Liquidação Antecipada"
ADVANCED = "Antecipado"

# Expected header layout version of statement files.
STATEMENT_LAYOUT_VERSION = "002.0a"

# Extract files (family B): kind markers searched in the file name, in order.
EXTRACT_KINDS = [("_VENDA.", "VENDA"), ("_FINANCEIRO.", "FINANCEIRO"), ("_SALDO.", "SALDO")]
# Header record type expected for each kind.
EXTRACT_HEADER_TYPES = {"VENDA": "002", "FINANCEIRO": "030", "SALDO": "060"}

# Extract header fields per kind; None means the kind has no such field.
EXTRACT_HEADER = {
    "issued_on": {"VENDA": (3, 11), "FINANCEIRO": (3, 11), "SALDO": (3, 11)},
    "literal": {"VENDA": (11, 19), "FINANCEIRO": (11, 19), "SALDO": (11, 19)},
    "trade_name": {"VENDA": (49, 71), "FINANCEIRO": (53, 75), "SALDO": (59, 81)},
    "movement_seq": {"VENDA": (71, 77), "FINANCEIRO": (75, 81), "SALDO": (81, 87)},
    "outlet_group": {"VENDA": (77, 86), "FINANCEIRO": (81, 90), "SALDO": (87, 96)},
    "processing_type": {"VENDA": (86, 101), "FINANCEIRO": (90, 105), "SALDO": (96, 111)},
    "version": {"VENDA": (101, 121), "FINANCEIRO": (105, 125), "SALDO": None},
}
# Header fields that are trimmed; the others keep their raw slice.
EXTRACT_HEADER_TRIMMED = {"literal", "trade_name", "processing_type", "version"}

# Sales records of VENDA files: field -> (kind of value, {record type: slice}).
# A missing record type means the field does not exist for it.
EXTRACT_SALES = {
    "outlet": ("text", {"008": (3, 12), "012": (3, 12)}),
    "summary_no": ("text", {"008": (12, 21), "012": (12, 21)}),
    "sale_date": ("date", {"008": (21, 29), "012": (21, 29)}),
    "nsu": ("text", {"008": (86, 98), "012": (88, 100)}),
    "card_number": ("text", {"008": (67, 83), "012": (67, 83)}),
    "gross": ("money", {"008": (37, 52), "012": (37, 52)}),
    "tip": ("money", {"008": (52, 67), "012": (52, 67)}),
    "fee": ("money", {"008": (111, 126), "012": (113, 128)}),
    "net": ("money", {"008": (203, 218), "012": (205, 220)}),
    "auth_code": ("text", {"008": (126, 132), "012": (128, 134)}),
    "sale_time": ("text", {"008": (132, 138), "012": (134, 140)}),
    "capture_type": ("text", {"008": (202, 203), "012": (204, 205)}),
    "terminal": ("text", {"008": (218, 226), "012": (250, 258)}),
    "country": ("text", {"008": (226, 229), "012": (258, 261)}),
    "reference_no": ("text", {"008": (98, 111), "012": (100, 113)}),
}
# Instalment count of ``012`` sales; ``008`` sales are single payments.
EXTRACT_SALES_INST_COUNT = (86, 88)

# Financial records of FINANCEIRO files; ``035`` fields marked optional exist
# only when the line is longer than their end offset.
EXTRACT_FINANCIAL = {
    "outlet": ("text", {"034": (3, 12), "035": (3, 12), "036": (3, 12)}),
    "document_no": ("text", {"034": (12, 23), "035": (12, 21), "036": (12, 23)}),
    "entry_date": ("date", {"034": (23, 31), "035": (21, 29), "036": (23, 31)}),
    "amount": ("money", {"034": (31, 46), "035": (29, 44), "036": (31, 46)}),
    "credit_debit": ("text", {"034": (46, 47), "035": (44, 45), "036": (46, 47)}),
    "bank": ("text", {"034": (47, 50), "036": (47, 50)}),
    "branch": ("text", {"034": (50, 56), "036": (50, 56)}),
    "account": ("text", {"034": (56, 67), "036": (56, 67)}),
    "summary_no": ("text", {"034": (75, 84), "035": (99, 108), "036": (67, 76)}),
    "original_txn_date": ("date", {"034": (84, 92), "035": (91, 99), "036": (76, 84)}),
    "txn_type": ("text", {"034": (93, 94)}),
    "summary_gross": ("money", {"034": (94, 109), "036": (112, 127)}),
    "fee": ("money", {"034": (109, 124), "036": (127, 142)}),
    "inst_label": ("text", {"034": (124, 129), "036": (107, 112)}),
    "credit_status": ("text", {"034": (129, 131)}),
    "original_outlet": ("text", {"034": (131, 140), "035": (137, 146), "036": (142, 151)}),
    "adjustment_reason": ("text", {"035": (47, 75)}),
    "card_number": ("text", {"035": (75, 91)}),
    "original_credit": ("money", {"036": (84, 99)}),
    "original_due_date": ("date", {"036": (99, 107)}),
}
EXTRACT_FINANCIAL_OPTIONAL_035 = {
    "summary_no", "original_txn_date", "original_outlet", "adjustment_reason", "card_number",
}

# Open-balance records ``062`` of SALDO files.
EXTRACT_BALANCES = {
    "credit_order": ("text", (3, 18)),
    "txn_type": ("text", (18, 19)),
    "bank": ("text", (19, 22)),
    "branch": ("text", (22, 31)),
    "account": ("text", (31, 42)),
    "due_date": ("date", (42, 50)),
    "merchant": ("text", (50, 59)),
    "gross": ("money", (90, 105)),
    "fee": ("money", (105, 120)),
    "tip": ("money", (120, 135)),
    "net": ("money", (135, 150)),
    "outlet": ("text", (150, 159)),
    "inst_no": ("int", (159, 161)),
}

# Record types loaded from each extract kind.
EXTRACT_RECORD_TYPES = {
    "VENDA": ["008", "012"],
    "FINANCEIRO": ["034", "035", "036"],
    "SALDO": ["062"],
}
