"""Small edge-case input tables with many nulls, ties, duplicates, cycles and malformed values.

Values are sampled from short lists, so key collisions are frequent. All data, including the corrupt
files and SQL fragments, is synthetic.
"""

import random

from stagewright.schemas import INPUT_SCHEMAS
from tests.sample_pdf import make_pdf

_IDS = [f"{n:03d}" for n in range(40)] + [
    None,
    "",
    " 001",
    "1",
    "007 ",
    "\uffff",
    "\U0001f600",
]
_BILLED_IDS = _IDS[:6] + _IDS[-7:] + ["02", " 3 ", "999"]
_TIMESTAMPS = [
    None,
    "2022-11-30 23:59:59.999999",
    "2023-03-01 00:00:00",
    "2023-03-12 02:30:00",
    "2023-11-05 01:30:00",
    "2024-01-26 23:59:59.999999",
    "2024-01-27 00:00:00",
    "2024-01-30 00:00:00",
    "2024-01-30 00:30:00",
    "2024-01-30 01:00:00.000001",
]
_AMOUNTS = [
    None,
    "0.00",
    "-0.50",
    "10.00",
    "9.00",
    "100.00",
    "-3.25",
    "9999999999999999.99",
]
_TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "O'Neil",
    "a\\b",
    "x\ny\r\n",
    "Zoë",
    '"q", %s $1',
    "'); DROP TABLE t;--",
]
_ROLES = [None, "Outlet", "Merchant", "Chain_L1", "Chain_L4"]
_FLAGS = [None, True, False, False, False]

_VALUES_BY_COLUMN = {
    "internal_mid": _IDS,
    "parent_mid": _IDS + ["999"] + [None] * 12,
    "merchant_mid": _IDS[:5] + [None, "999"],
    "account_type": [None, "OUT", "OUT", "SING", "INTL", "AGNY", "HEAD", "out"]
    + ["CHN"] * 6,
    "external_mid": [None, "x1 ", "x1"] + [f"X{n}" for n in range(50)],
    "sort_code": [
        None,
        "",
        "3",
        "30-12-34",
        "771234",
        " 120000",
        "800000\n",
        "AB1234",
        "203040",
    ],
    "open_closed": [None, "Open", "Open", "Open", "Open", "Closed", "open"],
    "test_account": _FLAGS,
    "settlement_flag": _FLAGS,
    "is_member": _FLAGS,
    "rate_change_ts": _TIMESTAMPS + ["2024-03-01 00:00:00"],
    "rate_change_date": [None, "2023-03-12", "2023-01-31", "2024-01-30", "2024-06-01"],
    "industry_code": [None, "0613", "5411"],
    "manager_id": [None, "", "RM1", "RM1 ", "rm1", "RM2", "RM3", "RM4", "RM5", "RM6"],
    "name": _TEXTS,
    "team": _TEXTS[:5],
    "period": [
        None,
        "",
        "2023-13",
        "2023-01 ",
        "2023-02\n",
        "٢٠٢٣-01",
        "2022-01",
        "2022-11",
    ]
    + ["2023-01", "2023-02", "2023-05", "2023-12", "2024-01"],
    "fee_id": [None, 8, 369, 23379, 5, 77, 1000, -4],
    "fee_value": _AMOUNTS,
    "value": _AMOUNTS,
    "service_rate": [
        None,
        "0.0000",
        "1.0000",
        "1.0001",
        "1.1000",
        "1.2500",
        "99999.9999",
        "-2.0000",
    ],
    "category_l1": [None, "Repeatable", "Repeatable", "Non-Repeatable"],
    "category_l2": [
        None,
        "",
        "Chargebacks",
        "Gateway",
        "Service_Charge",
        "Authorisation",
    ],
    "category_l3": [None, "Fees_ServiceCharge", "It's \\ odd"],
    "card_type": [None, "DEBIT", "DEBIT", "CREDIT", "debit", "GIFT "],
    "turnover": _AMOUNTS,
    "transactions": [None, 0, 1, 7, 250, -3],
    "valid_from": [
        None,
        "2022-01-01",
        "2023-01-01",
        "2023-01-15",
        "2024-02-01",
        "2024-04-01",
    ],
    "rate": [None, "0.0000", "0.2000", "0.0500", "1.5000"],
    "previous_mid_type": _ROLES,
    "current_mid_type": _ROLES,
    "file_name": [None, "", "a.csv", "A.csv", "b.csv"],
    "load_ts": _TIMESTAMPS,
    "insert_ts": _TIMESTAMPS[:4] + ["2024-02-01 23:59:59", "2024-02-02 00:00:00"],
    "update_ts": _TIMESTAMPS[:3] + ["2024-02-01 00:00:00"],
    "validation_errors": [None] * 8
    + ["", "a: x; b; : y; a: z", 'é | "q"\n;c:d:e; ', " b"],
}

_ROW_COUNTS = {
    "raw_accounts": 55,
    "raw_fees": 900,
    "raw_pnl": 500,
    "raw_managers": 30,
    "raw_members": 25,
    "fee_dimension": 9,
    "stage_accounts": 35,
    "stage_fees": 700,
    "stage_pnl": 120,
    "stage_merchant_status": 10,
    "stage_tariffs": 55,
}

_HEADER = b"Internal_MID,Period,Fee_Id,Fee_Value\n"
FILES = {
    "a/plain.csv": _HEADER
    + b"001,2023-01,8,1.5\n001,2023-01,8,2\n\n002,2023-02,369,-0.00\n",
    "b/plain.csv": _HEADER
    + b"001,2023-01,8,1.5\n001,2023-01,8,2\n\n002,2023-02,369,-0.00\n",
    "drift.csv": b"\xef\xbb\xbf fee_value ,__INTERNAL_MID,x,Fee_ID,period,period\r\n"
    b" 3.10 , 003 ,y,0077,2023-05,zz\r\n\r\n \r\n,,,,,\r\nTRAILER,2",
    "values.csv": _HEADER + b"1a,2023-13,1.0,1.\n\t1,2023-1,-8,.5\n1,2023-01,8,1,\n"
    b"004,2023-01,999999999999999999,9999999999999999.99\n"
    b"004,2023-01,1234567890123456789,12345678901234567\n"
    + "٣,2023-01,8,+1\n".encode(),
    "short.csv": b"period,fee_id\n2023-01,8\n",
    "headless.csv": b"\n001,2023-01,8,1\nx\n",
    "header only.csv": _HEADER,
    "empty.csv": b"",
    "deep/er/_empty.csv": b"",
    "wide.csv": _HEADER.decode().encode("utf-16"),
    "SHOUT.CSV": _HEADER + b"005,2023-01,8,1\n",
    "print/one.txt": "\ufeffa\n\f\f b é\f".encode(),
    "print/[two] 100%.TXT": b"",
    "print/letter.txt": b"Account\n000000001",
    "print/latin.txt": b"caf\xe9",
    "print/surrogate.txt": b"\xed\xa0\x80",
    "pdf/relevé.pdf": make_pdf([["Café (net) \\ £5"], [], ["end"]], compressed=True),
    "pdf/blank.PDF": make_pdf([[]]),
    "pdf/cut.pdf": make_pdf([["lost"]])[:-10],
    "pdf/false.pdf": b"not a document",
    ".hidden": b"\x00\xff",
    "_READY": b"",
}


def generate_edge_case_tables(seed):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)

    def generate_rows(name, count):
        columns = INPUT_SCHEMAS[name].names
        values = _VALUES_BY_COLUMN | (
            {"internal_mid": _BILLED_IDS} if "period" in columns else {}
        )
        rows = [
            {column: rng.choice(values[column]) for column in columns}
            for _ in range(count)
        ]
        return rows + rng.choices(rows, k=count // 8)

    tables = {name: generate_rows(name, count) for name, count in _ROW_COUNTS.items()}
    tables["landing_files"] = [
        {"path": path, "modified_ts": rng.choice(_TIMESTAMPS[-2:]), "content": content}
        for path, content in FILES.items()
    ]
    tables["outlet_turnover"] = generate_rows("outlet_turnover", 400)
    tables["interchange_schedule"] = generate_rows("interchange_schedule", 40)
    return tables
