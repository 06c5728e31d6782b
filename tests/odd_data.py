"""Generate a small dataset of edge cases: nulls, ties, duplicates, hot keys and boundary values.

All data is synthetic, including the contact details and the corrupt files.
"""

import gzip
import json
from datetime import date, datetime
from random import Random

from tellerlake.schema.fields import CUSTOMER, ENTITIES
from tellerlake.schema.tables import REFRESH_LOG, snapshot_spec
from tellerlake.sources.inputs import (
    LANDING_FILES,
    LOAD_ATTEMPTS,
    MONITORED_TRANSACTIONS,
    RAW_DOCUMENTS,
    UPLOAD_FILES,
)
from tests.support import append_part_file, day

SPECS = [
    LANDING_FILES,
    UPLOAD_FILES,
    RAW_DOCUMENTS,
    LOAD_ATTEMPTS,
    REFRESH_LOG,
    MONITORED_TRANSACTIONS,
    *map(snapshot_spec, ENTITIES),
]

# 02:30 on day 70 does not exist in the test session's time zone (DST gap).
_TIMES = [
    day(number, minutes=minutes)
    for number in (31, 32, 69, 70, 71, 308, 359, 360)
    for minutes in (0, 1, 2, 150, 190, 1439)
]
_VALUES_BY_TYPE = {
    "string": ["a", "A", "a ", "", "é", "é", "it's"],
    "bigint": [-1, 0, 1, 2, 3, 40],
    "double": [
        -25000.0,
        -0.5,
        0.0,
        1.005,
        12.25,
        5000.0,
        25000.0,
        50000.0,
        1005000.0,
        5e6,
    ],
    "boolean": [True, False],
    "date": [
        date(2023, 6, 30),
        date(2024, 2, 29),
        date(2024, 12, 30),
        date(2024, 12, 31),
    ],
    "timestamp_ntz": _TIMES,
}
_VALUES_BY_COLUMN = {
    **{entity.id: [f"{entity.name}{n}" for n in range(45)] for entity in ENTITIES},
    "customer_id": [f"C{n}" for n in range(40)] + ["C0"] * 20,
    "transaction_id": [f"T{n}" for n in range(200)],
    "credit_score": [-1, 0, 299, 300, 579, 580, 649, 650, 670, 740, 750, 850, 851],
    "annual_income": [-0.01, 0.0, 9999.99, 49999.99, 50000.0, 120000.0, 1e15],
    "aml_risk_score": [-1.0, 0.0, 24.95, 25.0, 50.0, 74.99, 75.0, 100.0, 100.1],
    "churn_risk_score": [0.0, 0.3, 1.0],
    "card_credit_limit": [0.0, 1.005, -2.675, 1e15, 1e16, 1e300],
    "risk_rating": ["High", "High", "High", "Medium", "Low", "high", "High "],
    "customer_segment": ["Retail", "Affluent", "Private", "retail"],
    "primary_branch_region": ["North", "East", "South"],
    "kyc_status": ["Verified", "Verified", "Verified", "Flagged", "Expired"],
    "pep_status": ["Not PEP"] * 8 + ["PEP", "Former PEP"],
    "loan_status": ["Active", "Defaulted", "Delinquent", "defaulted"],
    "transaction_status": ["Completed", "Failed", "failed"],
    "fraud_flag_reason": ["Unspecified", "New Device"],
    "email": [
        f"{local_part}{n}@mail.example"
        for n in range(30)
        for local_part in ("é", " é", "É")
    ]
    + ["", " "],
    "phone_primary": [
        template % n for n in range(40) for template in ("+0-%d", "(0) %d")
    ],
    "tin": [f"TN-0{n}" for n in range(40)] + ["TN-000"] * 9,
}
_DIRTY_VALUES_BY_TYPE = {
    "string": [12345],
    "bigint": ["7", 2.5, -2.5, "n/a"],
    "double": ["12.5", "", "$1,000.00"],
    "boolean": ["true", "false", "unknown"],
    "date": ["2023-02-30", "n/a"],
    "timestamp_ntz": ["2024-03-10 02:30:00", "2024-03-10T02:30:00.25+05:30", "n/a"],
}
_CSV_FIELDS = [
    ["T1", " T2 ", '"T|3"', "NULL"],
    ["C1", "\\N", '"NULL"', '""'],
    ["29/02/2024"] * 4 + ["30/02/2024", ""],
    ["10/03/2024 02:30:00"] * 4 + ["10/03/2024", " \\N"],
    ["1.5", " -2 ", '"3"', "NULL", "7.25", "NaN"],
    ["USD", '" EUR "'],
    ["Failed", "back\\"],
    ['"say ""hi"" | bye"', "é", "", "x", "y", "x|extra"],
]


def write_folder(folder, rows_by_table):
    for spec in SPECS:
        append_part_file(folder, spec, rows_by_table.get(spec.name, []))
    return str(folder)


def generate_tables(seed):
    rng = Random(seed)
    landing_files = _random_landing_files(rng)
    file_names = [file["file_name"] for file in landing_files]
    return {
        **{snapshot_spec(entity).name: _snapshots(rng, entity) for entity in ENTITIES},
        "landing_files": landing_files + rng.sample(landing_files, 8),
        "upload_files": _random_upload_files(rng),
        "raw_documents": _random_raw_documents(rng, landing_files),
        "load_log": [
            _random_row(rng, LOAD_ATTEMPTS)
            | {"load_id": n, "file_name": rng.choice(file_names)}
            | {"status": rng.choice(["Loaded", "Load failed"])}
            | {"last_load_time": rng.choice(_TIMES)}
            for n in range(60)
        ],
        "refresh_log": [
            _random_row(rng, REFRESH_LOG)
            | {"refresh_id": n, "table_name": rng.choice("aaaaaaabbbc")}
            for n in range(40)
        ],
        "monitored_transactions": [
            _random_row(rng, MONITORED_TRANSACTIONS)
            | {
                "record_id": n,
                "transaction_type": rng.choice(["Deposit", "WIRE", None]),
            }
            | {"transaction_amount": rng.choice([9e3, 9e3, 1e4, -9e3, None])}
            | {"transaction_status": rng.choice(["Completed"] * 5 + [None])}
            for n in range(400)
        ],
    }


def _random_value(rng, column, dtype):
    return (
        None
        if rng.random() < 0.1
        else rng.choice(_VALUES_BY_COLUMN.get(column, _VALUES_BY_TYPE[dtype]))
    )


def _random_row(rng, spec):
    return {
        column.name: _random_value(rng, column.name, column.type)
        for column in spec.columns
    }


def _snapshots(rng, entity):
    rows = []
    for record_id in rng.sample(range(200), 200):
        row = _random_row(rng, snapshot_spec(entity))
        row.update(record_id=record_id, index_record_ts=rng.choice(_TIMES))
        if entity.parent:
            row[f"{entity.parent.name}_record_id"] = rng.randrange(200)
            if rng.random() < 0.1:
                row["customer_id"] = "nobody"
        rows.append(row)
    return rows + rng.sample(rows, 20)


def _random_element(rng, entity):
    element = {}
    for field in entity.fields:
        parent = element
        for key in field.keys[:-1]:
            parent = parent.setdefault(key, {})
        value = _random_value(rng, field.column, field.type)
        if rng.random() < 0.1:
            value = rng.choice(_DIRTY_VALUES_BY_TYPE[field.type])
        key = field.keys[-1] if rng.random() < 0.97 else field.keys[-1].swapcase()
        parent[key] = value.isoformat() if isinstance(value, date | datetime) else value
    for child in entity.children:
        is_array = rng.random() < 0.85
        element[child.array] = (
            _random_array(rng, child) if is_array else rng.choice([None, "none"])
        )
    return element


def _random_array(rng, entity):
    size = rng.randrange(4)
    return [
        _random_element(rng, entity) if rng.random() < 0.9 else None
        for _ in range(size)
    ]


def _random_valid_json(rng):
    customers = _random_array(rng, CUSTOMER)
    header = {
        "bank": rng.choice(["Crédit Test", None]),
        "extract_date": rng.choice(["2024-05-01", "2024-05-01", "2024-13-01"]),
        "schema_version": rng.choice(["3.0", "3.0", None]),
        "record_count": rng.choice([len(customers), str(len(customers)), 1.5, "n/a"]),
    }
    return json.dumps({**header, "customers": customers}, ensure_ascii=False)


def _random_maybe_malformed_json(rng):
    valid_json = _random_valid_json(rng)
    malformed_variants = [
        "",
        "null",
        valid_json[:-9],
        f"{valid_json} {valid_json}",
        f"[{valid_json},null,{valid_json}]",
        '{"customers": {}}',
        '{"Customers": []}',
        '{"customers": [{"age": 1, "tier": null, "age": null}]}',
    ]
    return valid_json if rng.random() < 0.6 else rng.choice(malformed_variants)


def _random_landing_files(rng):
    files = {}
    path_templates = ["raw-data/json/%d.json"] * 8 + [
        "raw-data/json/%d.JSON",
        "old/%d.json",
    ]
    for _ in range(60):
        template = rng.choice(path_templates)
        files[template % rng.randrange(12), rng.choice(_TIMES[::4])] = (
            _random_maybe_malformed_json(rng)
        )
    for number in range(4):
        lines = ["|".join(map(rng.choice, _CSV_FIELDS)) for _ in range(20 * number)]
        text = "".join(
            line + rng.choice(["\n", "\r\n", "\n\n", "\n \n"]) for line in lines
        )
        files[f"raw-data/csv/{number % 3}.csv", _TIMES[number]] = text
    return [dict(zip(LANDING_FILES.names, (*key, text))) for key, text in files.items()]


def _random_upload_files(rng):
    rows = []
    for number in range(60):
        suffix = rng.choice([".json", ".json.gz", ".jsonl", ".jsonl.gz", ".txt"])
        count = rng.randrange(4) if ".jsonl" in suffix else 1
        line_endings = [b"\n", b"\r\n", b"\n  \n"]
        content = b"".join(
            _random_maybe_malformed_json(rng).encode() + rng.choice(line_endings)
            for _ in range(count)
        )
        if rng.random() < 0.3:
            content = content.replace("é".encode(), b"\xe9", 1)
        if suffix.endswith(".gz"):
            content = gzip.compress(content, mtime=0)[
                : rng.choice([None, None, None, -5])
            ]
        rows.append(
            {
                "file_name": f"{number}{suffix}",
                "modified_at": day(1),
                "content": content,
            }
        )
    return rows


def _random_raw_documents(rng, landing_files):
    rows = []
    for doc_id in rng.sample(range(-5, 500), 40):
        file = rng.choice(landing_files[:20])
        duplicate_payloads = [
            row["json_data"]
            for row in rows
            if row["index_record_ts"] == file["modified_at"]
        ]
        payloads = (
            [_random_valid_json(rng)] * 8
            + ["{cut off", "[]", '{"customers": 3}']
            + duplicate_payloads * 3
        )
        rows.append(
            _random_row(rng, RAW_DOCUMENTS)
            | {
                "id": doc_id,
                "index_record_ts": file["modified_at"],
                "json_data": rng.choice(payloads),
            }
            | {"record_count": 1, "json_version": "v3.0"}
            | {"_stg_file_name": rng.choice([file["file_name"]] * 5 + [None])}
        )
    return rows
