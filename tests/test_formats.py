"""Test each JSON and CSV format option in isolation. All malformed input is synthetic."""

import gzip
import json
from datetime import date
from random import Random

import pytest

from tellerlake.layers.bronze import load_files
from tellerlake.layers.typed_loads import load_delimited
from tellerlake.plans.loads import LENIENT_JSON
from tellerlake.sources.delimited import CsvFormat, read_delimited
from tellerlake.sources.inputs import UPLOAD_FILES
from tellerlake.sources.json_files import JsonFormat, read_documents
from tests.brute_force import customer_count, parse
from tests.support import day, failing_writes, create_dataframe, collect_sorted_rows

# Maps each option to (file content accepted only with that option, expected document).
LENIENT_FORMAT_CASES = {
    "compression": (gzip.compress(b'{"customers": [1]}'), {"customers": [1]}),
    "lines": (b'{"customers": [2]}\n{"cut', {"customers": [2]}),
    "strip_outer_array": (b'[7, {"customers": [3]}]', {"customers": [3]}),
    "allow_duplicate": (b'{"customers": 0, "customers": [4]}', {"customers": [4]}),
    "enable_octal": (
        b'{"customers": [-010, "010", 0.010]}',
        {"customers": [-8, "010", 0.01]},
    ),
    "ignore_utf8_errors": (b'{"customers": ["\xe9"]}', {"customers": ["�"]}),
}


def create_upload_files_df(spark, contents):
    rows = [
        {"file_name": name, "modified_at": day(1), "content": content}
        for name, content in contents.items()
    ]
    return create_dataframe(spark, UPLOAD_FILES, rows)


def parse_accepted_documents(spark, contents, json_format):
    documents = read_documents(
        create_upload_files_df(spark, contents), json_format
    ).collect()
    return [json.loads(row.json_data) for row in documents if row.json_data]


@pytest.mark.parametrize("option", [None, *LENIENT_FORMAT_CASES])
def test_each_json_option_accepts_only_its_matching_input(spark, option):
    contents = {
        f"{name}.gz" if name == "compression" else name: content
        for name, (content, _) in LENIENT_FORMAT_CASES.items()
    }
    options = {option: "auto" if option == "compression" else True} if option else {}

    assert parse_accepted_documents(spark, contents, JsonFormat(**options)) == [
        LENIENT_FORMAT_CASES[name][1] for name in options
    ]


def test_null_fields_are_stripped_recursively_only_when_enabled(spark):
    original = {"bank": None, "customers": [None, {"a": {"b": None}, "c": '"d":null'}]}
    contents = {
        "nulls": json.dumps(original).encode(),
        "repeats": LENIENT_FORMAT_CASES["allow_duplicate"][0],
    }

    stripped = parse_accepted_documents(
        spark, contents, JsonFormat(strip_null_values=True)
    )

    assert stripped == [{"customers": [None, {"a": {}, "c": '"d":null'}]}]
    assert parse_accepted_documents(spark, contents, JsonFormat()) == [original]


def test_repair_preserves_numeric_literals_and_rejects_unrecoverable_input(spark):
    contents = {
        "huge": b'{"customers": [{"a": 1e400, "b": null}]}',
        "long": b'[{"customers": [12345678901234567.89, 1.50, -0]}]',
        "constant": b'{"bank": NaN, "bank": "b", "customers": []}',
        "clean": b'{ "customers" : [ 1.0E0 ] }',
        "void.gz": b"",
    }

    documents_df = read_documents(create_upload_files_df(spark, contents), LENIENT_JSON)

    assert collect_sorted_rows(
        documents_df, "file_name", "json_data", "reject_reason"
    ) == [
        ("clean", '{ "customers" : [ 1.0E0 ] }', None),
        ("constant", None, "malformed"),
        ("huge", '{"customers":[{"a":1e400}]}', None),
        ("long", '{"customers":[12345678901234567.89,1.50,-0]}', None),
        ("void.gz", None, "bad_archive"),
    ]


def test_python_udfs_skip_clean_documents_and_already_loaded_files(
    spark, warehouse, monkeypatch
):
    def fail_if_called(*args, **kwargs):
        raise AssertionError("Python was called")

    initial_contents = {
        "old.gz": gzip.compress(LENIENT_FORMAT_CASES["allow_duplicate"][0])
    }
    assert (
        load_files(
            warehouse, create_upload_files_df(spark, initial_contents), LENIENT_JSON
        )
        == 1
    )
    monkeypatch.setattr("tellerlake.sources.json_files.gunzip", fail_if_called)
    monkeypatch.setattr("tellerlake.sources.json_files.strict_texts", fail_if_called)

    files_df = create_upload_files_df(
        spark, initial_contents | {"clean": b'{"customers": [null]}'}
    )

    assert load_files(warehouse, files_df, LENIENT_JSON) == 1


def test_fuzzed_document_validation_matches_python_reference(spark):
    def is_valid_document(content):
        try:
            return customer_count(parse(content.decode())) is not None
        except UnicodeDecodeError:
            return False

    rng = Random(1)
    valid_json = rb'{"a":1,"b":-1.5e3,"customers":[{"x":null,"y":[true,"s\n"]},{}]}'
    fuzz_tokens = rb'" \ , { } [ ] 0 . e - // \ud800 "a":2, "\u0061":2, null'.split()
    fuzz_tokens += [b"", b" ", b"\t", b"\0", b"\xe9", b"\xef\xbb\xbf"]
    contents = {}
    for i in range(2000):
        offset = rng.randint(0, len(valid_json))
        bytes_to_delete = rng.randrange(2)
        contents[str(i)] = (
            valid_json[:offset]
            + rng.choice(fuzz_tokens)
            + valid_json[offset + bytes_to_delete :]
        )

    documents = read_documents(create_upload_files_df(spark, contents)).collect()

    validity_by_file = {row.file_name: row.reject_reason is None for row in documents}
    assert validity_by_file == {
        name: is_valid_document(content) for name, content in contents.items()
    }


def test_rejected_records_include_raw_bytes_line_number_and_reason(spark):
    contents = {
        "lines": b'\n{"customers": []}\r\n\xff\n{"a": 1}\n{',
        "cut.gz": b"\x1f\x8b",
        "void": b"",
    }

    documents_df = read_documents(
        create_upload_files_df(spark, contents), JsonFormat("auto", lines=True)
    )

    assert collect_sorted_rows(
        documents_df, "file_name", "line_no", "reject_reason", "content"
    ) == [
        ("cut.gz", None, "bad_archive", b"\x1f\x8b"),
        ("lines", 1, None, None),
        ("lines", 2, None, None),
        ("lines", 3, "invalid_utf8", b"\xff"),
        ("lines", 4, "no_customers", b'{"a": 1}'),
        ("lines", 5, "malformed", b"{"),
        ("void", 1, None, None),
    ]


@pytest.mark.parametrize(
    "options, text, expected",
    [
        ({}, 'a, b \n"x,""y""",\n"",z', [("a", " b "), ('x,"y"', None), ("", "z")]),
        (
            {"field_delimiter": "::", "record_delimiter": "$"},
            "a:b::c\nd$",
            [("a:b", "c\nd")],
        ),
        ({"field_delimiter": "\t", "header_lines": 2}, "h\nh\na\tb", [("a", "b")]),
        ({"trim": True}, ' a , " b " ', [("a", " b ")]),
        ({"quote": "'"}, "'a,b',\"c\"", [("a,b", '"c"')]),
        ({"quote": None}, '"a,b"', [('"a', 'b"')]),
        ({"escape": "\\"}, r'"a\",b",c\d', [('a",b', r"c\d")]),
        ({"escape_unenclosed": "\\"}, r'a\,b,"c\d"', [("a,b", r"c\d")]),
        ({"null_words": ("-", "nil")}, '-,"-"\nnil,', [(None, "-"), (None, "")]),
        ({"check_column_count": False}, "a\na,b,c", [("a", None), ("a", "b")]),
        ({}, '"open,b\nc,d', [('"open', "b"), ("c", "d")]),
        ({}, f'a,"{"x" * 200_000}"', [("a", "x" * 200_000)]),
    ],
    ids=lambda value: ",".join(value) if isinstance(value, dict) else "",
)
def test_csv_options(spark, options, text, expected):
    files_df = create_upload_files_df(spark, {"f.csv": text.encode()})

    lines = read_delimited(
        files_df, {"a": "string", "b": "string"}, CsvFormat(**options)
    ).collect()

    assert [(line.a, line.b) for line in sorted(lines)] == expected
    assert not any(line.reject_reason for line in lines)


def test_csv_load_quarantines_invalid_lines_and_is_idempotent(spark, warehouse):
    files_df = create_upload_files_df(
        spark, {"f.csv": b"1,2024-01-31\n2,2024-02-31\n3\n"}
    )
    column_types = {"n": "bigint", "on_day": "date"}

    with failing_writes("days"), pytest.raises(OSError):
        load_delimited(warehouse, "days", files_df, column_types, CsvFormat())
    for _ in range(2):
        lines_df = load_delimited(
            warehouse, "days", files_df, column_types, CsvFormat()
        )

    assert collect_sorted_rows(
        lines_df, "line_no", "n", "on_day", "reject_reason", "rejected_line"
    ) == [
        (1, 1, date(2024, 1, 31), None, None),
        (2, None, None, "bad_value", "2,2024-02-31"),
        (3, None, None, "column_count", "3"),
    ]
