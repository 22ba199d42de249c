"""Tests for reading landing folders: formats, CSV dialects, explicit schemas and very large files."""

import csv
import gzip
import random
import uuid
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from forecourt import new_key, run_bronze
from forecourt.operators.protect import decrypt_columns
from forecourt.queries.bronze import landing_dialect_audit
from forecourt.queries.bronze_sql import FILE_DIALECTS
from forecourt.session import scoped_settings
from forecourt.sources.csv_files import WHOLE_FILE_SETTING, Dialect
from forecourt.sources.landing import inspect_folder, read_landing
from forecourt.sources.objects import restore_objects
from tests.awkward import write_tables
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    get_physical_plan,
    write_files,
)

RUN_DATE = date(2025, 7, 4)


@pytest.mark.parametrize("delimiter", ["\x01", "\t", ",", ";", "|"])
@pytest.mark.parametrize("header", [True, False])
def test_delimiter_and_header_are_detected(spark, tmp_path, delimiter, header):
    content = ("id~name\n" if header else "") + '1~"a,b;c|d"\n2~\n'
    result_df = read_landing(
        spark, write_files(tmp_path, {"a.csv": content.replace("~", delimiter)})
    )
    assert result_df.columns == (["id", "name"] if header else ["_c0", "_c1"])
    assert_rows_equal(result_df, [("1", "a,b;c|d"), ("2", None)])


@pytest.mark.parametrize(
    ("content", "columns", "rows"),
    [
        ('"a,b,c";d\n1;2\n', ["a,b,c", "d"], [("1", "2")]),
        ("only\nx\n\x0b\n", ["only"], [("x",), ("\x0b",)]),
        ("a,A,,b.c\n1,2,3,4\n", ["a", "A_c1", "_c2", "b.c"], [("1", "2", "3", "4")]),
        ('\ufeffa,b\r\n1,"x\ny"\r\n2,z\r\n', ["a", "b"], [("1", "x\ny"), ("2", "z")]),
        ('\ufeff1,"x\ny"\n', ["_c0", "_c1"], [("1", "x\ny")]),
        ("a,b\n", ["a", "b"], []),
        ('aro 17";1;x\n', ["_c0", "_c1", "_c2"], [('aro 17"', "1", "x")]),
    ],
)
def test_first_record_edge_cases(spark, tmp_path, content, columns, rows):
    result_df = read_landing(spark, write_files(tmp_path, {"a.csv": content}))
    assert result_df.columns == columns
    assert_rows_equal(result_df, rows)


def test_dialect_audit_matches_reference_sql_on_random_input(spark, tmp_path):
    rng = random.Random(1)
    tokens = [*'\x01\t,;|"a1\n\r', "\r\n"]
    files = [
        (f"{number}.csv", None, "".join(rng.choices(tokens, k=rng.randint(0, 25))))
        for number in range(2000)
    ]
    folder = write_tables(tmp_path, {"arquivos_raw": files})
    assert_matches_sql(landing_dialect_audit(spark, folder), folder, FILE_DIALECTS)


def test_explicit_dialect_overrides_detection(spark, tmp_path):
    folder = write_files(tmp_path, {"words.dat": "a;b,c\n"})
    assert_rows_equal(
        read_landing(spark, folder, dialect=Dialect(";", header=False)), [("a", "b,c")]
    )


def test_reads_mixed_dialects_with_multiline_fields(spark, tmp_path):
    files = {
        "a.csv": 'id,text\n1,"x\n\n""y""\r\nz"\n2,b\n',
        "b.csv": "3|c\r\n4|d,e\r\n",
        "c.csv.gz": gzip.compress(b"5;f\n"),
    }
    expected = [
        ("1", 'x\n\n"y"\r\nz'),
        ("2", "b"),
        ("3", "c"),
        ("4", "d,e"),
        ("5", "f"),
    ]
    assert_rows_equal(read_landing(spark, write_files(tmp_path, files)), expected)


@pytest.mark.parametrize("text", ["plain", 'two\nlines, "quoted"\n\n'])
def test_large_file_is_split_across_partitions_without_shuffle(spark, tmp_path, text):
    rows = [
        (str(row_id), text if row_id % 3 else "short", text if row_id % 5 else None)
        for row_id in range(600)
    ]
    with (tmp_path / "large.csv").open("w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([("id", "a", "b"), *rows])
    with scoped_settings(spark, {WHOLE_FILE_SETTING: "8000"}):
        result_df = read_landing(spark, str(tmp_path))
    assert_rows_equal(result_df, rows)
    assert (
        result_df.rdd.getNumPartitions() >= 8
        and "Exchange" not in get_physical_plan(result_df)
    )


# Unquoted fields may contain unescaped or space-padded quotes and a CR; quoted fields may contain any character.
UNQUOTED_FIELDS = (
    st.text('a" \r\\é\uffff\0', max_size=4)
    .filter(lambda text: not text.startswith('"'))
    .map(lambda t: (t, t))
)
QUOTED_FIELDS = st.text('a", \r\n', max_size=60).map(
    lambda text: (text, '"' + text.replace('"', '""') + '"')
)
CSV_RECORDS = st.lists(
    st.lists(UNQUOTED_FIELDS | QUOTED_FIELDS, min_size=1, max_size=4),
    min_size=30,
    max_size=60,
)


@settings(
    max_examples=8,
    phases=[Phase.generate],
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    records=CSV_RECORDS,
    line_end=st.sampled_from(["\n", "\r\n"]),
    opening=st.sampled_from(["", "\ufeff", "\n"]),
)
def test_parsing_is_independent_of_file_size_and_other_files(
    spark, tmp_path, records, line_end, opening
):
    records = [
        *records,
        [(text, text) for text in ('aro 17" liga', ' "q" ', "y\r")],
        [("\uffff", "\uffff")],
    ]
    lines = [",".join(serialized for _, serialized in record) for record in records]
    values = [[text or None for text, _ in record] for record in records]
    expected = [
        (*row, None, None)[:3] for row, line in zip(values, lines, strict=True) if line
    ]
    content = opening + line_end.join(['"a",b,c', *lines])
    folder = write_files(tmp_path / uuid.uuid4().hex, {"a 1%.csv": content})

    assert_rows_equal(read_landing(spark, folder), expected)
    write_files(Path(folder), {"b.csv": "1|2|3\r\n"})
    assert_rows_equal(read_landing(spark, folder), [*expected, ("1", "2", "3")])
    with scoped_settings(spark, {WHOLE_FILE_SETTING: str(len(content) // 2)}):
        assert_rows_equal(read_landing(spark, folder), [*expected, ("1", "2", "3")])


def test_dialect_detection_reads_only_start_of_file(spark, tmp_path):
    # Truncate the gzip stream so that reading the entire file would fail.
    content = gzip.compress(b"id;name\n" + random.Random(2).randbytes(4 << 20))[:-1_000]
    assert read_landing(
        spark, write_files(tmp_path, {"a.csv.gz": content})
    ).columns == ["id", "name"]


def test_dialects_are_detected_on_hadoop_only_filesystem(spark, tmp_path):
    write_files(tmp_path, {"in/a.csv": "\nid;name\n1;x\n", "in/b.csv": "2|y\n"})
    with scoped_settings(
        spark, {"fs.viewfs.mounttable.landed.link./mounted": tmp_path.as_uri()}
    ):
        assert_rows_equal(
            read_landing(spark, "viewfs://landed/mounted/in"), [("1", "x"), ("2", "y")]
        )


@pytest.mark.parametrize(
    ("files", "problem"),
    [
        ({"x/_SUCCESS": "", ".a.csv": "1", "_temporary/a.csv": "1"}, "no data file"),
        ({"a.csv": "1", "deep/b.json": "{}"}, "mixes formats"),
        ({"bare": "1"}, "no suffix"),
    ],
)
def test_rejects_invalid_landing_folders(lake, tmp_path, files, problem):
    with pytest.raises(ValueError, match=problem):
        run_bronze(lake, write_files(tmp_path, files), "t")
    assert not lake.exists("bronze.t")


def test_empty_files_require_schema_and_return_no_rows(spark, tmp_path):
    folder = write_files(tmp_path, {"a.csv": ""})
    assert_rows_equal(read_landing(spark, folder, "id int"), [])
    with pytest.raises(ValueError, match="declare a schema"):
        read_landing(spark, folder)


def test_empty_files_produce_empty_table_when_schema_is_known(lake, tmp_path):
    run_bronze(lake, write_files(tmp_path / "full", {"a.csv": "id,name\n1,x\n"}), "t")
    empty_files_folder = write_files(
        tmp_path / "empty", {"a.csv": "", "b.csv": "\n\r\n"}
    )
    for table, first_column in [("t", "id"), ("vendas", "id_vendas")]:
        bronze_df = run_bronze(lake, empty_files_folder, table)
        assert bronze_df.isEmpty() and bronze_df.columns[0] == first_column


def test_missing_folder_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        inspect_folder(spark, str(tmp_path / "absent"))


def test_plain_text_loads_one_row_per_line_with_current_ingest_date(lake, tmp_path):
    start_date = datetime.now(UTC).date()
    bronze_df = run_bronze(
        lake,
        write_files(tmp_path, {"a.txt": "x,y\nz\n", "b.TXT.gz": gzip.compress(b"w")}),
        "notes",
    )
    assert_rows_equal(bronze_df.select("value"), [("x,y",), ("z",), ("w",)])
    assert start_date <= bronze_df.first().dt_ingest <= datetime.now(UTC).date()


def test_xml_row_tag_is_detected(spark, tmp_path):
    xml = '<?xml version="1.0"?><!-- sales --><all kind="x"><sale><id>007</id></sale><sale/></all>'
    assert_rows_equal(
        read_landing(spark, write_files(tmp_path, {"a.xml": xml})), [("007",), (None,)]
    )


@pytest.mark.parametrize(
    "others",
    [{"a.xml": "<all><meta>x</meta></all>"}, {"b.xml": "<all>{}<meta/></all>"}],
)
def test_xml_with_mixed_elements_requires_row_tag(spark, tmp_path, others):
    files = {"b.xml": "<all>{}</all>"} | others
    folder = write_files(
        tmp_path,
        {
            name: xml.format("<sale><id>1</id></sale>" * 20)
            for name, xml in files.items()
        },
    )
    with pytest.raises(ValueError, match="<meta> and <sale>"):
        read_landing(spark, folder)
    assert_rows_equal(read_landing(spark, folder, row_tag="sale"), [("1",)] * 20)


@pytest.mark.parametrize(
    ("name", "pack"), [("a.xml", bytes), ("a.xml.gz", gzip.compress)]
)
def test_xml_row_tag_detection_scans_entire_file_on_any_filesystem(
    spark, tmp_path, name, pack
):
    xml = f'\n <?xml version="1.0"?><all>{"<sale><by>é</by></sale>" * 100_000}<summary/></all>\n'
    write_files(tmp_path / "in", {name: pack(xml.encode()), "blank.xml": " \n"})
    with scoped_settings(
        spark,
        {f"fs.viewfs.mounttable.{pack.__name__}.link./mounted": tmp_path.as_uri()},
    ):
        for folder in (str(tmp_path / "in"), f"viewfs://{pack.__name__}/mounted/in"):
            with pytest.raises(ValueError, match="<sale> and <summary>"):
                read_landing(spark, folder)


def test_reads_files_compressed_with_hadoop_only_codec(spark, tmp_path):
    df = make_df(spark, [("1", "x")], "id string, name string")
    df.write.csv(str(tmp_path / "a"), header=True, compression="snappy")
    assert_rows_equal(
        read_landing(spark, write_files(tmp_path, {"b.csv": "id;name\n2;y\n"})),
        [("1", "x"), ("2", "y")],
    )


def test_malformed_json_lines_do_not_affect_valid_records(spark, tmp_path):
    # These lines are intentionally malformed.
    malformed_lines = [
        '{"id":2,"pay":"pix"} junk',
        '{"id":2}],"closed":true}',
        '{"id":2}],"values":[{"id":3}',
        '{"id":2},{}',
    ]
    folder = write_files(
        tmp_path,
        {"a.json": "\n".join(['{"id":1,"pay":{"kind":"card"}}', *malformed_lines])},
    )
    result_df = read_landing(spark, folder).select("id", "pay.kind", "corrupt_record")
    assert_rows_equal(
        result_df,
        [(1, "card", None), *((None, None, line) for line in malformed_lines)],
    )


def test_parquet_schemas_are_merged(spark, tmp_path):
    make_df(spark, [(1,)], "a int").write.parquet(str(tmp_path / "old"))
    make_df(spark, [(2, "x")], "a int, b string").write.parquet(str(tmp_path / "new"))
    assert_rows_equal(
        read_landing(spark, str(tmp_path)).select("a", "b"), [(1, None), (2, "x")]
    )


def test_json_keys_differing_only_in_case_are_preserved(lake, tmp_path):
    lines = '{"id": 1, "pay": {"kind": "a"}}\n{"ID": 2, "pay": {"Kind": "b"}}\n'
    bronze_df = run_bronze(lake, write_files(tmp_path, {"a.json": lines}), "t")
    assert_rows_equal(
        bronze_df.select("id", "ID_c0", "pay.kind", "pay.Kind_c0"),
        [(1, None, "a", None), (None, 2, None, "b")],
    )


@pytest.mark.parametrize("name", ["a [1]{x}*.csv", "2025-07-04_02:00:00.csv"])
def test_handles_special_characters_in_file_names_and_invalid_checksum_files(
    spark, tmp_path, name
):
    folder = write_files(tmp_path, {name: "id\n1\n", f".{name}.crc": "not a checksum"})
    assert_rows_equal(read_landing(spark, folder), [("1",)])


def test_explicit_schema_flags_malformed_records(spark, tmp_path):
    schema = "id bigint, paid decimal(10,2)"
    csv_folder = write_files(
        tmp_path / "csv", {"a.csv": "x,y\n1, 2.5\r\n\r\n2,oops\n3\n4,5,6\n5, \n"}
    )
    expected = [
        (1, Decimal("2.5"), False),
        (2, None, True),
        (3, None, True),
        (4, Decimal(5), True),
        (5, None, False),
    ]
    assert_rows_equal(read_landing(spark, csv_folder, schema), expected)
    json_folder = write_files(
        tmp_path / "json", {"a.json": '{"id": 1, "other": 2}\n{"id"\n'}
    )
    assert_rows_equal(
        read_landing(spark, json_folder, schema), [(1, None, False), (None, None, True)]
    )


def test_corrupt_record_does_not_leak_encrypted_column_plaintext(lake, tmp_path):
    # The tax IDs and the truncated line are synthetic test data.
    key = new_key()
    lines = '{"tax_id": "111.222"}\n{"tax_id": "333.444", "na\n'
    bronze_df = run_bronze(
        lake,
        write_files(tmp_path, {"a.json": lines}),
        "t",
        encrypt="tax_id",
        key=key,
        run_date=RUN_DATE,
    )
    assert "333.444" not in str(bronze_df.collect()) and "111.222" not in str(
        bronze_df.collect()
    )
    decrypted_df = decrypt_columns(bronze_df, ["tax_id", "corrupt_record"], key)
    assert_rows_equal(
        decrypted_df,
        [("111.222", None, RUN_DATE), (None, '{"tax_id": "333.444", "na', RUN_DATE)],
    )


def test_objects_are_restored_byte_for_byte(spark, tmp_path):
    objects_df = make_df(
        spark,
        [("a/b c.csv.gz", "é\r\n"), ("a/d/", ""), ("_SUCCESS", "")],
        "p string, c string",
    )
    restore_objects(objects_df, str(tmp_path))
    assert (tmp_path / "a/b c.csv.gz").read_bytes() == "é\r\n".encode()
    assert (tmp_path / "a/d").is_dir() and (tmp_path / "_SUCCESS").read_bytes() == b""


def test_objects_are_restored_on_hadoop_only_filesystem(spark, tmp_path):
    objects = [
        ("a/b c.csv", "é\r\n\n"),
        ("a/open.csv", "x"),
        ("accent.txt", "café"),
        ("a/d/", ""),
        ("e/_SUCCESS", ""),
    ]
    with scoped_settings(
        spark, {"fs.viewfs.mounttable.test.link./mounted": tmp_path.as_uri()}
    ):
        restore_objects(
            make_df(spark, objects, "p string, c string"), "viewfs://test/mounted/in"
        )
    files = {
        path.name: path.read_bytes().decode()
        for path in tmp_path.rglob("[!.]*")
        if path.is_file()
    }
    assert files == {
        "b c.csv": "é\r\n\n",
        "open.csv": "x",
        "accent.txt": "café",
        "_SUCCESS": "",
    }
    assert (tmp_path / "in/a/d").is_dir()


def test_restore_objects_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="leads out of"):
        restore_objects(
            make_df(spark, [("../escaped", "x")], "p string, c string"),
            str(tmp_path / "landing"),
        )
    assert not (tmp_path / "escaped").exists()
