"""Tests for the CSV parser. All files are synthetic, and many are deliberately malformed."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tarn.functions import csv_text
from tarn.functions.text_values import narrowest_type
from tarn.sources.csv_files import LARGE_FILE_SETTING, CsvFiles
from tarn.sources.landing import read_folder
from tests import csv_model
from tests.support import NO_COALESCE_OR_BROADCAST_CONF, physical_plan, settings

BOM = b"\xef\xbb\xbf"

VALID_CSV_CASES = {
    b'a,b\n"x,y","say ""hi"""\n': [["a", "b"], ["x,y", 'say "hi"']],
    b'a,b\r\n"one\r\ntwo","end\\"\r\n': [["a", "b"], ["one\r\ntwo", "end\\"]],
    b'a,b\n5" disk, "x" \n': [["a", "b"], ['5" disk', ' "x" ']],
    b'a\n"x"y"\n': [["a"], ['xy"']],
    b"a\nx\ry\n": [["a"], ["x\ry"]],
    b'\n\r\na\n\n""\n \n\n': [["a"], [None], [" "]],
    b'NA,\n"NA",null\n na,Null\n1': [["NA", ""], [None, None], [" na", "Null"], ["1"]],
    BOM + b'"a"\r\n1': [["a"], ["1"]],
    "a\n�\n".encode(): [["a"], ["�"]],
    b"a\n\xe9\n\xc3\xa9\n": [["a"], ["é"], ["Ã©"]],
    b"a,b": [["a", "b"]],
}
MALFORMED_CSV_CASES = {
    b"": "no_header",
    BOM + b"\r\n\n": "no_header",
    b'a\n"x': "open_quote",
    b'a\n"x""': "open_quote",
    b'a\n1,2\n"': "open_quote",
    b"a,b\n1,2,\n": "long_record",
    b"a\n\xe9\n": "bad_encoding",
    b"a\n\xed\xa0\x80\n": "bad_encoding",
}


def make_files_df(spark, contents):
    return spark.createDataFrame(
        pa.table({"file_id": range(len(contents)), "file_bytes": list(contents)})
    )


def parse_files(files_df, latin1_fallback=False):
    return CsvFiles(files_df, latin1_fallback, profile=True)


def reassemble_files(csv_files, key_column="file_id"):
    """Rebuild each file as a `csv_model.ParsedFile`, asserting that its summary is consistent with its parts."""
    parts_by_file = {}
    for part in csv_files.parts().toArrow().to_pylist():
        parts_by_file.setdefault(part[key_column], []).append(part)
    files = {}
    for summary in csv_files.summaries().toArrow().to_pylist():
        file_parts = parts_by_file.pop(summary[key_column])
        assert all(
            (part["header"], part["damage"]) == (summary["header"], summary["damage"])
            for part in file_parts
        )
        parsed_file = files[summary[key_column]] = csv_model.ParsedFile(
            summary["is_utf8"], summary["damage"]
        )
        if summary["damage"] is None:
            parsed_file.header = summary["header"]
            for part in sorted(
                file_parts,
                key=lambda part: (part["records_before"], len(part["records"])),
            ):
                assert part["records_before"] == len(parsed_file.records)
                parsed_file.records += part["records"]
            assert_summary_matches_file(summary, parsed_file)
    assert not parts_by_file
    return files


def assert_summary_matches_file(summary, parsed_file):
    assert summary["record_count"] == len(parsed_file.records)
    assert summary["short_records"] == sum(
        len(record) < len(parsed_file.header) for record in parsed_file.records
    )
    records = parsed_file.padded()
    assert [
        column["column_name"] for column in summary["columns"]
    ] == parsed_file.header
    for column in summary["columns"]:
        values = [record[column["column_no"] - 1] for record in records]
        assert narrowest_type(column["kinds"]) == csv_model.infer_column_type(values)
        assert column["value_count"] == len(values) - values.count(None)


def generate_random_files(count, seed):
    rng = random.Random(seed)
    tokens = [b",", b"\n", b'"'] * 2 + [
        b"\r\n",
        b"\r",
        b'""',
        b',"',
        b"ab",
        b"NA",
        b" ",
        b"\\",
        b"\xc3\xa9",
    ]
    tokens += [b"7,", b"-.5,", b"True,"]
    files = []
    for _ in range(count):
        prefix = rng.choice([b"", BOM]) + rng.choice(
            [b"", b"a,b,c,d,e,f,g,h,i\n", b'"a\n\nb",c,d,e,f,g,h,i,j\n']
        )
        files.append(
            prefix
            + b"".join(rng.choices(tokens, k=rng.randrange(60)))
            + rng.choice([b"", b"\n", b"\xe9"])
        )
    return files


def test_parses_valid_files(spark):
    files = reassemble_files(
        parse_files(make_files_df(spark, VALID_CSV_CASES), latin1_fallback=True)
    )
    assert [
        [files[n].header, *files[n].records] for n in range(len(VALID_CSV_CASES))
    ] == list(VALID_CSV_CASES.values())


def test_reports_errors_for_malformed_files(spark):
    files = reassemble_files(parse_files(make_files_df(spark, MALFORMED_CSV_CASES)))
    assert [files[n].damage for n in range(len(MALFORMED_CSV_CASES))] == list(
        MALFORMED_CSV_CASES.values()
    )


def test_large_fields_and_records_do_not_overflow_stack(spark):
    text = 'q""\n\r,' * 200_000
    contents = [f'a\n"{text}"\n'.encode(), b",".join([b'"x"'] * 50_000)]
    assert reassemble_files(parse_files(make_files_df(spark, contents))) == dict(
        enumerate(map(csv_model.parse, contents))
    )


@pytest.mark.parametrize("large_file_bytes", ["1000000", "16", "64"])
def test_random_files_match_reference_parser_with_and_without_splitting(
    spark, large_file_bytes
):
    contents = [
        *generate_random_files(600, seed=1),
        *VALID_CSV_CASES,
        *MALFORMED_CSV_CASES,
    ]
    with settings(
        spark, {LARGE_FILE_SETTING: large_file_bytes, **NO_COALESCE_OR_BROADCAST_CONF}
    ):
        files = reassemble_files(
            parse_files(make_files_df(spark, contents), col("file_id") % 4 > 0)
        )
    for file_id, content in enumerate(contents):
        assert files[file_id] == csv_model.parse(content, file_id % 4 > 0), content


@pytest.mark.parametrize("slice_bytes", [1, 5])
def test_handles_arbitrary_slice_chunk_and_batch_boundaries(
    spark, monkeypatch, slice_bytes
):
    contents = [
        *generate_random_files(60, seed=4),
        *VALID_CSV_CASES,
        *MALFORMED_CSV_CASES,
    ]
    monkeypatch.setattr("tarn.sources.csv_files._SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(csv_text, "_PIECE_BYTES", 16)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "23"}):
        files = reassemble_files(parse_files(make_files_df(spark, contents), True))
    assert files == {
        file_id: csv_model.parse(content, True)
        for file_id, content in enumerate(contents)
    }


def test_reads_large_landing_files_in_splits(spark, tmp_path):
    large_file = b"id,text\r\n" + b"".join(
        b'%d,"line\n""%d"",\r\n\xe9"\r\n' % (n, n) for n in range(3000)
    )
    contents = {
        f"file [{n}] 100%.csv": content
        for n, content in enumerate([large_file, *generate_random_files(30, seed=2)])
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)

    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "9000",
        "spark.sql.files.openCostInBytes": "100",
    }
    with settings(spark, {LARGE_FILE_SETTING: "32", **small_split_conf}):
        files = reassemble_files(
            parse_files(read_folder(spark, str(tmp_path), "any"), True), "file_name"
        )
    assert files == {
        name: csv_model.parse(content, True) for name, content in contents.items()
    }


def test_reads_and_parses_landing_files_in_chunks_with_single_udf(
    spark, tmp_path, monkeypatch
):
    contents = {
        f"{n}.csv": content
        for n, content in enumerate(
            [
                *generate_random_files(200, seed=3),
                *VALID_CSV_CASES,
                *MALFORMED_CSV_CASES,
            ]
        )
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    monkeypatch.setattr(csv_text, "_PIECE_BYTES", 500)

    csv_files = parse_files(read_folder(spark, str(tmp_path), "any"), True)
    assert re.findall(
        r"(?m)^\(\d+\) (\w*(?:Python|Arrow)\w*)", physical_plan(csv_files.parts())
    ) == ["ArrowEvalPython"]
    expected = {
        name: csv_model.parse(content, True) for name, content in contents.items()
    }
    assert reassemble_files(csv_files, "file_name") == expected
