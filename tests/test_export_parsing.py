"""Export-file parsing: per-file headers, quoting, padding, gzip and staging."""

import csv
import gzip
import io

import pytest

from larder import spec
from larder.sources.delimited import audit_files, land_files, parse_export_files, read_delimited
from larder.sources.staging import stage_parquet

COLS = ["code", "product_name", "brands"]


def brute_force(text, columns):
    """Independent reading: split records with the csv module, then map by header."""
    rows = list(csv.reader(io.StringIO(text, newline=""), delimiter="\t"))
    header, body = rows[0], [r for r in rows[1:] if r]
    out = []
    for r in body:
        rec = dict(zip(header, r + [""] * (len(header) - len(r))))
        out.append(tuple((rec.get(c) or None) for c in columns))
    return out


# Made-up export files for the test: two files with different column orders.
FILE_A = 'code\tproduct_name\tbrands\n007\t"multi\nline ""name"""\tAcme\n\t\t\n123\tshort\n9\tlong\tB\textra\tmore\n'
FILE_B = 'brands\tignored\tcode\tproduct_name\nZed\tx\t0042\t"tab\there"\n'


def test_records_follow_each_files_header(spark):
    files = spark.createDataFrame([("a.tsv", FILE_A), ("b.tsv", FILE_B)], "file_name string, body string")
    got = sorted((tuple(r) for r in parse_export_files(files, COLS).collect()), key=str)
    expected = sorted([("a.tsv",) + r for r in brute_force(FILE_A, COLS)] + [("b.tsv",) + r for r in brute_force(FILE_B, COLS)], key=str)
    assert got == expected
    assert ("a.tsv", "007", 'multi\nline "name"', "Acme") in got
    assert ("a.tsv", "123", "short", None) in got
    assert ("b.tsv", "0042", "tab\there", "Zed") in got


def test_gzipped_bodies(spark):
    files = spark.createDataFrame([("a.tsv.gz", bytearray(gzip.compress(FILE_A.encode())))], "file_name string, body binary")
    got = sorted((tuple(r)[1:] for r in parse_export_files(files, COLS).collect()), key=str)
    assert got == sorted(brute_force(FILE_A, COLS), key=str)


def test_missing_column_fails_when_required(spark):
    files = spark.createDataFrame([("a.tsv", "code\tbrands\n1\tx\n")], "file_name string, body string")
    with pytest.raises(ValueError):
        parse_export_files(files, COLS, require_all=True)
    assert [tuple(r) for r in parse_export_files(files, COLS).collect()] == [("a.tsv", "1", None, "x")]


def test_file_names_and_line_ends_survive(spark):
    # Made-up names with characters that paths escape, and one file with Windows line ends.
    files = {"a+b c%20=ü.tsv": "code\tbrands\n1\tx\n", "[w]{i}n*.tsv": 'brands\tcode\r\n"a\r\nb"\t2\r\nc\t\r\n', "none.tsv": "code\n"}
    got = parse_export_files(spark.createDataFrame(list(files.items()), "file_name string, body string"), ["code", "brands"]).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [("a+b c%20=ü.tsv", "1", "x"), ("[w]{i}n*.tsv", "2", "a\r\nb"), ("[w]{i}n*.tsv", None, "c")]))


def test_given_export_files_parse_like_brute_force(spark, data_dir):
    files = spark.read.parquet(f"{data_dir}/sf0.01/export_files.parquet")
    got = sorted((tuple(r) for r in parse_export_files(files).collect()), key=str)
    expected = []
    for f in files.collect():
        expected += [(f.file_name,) + r for r in brute_force(f.body, spec.KEPT_COLUMNS)]
    assert got == sorted(expected, key=str)


def test_stage_is_reused_until_refresh(spark, root):
    first = spark.createDataFrame([("1",)], "code string")
    second = spark.createDataFrame([("2",)], "code string")
    dest = f"{root}/stage"
    assert [r.code for r in stage_parquet(first, dest).collect()] == ["1"]
    assert [r.code for r in stage_parquet(second, dest).collect()] == ["1"]
    assert [r.code for r in stage_parquet(second, dest, refresh=True).collect()] == ["2"]


def test_files_on_storage_plain_and_gzipped(spark, root, tmp_path):
    (tmp_path / "a.tsv").write_text(FILE_A, encoding="utf-8")
    (tmp_path / "b.tsv.gz").write_bytes(gzip.compress(FILE_B.encode("utf-8")))
    got = sorted((tuple(r) for r in read_delimited(spark, str(tmp_path), COLS).collect()), key=str)
    expected = [("a.tsv",) + r for r in brute_force(FILE_A, COLS)] + [("b.tsv",) + r for r in brute_force(FILE_B, COLS)]
    assert got == sorted(expected, key=str)


def test_audit_counts_like_brute_force(spark, data_dir, root):
    files = spark.read.parquet(f"{data_dir}/sf0.1/export_files.parquet")
    land_files(files, root)
    got = {r.file_name: r for r in audit_files(spark, root).collect()}
    for f in files.collect():
        rows = list(csv.reader(io.StringIO(f.body, newline=""), delimiter="\t"))
        header, body = rows[0], [r for r in rows[1:] if r]
        a = got[f.file_name]
        assert a.header_columns == len(header) and a.records == len(body)
        assert a.short_records == sum(len(r) < len(header) for r in body)
        assert a.long_records == sum(len(r) > len(header) for r in body)
        assert a.multiline_records == sum(any("\n" in x or "\r" in x for x in r) for r in body)
        assert a.missing_kept_columns == sum(c not in header for c in spec.KEPT_COLUMNS)


def test_uniform_dump_with_sparks_reader(spark, tmp_path):
    # A made-up dump: leading zeros, a quoted line break with doubled quotes, a short and a long record.
    text = 'code\tproduct_name\tbrands\n007\t"two\nlines ""q"""\tAcme\n008\tshort\n009\tlong\tB\textra\n'
    path = tmp_path / "dump.tsv.gz"
    path.write_bytes(gzip.compress(text.encode("utf-8")))
    got = sorted(tuple(r)[1:] for r in read_delimited(spark, str(path), COLS).collect())
    assert got == [("007", 'two\nlines "q"', "Acme"), ("008", "short", None), ("009", "long", "B")]


def test_files_with_different_column_orders_are_read_in_one_scan(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("code\tbrands\n1\tx\n2\n")
    (tmp_path / "b.tsv").write_text("brands\tcode\n\t3\ny\t4\n")
    (tmp_path / "c.tsv").write_bytes(b"code\tother\r\n5\tz\r\n")
    found = read_delimited(spark, str(tmp_path), ["code", "brands"], require_all=False)
    assert sorted(tuple(r) for r in found.na.fill("-").collect()) == [("a.tsv", "1", "x"), ("a.tsv", "2", "-"), ("b.tsv", "3", "-"), ("b.tsv", "4", "y"), ("c.tsv", "5", "-")]
    assert found._jdf.queryExecution().optimizedPlan().toString().count(" csv") == 1
