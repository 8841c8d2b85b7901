import numpy as np
import pytest

from retainly.sources.csv_records import csv_records, split_csv_scan
from retainly.sources.io import CSV_OPTIONS, csv_scan, csv_to_parquet

SCHEMA = "id int, note string, other string"


@pytest.fixture
def small_ranges(spark):
    """Byte ranges of some hundred bytes, so that a small file is read by many tasks."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(name) for name in names]
    for name, value in zip(names, ("700", "0")):
        spark.conf.set(name, value)
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def write(path, rows, ending="\n"):
    quote = lambda cell: '"' + cell.replace('"', '""') + '"' if set(cell) & set('",\n') else cell
    path.write_bytes((ending.join(["id,note,other", *(",".join(map(quote, row)) for row in rows)]) + ending).encode())


def made_up_rows(count):
    """Cells made up for the test: quotes, commas and line breaks everywhere, some longer than several ranges."""
    rng = np.random.default_rng(9)
    bits = ['"', ",", "\n", "é", "word ", "\n\n", '""', "\\N", " "]
    cell = lambda n: "x" + "".join(bits[i] for i in rng.integers(0, len(bits), n)) + "x"
    return [(str(i), cell(int(rng.choice([0, 3, 30]))), cell(3000 if i % 97 == 50 else 2)) for i in range(count)]


def test_one_file_is_read_by_many_tasks_and_equals_a_single_one(spark, small_ranges, tmp_path):
    rows = made_up_rows(400)
    write(tmp_path / "a.csv", rows)
    write(tmp_path / "b.csv", [("7", "", "last")])
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
    found = [tuple(row) for row in split_csv_scan(spark, str(tmp_path), SCHEMA, CSV_OPTIONS).collect()]
    assert sorted(found, key=str) == sorted((tuple(row) for row in csv_scan(spark, str(tmp_path), SCHEMA).collect()), key=str)
    assert sorted(found, key=str) == sorted([*((int(a), b, c) for a, b, c in rows), (7, None, "last")], key=str)


def test_windows_line_ends_and_empty_lines(spark, small_ranges, tmp_path):
    write(tmp_path / "a.csv", [(str(i), "plain", "cell" * 20) for i in range(60)] + [("", "", "")], "\r\n")
    with open(tmp_path / "a.csv", "ab") as file:
        file.write(b"\r\n\r\n61,no,end")
    found = split_csv_scan(spark, str(tmp_path), SCHEMA, CSV_OPTIONS)
    assert sorted(map(str, found.collect())) == sorted(map(str, csv_scan(spark, str(tmp_path), SCHEMA).collect()))
    assert found.count() == 62


def test_malformed_records_fail_and_headers_alone_give_nothing(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    (tmp_path / "empty" / "a.csv").write_text("id,note,other\n")
    assert csv_records(spark, str(tmp_path / "empty")).count() == 0
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "a.csv").write_text("id,note,other\n1,a,b\n2,a,b,c\n")
    with pytest.raises(Exception):
        split_csv_scan(spark, str(tmp_path / "bad"), SCHEMA, CSV_OPTIONS).collect()


def test_conversion_keeps_all_rows(spark, small_ranges, tmp_path):
    rows = made_up_rows(150)
    (tmp_path / "csv").mkdir()
    write(tmp_path / "csv" / "a.csv", rows)
    report = csv_to_parquet(spark, str(tmp_path / "csv"), str(tmp_path / "parquet"), SCHEMA, "made_up").first()
    assert report.row_count == 150 and report.ratio > 0
    copy = spark.read.parquet(str(tmp_path / "parquet"))
    assert sorted(map(tuple, copy.collect())) == sorted((int(a), b, c) for a, b, c in rows)
