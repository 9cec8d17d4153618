"""Raw file readers: encodings, blank lines, file-order positions, JSON shapes, uploads end to end."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from ledgerlens.plans import review_queries as rq
from ledgerlens.sources import files


def write(path, text, encoding="utf-8"):
    with open(path, "w", encoding=encoding, newline="") as fh:
        fh.write(text)
    return str(path)


def test_row_index_follows_file_order_and_skips_blank_lines(spark, tmp_path):
    lines = ["date,description,net_amount,vat_amount"]
    for i in range(3000):
        lines.append(f"2025-01-01,item {i},{i}.00,0")
        if i % 700 == 0:
            lines.append("")
    path = write(tmp_path / "big.csv", "\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        df = files.with_file_row_index(files.read_spreadsheet(spark, path))
        got = {r.description: r.row_index for r in df.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {f"item {i}": i for i in range(3000)}


def test_single_byte_file_is_read_after_utf8_fails(spark, tmp_path):
    # Made-up ledger text with a latin-1 encoded accent.
    path = write(tmp_path / "latin.csv", "Date,Description,Net,VAT\n2025-01-02,Café,10,2\n", encoding="latin-1")
    df, enc = files.read_with_encoding_fallback(spark, path)
    assert enc == files.SINGLE_BYTE
    assert df.collect()[0].description == "Café"


def test_missing_or_empty_file_gives_empty_frame(spark, tmp_path):
    cols = ["issue_id", "decision"]
    assert files.read_csv_or_empty(spark, str(tmp_path / "absent.csv"), cols).columns == cols
    assert files.read_csv_or_empty(spark, None, cols).count() == 0
    p = write(tmp_path / "second.csv", "a,b\n1,2\n")
    assert files.read_first_existing(spark, [str(tmp_path / "first.csv"), p]).count() == 1


def test_fault_log_in_both_shapes(spark, tmp_path):
    # Made-up fault records.
    faults = [
        {"record_id": "REC-00001", "row_index": 0, "poison_type": " missing_value ", "field_changed": "date",
         "original_value": "2025-01-01", "new_value": "", "source_type": "sales"},
        {"record_id": "REC-00002", "row_index": 1, "poison_type": "", "field_changed": "net_amount",
         "original_value": "1", "new_value": "x", "source_type": "sales"},
    ]
    a = write(tmp_path / "a.json", json.dumps(faults, indent=2))
    b = write(tmp_path / "b.json", json.dumps({"issues": faults}))
    for p in (a, b):
        got = sorted(r.poison_type for r in files.read_fault_log(spark, p).collect())
        assert got == ["UNKNOWN", "missing_value"]


def test_row_keys_and_issue_report_columns(spark, tmp_path):
    df = spark.createDataFrame([("12.0",), ("7",), ("ROW-3",), ("  ",), (None,)], "k string")
    got = [r.v for r in df.select(files.normalise_row_key(F.col("k")).alias("v")).collect()]
    assert got == ["12", "7", "ROW-3", None, None]
    p = write(tmp_path / "report.csv", "issue_id,row_index\nI1,2.0\n")
    try:
        files.read_issue_report(spark, p)
        raise AssertionError("missing columns were not reported")
    except ValueError as err:
        assert "rule_id" in str(err)


def test_uploaded_files_are_reviewed(spark, tmp_path):
    # Made-up uploads: one canonical layout, one with alias headings and padding.
    a = write(tmp_path / "shop_a.csv", "date,description,net_amount,vat_amount\n2025-01-01,Desk,100,20\n,Chair,50,10\n")
    b = write(
        tmp_path / "shop_b.csv",
        " Transaction Date ,Details,Amount,Tax Amount,Supplier\n2025-02-01,Lamp,N/A,4,S1\n2025-02-01,Lamp,N/A,4,S1\n",
    )
    rows, file_table = files.ledger_tables_from_files(spark, [a, b])
    base = tmp_path / "tables"
    rows.write.parquet(str(base / "ledger_rows.parquet"))
    file_table.write.parquet(str(base / "ledger_files.parquet"))
    catalogue = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "rule_catalogue.parquet")
    spark.read.parquet(catalogue).write.parquet(str(base / "rule_catalogue.parquet"))
    found = sorted((r.dataset_name, r.rule_id, r.row_index) for r in rq.review_run_findings(spark, str(base)).collect()
                   if r.rule_id != "VR015")
    assert ("shop_a", "VR001", 1) in found
    assert ("shop_b", "VR004", 0) in found and ("shop_b", "VR008", 1) in found


def test_case_files_and_assertions(spark, tmp_path):
    # Made-up case files sharing one layout, and made-up golden assertions.
    write(tmp_path / "alpha_case.csv", "date,description,net_amount,vat_amount,category\n2025-01-01,A,1,0.2,x\n\n2025-01-02,B,2,0.4,y\n")
    write(tmp_path / "beta_case.csv", "date,description,net_amount,vat_amount,category\n2025-01-03,C,3,0.6,z\n")
    df = files.read_case_files(spark, str(tmp_path / "*_case.csv"))
    got = sorted((r.dataset_name, r.row_index, r.description) for r in df.collect())
    assert got == [("alpha_case", 0, "A"), ("alpha_case", 1, "B"), ("beta_case", 0, "C")]
    assert files.count_rows(spark, str(tmp_path / "alpha_case.csv")) == 2
    p = write(tmp_path / "expected.csv", "dataset_name,row_index,rule_id\nalpha_case, 1 ,VR001\nalpha_case,n/a,VR002\n")
    rows = files.read_expected_assertions(spark, p).collect()
    assert [r.row_index for r in rows] == [1, None]


def test_quoted_cells_and_windows_characters(spark, tmp_path):
    """A made-up upload with doubled quotes, a line break inside a cell and Windows punctuation."""
    path = tmp_path / "stall.csv"
    path.write_bytes('date,description,net_amount,vat_amount\n2025-05-01,"a ""b"", c",10,2\n2025-05-02,"two\nlines",20,4\n2025-05-03,\u20ac5 men\u2019s,30,6\n'.encode("cp1252"))
    rows, _ = files.ledger_tables_from_files(spark, [str(path)])
    got = [(r.row_index, r.description, r.net_amount) for r in rows.orderBy("row_index").collect()]
    assert got == [(0, 'a "b", c', "10"), (1, "two\nlines", "20"), (2, "\u20ac5 men\u2019s", "30")]
