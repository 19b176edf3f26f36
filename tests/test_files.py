"""Tests for jobs that read, sort, publish, compact and aggregate files on disk."""

import gzip
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, get_json_object

from tests.support import (
    at,
    sort_rows,
    to_landing_line,
    enumerate_file_lines,
    rows,
    make_transfer,
)
from wireloom.plans import end_to_end, files, totals, warehouse
from wireloom.runtime.session import changed_settings
from wireloom.sources import dataset
from wireloom.sources.text_files import read_numbered_lines

# Synthetic test data. The header has a duplicate Account column, and the last three lines are malformed.
CSV_EXTRACT = """\
Timestamp,From Bank,Account,To Bank,Account,Amount Received,Receiving Currency,Amount Paid,Payment Currency,Format,Label
2022/09/01 00:10,010,A1,020,B1,100.00,Euro,100.00,Euro,Wire,0
2022/09/01 00:59,10,A1,20,B1,50.25,Euro,50.25,Euro,Wire,0
2022/09/01 03:00,10,A1,20,B1,0.10,Euro,0.10,Euro,Cash,0
2022/09/01 00:30,20,A1,20,B2,1500.00,Yen,10.00,US Dollar,Cheque,1
2022/09/01 01:30,20,B1,20,B1,1.005,Euro,1.005,Euro,Cash,0
2022/09/01 01:45,30,,10,A1,7.00,Euro,7.00,Euro,ACH,0
2022/09/01 01:50,x,C1,10,A1,n/a,Euro,3.00,Euro,ACH,2
not-a-date,10,A1,30,C1,2.00,Euro,2.00,Euro,ACH,0
"""

CONTROL_SHEET = [
    (None, 1, Decimal("3.00"), None, 1, 1),
    (10, 4, Decimal("152.35"), Decimal("7.00"), 2, 0),
    (20, 2, Decimal("11.01"), Decimal("1651.36"), 2, 0),
    (30, 1, Decimal("7.00"), Decimal("2.00"), 1, 1),
]


def write(directory: Path, file_name: str, text: str) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    (directory / file_name).write_text(text)
    return str(directory.parent)


def read_output_lines(directory: Path) -> list[str]:
    return [
        line
        for part_file in sorted(directory.glob("part-*"))
        for line in part_file.read_text().splitlines()
    ]


def test_line_numbers_are_consecutive_across_input_splits(spark, tmp_path):
    lines_by_file = {
        "large 100%+.txt": [f"line {n}" if n % 7 else "" for n in range(3000)],
        "packed.txt.gz": ["a", "b"],
    }
    write(tmp_path, "large 100%+.txt", "\r\n".join(lines_by_file["large 100%+.txt"]))
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress(b"a\nb\n"))
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = read_numbered_lines(spark, str(tmp_path))
        assert lines_df.rdd.getNumPartitions() > 10
        assert rows(lines_df) == sort_rows(enumerate_file_lines(lines_by_file))


def test_line_numbers_are_stable_when_split_size_changes(spark, tmp_path):
    """Spark sizes input splits by the number of available cores, which changes when an executor is lost."""
    lines_by_file = {"a.txt": [f"line {n}" for n in range(3000)]}
    write(tmp_path, "a.txt", "\n".join(lines_by_file["a.txt"]))
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = read_numbered_lines(spark, str(tmp_path))
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        assert rows(lines_df) == enumerate_file_lines(lines_by_file)


def test_infers_schema_per_extract_using_its_header(spark, tmp_path):
    write(tmp_path / "extracts", "march.csv", CSV_EXTRACT)
    data_dir = write(
        tmp_path / "extracts",
        "other.csv",
        'n,n,,n.1,n\n 010 ,0.5,"a ""b""", ,1,surplus\n2,1e1, \n',
    )
    march_dtypes = dict(files.load_csv_by_header(spark, data_dir, "march.csv").dtypes)
    assert list(march_dtypes)[:5] == [
        "Timestamp",
        "From Bank",
        "Account",
        "To Bank",
        "Account.1",
    ]
    assert [
        march_dtypes[column] for column in ("From Bank", "To Bank", "Amount Paid")
    ] == ["string", "bigint", "double"]
    other_df = files.load_csv_by_header(spark, data_dir, "other.csv")
    assert other_df.columns == ["n", "n.2", "Unnamed: 2", "n.1", "n.3"]
    assert [dtype for _, dtype in other_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
        "bigint",
    ]
    assert rows(other_df) == [(2, 10.0, " ", None, None), (10, 0.5, 'a "b"', " ", 1)]


def test_multipart_sorted_output_is_published_completely_and_in_order(
    spark, data, tmp_path, out
):
    file_name = "100% a+b: c=d.csv"
    data.add(
        csv_lines=enumerate_file_lines(
            {
                file_name: [
                    "header",
                    *(f"{n * 7 % 500:03},{n * 7 % 500}" for n in range(500)),
                ]
            }
        )
    )
    files.sort_csv_by_time(spark, data.path, out)
    assert len(list(Path(out).glob("sorted_extracts/*/part-*"))) > 1
    write(Path(out, "sorted_extracts"), "plain.csv", "header\n,500\n")
    assert set(rows(dataset.csv_lines(spark, out), "file_name")) == {
        ("100% a+b: c=d-SORTED.csv",),
        ("plain.csv",),
    }
    files.feed_csv_to_messages(spark, out, out)
    bank_col = get_json_object(col("msg_value").cast("string"), "$['From Bank']")
    published = rows(dataset.feed(out).read(spark).select("msg_offset", bank_col))
    assert [int(bank_id) for _, bank_id in published] == list(range(501))


def test_sorted_output_preserves_header_and_line_content(spark, tmp_path, out):
    header, *body = CSV_EXTRACT.splitlines()
    text = "\n".join([header, ",no time", *body, ""])
    files.sort_csv_by_time(spark, write(tmp_path / "extracts", "march.csv", text), out)
    sorted_dir = Path(out, "sorted_extracts", "file_name=march-SORTED.csv")
    assert read_output_lines(sorted_dir) == [header, *sorted(body), ",no time"]
    assert (tmp_path / "extracts" / "march.csv").read_text() == text


def test_publishing_preserves_line_order_and_skips_published_files(spark, data, out):
    data.add(
        csv_lines=enumerate_file_lines(
            {"a.csv": ["header", *(f"a,{n}" for n in range(500))]}
        )[::-1]
    )
    files.feed_csv_to_messages(spark, data.path, out)
    data.add(
        csv_lines=enumerate_file_lines(
            {"0.csv": ["header", *(f"b,{n}" for n in range(500, 600))]}
        )
    )
    files.feed_csv_to_messages(spark, data.path, out)
    bank_col = get_json_object(col("msg_value").cast("string"), "$['From Bank']")
    published = rows(dataset.feed(out).read(spark).select("msg_offset", bank_col))
    assert [int(bank_id) for _, bank_id in published] == list(range(600))


def test_compaction_processes_each_file_once_and_quarantines_malformed_lines(
    spark, tmp_path, out
):
    first_line, second_line = (
        to_landing_line(make_transfer("A", "B", minutes)) for minutes in (0, 1500)
    )
    data_dir = write(
        tmp_path / "landing", "a.json", f"{first_line}\n{{}}\n\n{first_line[:30]}"
    )
    files.compact_landing_zone(spark, data_dir, out)
    write(tmp_path / "landing", "b.json", f"{first_line}\n{second_line}\n")
    for _ in range(2):
        compacted_df = files.compact_landing_zone(spark, data_dir, out)
        assert rows(compacted_df, "ts") == [(None,), (at(0),), (at(0),), (at(1500),)]
    assert rows(spark.read.parquet(f"{out}/transfer_store/*/quarantine")) == [
        ("a.json", 4, first_line[:30])
    ]
    assert len(list(Path(out).glob("transfer_store/*/rows/*/*.parquet"))) == 4


def test_incremental_compaction_reads_only_new_files(spark, tmp_path, out):
    line = to_landing_line(make_transfer("A", "B"))
    data_dir = write(tmp_path / "landing", "a.json", line)
    (tmp_path / "landing" / "b.json.gz").write_bytes(gzip.compress(line.encode()))
    files.compact_landing_zone(spark, data_dir, out)
    write(tmp_path / "landing", "b.json.gz", "reading this would fail")
    write(tmp_path / "landing", "c [1]+ 5%.json", line)
    assert files.compact_landing_zone(spark, data_dir, out).count() == 3


def test_rerun_overwrites_keyed_totals(spark, tmp_path, out):
    for receiver in ("old", 'tab\t "new"+'):
        data_dir = write(
            tmp_path / "landing",
            "a.json",
            to_landing_line(make_transfer("A", receiver, amount="0.1")),
        )
        totals.keyed_account_totals_in(spark, data_dir, out)
    assert read_output_lines(Path(out, "account_total_in")) == ['1+tab  "new"+\t0.10']
    totals.bank_rollup_in(spark, out, out)
    assert read_output_lines(Path(out, "bank_total_in")) == ["1\t0.10"]


def test_totals_preview_prints_twenty_rows(spark, sample_dir, capsys):
    totals.account_total_in(spark, sample_dir, preview=True)
    assert "only showing top 20 rows" in capsys.readouterr().out


def test_pipeline_resumes_after_failure_and_is_idempotent(
    spark, tmp_path, out, monkeypatch
):
    data_dir = write(tmp_path / "extracts", "march.csv", CSV_EXTRACT)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse, "stream_merge_hourly_facts", lambda *args: 1 / 0)
        end_to_end.csv_to_warehouse_end_to_end(spark, data_dir, out)
    for _ in range(2):
        assert (
            rows(end_to_end.csv_to_warehouse_end_to_end(spark, data_dir, out))
            == CONTROL_SHEET
        )


def test_late_arriving_extracts_are_fully_included_in_control_totals(
    spark, tmp_path, out
):
    header, *body = CSV_EXTRACT.splitlines(keepends=True)
    for file_name, lines in {
        "newer.csv": body[1:3],
        "older.csv": body[:1] + body[3:],
    }.items():
        data_dir = write(tmp_path / "extracts", file_name, "".join([header, *lines]))
        control_totals_df = end_to_end.csv_to_warehouse_end_to_end(spark, data_dir, out)
    assert rows(control_totals_df) == CONTROL_SHEET
