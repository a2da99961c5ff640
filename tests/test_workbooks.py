"""Test the files written and errors raised by the workbook jobs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from coachline.plans.intake import checks, loading, sheets_sql
from coachline.sources.schemas import RECORD_TABLES
from coachline.sources.violations import InvalidInput
from tests.support import (
    assert_same_rows,
    read_rows,
    collect_rows,
    run_sql,
    write_tables,
)


def test_strict_mode_raises_one_error_with_all_violations(
    spark, awkward_dir, empty_dir, tmp_path
):
    with pytest.raises(InvalidInput) as exc_info:
        checks.validate_input(spark, awkward_dir, str(tmp_path), strict=True)
    assert (
        len(exc_info.value.violations)
        == run_sql(sheets_sql.VALIDATE_INPUT, awkward_dir).num_rows
    )
    assert {v.kind for v in exc_info.value.violations} == {
        "missing_sheet",
        "missing_column",
        "bad_date",
        "duplicate_id",
    }
    assert list(tmp_path.glob("input_check/workbook_violations.csv/*.csv"))
    assert checks.validate_input(spark, empty_dir, strict=True).isEmpty()


def test_exception_exposes_all_violations_when_message_is_truncated(spark, tmp_path):
    headers = [
        {"sheet_id": n, "workbook_id": n, "sheet_name": "notes", "column_names": []}
        for n in range(400)
    ]
    with pytest.raises(InvalidInput, match="1200 violations") as exc_info:
        checks.validate_input(
            spark, write_tables(tmp_path, sheet_headers=headers), strict=True
        )
    assert (
        exc_info.value.total
        == exc_info.value.table.count()
        == 1200
        > len(exc_info.value.violations)
    )


def test_valid_workbooks_are_loaded_exactly_once_after_interrupted_load(
    spark, awkward_dir, tmp_path
):
    folder = tmp_path / "sound_workbooks"
    loading.load_tables(spark, awkward_dir, str(tmp_path))
    (folder / "trips.parquet" / "part-half-written.parquet").write_bytes(b"PAR1")
    column_stats = collect_rows(loading.load_tables(spark, awkward_dir, str(tmp_path)))
    for table in RECORD_TABLES:
        written = pq.read_table(folder / f"{table.name}.parquet")
        assert written.column_names == ["sheet_id", "row_no", *table.columns]
        for stats in (row for row in column_stats if row["table_name"] == table.name):
            assert 0 < stats["row_count"] == written.num_rows
            assert stats["null_count"] == written[stats["column_name"]].null_count
    assert any(row["unparsed_count"] for row in column_stats)
    rejected = pq.read_table(folder / "rejected_workbooks.parquet")
    assert_same_rows(rejected, run_sql(sheets_sql.VALIDATE_INPUT, awkward_dir))


def test_accepted_rows_are_valid_and_quarantined_rows_keep_raw_cells(
    spark, awkward_dir, tmp_path
):
    loading.quarantine_sheet_rows(spark, awkward_dir, str(tmp_path))
    folder = Path(tmp_path) / "usable_rows"
    for table in RECORD_TABLES:
        accepted = read_rows(folder, table.name)
        assert (
            len({row[table.id_column] for row in accepted if row["date"]} - {None})
            == len(accepted)
            > 0
        )
    raw_cells = {
        (row["sheet_id"], row["row_no"]): row["cells"]
        for row in read_rows(awkward_dir, "sheet_rows")
    }
    quarantined = read_rows(folder, "quarantine")
    assert {row["verdict"] for row in quarantined} == {
        "missing_column",
        "bad_id",
        "bad_date",
        "duplicate_id",
    }
    assert all(
        row["cells"] == raw_cells[row["sheet_id"], row["row_no"]] for row in quarantined
    )
