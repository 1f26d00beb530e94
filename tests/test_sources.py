from datetime import date
from itertools import chain, islice, repeat
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.feature import HashingTF

from spokeslice.plans.sales import monthly_extract
from spokeslice.runtime import folders
from spokeslice.runtime.concurrency import run_concurrently
from spokeslice.runtime.intermediates import materialise
from spokeslice.runtime.models import save_model
from spokeslice.sources import csv_files, extracts, records, replay, tables
from tests.support import assert_rows, parse_timestamp, make_df, collect_rows


@pytest.fixture
def lines(spark, data_dirs):
    return tables.read_table(spark, data_dirs["awkward"], "pizza_lines")


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_extract_round_trips_values_and_overwrites_previous_output(
    lines, tmp_path, fmt
):
    extracts.write_extract(
        lines.withColumn("store_id", lines.store_id + 1000),
        str(tmp_path),
        fmt,
        ["store_id"],
    )
    extract = extracts.write_extract(
        lines, str(tmp_path), fmt, ["store_id"], index_by="line_id"
    )
    assert extract.dtypes == [("row_index", "bigint"), *lines.dtypes]
    assert_rows(
        extract,
        [(index, *line) for index, line in enumerate(sorted(collect_rows(lines)))],
    )


@pytest.mark.parametrize("name", ["notes.txt", ".hidden", "_drafts"])
def test_extracts_and_models_do_not_overwrite_unrelated_files(
    spark, lines, tmp_path, name
):
    (tmp_path / name).write_text("keep me")
    with pytest.raises(FileExistsError, match=name):
        extracts.write_extract(lines, str(tmp_path))
    with pytest.raises(FileExistsError, match=name):
        save_model(spark, HashingTF(), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == [name]


def test_schema_is_inferred_across_all_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "when,rides,°C (max.),blank\n2024-03-31 01:00:00,3,7,\n"
    )
    (tmp_path / "b.csv").write_text("when,rides,°C (max.),blank\n,5000000000,-1.5,\n")
    df = csv_files.read_csv(spark, str(tmp_path))
    assert_rows(
        df,
        [
            (parse_timestamp("2024-03-31 01:00"), 3, 7.0, None),
            (None, 5_000_000_000, -1.5, None),
        ],
    )
    assert collect_rows(csv_files.describe_inferred_schema(df)) == [
        ("when", 0, "timestamp", 1, None, None, None),
        ("rides", 1, "integer", 2, 3.0, 5e9, 5e9 + 3),
        ("°C (max.)", 2, "float", 2, -1.5, 7.0, 5.5),
        ("blank", 3, "empty", 0, None, None, None),
    ]


def test_unterminated_quote_does_not_consume_rest_of_file(monkeypatch):
    monkeypatch.setattr(records, "LONGEST_QUOTED_TEXT", 100)
    infinite_lines = enumerate(chain(['1,"torn\n'], repeat("2,sound\n")))
    assert list(islice(records.merge_multiline_records(infinite_lines), 2)) == [
        (0, '1,"torn\n'),
        (1, "2,sound\n"),
    ]


def test_external_csv_handles_empty_files_bom_and_special_characters_in_paths(
    spark, tmp_path
):
    folder = tmp_path / "in box 100%"
    folder.mkdir()
    (folder / "empty.csv").write_bytes(b"")
    (folder / "é.csv").write_bytes(
        '\ufeff"n",Note\r\n1,"a\r\nb"\r\n\r\n2,""\r\n3,'.encode()
    )
    df = csv_files.read_external_csv(spark.read, str(folder), "n int, note string")
    assert_rows(df, [(1, "a\r\nb", None), (2, "", None), (3, None, None)])


def test_csv_header_with_swapped_columns_is_rejected(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        csv_files.read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_schema_mismatch_error_lists_all_differences(spark):
    differences = "a: expected bigint, found int; b: expected double.*; c: expected no such column"
    with pytest.raises(tables.SchemaMismatchError, match=differences):
        tables.require_schema(make_df(spark, "a int, c int", []), "a bigint, b double")


def test_reexport_overwrites_only_requested_month_partitions(spark, lines, tmp_path):
    def list_partition_files(month):
        return sorted((tmp_path / f"month_start=2024-{month}-01").glob("*.csv"))

    full_year_rows = collect_rows(
        monthly_extract.export_months(lines, str(tmp_path), date(2024, 1, 1))
    )
    may_files = list_partition_files("05")
    revised_df = lines.filter("month(order_ts) = 3 AND quantity = 1")
    reexported_df = monthly_extract.export_months(
        revised_df, str(tmp_path), date(2024, 3, 1), months=2
    )

    assert may_files and list_partition_files("05") == may_files
    expected = [
        line
        for line in full_year_rows
        if line[-1].month not in (3, 4) or (line[-1].month, line[-3]) == (3, 1)
    ]
    assert_rows(
        csv_files.read_exact_csv(spark, str(tmp_path), reexported_df.schema), expected
    )


def test_control_total_mismatch_raises():
    with pytest.raises(extracts.ControlTotalMismatchError, match="orders"):
        extracts.require_equal_totals("orders", {"rows": 3}, {"rows": 2})


def test_intermediate_results_are_materialised_in_session_shared_folder(spark, lines):
    shared_uri = Path(spark.conf.get(folders.SHARED_FOLDER_SETTING)).as_uri()
    files = materialise(lines, "lines").inputFiles()
    assert files and all(file.startswith(shared_uri) for file in files)


@pytest.mark.parametrize(
    "master, local_default", [("yarn", "/scratch"), ("local[2]", None)]
)
def test_session_without_shared_folder_is_rejected(monkeypatch, master, local_default):
    monkeypatch.setattr(folders, "_local_default", local_default)
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=folders.SHARED_FOLDER_SETTING):
        folders.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_last_numbered_returns_highest_sequence_number(spark, tmp_path):
    folder = folders.Folder(spark, str(tmp_path))
    for count in range(10):
        assert folder.last_numbered(str) == count
        folder.publish_text(str(count + 1), "")


@pytest.mark.parametrize("total", range(3, 30))
def test_batch_size_yields_three_or_four_batches(total):
    assert 3 <= -(-total // replay.compute_batch_size(total, 3)) <= 4


def test_batches_contain_each_row_once_when_ids_exceed_double_precision(spark):
    ids = [(2**62 + n,) for n in range(30)]
    batches = [
        collect_rows(batch)
        for batch in replay.split_into_batches(make_df(spark, "id bigint", ids), "id")
    ]
    assert len(batches) == 3 and all(batches) and sorted(sum(batches, [])) == ids


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(PySparkException):
        run_concurrently(
            spark, spark.range(5).count, lambda: spark.range(1).select("missing")
        )
