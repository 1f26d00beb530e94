"""Test the archive jobs against a pure-Python reference implementation that reads the same archives."""

import csv
import io
import re
import zipfile
from dataclasses import dataclass, field
from datetime import datetime

import pytest

from spokeslice.plans.bikes import deliveries, queries
from spokeslice.plans.bikes.readings import SEASONS, WEATHER
from spokeslice.sources import unzip
from spokeslice.sources.archives import (
    RejectedInputError,
    read_zipped_csv,
    scan_zip_files,
    materialise_scan,
)
from spokeslice.sources.table_store import TableStore
from spokeslice.sources.tables import RAW_HOUR_SCHEMA, read_table, table_path
from tests.awkward_tables import HOUR_HEADER, build_zip
from tests.support import (
    assert_rows,
    final_plan,
    make_df,
    collect_rows,
    read_parquet_records,
)

COLUMNS = HOUR_HEADER.split(",")


@dataclass
class Member:
    name: str | None
    status: str
    size: int | None = None
    records: list[tuple] = field(default_factory=list)
    bad_lines: int = 0


def parse_field(column, text):
    if text in ("", "NA", "NaN"):
        return None
    if column == "timestamp":
        return datetime.fromisoformat(
            text if re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text) else ""
        )
    return int(text) if column == "cnt" else float(text)


def read_member(name, content):
    header, *lines = content.decode("utf-8-sig", "replace").splitlines() or [""]
    column_names = next(csv.reader([header]))
    if not name.lower().endswith(".csv") or sorted(column_names) != sorted(COLUMNS):
        return Member(
            name,
            "wrong_header" if name.lower().endswith(".csv") else "not_csv",
            len(content),
        )
    member = Member(name, "data", len(content))
    for row in csv.reader(filter(None, lines)):
        try:
            raw_record = dict(zip(column_names, row, strict=True))
            member.records.append(
                tuple(parse_field(column, raw_record[column]) for column in COLUMNS)
            )
        except ValueError:
            member.bad_lines += 1
    return member


def read_members(archive):
    try:
        zip_file = zipfile.ZipFile(io.BytesIO(archive["content"]))
        files = {
            name: zip_file.read(name)
            for name in zip_file.namelist()
            if not name.endswith("/")
        }
    except zipfile.BadZipFile:
        return [Member(None, "unreadable")]
    return [read_member(name, content) for name, content in sorted(files.items())] or [
        Member(None, "empty")
    ]


def count_quarantined(archives):
    members = [member for archive in archives for member in read_members(archive)]
    return sum(
        member.bad_lines + (member.status in ("unreadable", "wrong_header"))
        for member in members
    )


def get_latest_hourly_records(archives):
    latest_by_key = {}
    for archive in sorted(
        archives, key=lambda archive: (archive["received_at"], archive["archive_id"])
    ):
        for time, *values in (
            record
            for member in read_members(archive)
            for record in member.records
            if record[0]
        ):
            latest_by_key[archive["scheme_id"], time] = archive["archive_id"], *values
    return [(*key, *values) for key, values in latest_by_key.items()]


@pytest.fixture(params=["ordinary", "awkward"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


@pytest.fixture
def archives(data_dir):
    return read_parquet_records(table_path(data_dir, "bike_archives"))


def test_audit_accounts_for_every_member_and_line(spark, data_dir, archives):
    expected, first_ids = [], {}
    for archive in sorted(archives, key=lambda archive: archive["archive_id"]):
        first_id = first_ids.setdefault(
            (archive["scheme_id"], archive["content"]), archive["archive_id"]
        )
        for member in read_members(archive):
            counts = (
                (len(member.records), member.bad_lines)
                if member.status == "data"
                else (None, None)
            )
            duplicate_of = None if first_id == archive["archive_id"] else first_id
            expected.append(
                (
                    archive["archive_id"],
                    member.name,
                    member.status,
                    member.size,
                    *counts,
                    duplicate_of,
                )
            )
    assert_rows(queries.bike_archive_audit(spark, data_dir), expected)


def test_every_line_is_extracted_or_quarantined(spark, data_dir, archives, tmp_path):
    input_dir = str(tmp_path / "in box")
    output_dir = tmp_path / "out"
    deliveries.write_archive_files(
        read_table(spark, data_dir, "bike_archives"), input_dir
    )
    expected = [
        (
            archive["archive_id"],
            member.name,
            index,
            archive["scheme_id"],
            time,
            rides,
            t1,
            t2,
        )
        + (
            None if hum is None else hum / 100,
            wind,
            WEATHER.get(weather),
            holiday,
            weekend,
            SEASONS.get(season),
        )
        for archive in archives
        for member in read_members(archive)
        for index, (
            time,
            rides,
            t1,
            t2,
            hum,
            wind,
            weather,
            holiday,
            weekend,
            season,
        ) in enumerate(member.records)
    ]
    assert_rows(
        deliveries.run_archive_extract(spark, input_dir, str(output_dir)), expected
    )
    assert len(read_parquet_records(output_dir / "quarantine")) == count_quarantined(
        archives
    )


def test_scan_returns_all_valid_records(spark, data_dir, archives):
    expected = [
        record
        for archive in archives
        for member in read_members(archive)
        for record in member.records
    ]
    assert_rows(queries.hours_from_archives(spark, data_dir), expected)


def test_incremental_load_keeps_latest_received_record(spark, data_dir, archives):
    assert_rows(
        queries.bike_archives_incremental_load(spark, data_dir),
        get_latest_hourly_records(archives),
    )


def test_load_handles_overlapping_out_of_order_and_interrupted_deliveries(
    spark, data_dirs, tmp_path, monkeypatch
):
    archives = read_parquet_records(table_path(data_dirs["awkward"], "bike_archives"))
    deliveries.load_delivery(
        TableStore(spark, tmp_path), make_df(spark, "bike_archives", archives[8:])
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(deliveries, "_upsert_hours", lambda *_: 1 / 0)
        deliveries.load_delivery(
            TableStore(spark, tmp_path), make_df(spark, "bike_archives", archives[:15])
        )

    store = TableStore(spark, tmp_path)
    assert_rows(
        deliveries.current_hours(store), get_latest_hourly_records(archives[8:])
    )
    deliveries.load_delivery(store, make_df(spark, "bike_archives", archives[:15]))
    assert_rows(deliveries.current_hours(store), get_latest_hourly_records(archives))
    assert store.read(deliveries.LOADED_ARCHIVES).count() == len(archives)
    assert store.read(deliveries.REJECTS).count() == count_quarantined(archives)


def test_large_member_preserves_row_order_across_blocks(spark, tmp_path):
    lines = [f"2024-01-01 00:00:00,{rides},1,1,1,1,1,0,0,0" for rides in range(20_000)]
    text = "\n".join(
        [
            HOUR_HEADER,
            "bad line",
            "",
            *lines[:4094],
            "bad",
            "bad",
            *lines[4094:15_000],
            "bad",
            *lines[15_000:],
        ]
    )
    assert len(text) > 2 * unzip._BYTES_PER_BLOCK
    (tmp_path / "scheme_1_archive_2.ZIP").write_bytes(build_zip({"year.csv": text}))
    extract_df = deliveries.run_archive_extract(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert_rows(
        extract_df.select("row_index", "count"),
        [(rides, rides) for rides in range(20_000)],
    )


def test_malformed_lines_do_not_fail_the_job(spark):
    # Synthetic malformed lines: thousands of fields, stray quotes, control characters and an oversized number.
    valid_line = "2024-01-01 00:00:00,5,1,1,1,1,1,0,0,0"
    malformed_lines = [
        "," * 50_000,
        '"',
        f'"{valid_line}',
        f'{valid_line}"x"',
        "\0\0\0",
        f"#{valid_line}",
        valid_line.replace("5", "9" * 10**5),
    ]
    content = build_zip(
        {"hours.csv": "\n".join([HOUR_HEADER, *malformed_lines, valid_line])}
    )
    audit_df = deliveries.audit_archives(
        make_df(spark, "bike_archives", [(1, 1, "hours.zip", None, content)])
    )
    assert collect_rows(audit_df.select("accepted_lines", "rejected_lines")) == [
        (1, len(malformed_lines))
    ]


def test_zero_byte_file_is_quarantined_as_corrupt_archive(spark, tmp_path):
    (tmp_path / "scheme_1_archive_2.zip").write_bytes(b"")
    (tmp_path / "scheme_1_archive_3.zip").write_bytes(b"PK")
    assert deliveries.run_archive_extract(
        spark, str(tmp_path), str(tmp_path / "out")
    ).isEmpty()
    quarantined = {
        (row["archive_id"], row["reason"])
        for row in read_parquet_records(tmp_path / "out" / "quarantine")
    }
    assert quarantined == {(2, "unreadable"), (3, "unreadable")}


def test_only_paths_and_rejected_line_positions_are_shuffled(spark, tmp_path):
    (tmp_path / "june").mkdir()
    for name in ("a.zip", "june/b.zip", ".landing.zip", "notes.txt"):
        (tmp_path / name).write_bytes(
            build_zip({"hours.csv": f"{HOUR_HEADER}\nbad\n,5,,,,,,,,"})
        )
    scan_df = scan_zip_files(spark, str(tmp_path), RAW_HOUR_SCHEMA)
    _, pre_shuffle_plan = final_plan(scan_df).split("\nExchange")
    assert not re.search("content|lines|LocalTableScan", pre_shuffle_plan)
    indexed_df = deliveries.index_accepted_records(materialise_scan(scan_df))
    assert not re.search("\nExchange|Sort", final_plan(indexed_df))
    assert_rows(
        indexed_df.select("path", "row_index"),
        [(f"{tmp_path}/a.zip", 0), (f"{tmp_path}/june/b.zip", 0)],
    )


def test_members_exceeding_cache_limit_are_reread(monkeypatch):
    content = build_zip({"a.csv": "n\n1\n", "b.csv": "n\n2\n\n3"})
    monkeypatch.setattr(unzip, "_KEPT_BYTES_PER_ARCHIVE", 5)
    blocks = unzip._read_archive_blocks(content, ["n"], "*.csv", multi_line=False)
    assert [block["lines"] for block in blocks] == [
        [(0, 2, "1")],
        [(0, 2, "2"), (1, 4, "3")],
    ]


def test_preserves_quoted_newlines_and_rejects_unterminated_quotes(spark, tmp_path):
    # Synthetic records; the third and the last have unterminated quotes.
    text = 'n,name\n1,"first\r\n\nsecond"\n2,12" wide\n3,"torn\n4,fine\n5,"a\n""b"""\n6,"cut'
    (tmp_path / "a.zip").write_bytes(build_zip({"notes.csv": text}))
    with pytest.raises(RejectedInputError, match="bad_quoting"):
        read_zipped_csv(spark, str(tmp_path), "n int, name string")
    valid_df = read_zipped_csv(
        spark, str(tmp_path), "n int, name string", quarantine=str(tmp_path / "rejects")
    )
    assert_rows(
        valid_df,
        [(1, "first\r\n\nsecond"), (2, '12" wide'), (4, "fine"), (5, 'a\n"b"')],
    )
    assert [
        (row["line_number"], row["line"])
        for row in read_parquet_records(tmp_path / "rejects")
    ] == [(6, '3,"torn'), (10, '6,"cut')]


def test_reads_custom_schema_from_members_matching_glob(spark, tmp_path):
    (tmp_path / "a.zip").write_bytes(
        build_zip({"x_1.csv": 'n,name\n1,"a, ""b"""\n', "y.csv": "n,name\n2,c\n"})
    )
    assert collect_rows(
        read_zipped_csv(spark, str(tmp_path), "name string, n int", "x_*.csv")
    ) == [('a, "b"', 1)]
