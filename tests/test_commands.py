"""End-to-end CLI tests covering job outputs and idempotent reruns."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spokeslice import cli
from spokeslice.plans.bikes import queries as bikes
from spokeslice.plans.sales import corrections
from spokeslice.plans.sales import queries as sales
from spokeslice.sources.table_store import TableStore
from spokeslice.sources.tables import (
    SCHEMAS,
    SchemaMismatchError,
    read_table,
    table_path,
)
from tests.awkward_tables import HOUR_HEADER, build_zip
from tests.support import (
    make_arrow_table,
    assert_same_table,
    expected_result,
    read_parquet_records,
)


@pytest.fixture
def data_dir(data_dirs):
    return data_dirs["awkward"]


@pytest.fixture
def path(data_dir):
    return lambda name: table_path(data_dir, name)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args, **options):
        cli.main(
            [
                *args,
                *[
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ],
            ]
        )

    return run_command


def total(path, column):
    return sum(record[column] for record in read_parquet_records(path))


def test_queries_can_be_listed_shown_and_written(run, data_dir, tmp_path, capsys):
    run("queries")
    run("query", name="total_orders", data_dir=data_dir)
    stdout = capsys.readouterr().out
    assert "pizza_kpi_summary" in stdout and "|orders|" in stdout
    run("query", name="pizza_kpi_summary", data_dir=data_dir, output_dir=tmp_path)
    assert_same_table(
        pq.read_table(tmp_path / "pizza_kpi_summary"),
        expected_result(sales.pizza_kpi_summary, data_dir),
    )
    with pytest.raises(SystemExit, match="no analysis"):
        run("query", name="profit", data_dir=data_dir)


def test_hours_extract_is_overwritten_on_rerun_and_preserved_on_schema_mismatch(
    run, data_dir, path, tmp_path
):
    for _ in range(2):
        run("bike-hours-extract", hours=path("bike_hours"), output_dir=tmp_path)
    with pytest.raises(SchemaMismatchError):
        run("bike-hours-extract", hours=path("bike_trips"), output_dir=tmp_path)
    assert_same_table(
        pq.read_table(tmp_path / "extract"),
        expected_result(bikes.bike_hours_to_extract, data_dir),
    )


def test_archive_extract_accepts_any_filename_and_writes_single_csv(run, tmp_path):
    hours_csv = (
        f"{HOUR_HEADER}\n2024-03-31 01:00:00,120,3.0,1.5,57.0,6.0,26.0,0.0,1.0,0.0\n"
    )
    (tmp_path / "download.zip").write_bytes(build_zip({"hours.csv": hours_csv}))
    run(
        "bike-archive-extract",
        input_dir=tmp_path / "download.zip",
        output_dir=tmp_path,
        fmt="csv",
    )
    (output_file,) = (tmp_path / "extract").glob("*.csv")
    assert output_file.read_text().splitlines() == [
        "archive_id,member_name,row_index,scheme_id,time,count,temp_real_C,temp_feels_like_C,"
        "humidity_percent,wind_speed_kph,weather,is_holiday,is_weekend,season",
        ",hours.csv,0,,2024-03-31 01:00:00.000000,120,3.0,1.5,0.57,6.0,Snowfall,0.0,1.0,spring",
    ]


@pytest.mark.parametrize(
    "command, tables, options, written",
    [
        ("bike-archive-load", {"archives": "bike_archives"}, {}, "hours"),
        (
            "sales-monthly-extract",
            {"lines": "pizza_lines"},
            {"start": "2024-03-01"},
            "month_start=2024-03-01",
        ),
        (
            "sales-forecast",
            {"lines": "pizza_lines"},
            {"start": "2024-11-01", "days": 7},
            "forecast",
        ),
        (
            "buyer-sample",
            {"lines": "pizza_lines", "diners": "diners"},
            {"seed": 4},
            "invitations",
        ),
        ("stream-hourly-kpis", {"lines_dir": "pizza_lines"}, {}, "hourly_kpis"),
        ("stream-daily-rides", {"hours_dir": "bike_hours"}, {}, "daily_rides"),
        (
            "stream-departures",
            {"trips_dir": "bike_trips", "stations": "bike_stations"},
            {},
            "departures",
        ),
        ("stream-feed-delays", {"trips_dir": "bike_trips"}, {}, "feed_delays"),
        ("stream-lapses", {"lines_dir": "pizza_lines"}, {}, "lapses"),
        (
            "stream-review-alerts",
            {"reviews_dir": "diner_reviews", "terms": "review_terms"},
            {},
            "store_weeks",
        ),
        (
            "stream-order-match",
            {"reviews_dir": "diner_reviews", "lines_dir": "pizza_lines"},
            {},
            "matches",
        ),
    ],
)
def test_remaining_commands_write_output(
    run, path, tmp_path, command, tables, options, written
):
    for name in tables.values():
        (tmp_path / name).mkdir()
        shutil.copy(path(name), tmp_path / name)
    output_option = "output_dir" if options else "store_dir"
    run(
        command,
        **{
            option: tmp_path / name
            for option, name in {**tables, output_option: "out"}.items()
        },
        **options,
    )
    assert any((tmp_path / "out" / written).rglob("part-*"))


def test_validation_accounts_for_every_reading(run, path, tmp_path):
    run("bike-hours-validation", hours=path("bike_hours"), output_dir=tmp_path)
    valid = read_parquet_records(tmp_path / "valid_readings")
    quarantined = read_parquet_records(tmp_path / "quarantine")
    input_count = len(read_parquet_records(path("bike_hours")))
    assert (
        len(valid) + len(quarantined)
        == total(tmp_path / "outcome_counts", "readings")
        == input_count
    )
    assert (
        len({(reading["scheme_id"], reading["timestamp"]) for reading in valid})
        == len(valid)
        > 0
    )


def test_usage_report_accounts_for_every_trip(run, data_dir, path, tmp_path):
    for _ in range(2):
        run(
            "bike-usage-report",
            trips=path("bike_trips"),
            stations=path("bike_stations"),
            output_dir=tmp_path,
        )
    valid_count = len(
        {trip["trip_id"] for trip in read_parquet_records(path("bike_trips"))}
    ) - len(read_parquet_records(tmp_path / "quarantine"))
    assert (
        total(tmp_path / "hour_counts", "trips")
        == total(tmp_path / "route_counts", "trips")
        == valid_count
    )
    assert_same_table(
        pq.read_table(tmp_path / "report"),
        expected_result(bikes.bike_usage_report, data_dir),
    )


@pytest.fixture(params=["batch", "stream"])
def take_export(request, run, tmp_path):
    """Provide a function that ingests one CSV export and returns its clean and quarantined records."""

    def ingest(
        *lines,
        header=",".join(make_arrow_table(SCHEMAS["pizza_export"], []).column_names),
    ):
        (tmp_path / "exports").mkdir()
        (tmp_path / "exports" / "till.csv").write_text("\n".join([header, *lines]))
        if request.param == "stream":
            run(
                "stream-export-intake",
                exports_dir=tmp_path / "exports",
                store_dir=tmp_path,
            )
        else:
            run(
                "sales-annual-report",
                input_dir=tmp_path / "exports",
                output_dir=tmp_path,
                start="2024-01-01",
            )
        quarantined = [
            (row["malformed_text"], row["reject_reason"])
            for row in read_parquet_records(tmp_path / "quarantine")
        ]
        return read_parquet_records(tmp_path / "clean_lines"), sorted(quarantined)

    return ingest


def test_malformed_export_records_are_quarantined_with_raw_text(take_export):
    # Synthetic records: one valid, one truncated, one with an extra field and one with a non-numeric ID.
    valid_line = "1,1,7,2024-05-05 12:00:00,Oak,Hearth,M,2,25.00,"
    malformed_lines = [
        "2,1,7,2024-05-05 12:00:00,Oak,Hearth,M,2,2",
        f"{valid_line},extra",
        f"x{valid_line}",
    ]
    clean, quarantined = take_export(valid_line, *malformed_lines)
    assert [line["export_row_id"] for line in clean] == [1]
    assert quarantined == [
        (text, "malformed_record") for text in sorted(malformed_lines)
    ]


def test_unclosed_quote_quarantines_only_affected_line(take_export):
    # Synthetic notes: two have an unclosed quote, and the rest are unusual but valid.
    notes = {
        3: '"ring twice',
        40: '"two\r\n\nlines, ""quoted"""\r',
        50: '12" base',
        60: '""' * 50_000,
        90: '"again',
    }
    lines = [
        f"{n},1,{n},2024-05-05 12:00:00,Oak,Hearth,M,1,10.00,{notes.get(n, '')}"
        for n in range(1, 101)
    ]
    clean, quarantined = take_export(*lines)
    assert sorted(line["export_row_id"] for line in clean) == [
        n for n in range(1, 101) if n not in (3, 90)
    ]
    assert quarantined == [
        (lines[2], "malformed_record"),
        (lines[89], "malformed_record"),
    ]


def test_export_header_mismatch_fails_job(take_export):
    with pytest.raises(Exception, match="header does not conform.*till.csv"):
        take_export("1,2", header="store_id,export_row_id")


def test_every_input_file_schema_is_validated_before_overwrite(run, path, tmp_path):
    hours = pq.read_table(path("bike_hours"))
    table_dir = tmp_path / "bike_hours.parquet"
    table_dir.mkdir()
    pq.write_table(hours[:100], table_dir / "a.parquet")
    run("bike-hours-extract", hours=table_dir, output_dir=tmp_path)
    pq.write_table(
        hours[100:].rename_columns({"cnt": "rides"}), table_dir / "b.parquet"
    )
    with pytest.raises(SchemaMismatchError, match="cnt: expected bigint.*b.parquet"):
        run("bike-hours-extract", hours=table_dir, output_dir=tmp_path)
    assert len(read_parquet_records(tmp_path / "extract")) == 100
    pq.write_table(hours[100:].drop_columns("hum"), table_dir / "b.parquet")
    with pytest.raises(SchemaMismatchError, match="hum: expected double"):
        run("query", name="bike_code_counts", data_dir=tmp_path)


def test_yearly_review_rerun_overwrites_only_its_own_period(run, path, tmp_path):
    options = {
        "lines": path("pizza_lines"),
        "menu": path("pizza_menu"),
        "output_dir": tmp_path,
    }
    run("sales-yearly-review", **options, start="2023-07-15")
    original_files = set((tmp_path / "2023-07-15").rglob("part-*"))
    for _ in range(2):
        run("sales-yearly-review", **options, start="2024-01-01")
    assert set((tmp_path / "2023-07-15").rglob("part-*")) == original_files
    assert [
        str(row["period_start"])
        for row in read_parquet_records(tmp_path / "2023-07-15" / "findings")
    ] == ["2023-07-15"] * 11
    data_dir = path("pizza_lines").rpartition("/")[0]
    for name, query in (
        ("menu_tiers", sales.pizza_menu_pareto),
        ("coverage_gaps", sales.pizza_coverage_gaps),
    ):
        assert_same_table(
            pq.read_table(tmp_path / "2024-01-01" / name),
            expected_result(query, data_dir),
        )


def test_star_schema_has_complete_calendar_and_price_history(run, path, tmp_path):
    for _ in range(2):
        run(
            "sales-star-schema",
            lines=path("pizza_lines"),
            menu=path("pizza_menu"),
            output_dir=tmp_path,
        )
    lines = read_parquet_records(path("pizza_lines"))
    calendar_dates = [
        row["order_date"] for row in read_parquet_records(tmp_path / "calendar")
    ]
    order_dates = [line["order_ts"].date() for line in lines if line["order_ts"]]
    assert (
        calendar_dates.count(None) == 1
        and len(set(calendar_dates))
        == len(calendar_dates)
        == (max(order_dates) - min(order_dates)).days + 2
    )
    menu_keys, dimension_keys = (
        {
            (row["item_name"], row["item_size"], row["valid_from"])
            for row in read_parquet_records(table)
            if row["valid_from"]
        }
        for table in (path("pizza_menu"), tmp_path / "articles")
    )
    assert dimension_keys == menu_keys and len(
        read_parquet_records(tmp_path / "facts")
    ) == len(lines)


def test_saved_churn_model_scores_multiple_dates_and_validates_feature_schema(
    run, path, tmp_path
):
    options = {
        "lines": path("pizza_lines"),
        "diners": path("diners"),
        "model_dir": tmp_path / "model",
    }
    with pytest.raises(FileNotFoundError, match="no saved churn model"):
        run("churn-score", **options, as_of="2024-07-01", output_dir=tmp_path)
    run("churn-train", **options, cutoff="2024-01-01")
    for as_of in ("2024-07-01", "2024-09-01", "2024-09-01"):
        run("churn-score", **options, as_of=as_of, output_dir=tmp_path)
    (metadata,), scores = read_parquet_records(
        tmp_path / "model" / "about"
    ), read_parquet_records(tmp_path / "scores")
    assert len({(score["scored_on"], score["customer_id"]) for score in scores}) == len(
        scores
    )
    assert {(s["scored_on"], s["model_id"]) for s in scores} == {
        (day, metadata["model_id"]) for day in ("2024-07-01", "2024-09-01")
    }

    incompatible_dir = tmp_path / "other"
    shutil.copytree(tmp_path / "model" / "pipeline", incompatible_dir / "pipeline")
    pq.write_table(
        pa.Table.from_pylist([{**metadata, "features": "struct<age:int>"}]),
        incompatible_dir / "about",
    )
    with pytest.raises(SchemaMismatchError, match="expects struct<age:int>"):
        run(
            "churn-score",
            **{**options, "model_dir": incompatible_dir},
            as_of="2024-07-01",
            output_dir=tmp_path,
        )


def test_lines_are_loaded_and_corrected_in_separate_runs(
    spark, run, data_dir, path, tmp_path
):
    run("sales-load", "--daily-kpis", lines=path("pizza_lines"), store_dir=tmp_path)
    run("sales-corrections", changes=path("pizza_corrections"), store_dir=tmp_path)
    daily_kpis = corrections.read_current_daily_kpis(TableStore(spark, tmp_path))
    assert_same_table(
        daily_kpis.toArrow(), expected_result(sales.pizza_daily_kpis_refresh, data_dir)
    )


def test_churn_study_respects_cutoff_and_horizon(run, path, tmp_path):
    options = {"lines": path("pizza_lines"), "diners": path("diners")}
    run(
        "churn-study",
        **options,
        output_dir=tmp_path,
        cutoff="2023-06-01",
        horizon_months=2,
    )
    dated_lines = [
        line for line in read_parquet_records(options["lines"]) if line["order_ts"]
    ]
    customer_months = {
        (line["customer_id"], f"{line['order_ts']:%Y-%m}") for line in dated_lines
    }
    cohort = {
        customer
        for customer, month in customer_months
        if month < "2023-06" and customer is not None
    }
    active_in_horizon = {
        customer
        for customer, month in customer_months
        if month in ("2023-06", "2023-07")
    }
    churn_labels = {
        score["customer_id"]: score["churned"]
        for score in read_parquet_records(tmp_path / "scores")
    }
    assert churn_labels == {
        customer: customer not in active_in_horizon for customer in cohort
    }
