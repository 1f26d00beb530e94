"""Small synthetic versions of all input tables, in which nearly every row is an edge case.

Values are sampled from short lists, so ties, duplicates and exact boundary values are common.
"""

import io
import math
import random
import zipfile
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table

HOUR_HEADER = (
    "timestamp,cnt,t1,t2,hum,wind_speed,weather_code,is_holiday,is_weekend,season"
)

# In the test session's time zone, daylight saving skips the hour from 01:00 to 02:00 on this date.
DST_TRANSITION = datetime(2024, 3, 31)

ITEMS = [
    "Alpha",
    "alpha",
    " Alpha",
    "",
    'Édam, "aged"',
    "back\\slash",
    "two\r\nlines",
    "Ｗide",
    "🍕",
    "Zed",
    "Yew",
    "Oak",
]
CATEGORIES = ["Hearth", "hearth", "Coast", "", "Garden", None]
SIZES = ["S", "M", "M ", "L", None]
CUSTOMERS = [-10, -3, 0, *range(1, 60), 2**62]
STATIONS = [-1, *range(1, 14), 2**40]
INVALID_TIMESTAMPS = [
    "2023-02-29 10:00:00",
    "2024-01-01 24:00:00",
    "2024-1-1 10:00:00",
    "0000-01-01 00:00:00",
    "2024-06-01",
]
NOT_FINITE = [None, math.nan, math.inf, -math.inf]


def build_zip(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def mostly(self, default: object, *edge_cases: object) -> object:
        return self.pick(edge_cases) if self.random.random() < 0.15 else default

    def ids(self, count: int) -> list[int]:
        """Generate unique, non-contiguous IDs, including negative values and one very large value."""
        return [*sorted(self.random.sample(range(-100, 5 * count), count - 1)), 2**60]

    def with_copies(self, records: list) -> list:
        records = records + self.random.choices(records, k=len(records) // 4)
        self.random.shuffle(records)
        return records

    def jitter(self) -> timedelta:
        return self.mostly(
            timedelta(),
            timedelta(microseconds=1),
            timedelta(microseconds=-1),
            timedelta(minutes=30),
        )

    def sales_time(self) -> datetime | None:
        boundaries = [
            datetime(2024, 1, 1),
            datetime(2025, 1, 1),
            datetime(2024, 7, 1),
            datetime(2024, 11, 1),
            DST_TRANSITION,
        ]
        day = self.mostly(
            datetime(2022, 11, 1) + timedelta(days=10 * self.random.randrange(82)),
            *boundaries,
        )
        return self.mostly(
            day + timedelta(hours=self.pick([-1, 0, 0, 1, 6, 12, 17])) + self.jitter(),
            None,
            day,
        )

    def bike_hours(self) -> list:
        def make_reading(reading_id: int) -> tuple:
            scheme = self.pick([1, 1, 1, 1, 2, -7])
            hour = DST_TRANSITION + timedelta(
                days=self.random.randrange(-20, 20), hours=self.pick([0, 1, 2, 8, 23])
            )
            sample_values = [-4.0, -0.5, -0.0, 0.0, 2.0, 7.3, 100.0, 101.0]
            measurements = [
                self.mostly(self.pick(sample_values), *NOT_FINITE) for _ in range(4)
            ]
            if scheme == -7:
                measurements[:2] = 0.1, None
            return (
                reading_id,
                scheme,
                self.mostly(hour + self.jitter(), None, hour),
                self.mostly(self.random.randrange(10, 16), None, -1, 0, 900),
                *measurements,
                self.mostly(
                    self.pick([1.0, 2.0, 3.0, 4.0, 7.0, 10.0, 26.0]),
                    1.5,
                    99.0,
                    *NOT_FINITE,
                ),
                self.mostly(0.0, 1.0, None, math.nan),
                self.mostly(float(hour.weekday() > 4), 2.0, None, math.nan),
                self.mostly(self.pick([-0.0, 0.0, 1.0, 2.0, 3.0]), 4.0, *NOT_FINITE),
            )

        return self.random.sample(
            [make_reading(reading_id) for reading_id in self.ids(900)], 900
        )

    def bike_archives(self) -> list:
        def make_csv_row() -> str:
            cells = [
                f"2024-03-31 0{self.random.randrange(6)}:00:00",
                str(self.random.randrange(99)),
                *["3.0"] * 8,
            ]
            edge_cases = [
                "",
                "NA",
                "NaN",
                '"NA"',
                '"7"',
                "3",
                "x",
                '"1,5"',
                "1e2",
                "2.5",
                "2024-02-30 00:00:00",
                "1,2",
            ]
            index = self.random.randrange(10)
            cells[index] = self.pick([cells[index], self.pick(edge_cases)])
            return self.mostly(
                ",".join(cells), "", " ", HOUR_HEADER, ",".join(cells[:9]), ",,,,,,,,,"
            )

        def make_csv() -> str:
            return self.mostly("", "﻿") + self.pick(["\n", "\r\n"]).join(
                [HOUR_HEADER, *[make_csv_row() for _ in range(8)]]
            )

        reversed_csv = (
            ",".join(reversed(HOUR_HEADER.split(",")))
            + "\n0,1,0,26,5,50,2,1,77,2024-03-31 01:00:00\n"
        )
        uncompressed_zip = build_zip(
            {"sound.csv": make_csv(), "torn.txt": "checksum"}, zipfile.ZIP_STORED
        )
        contents = [
            *[
                build_zip(
                    {
                        "b.csv": make_csv(),
                        "dir/": "",
                        "dir/É.CSV": make_csv(),
                        "a.csv": make_csv(),
                    }
                )
                for _ in range(12)
            ],
            build_zip(
                {
                    "backwards.csv": reversed_csv,
                    "notes.txt": "hello",
                    "bare.csv": HOUR_HEADER,
                    "nothing.csv": "",
                }
            ),
            build_zip(
                {
                    "other.csv": "a,b\n1,2\n",
                    "wider.csv": HOUR_HEADER + ",x\n",
                    "old.csv": b"\xff\xfet\x00",
                }
            ),
            build_zip({}),
            build_zip({"only/": ""}),
            uncompressed_zip[:-30],
            uncompressed_zip.replace(b"checksum", b"checksun"),
            b"not an archive",
        ]
        contents += contents[:3] + contents[-2:]
        return [
            (
                archive_id,
                self.pick([1, 1, -7]),
                "hours.zip",
                DST_TRANSITION + timedelta(days=self.pick([1, 2])),
                content,
            )
            for archive_id, content in zip(self.ids(len(contents)), contents)
        ]

    def bike_stations(self) -> list:
        station_ids = [*STATIONS[:-2], 77]
        return [
            (station, self.pick([1, 1, 2, 5]), self.pick(["Quay", " quay", None]))
            for station in station_ids
        ]

    def bike_docks(self) -> list:
        return list(zip([*STATIONS[1:], 99], [3, None, 0, -1, 2, 40, 4] * 3))

    def bike_trips(self) -> list:
        def make_trip(trip_id: int) -> tuple:
            start = DST_TRANSITION + timedelta(
                days=self.random.randrange(-5, 5), hours=self.pick([0, 1, 5, 8, 11, 23])
            )
            start += self.jitter()
            rider = self.random.randrange(40)
            origin = self.mostly(STATIONS[rider % len(STATIONS)], None, *STATIONS)
            destination = self.mostly(
                STATIONS[(rider // 2 * 2 + 1) % len(STATIONS)], None, origin, *STATIONS
            )
            duration = self.mostly(
                timedelta(minutes=self.pick([5, 60, 180])),
                timedelta(),
                timedelta(-1),
                timedelta(3),
            )
            return (
                trip_id,
                self.mostly(rider, None),
                self.mostly(start, None, start),
                self.mostly(start + duration + self.jitter(), None),
                origin,
                destination,
                start + timedelta(hours=self.pick([-1, 2, 24, 30])) + self.jitter(),
            )

        return self.with_copies([make_trip(trip_id) for trip_id in self.ids(700)])

    def line(
        self,
        line_id: int,
        order_id: int | None,
        store: int | None,
        customer: int | None,
        time: datetime | None,
    ):
        price = Decimal(self.pick(["10.00", "12.50", "0.01", "20.00"]))
        return (
            line_id,
            order_id,
            store,
            customer,
            time,
            self.mostly(self.pick(ITEMS[:6]), None, *ITEMS),
            self.pick(CATEGORIES),
            self.pick(SIZES),
            self.mostly(self.pick([1, 2]), None, 0, -1),
            self.mostly(price, None, Decimal("0.00"), -price),
        )

    def pizza_lines(self) -> list:
        lines = []
        for order_id in self.ids(300):
            store = self.pick([1, 1, 2, -3])
            customer = self.mostly(self.pick(CUSTOMERS), None)
            time = self.sales_time()
            for _ in range(self.pick([1, 1, 2, 3, 6])):
                line_attrs = (
                    self.mostly(store, 2),
                    self.mostly(customer, None, 1),
                    self.mostly(time, self.sales_time()),
                )
                lines.append(self.line(len(lines) - 5, order_id, *line_attrs))
                if self.random.random() < 0.1:
                    lines.append((len(lines) - 5, *lines[-1][1:]))
        lines.append(
            (2**61, 7, 99, None, None, "Priceless", "Only nulls", "XL", None, None)
        )
        return self.random.sample(lines, len(lines))

    def pizza_corrections(self) -> list:
        def make_change(change_id: int) -> tuple:
            line_id = self.mostly(self.random.randrange(-5, 80), 2**61, 2**50, 5000)
            order = self.mostly(self.random.randrange(20), None)
            store = self.mostly(self.pick([1, 2, 8]), None)
            op = self.mostly(
                self.pick(["upsert", "upsert", "delete"]), "UPSERT", "audit", ""
            )
            changed_at = DST_TRANSITION + timedelta(hours=self.random.randrange(3))
            return (
                change_id,
                changed_at,
                op,
                *self.line(line_id, order, store, None, self.sales_time()),
            )

        return self.with_copies([make_change(change_id) for change_id in self.ids(200)])

    def pizza_export(self) -> list:
        def make_field(value: str, *edge_cases: str) -> str | None:
            return self.mostly(
                self.mostly(value, f"  {value} "),
                None,
                "",
                " ",
                value + "\n",
                "\t" + value,
                *edge_cases,
            )

        return [
            (
                row_id,
                self.pick([1, 2]),
                make_field(
                    str(self.random.randrange(60)),
                    "007",
                    "-1",
                    "+1",
                    "٣",
                    "9" * 18,
                    "9" * 19,
                ),
                make_field(
                    f"{self.sales_time() or DST_TRANSITION:%Y-%m-%d %H:%M:%S}",
                    "2024-03-31 01:30:00",
                    *INVALID_TIMESTAMPS,
                ),
                make_field(self.pick(ITEMS)),
                make_field("Coast", "coast"),
                make_field("M", "m"),
                make_field("2", "0", "000", "01", "1.0", "-1", "9" * 9, "9" * 10),
                make_field(
                    "12.5",
                    "0",
                    "12.",
                    ".5",
                    "1.234",
                    "1,5",
                    "1e3",
                    "9" * 16 + ".99",
                    "9" * 17,
                ),
                make_field("note", 'say "hi",\nthen \\'),
            )
            for row_id in self.ids(900)
        ]

    def pizza_menu(self) -> list:
        start_dates = [
            date(2022, 1, 1),
            date(2023, 6, 1),
            date(2023, 6, 2),
            date(2024, 3, 31),
        ]
        menu_items = [*ITEMS[1:], "Never sold"]
        prices = [Decimal(9), Decimal(11), Decimal(14)]
        return [
            (
                price_id,
                self.pick(menu_items),
                "Coast",
                self.pick(SIZES[:-1]),
                self.pick(start_dates),
                self.pick(prices),
            )
            for price_id in self.ids(90)
        ]

    def pizza_promos(self) -> list:
        def make_promo(promo_id: int) -> tuple:
            start = date(2023, 10, 1) + timedelta(days=self.random.randrange(200))
            end = self.mostly(
                start + timedelta(days=self.pick([0, 9, 45])),
                None,
                start - timedelta(1),
                date.max,
            )
            return (
                promo_id,
                self.pick([1, 2, -3, 50]),
                start,
                end,
                self.mostly(10, None),
            )

        return [make_promo(promo_id) for promo_id in self.ids(24)]

    def diners(self) -> list:
        return [
            (
                customer,
                self.mostly(date(2022, 1, 1), None),
                self.pick(["app", "App", "", None]),
                self.mostly(self.random.random() * 9, -1.0, *NOT_FINITE),
                self.mostly(True, False, None),
            )
            for customer in [*self.random.sample(CUSTOMERS, 55), 1000]
        ]

    def diner_reviews(self) -> list:
        words = ["good", "GOOD", "bad", "awful", "the", "crust", "courier", "fee"]
        words += ["café", "café", "so-so", "it's", "生地"]
        separators = [" ", " ", " ", " ", ", ", ". ", "!", "?\n", "\r", "4", "👍"]

        def make_review(review_id: int) -> tuple:
            body = "".join(
                self.pick(words) + self.pick(separators)
                for _ in range(self.mostly(6, 1, 200))
            )
            posted_at = self.sales_time()
            return (
                review_id,
                self.mostly(self.pick(CUSTOMERS), None, 1),
                self.mostly(self.pick([1, 2]), None),
                self.mostly(self.pick(ITEMS[:-1]), None),
                posted_at and posted_at + timedelta(days=self.pick([0, 0, 30])),
                self.mostly(self.pick([1, 2, 4, 5]), None, 0, 10),
                self.mostly(body, None, "", " ", "👍"),
            )

        return self.with_copies([make_review(review_id) for review_id in self.ids(400)])

    def review_terms(self) -> list:
        return [
            ("good", 2, None, False),
            ("bad", -2, None, False),
            ("awful", -3, "mood", False),
            ("so", 0, None, False),
            ("the", None, None, True),
            ("it", 1, None, True),
            ("crust", None, "food", False),
            ("生地", None, "food", False),
            ("courier", None, "delivery", False),
            ("café", None, "premises", False),
            ("Fee", -1, "price", False),
            ("", 5, None, False),
        ]


def write_tables(folder: Path, names: list[str], seed: int | None) -> str:
    """Write the named tables as Parquet files. If ``seed`` is None, the tables are empty."""
    for name in names:
        records = [] if seed is None else getattr(_EdgeCaseGenerator(seed), name)()
        pq.write_table(make_arrow_table(name, records), folder / f"{name}.parquet")
    return str(folder)
