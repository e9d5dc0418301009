"""Small edge-case tables that satisfy only the key and required-column constraints.

All data is synthetic, including the deliberately malformed values. Values are drawn from short
lists, so ties, duplicates and boundary dates are frequent.
"""

from __future__ import annotations

import csv
import io
import json
import random
from collections.abc import Iterable, Iterator
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhaul.audit.names import STAGES
from tallyhaul.schemas import SHIPMENT_FIELDS, TIER_FIELDS
from tallyhaul.shipping.tiers import TIERS
from tallyhaul.sources.tables import TABLE_SCHEMAS, table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
}

CUSTOMERS = [
    "C1",
    "C11",
    "C12",
    "C21",
    "c1",
    "C 2",
    "Ç1",
    "C😀",
    "Cｚ",
    "CC1",
    "D777",
    "D77",
]
UNKNOWN_CUSTOMERS = ["", "C", "C111", "\tC1", "C😁", "X9999", "d7777", "1", "CCC1"]
DATES = [
    date(2023, 1, 1) + timedelta(days=offset)
    for offset in (
        -400,
        -1,
        0,
        1,
        30,
        31,
        58,
        59,
        88,
        89,
        90,
        91,
        179,
        180,
        364,
        365,
        424,
        485,
    )
]
# Timestamps around month ends and around the hours that daylight saving skips or repeats.
TIMESTAMPS = [
    start + offset
    for start in (
        datetime(2024, 3, 10, 2),
        datetime(2024, 4, 1),
        datetime(2024, 11, 3, 1),
    )
    for offset in (
        timedelta(microseconds=-1),
        timedelta(),
        timedelta(minutes=30),
        timedelta(minutes=30, microseconds=1),
        timedelta(hours=24),
        timedelta(days=14),
        timedelta(days=14, microseconds=1),
    )
]
NAMES = [None, "Ann", 'A "B", C', "two\nlines", "\\", '\\"', "#é"]
BLANKS = [None, "", "  "]
BAD_COSTS = [
    "1.005",
    "1e2",
    "+5",
    ".5",
    "5.",
    "NaN",
    "100000000",
    "5\n",
    "7,5",
    "٣",
    "-3",
    "-0.01",
]
BAD_DATES = [
    "2023-02-29",
    "2024-1-5",
    "20240115",
    "0000-01-01",
    "2024/03/01",
    "2024-04-30T08:30",
]
BAD_BODIES = [
    None,
    "",
    "<html>",
    '{"data":[',
    "[]",
    "null",
    '{"data":null}',
    '{"Data":[]}',
]
MALFORMED_JSON_BODIES = [
    '{"data":[]} x',
    '{"data":[]}]',
    '{"data":[]}{"data":[]}',
    '{"data":"[1]"}',
]
ERRORS = [None, "", "disk 7 is full", "disk 12 is full", "tier 'Iron' is unknown"]


def to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    """Convert rows to an Arrow table with the given Spark DDL schema."""
    columns = [column.split() for column in schema.split(", ")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], _ARROW_TYPES[dtype])
            for index, (name, dtype) in enumerate(columns)
        }
    )


def frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema."""
    return spark.createDataFrame(to_arrow_table(list(rows), schema), schema)


def write_tables(data_dir: str, **tables: list[tuple]) -> str:
    """Write every source table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), table_path(data_dir, name)
        )
    return data_dir


class EdgeCaseGenerator(random.Random):
    """Seeded test data generator with one method per table."""

    def tables(self) -> dict[str, list[tuple]]:
        return {name: self.shuffled(getattr(self, name)()) for name in TABLE_SCHEMAS}

    def shuffled(self, items) -> list:
        items = list(items)
        return self.sample(items, len(items))

    def mostly(self, common_values, rare_values, rare_rate: float = 0.1):
        return self.choice(rare_values if self.random() < rare_rate else common_values)

    def positions(self, count: int) -> list[int]:
        return self.sample(range(-50, 10 * count), count)

    def shipment_text(self, num_ids: int) -> tuple:
        shipment_number = self.mostly(range(num_ids), [0], 0.3)
        return (
            self.mostly(
                [f"S{shipment_number}", f" S{shipment_number} "],
                [*BLANKS, "s1", "\tS1", "S😀", "Sｚ"],
            ),
            self.mostly(CUSTOMERS, [*BLANKS, *UNKNOWN_CUSTOMERS, " C1 "]),
            self.mostly(
                ["0", "-0.00", "5.5", " 5.50", "007", "99999999.99"], BLANKS + BAD_COSTS
            ),
            self.mostly(
                [*map(str, DATES), "0001-01-01", "1582-10-10", "9999-12-31"], BAD_DATES
            ),
            self.mostly(
                ["delivered", "in_transit", "IN_TRANSIT", " Delivered"],
                [*BLANKS, "cancelled", " CANCELLED ", "canceled", "cancelled\n"],
                0.3,
            ),
        )

    def tier_text(self, invalid_rate: float = 0.1) -> tuple:
        return (
            self.mostly([*CUSTOMERS, " C1\x1f", "\tC11　"], BLANKS, invalid_rate),
            self.mostly(NAMES, ["n" * 201], invalid_rate),
            self.mostly(TIERS, [*BLANKS, "gold", "Iron", "%s"], invalid_rate),
            self.mostly([str(day) for day in DATES], BLANKS + BAD_DATES, invalid_rate),
        )

    def shipment_feed(self) -> Iterator[tuple]:
        for position in self.positions(500):
            yield position, *self.shipment_text(120), self.choice(TIMESTAMPS)

    def tier_feed(self) -> Iterator[tuple]:
        yield 10**12, None, None, None, None
        for position in self.positions(120):
            yield position, *self.tier_text()

    def json_element(self) -> object:
        record = dict(zip(SHIPMENT_FIELDS, self.shipment_text(60)))
        record["shipping_cost"] = self.choice(
            [record["shipping_cost"], 45.0, 25.5, 3, 1e-7, 1e16]
        )
        field_name = self.choice([*SHIPMENT_FIELDS, "Status", "extra", "", "a.b"])
        if self.random() < 0.3:
            record[field_name] = self.choice(
                [True, 12, -2.5, [1], {"status": "x"}, '{"a":1}', "1.0E7"]
            )
        elif self.random() < 0.1:
            record.pop(field_name, None)
        return self.mostly(
            [dict(self.shuffled(record.items()))], [None, 7, "text", [record], {}]
        )

    def feed_responses(self) -> Iterator[tuple]:
        for page in self.positions(40):
            for attempt in self.sample(range(9), self.randint(1, 5)):
                elements = [self.json_element() for _ in range(self.randrange(9))]
                count = self.choice([len(elements), -1, 2.0, "3", None, 2**63])
                valid_body = json.dumps(
                    {"count": count, "data": elements}, indent=self.choice([None, 1])
                )
                status = self.mostly([200, 204, 399, 600], [None, 400, 599], 0.25)
                body = self.mostly(
                    [valid_body], BAD_BODIES + MALFORMED_JSON_BODIES, 0.3
                )
                yield page, attempt, self.choice(TIMESTAMPS), status, self.choice(
                    ERRORS
                ), body

    def csv_document(self) -> str:
        header = self.shuffled([*TIER_FIELDS, "area", "Tier"])[
            : self.mostly([6], [3, 5], 0.2)
        ]
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=self.choice(["\n", "\r\n"]),
            quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(header)
        for _ in range(self.randrange(7)):
            cells = list(map(dict(zip(TIER_FIELDS, self.tier_text(0.02))).get, header))
            writer.writerow(
                self.mostly([cells, [*cells, "surplus"]], [cells[:2], [], ["  "]])
            )
        return buffer.getvalue()

    def tier_files(self) -> Iterator[tuple]:
        for file_id in self.positions(50):
            content = self.mostly([self.csv_document()], [None, "", "\n"])
            yield file_id, self.choice(["a.csv", "b.csv"]), self.choice(
                TIMESTAMPS
            ), content

    def staged_shipments(self) -> Iterator[tuple]:
        for shipment_number in range(60, 460):
            customer = self.mostly([*CUSTOMERS, *["C1"] * 6], UNKNOWN_CUSTOMERS)
            cost = Decimal(
                self.mostly(["0", "5.5", "5.51", "7"], ["-2", "20.5", "99999999.99"])
            )
            status = self.choice([None, "delivered", "cancelled"])
            yield f"S{shipment_number}", customer, cost, self.choice(
                DATES
            ), status, self.choice(TIMESTAMPS)

    def staged_tiers(self) -> Iterator[tuple]:
        for customer in [*CUSTOMERS, "never ships"]:
            for effective_date in self.sample(DATES, self.randint(1, 9)):
                tier = self.mostly(TIERS, ["Iron", "gold", "", "Unknown"])
                yield customer, self.choice([None, "Ann", "Bo"]), tier, effective_date

    def loads(self) -> Iterator[tuple]:
        for run_id in self.sample(["007", "7", "a", "A", "a/b", " "], 5):
            for loaded_at in self.sample(TIMESTAMPS[:4], self.randint(1, 2)):
                for position in self.positions(self.choice([1, 30, 40])):
                    yield run_id, position, loaded_at

    def shipment_ledger(self) -> Iterator[tuple]:
        yield "all rejected", 1, None, None, None, None, None, TIMESTAMPS[2]
        source_rows = [self.shipment_text(12) for _ in range(30)]
        for run_id, position, loaded_at in self.loads():
            yield run_id, position, *self.choice(source_rows), loaded_at

    def tier_ledger(self) -> Iterator[tuple]:
        for run_id, position, loaded_at in self.loads():
            yield run_id, position, self.choice(CUSTOMERS[:2]), *self.tier_text()[
                1:
            ], loaded_at

    def status(self) -> str:
        return self.mostly(
            ["running", "success", "success", "failed"], ["FAILED", "skipped"]
        )

    def stage(self) -> str:
        return self.mostly(STAGES, ["cleanup"])

    def counts(self) -> list:
        return [self.choice([None, 0, 5, 10, 10, 10, 11]) for _ in range(3)]

    def span(self) -> tuple:
        return self.choice(TIMESTAMPS), self.mostly(TIMESTAMPS, [None])

    def job_runs(self) -> Iterator[tuple]:
        for run_number in range(70):
            run = f"r{run_number}", self.choice("jjJk"), *self.span()
            yield *run, self.status(), self.choice(ERRORS)

    def stage_runs(self) -> Iterator[tuple]:
        for stage_run_id in range(250):
            attempt = (
                stage_run_id,
                f"r{self.randrange(5, 75)}",
                self.stage(),
                *self.span(),
            )
            yield *attempt, self.status(), *self.counts(), self.randrange(
                3
            ), self.choice(ERRORS)

    def stage_events(self) -> Iterator[tuple]:
        for event_id in self.positions(200):
            ids = event_id, self.randrange(220, 310), f"r{self.randrange(50, 100)}"
            state = (
                self.choice("jk"),
                self.stage(),
                self.status(),
                self.choice(TIMESTAMPS),
            )
            event = (
                *ids,
                *state,
                *self.counts(),
                self.choice([None, 2]),
                self.choice(ERRORS),
            )
            yield from [event] * self.mostly([1], [2])
