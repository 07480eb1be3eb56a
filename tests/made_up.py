"""Test data builders. All values, including the deliberately malformed ones, are synthetic."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from stockcast import schemas
from stockcast.runtime import create_local_dataframe

MONDAY = dt.date(2023, 1, 2)
FIRST_EXPORT_TIMESTAMP = dt.datetime(2023, 10, 2, 5)

# Header rows as they appear in the spreadsheet exports.
STOCK_HEADER = (
    "SKU ID,Vendor Name,Warehouse ID,Current Inventory Quantity, Cost per SKU , Total Value ,Units (Nos/Kg),"
    "Average Lead Time (days),Maximum Lead Time (days), Unit Price "
)
SALES_HEADER = ",".join(schemas.SALES.names)
PLANNING_HEADER = ",".join(schemas.WEEKLY_PREDICTION_DATA.names)


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schemas.INPUT_TABLES[name]))


def make_input_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the named input table's schema. Omitted columns are null."""
    return create_local_dataframe(spark, schemas.INPUT_TABLES[name], list(rows))


def write_tables(directory: Path, tables: Mapping[str, Iterable[Mapping]]) -> None:
    """Write every input table to ``directory`` as Parquet. Tables not provided are written empty."""
    for name in schemas.INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )


def write_files(directory: Path, files: Mapping[str, str]) -> str:
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def make_weekly_order_lines(
    sku: str,
    quantities: Sequence[float | None],
    revenue: int = 0,
    warehouse: str = "W1",
    start: dt.date = MONDAY,
) -> list[dict]:
    """Build one order line per week from ``start``, assigning all revenue to the first line."""
    return [
        {
            "order_number": f"{sku}-{week}",
            "order_date": start + dt.timedelta(weeks=week),
            "sku_id": sku,
            "warehouse_id": warehouse,
            "order_quantity": quantity,
            "revenue": Decimal(0 if week else revenue),
        }
        for week, quantity in enumerate(quantities)
    ]


def stocked(*skus: str, quantity: float = 10) -> list[dict]:
    return [
        {"sku_id": sku, "warehouse_id": "W1", "current_inventory_quantity": quantity}
        for sku in skus
    ]


def make_export_row(row_id: int, day: int = 0, **cells: str | None) -> dict:
    """Build a row exported ``day`` days after the first export, defaulting to SKU S1 at warehouse W1."""
    metadata = {
        "row_id": row_id,
        "file_name": f"day{day}.csv",
        "exported_at": FIRST_EXPORT_TIMESTAMP + dt.timedelta(days=day),
    }
    return {**metadata, "sku_id": "S1", "warehouse_id": "W1", **cells}


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small tables with many nulls, duplicates, ties, near-match keys and malformed cells, plus one hot SKU."""
    rng = random.Random(seed)

    def inject_edge_case(default: object, *edge_cases: object) -> object:
        return rng.choice([None, *edge_cases]) if rng.random() < 0.1 else default

    def random_sku() -> str | None:
        near_matches = [
            "a1",
            "A1 ",
            "",
            "é",
            "e\u0301",
            "\uff5e",
            "\U0001f600",
            'q"\\,',
        ]
        return inject_edge_case(
            rng.choice(["HOT", f"A{rng.randrange(12)}", rng.choice(near_matches)])
        )

    def random_warehouse() -> str | None:
        return inject_edge_case(
            rng.choice(["W1", "W1", "W2", "W3", "W4"]), "w1", "W1 ", "", "(unknown)"
        )

    def random_number(low: int, high: int) -> float | None:
        return inject_edge_case(
            rng.randrange(4 * low, 4 * high) / 4,
            0.0,
            -0.0,
            -3.0,
            math.nan,
            math.inf,
            -math.inf,
        )

    def random_order_line() -> dict:
        order_date = dt.date(2023, 10, 15) - dt.timedelta(days=rng.randrange(1020))
        return {
            "order_number": inject_edge_case(
                f"SO-{rng.randrange(300)}", "", "SO-1 " + "note " * 8000
            ),
            "order_date": inject_edge_case(
                order_date,
                dt.date(2023, 1, 1),
                dt.date(2023, 10, 1),
                dt.date(2018, 12, 31),
            ),
            "sku_id": inject_edge_case(random_sku(), f"RARE{rng.randrange(40)}"),
            "warehouse_id": random_warehouse(),
            "customer_type": inject_edge_case(
                rng.choice(["Retail", "Online"]), "retail", "NA", ""
            ),
            "order_quantity": inject_edge_case(random_number(0, 12), 400.0),
            "unit_sale_price": random_number(1, 3),
            "revenue": inject_edge_case(
                Decimal(rng.choice([10, 20, 50])), Decimal("-70.05"), Decimal(0)
            ),
        }

    def random_inventory_row() -> dict:
        return {
            "sku_id": rng.choice([random_sku(), f"RARE{rng.randrange(50)}"]),
            "vendor_name": rng.choice(["Acme", " ACME ", "Éclair, Frères", "  ", None]),
            "warehouse_id": inject_edge_case(random_warehouse(), "W9"),
            "current_inventory_quantity": random_number(-2, 14),
            **{
                name: random_number(0, 9)
                for name in ("cost_per_sku", "total_value", "unit_price")
            },
            **{
                name: random_number(0, 40)
                for name in ("average_lead_time", "maximum_lead_time")
            },
        }

    def random_raw_number() -> str | None:
        invalid = [
            "1e3",
            "NaN",
            "+5",
            "1,204.50",
            "12 pcs",
            ".",
            "-",
            "1000000000000",
            "5\n",
            "\t5",
            "٥",
        ]
        valid = [
            "",
            " ",
            " 7 ",
            "-0",
            "5.",
            ".5",
            "-2.125",
            "0.005",
            "0000000000000009",
        ]
        return inject_edge_case(
            rng.choice(["3", "4.25", "265", "275", "99.5"]), *invalid, *valid
        )

    def random_raw_date() -> str | None:
        invalid = [
            "31-Feb-23",
            "2023-10-05",
            "2023-02-30",
            "5-Okt-23",
            "5-October-23",
            "5-Oct-2023",
            "0-Oct-23",
        ]
        valid = [
            "5-OCT-23",
            " 05-oct-23 ",
            "1-Jan-68",
            "1-Jan-69",
            "29-Feb-00",
            "29-Feb-96",
            "",
            "  ",
        ]
        return inject_edge_case(f"{rng.randrange(1, 29):02}-Oct-23", *invalid, *valid)

    def random_raw_amount() -> str | None:
        return inject_edge_case(
            rng.choice([" 2.50 ", " 2,31,604.50 "]),
            " -   ",
            "(3.5)",
            "-4",
            "Rs. 2.5",
            "1.250.00",
            "n/a",
        )

    def random_sales_cells() -> dict:
        return {
            "order_number": inject_edge_case(
                f"SO-{rng.randrange(250, 320)}", "", " ", 'say "hi",\nthen'
            ),
            "order_date": random_raw_date(),
            "sku_id": random_sku(),
            "warehouse_id": random_warehouse(),
            "customer_type": inject_edge_case(
                "Retail", "NA", " Retail", "#1", "Re\r\ntail\r"
            ),
            **{
                name: random_raw_number()
                for name in ("order_quantity", "unit_sale_price", "revenue")
            },
        }

    def random_inventory_cells() -> dict:
        return {
            "sku_id": random_sku(),
            "vendor_name": inject_edge_case("Acme ", 'The "North" Works, Ltd', ""),
            "warehouse_id": random_warehouse(),
            **{
                name: random_raw_amount()
                for name in ("cost_per_sku", "total_value", "unit_price")
            },
            **{
                name: random_raw_number()
                for name in ("current_inventory_quantity", "average_lead_time")
            },
        }

    def random_prediction_cells() -> dict:
        numeric_cells = {
            name: inject_edge_case("2.5", " 4 ", "")
            for name in schemas.WEEKLY_PREDICTION_DATA.names[5:]
        }
        week = inject_edge_case("41", " 42 ", "-1", "41.0", "1234567890")
        return {
            "sku_id": random_sku(),
            "warehouse_id": random_warehouse(),
            "year": "2023",
            "month": "10",
            "week": week,
            **numeric_cells,
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 10) + [{}, {}]
        return rng.sample(rows, len(rows))

    def make_export(rows: list[dict]) -> list[dict]:
        null_keys = {"sku_id": None, "warehouse_id": None}
        return [
            make_export_row(row_id, 3 * rng.randrange(10), **{**null_keys, **row})
            for row_id, row in enumerate(add_duplicates(rows))
        ]

    def make_csv(header: str, columns: Sequence[str], rows: Iterable[dict]) -> str:
        buffer = io.StringIO()
        line_ending = rng.choice(["\n", "\r\n"])
        records = [[row.get(name) for name in columns] for row in rows]
        records = [
            rng.choice([record[:-1], [*record, "x"], []] + [record] * 20)
            for record in records
        ]
        csv.writer(buffer, lineterminator=line_ending).writerows(records)
        body = (
            rng.choice(["", "\ufeff", line_ending])
            + header
            + line_ending
            + buffer.getvalue()
        )
        return rng.choice([body, body.rstrip("\r\n")])

    def make_sales_csv(
        header: str, columns: Sequence[str] = tuple(schemas.SALES.names)
    ) -> str:
        return make_csv(
            header, columns, add_duplicates([random_sales_cells() for _ in range(25)])
        )

    objects = {
        "sales/2020/plain.csv": make_sales_csv(SALES_HEADER),
        "sales/again/plain.csv": make_sales_csv(
            f"{SALES_HEADER},,Unnamed: 9", [*schemas.SALES.names, "", ""]
        ),
        "sales/mémo 1+1 100%.csv": make_sales_csv(
            '" Revenue (a, b) ",Sku Id,Other', ["revenue", "sku_id", ""]
        ),
        "sales/year=2020/twice.csv": make_sales_csv(
            "revenue,Revenue (gross)", ["revenue", "revenue"]
        ),
        "sales/others_twice.csv": make_sales_csv(
            "x,X,sku_id", ["revenue", "revenue", "sku_id"]
        ),
        "sales/_drafts/.hidden [1].csv": make_sales_csv(SALES_HEADER),
        "sales/UPPER.CSV": make_sales_csv(SALES_HEADER),
        "sales/header_only.csv": SALES_HEADER,
        "sales/empty.csv": "",
        "sales/folder/": "",
        "no_folder.txt": "some\r\nnotes",
        "stock/master_count.csv": make_csv(
            STOCK_HEADER,
            schemas.INVENTORY.names,
            add_duplicates([random_inventory_cells() for _ in range(60)]),
        ),
    }
    warehouses = [
        ("W1", "North", " Land", 10.0, 10.0),
        ("W2", "North ", "Land", 10.0, 12.0),
        ("W3", None, "land", 10.0, 8.0),
        ("W4", "South", None, None, 5.0),
    ]
    return {
        "order_lines": add_duplicates([random_order_line() for _ in range(2500)]),
        "inventory": add_duplicates([random_inventory_row() for _ in range(150)]),
        "order_export": make_export([random_sales_cells() for _ in range(500)]),
        "inventory_export": make_export([random_inventory_cells() for _ in range(400)]),
        "prediction_export": make_export(
            [random_prediction_cells() for _ in range(100)]
        ),
        "bucket_objects": [
            {"object_key": key, "body": body} for key, body in objects.items()
        ],
        "sku_names": [
            {
                "sku_id": random_sku(),
                "sku_name": rng.choice(["Nut", "Bolt ", "Ω", None]),
            }
            for _ in range(30)
        ],
        "warehouses": [
            dict(
                zip(
                    ("warehouse_code", "province", "country", "latitude", "longitude"),
                    warehouse,
                )
            )
            for warehouse in warehouses
        ],
    }
