"""Builders for small test datasets. Rows specify only the relevant columns; all names and values are synthetic."""

import io
import json
import zipfile
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from xml.sax.saxutils import escape

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill import schemas
from ordermill.operators.catalog import Tariffs
from ordermill.session import create_literal_df

NOON = datetime(2025, 5, 5, 12)

_DEFAULT_VALUES = {
    "first_name": "Ada",
    "last_name": "Reed",
    "category": "Office",
    "sub_category": "Tools",
    "product": "Stapler",
    "quantity": 1,
    "sales": 10.0,
    "price": 10,
    "unit_price": 10,
    "production_price": 7.5,
    "max_order_quantity": 2,
    "warehouse_quantity": 200,
    "old_warehouse_quantity": 200,
    "new_warehouse_quantity": 2199,
    "method_of_payment": "Card",
    "ship_mode": "Same Day",
    "ship_type": "Courier",
    "order_datetime": NOON,
    "date_of_order": NOON.isoformat(),
}


def table(
    spark: SparkSession, schema: StructType, rows: Sequence[Mapping]
) -> DataFrame:
    """Build a DataFrame, filling missing columns with defaults and numbering rows from 1 in `seq`."""

    def build_row_values(seq: int, row: Mapping) -> list:
        record = {
            **_DEFAULT_VALUES,
            "seq": seq,
            "published_at": NOON + timedelta(seconds=seq),
            **row,
        }
        pairs = [(record.get(field.name), field.dataType) for field in schema]
        return [
            (
                Decimal(str(value))
                if dtype == schemas.MONEY and value is not None
                else value
            )
            for value, dtype in pairs
        ]

    return create_literal_df(
        spark, [build_row_values(seq, row) for seq, row in enumerate(rows, 1)], schema
    )


def orders(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return table(spark, schemas.ORDER_HISTORY_SCHEMA, rows)


def restocks(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return table(spark, schemas.RESTOCK_HISTORY_SCHEMA, rows)


def requests(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return table(spark, schemas.ORDER_REQUEST_SCHEMA, rows)


def catalog(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return table(spark, schemas.CATALOG, rows)


def sales(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return table(spark, schemas.TABLES["past_sales"], rows)


def tariffs(spark: SparkSession) -> Tariffs:
    return Tariffs(
        table(spark, schemas.SHIP_MODES, [{"price": 15}]),
        table(spark, schemas.SHIP_TYPES, [{"price": 4}]),
    )


def payload(**overrides: object) -> str:
    """Build a JSON payload that is valid on both topics unless `overrides` make it invalid."""
    return json.dumps(
        {
            name: value
            for name, value in _DEFAULT_VALUES.items()
            if name != "order_datetime"
        }
        | overrides
    )


def build_messages(spark: SparkSession, *payloads: str | None) -> DataFrame:
    return table(
        spark, schemas.MESSAGE_SCHEMA, [{"payload": text} for text in payloads]
    )


def build_sheet_xml(rows: Mapping[int, Sequence]) -> str:
    """Build worksheet XML from numbered rows of inline strings and numbers, omitting None cells."""

    def build_cell_xml(address: str, value: object) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def build_row_xml(row_number: int, values: Sequence) -> str:
        cells = (
            build_cell_xml(f"{chr(ord('A') + index)}{row_number}", value)
            for index, value in enumerate(values)
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    return "".join(
        build_row_xml(row_number, values) for row_number, values in rows.items()
    )


def build_workbook(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build an XLSX workbook whose first sheet is stored as `sheet2.xml`, after an unrelated `sheet1.xml`."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>'
        '<sheet name="Sales" r:id="a"/><sheet name="Notes" r:id="b"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="b" Type="{rels_ns}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="a" Type="{rels_ns}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        f'<Relationship Id="c" Type="{rels_ns}/sharedStrings" Target="sharedStrings.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData>{build_sheet_xml({1: ['Note']})}</sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings_xml}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
