import html
import io
import re
import zipfile
from collections.abc import Iterator

import pyarrow.parquet as pq

from ordermill.plans.catalog import CatalogFolder, load_sales
from ordermill.queries import catalog as queries
from ordermill.queries.sql import duckdb_sql
from ordermill.sources import xlsx
from ordermill.sources.workbooks import SALES_HEADERS, read_workbook_files
from tests.builders import build_sheet_xml, build_workbook
from tests.comparison import assert_matches_sql, assert_rows, collect_sorted_rows


def test_parses_each_cell_type():
    shared_strings_xml = "<si><r><t>Rich </t></r><r><t>text</t></r><rPh><t>hint</t></rPh></si><si><t>a_x000D_b</t></si>"
    rows_xml = (
        '<row r="3"><c r="B3" t="s"><v>0</v></c><c t="s"><v>1</v></c><c r="AA3"><v>1.5E2</v></c></row>'
        '<row><c t="str"><f>A1</f><v>formula</v></c><c t="e"><v>#N/A</v></c><c/><c><v>9007199254740993</v></c></row>'
    )
    assert list(
        xlsx.iter_first_sheet_rows(build_workbook(rows_xml, shared_strings_xml))
    ) == [
        (3, {2: "Rich text", 3: "a\rb", 27: 150.0}),
        (4, {1: "formula", 2: None, 3: None, 4: 9007199254740993}),
    ]


def test_load_sales_handles_irregular_and_corrupt_workbooks(spark, tmp_path):
    rows = {
        1: [
            "Quantity",
            "Remark",
            "Sales",
            "Product Name",
            "Sub-Category",
            "Category",
            "Ship Mode",
        ],
        2: [2.0, "x", 9, " Desk\n<oak> ", "Tables", "Furniture", "Same Day"],
        4: [1.5, None, "n/a", 4711, "", None, None],
        5: [None, "only a remark"],
        6: [0, None, 3.5],
    }
    # The corrupt files are synthetic test data.
    files = {
        "north store/good 100%.xlsx": build_workbook(build_sheet_xml(rows)),
        "no_lines.xlsx": build_workbook(build_sheet_xml({1: rows[1]})),
        "no_quantity.xlsx": build_workbook(
            build_sheet_xml({1: rows[1][1:], 2: rows[2][1:]})
        ),
        "cut_off.xlsx": build_workbook(build_sheet_xml(rows))[:300],
        "broken_late.xlsx": build_workbook(build_sheet_xml(rows) + "<row>"),
        "notes.txt": b"not a workbook",
        "_q1.xlsx": build_workbook(build_sheet_xml(rows)),
        "B.XLSX": build_workbook(build_sheet_xml({1: rows[1], 6: rows[6]})),
        "empty.xlsx": b"",
    }
    for name, content in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)

    output = CatalogFolder(spark, str(tmp_path / "out"))
    valid_path = "north store/good 100%.xlsx"
    assert_rows(
        load_sales(read_workbook_files(spark, str(tmp_path / "in")), output),
        [
            (
                valid_path,
                2,
                "Same Day",
                "Furniture",
                "Tables",
                " Desk\n<oak> ",
                9.0,
                2,
                4.5,
            ),
            (valid_path, 4, None, None, None, "4711", None, None, None),
            (valid_path, 6, None, None, None, None, 3.5, 0, None),
            ("B.XLSX", 6, None, None, None, None, 3.5, 0, None),
        ],
    )
    skip_reasons = {
        path: reason.split(":")[0]
        for path, reason in collect_sorted_rows(output.skipped_files.read())
    }
    assert skip_reasons == {
        "no_quantity.xlsx": "missing columns",
        "cut_off.xlsx": "unreadable",
        "broken_late.xlsx": "unreadable",
        "empty.xlsx": "unreadable",
        "notes.txt": "not read",
        "_q1.xlsx": "not read",
    }


def _parse_workbook_with_regex(path: str, content: bytes) -> Iterator[tuple]:
    """Yield a workbook's sales rows without an XML parser, assuming the sample data's regular layout."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    rel_id = re.search(r'r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    sheet_xml = parts[
        "xl/"
        + re.search(
            f'Id="{rel_id}"[^>]*Target="([^"]+)"', parts["xl/_rels/workbook.xml.rels"]
        )[1]
    ]
    shared_strings = re.findall(r"<t [^>]*>([^<]*)</t>", parts["xl/sharedStrings.xml"])
    rows: dict[int, dict] = {}
    for column, row_number, cell_type, cell_xml in re.findall(
        r'<c r="([A-Z]+)(\d+)"(?: t="(\w+)")?>(.*?)</c>', sheet_xml, re.S
    ):
        text = re.sub(r"<[^>]*>", "", cell_xml)
        value = (
            html.unescape(shared_strings[int(text)] if cell_type == "s" else text)
            or None
            if cell_type
            else float(text)
        )
        rows.setdefault(int(row_number), {})[column] = value
    columns_by_header = {header: column for column, header in rows.pop(1).items()}
    if not columns_by_header.keys() >= set(SALES_HEADERS):
        return
    for row_number, cells in rows.items():
        *text_fields, sales, quantity = (
            cells.get(columns_by_header[header]) for header in SALES_HEADERS
        )
        sales = sales if isinstance(sales, float) else None
        quantity = (
            int(quantity)
            if isinstance(quantity, float) and quantity.is_integer()
            else None
        )
        yield path, row_number, *text_fields, sales, quantity, (
            sales / quantity if sales is not None and quantity else None
        )


def test_sample_workbooks_produce_expected_sales_and_catalog(
    spark, large_data_dir, tmp_path
):
    files = pq.read_table(f"{large_data_dir}/sales_workbooks.parquet").to_pylist()
    sales_df = queries.read_sales_workbooks(spark, large_data_dir)
    assert_rows(
        sales_df, [row for file in files for row in _parse_workbook_with_regex(**file)]
    )

    sales_df.write.parquet(str(tmp_path / "past_sales.parquet"))
    assert_matches_sql(
        queries.prepare_catalog(spark, large_data_dir),
        duckdb_sql("catalog_from_past_sales"),
        tmp_path,
    )
