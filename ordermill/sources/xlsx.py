"""Streaming parser for a workbook's first sheet. Runs on executors and uses only the standard library."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

Cell = str | int | float | None

# Exceptions that a corrupt, encrypted or non-XLSX file can raise while being unzipped or parsed.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

_ESCAPED_CHARACTER_PATTERN = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")


def iter_first_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield `(row number, values by column number)` for each row stored in the first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_part, strings_part = _locate_parts(archive)
        strings = (
            [
                _extract_text(*item)
                for item in _iter_elements(archive, strings_part, "si")
            ]
            if strings_part
            else []
        )
        row_number = 0
        for row, namespace in _iter_elements(archive, sheet_part, "row"):
            row_number = int(row.get("r", row_number + 1))
            values, column_number = {}, 0
            for cell in row:
                column_number = (
                    _parse_column_number(cell.get("r", "")) or column_number + 1
                )
                values[column_number] = _value(cell, namespace, strings)
            yield row_number, values


def _locate_parts(archive: zipfile.ZipFile) -> tuple[str, str | None]:
    """Return the archive paths of the first sheet and the shared strings. File names don't reflect sheet order."""
    parts_by_id, strings_part = {}, None
    for relationship in ElementTree.fromstring(
        archive.read("xl/_rels/workbook.xml.rels")
    ):
        part = posixpath.normpath(
            posixpath.join("xl", relationship.attrib["Target"])
        ).lstrip("/")
        parts_by_id[relationship.attrib["Id"]] = part
        if (
            relationship.attrib["Type"].endswith("/sharedStrings")
            and part in archive.namelist()
        ):
            strings_part = part
    first_sheet = ElementTree.fromstring(archive.read("xl/workbook.xml")).findall(
        "{*}sheets/{*}sheet"
    )[0]
    attributes = {
        name.rpartition("}")[2]: value for name, value in first_sheet.attrib.items()
    }
    return parts_by_id[attributes["id"]], strings_part


def _iter_elements(
    archive: zipfile.ZipFile, part: str, name: str
) -> Iterator[tuple[ElementTree.Element, str]]:
    """Yield each element with the given local name, along with its namespace, which varies by format version."""
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(name) and element.tag.rpartition("}")[2] == name:
                yield element, element.tag.removesuffix(name)
                element.clear()


def _parse_column_number(address: str) -> int:
    column_number = 0
    for letter in address.rstrip("0123456789"):
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    return column_number


def _extract_text(item: ElementTree.Element, namespace: str) -> str:
    """Concatenate plain text and rich text runs, excluding phonetic hints."""
    text = item.findtext(namespace + "t", "")
    for run in item.findall(namespace + "r"):
        text += run.findtext(namespace + "t", "")
    return (
        _ESCAPED_CHARACTER_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _value(cell: ElementTree.Element, namespace: str, strings: list[str]) -> Cell:
    """Parse a cell as text or a number. Return None for empty, error and boolean cells."""
    if (inline_string := cell.find(namespace + "is")) is not None:
        return _extract_text(inline_string, namespace)
    if not (raw_value := cell.findtext(namespace + "v")):
        return None
    match cell.get("t", "n"):
        case "s":
            return strings[int(raw_value)]
        case "str" | "d":
            return raw_value
        case "n":
            return _parse_number(raw_value)
    return None


def _parse_number(text: str) -> int | float | None:
    try:
        return int(text) if text.lstrip("-").isdigit() else float(text)
    except ValueError:
        return None
