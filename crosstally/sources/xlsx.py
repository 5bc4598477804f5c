"""Read cell values from the first worksheet of an .xlsx workbook (Office Open XML, ECMA-376)."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import date, timedelta
from functools import cache, cached_property
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Exceptions raised when the content is truncated, encrypted, malformed or not a workbook.
DECODING_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# Number format IDs that the standard defines as dates, including the East Asian formats.
_BUILT_IN_DATE_FORMATS = {*range(14, 18), 22, *range(27, 32), 36, *range(50, 59)}
# Matches literals in a format code, as well as colour, condition and locale specifiers.
_FORMAT_LITERAL_PATTERN = r'"[^"]*"|[\\_*].|\[(?!h+\])[^\]]*\]'
_ESCAPED_CHAR_PATTERN = r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_"
_LAST_COLUMN, _LAST_ROW = 2**14, 2**20
_MAX_DATE_SERIAL = 2_957_003
# Parsing a whole part is faster than streaming it, but uses about ten times its size in memory.
_LARGEST_PART_PARSED_AT_ONCE = 4 * 2**20


class Workbook:
    """Reader for an in-memory .xlsx workbook."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        if {part.compress_type for part in self._archive.infolist()} - {
            zipfile.ZIP_STORED,
            zipfile.ZIP_DEFLATED,
        }:
            raise ValueError("a workbook's parts must be stored or deflated")
        workbook_path = self._links("")["officeDocument"]
        self._parts = self._links(workbook_path)
        self._book = self._xml(workbook_path)

    def first_tab(self) -> Iterator[tuple[int, list[str | None]]]:
        """Yield the number and cell values (column A to the last value) of each non-empty row in the first sheet."""
        sheet = self._book.findall("{*}sheets/{*}sheet")[0]
        rel_id = {name.rpartition("}")[2]: value for name, value in sheet.items()}["id"]
        parse_column = cache(_parse_column_letters)
        row_no = 0
        for row in self._elements(self._parts[rel_id], "row"):
            previous_row_no = row_no
            row_no = int(row.get("r", row_no + 1))
            if not previous_row_no < row_no <= _LAST_ROW:
                raise ValueError(f"row {row_no} is out of place")
            namespace = row.tag.removesuffix("row")
            values, column = {}, 0
            for cell in row.findall(namespace + "c"):
                address = cell.get("r")
                column = (
                    parse_column(address.rstrip("0123456789"))
                    if address
                    else column + 1
                )
                if value := self._value(cell, namespace):
                    values[column] = value
            if values:
                yield row_no, [
                    values.get(column) for column in range(1, max(values) + 1)
                ]

    def _value(self, cell: Element, namespace: str) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(
                _extract_rich_text(item, namespace)
                for item in cell.findall(namespace + "is")
            )
        raw_value = cell.findtext(namespace + "v")
        if not raw_value:
            return None
        if cell_type == "s":
            return self._shared_strings[int(raw_value)]
        if cell_type == "b":
            return "TRUE" if raw_value in ("1", "true") else "FALSE"
        if cell_type == "d":
            return raw_value.partition("T")[0]
        if cell_type == "n" and int(cell.get("s", 0)) in self._date_styles:
            return self._date_text(raw_value)
        return raw_value

    def _date_text(self, raw_value: str) -> str:
        serial = float(raw_value)
        if not 0 <= serial <= _MAX_DATE_SERIAL:
            return raw_value
        if self._counts_from_1904:
            epoch = date(1904, 1, 1)
        else:
            # The 1900 date system wrongly treats 1900 as a leap year: serial 60 is the nonexistent 29 February.
            epoch = date(1899, 12, 31) if serial < 60 else date(1899, 12, 30)
        return (epoch + timedelta(days=int(serial))).isoformat()

    @cached_property
    def _counts_from_1904(self) -> bool:
        return any(
            props.get("date1904") in ("1", "true")
            for props in self._book.findall("{*}workbookPr")
        )

    @cached_property
    def _shared_strings(self) -> list[str]:
        items = self._elements(self._parts["sharedStrings"], "si")
        return [_extract_rich_text(item, item.tag.removesuffix("si")) for item in items]

    @cached_property
    def _date_styles(self) -> set[int]:
        if "styles" not in self._parts:
            return set()
        styles = self._xml(self._parts["styles"])
        is_date = dict.fromkeys(_BUILT_IN_DATE_FORMATS, True)
        for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
            is_date[int(custom_format.attrib["numFmtId"])] = _is_date_format(
                custom_format.get("formatCode", "")
            )
        format_ids = (
            int(style.get("numFmtId", 0))
            for style in styles.findall("{*}cellXfs/{*}xf")
        )
        return {
            style_index
            for style_index, format_id in enumerate(format_ids)
            if is_date.get(format_id)
        }

    def _links(self, part: str) -> dict[str, str]:
        """Return the target paths of a part's relationships, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        paths = {}
        for rel in self._xml(posixpath.join(folder, "_rels", f"{name}.rels")):
            path = posixpath.normpath(
                posixpath.join(folder, rel.attrib["Target"])
            ).lstrip("/")
            paths[rel.attrib["Id"]] = paths[posixpath.basename(rel.attrib["Type"])] = (
                path
            )
        return paths

    def _xml(self, part: str) -> Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _elements(self, part: str, name: str) -> Iterator[Element]:
        """Yield a part's elements with the given tag name. Large parts are streamed to limit memory use."""
        if self._archive.getinfo(part).file_size <= _LARGEST_PART_PARSED_AT_ONCE:
            root = self._xml(part)
            yield from root.iter(root.tag.partition("}")[0] + "}" + name)
            return
        tag_suffix = "}" + name
        with self._archive.open(part) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag.endswith(tag_suffix):
                    yield element
                    element.clear()


def _extract_rich_text(item: Element, namespace: str) -> str:
    """Concatenate a string item's plain text and rich text runs, excluding phonetic runs."""
    text = "".join(
        element.findtext(namespace + "t", "")
        for element in (item, *item.findall(namespace + "r"))
    )
    return (
        re.sub(_ESCAPED_CHAR_PATTERN, lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _is_date_format(format_code: str) -> bool:
    """Return whether a format shows a year, month or day. With hours or seconds present, ``m`` means minutes."""
    letters = set(re.sub(_FORMAT_LITERAL_PATTERN, "", format_code.lower()))
    return bool(letters & {"y", "d"}) or ("m" in letters and not letters & {"h", "s"})


def _parse_column_letters(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + int(letter, 36) - 9
    if not 0 < number <= _LAST_COLUMN:
        raise ValueError(f"column {letters} is outside the sheet")
    return number
