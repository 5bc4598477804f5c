"""Build the static Office Open XML (ECMA-376) parts of a report workbook and package them as an .xlsx file."""

import io
import zipfile
from collections.abc import Iterable, Iterator
from enum import IntEnum
from itertools import chain, islice
from string import ascii_uppercase
from typing import NamedTuple
from xml.sax.saxutils import escape

COMPARISON_TAB = "Comparison Report"
SUMMARY_TAB = "Summary"
CHARTS_TAB = "Charts"

# A tab is limited to 2^20 rows, including the header.
MAX_ROWS_PER_TAB = 2**20 - 1

# Replaced with the row number at write time. NUL is illegal in XML, so it cannot collide with cell text.
ROW_NUMBER_PLACEHOLDER = "\0"

# Report colours, as RGB hex.
HEADER_FILL, MISMATCH_FILL = "DDEBF7", "FFD6D6"
PRIMARY_BARS = "5B9BD5"
SECONDARY_BARS = "ED7D31"
DIFFERENCE_LINE = "FF0000"

_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>\n'
_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_RELATIONSHIPS_NS = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_SHEET_NAMESPACES = (
    f'xmlns="{_SCHEMA_BASE_URL}/spreadsheetml/2006/main" xmlns:r="{_RELATIONSHIPS_NS}"'
)
_CHART_NAMESPACES = f'xmlns:a="{_SCHEMA_BASE_URL}/drawingml/2006/main" xmlns:c="{_SCHEMA_BASE_URL}/drawingml/2006/chart"'
# Content type by part name prefix.
_CONTENT_TYPES = {
    "xl/workbook": "spreadsheetml.sheet.main",
    "xl/styles": "spreadsheetml.styles",
    "xl/worksheets/sheet": "spreadsheetml.worksheet",
    "xl/drawings/drawing": "drawing",
    "xl/charts/chart": "drawingml.chart",
}


class CellStyle(IntEnum):
    """Cell style indexes into the stylesheet."""

    PLAIN = 0
    HEADER = 1
    TEXT = 2
    DATE = 3
    HOURS = 4
    MISMATCH = 5


class TabLayout(NamedTuple):
    """A tab's zoom level and its column widths, keyed by header text.

    In a header, ``{primary}`` and ``{secondary}`` are placeholders for the system names.
    """

    zoom: int
    widths: dict[str, int]


TAB_LAYOUTS = {
    COMPARISON_TAB: TabLayout(
        zoom=130,
        widths={
            "Date": 15,
            "Email": 30,
            "Full Name": 25,
            "{secondary} Name": 25,
            "Project": 20,
            "{primary} Hours": 12,
            "{secondary} Hours": 12,
            "Delta": 12,
        },
    ),
    SUMMARY_TAB: TabLayout(
        zoom=100,
        widths={
            "Email": 30,
            "Full Name": 25,
            "Days Only in {primary}": 30,
            "Days Only in {secondary}": 30,
            "Total {primary} Hours": 18,
            "Total {secondary} Hours": 18,
            "Hour Difference": 18,
            "Team": 15,
        },
    ),
}


class PackedWorkbook(NamedTuple):
    """A serialized workbook with its detail and summary row counts."""

    detail_rows: int
    summary_rows: int
    workbook: bytes


class _WrittenTab(NamedTuple):
    name: str
    part: str
    rows: int


def pack_workbook(
    tables: Iterable[tuple[str, Iterator[str]]],
    systems: tuple[str, str],
    rows_per_tab: int = MAX_ROWS_PER_TAB,
) -> PackedWorkbook:
    """Build a workbook by streaming each named table's ``<row>`` elements into a compressed archive.

    Rows beyond the tab limit overflow into additional tabs. The same rows always produce identical bytes.
    """
    buffer = io.BytesIO()
    tabs_by_table = {table: [] for table in TAB_LAYOUTS}
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=3) as archive:

        def add_tab(table: str, rows: Iterable[str]) -> None:
            name = (
                f"{table} {len(tabs_by_table[table]) + 1}"
                if tabs_by_table[table]
                else table
            )
            part = f"worksheets/sheet{sum(map(len, tabs_by_table.values())) + 1}.xml"
            with _open_part(archive, f"xl/{part}") as stream:
                tabs_by_table[table].append(
                    _WrittenTab(
                        name,
                        part,
                        _write_tab(stream, TAB_LAYOUTS[table], rows, systems),
                    )
                )

        for table, rows in tables:
            for first_row in rows:
                add_tab(table, chain([first_row], islice(rows, rows_per_tab - 1)))
        for table in TAB_LAYOUTS:
            if not tabs_by_table[table]:
                add_tab(table, ())
        charts = [
            chart
            for tab in tabs_by_table[SUMMARY_TAB]
            for chart in _build_charts(systems, tab)
        ]
        for part, xml in _build_package_parts(
            [*tabs_by_table[COMPARISON_TAB], *tabs_by_table[SUMMARY_TAB]], charts
        ).items():
            with _open_part(archive, part) as stream:
                stream.write(xml)
    return PackedWorkbook(
        *(sum(tab.rows for tab in tabs) for tabs in tabs_by_table.values()),
        buffer.getvalue(),
    )


def _open_part(archive: zipfile.ZipFile, part: str) -> io.TextIOWrapper:
    stream = io.TextIOWrapper(archive.open(part, "w"), encoding="utf-8", newline="")
    stream.write(_XML_DECLARATION)
    return stream


def _write_tab(
    stream: io.TextIOWrapper,
    tab_layout: TabLayout,
    rows: Iterable[str],
    systems: tuple[str, str],
) -> int:
    cols_xml = "".join(
        f'<col min="{number}" max="{number}" width="{width}" customWidth="1"/>'
        for number, width in enumerate(tab_layout.widths.values(), 1)
    )
    headers = (
        escape(template.format(primary=systems[0], secondary=systems[1]))
        for template in tab_layout.widths
    )
    header_xml = "".join(
        f'<c r="{letter}1" s="{CellStyle.HEADER}" t="inlineStr"><is><t>{header}</t></is></c>'
        for letter, header in zip(ascii_uppercase, headers)
    )
    row_count = 0
    stream.write(
        f'<worksheet {_SHEET_NAMESPACES}><sheetViews><sheetView zoomScale="{tab_layout.zoom}" workbookViewId="0">'
        '<pane ySplit="1" topLeftCell="A2" activePane="bottomLeft" state="frozen"/>'
        '<selection pane="bottomLeft" activeCell="A2" sqref="A2"/></sheetView></sheetViews>'
        f'<cols>{cols_xml}</cols><sheetData><row r="1">{header_xml}</row>'
    )
    for row_count, row in enumerate(rows, 1):
        stream.write(row.replace(ROW_NUMBER_PLACEHOLDER, str(row_count + 1)))
    stream.write("</sheetData></worksheet>")
    return row_count


def _build_package_parts(
    data_tabs: list[_WrittenTab], charts: list[str]
) -> dict[str, str]:
    """Return the XML of every package part except the data tabs, keyed by part name."""
    charts_sheet = f"sheet{len(data_tabs) + 1}.xml"
    tabs = [*data_tabs, _WrittenTab(CHARTS_TAB, f"worksheets/{charts_sheet}", 0)]
    sheets = "".join(
        f'<sheet name="{tab.name}" sheetId="{n}" r:id="rId{n}"/>'
        for n, tab in enumerate(tabs, 1)
    )
    workbook_body = f"<bookViews><workbookView/></bookViews><sheets>{sheets}</sheets>"
    chart_parts = {
        f"charts/chart{number}.xml": chart for number, chart in enumerate(charts, 1)
    }
    parts = {
        "_rels/.rels": _links([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": f"<workbook {_SHEET_NAMESPACES}>{workbook_body}</workbook>",
        "xl/_rels/workbook.xml.rels": _links(
            [*(("worksheet", tab.part) for tab in tabs), ("styles", "styles.xml")]
        ),
        "xl/styles.xml": _stylesheet_xml(),
        f"xl/worksheets/{charts_sheet}": f'<worksheet {_SHEET_NAMESPACES}><sheetData/><drawing r:id="rId1"/></worksheet>',
        f"xl/worksheets/_rels/{charts_sheet}.rels": _links(
            [("drawing", "../drawings/drawing1.xml")]
        ),
        "xl/drawings/drawing1.xml": _drawing_xml(len(charts)),
        "xl/drawings/_rels/drawing1.xml.rels": _links(
            ("chart", f"../{part}") for part in chart_parts
        ),
        **{f"xl/{part}": chart for part, chart in chart_parts.items()},
    }
    return {
        "[Content_Types].xml": _content_types_xml(
            [*parts, *(f"xl/{tab.part}" for tab in data_tabs)]
        )
    } | parts


def _build_charts(systems: tuple[str, str], summary_tab: _WrittenTab) -> list[str]:
    """Build a column chart of both totals and a line chart of their difference for one summary tab."""
    primary, secondary = systems
    axes = '<c:axId val="1"/><c:axId val="2"/>'
    bar_chart = (
        '<c:barChart><c:barDir val="col"/><c:grouping val="clustered"/><c:varyColors val="0"/>'
        + _series_xml(
            0,
            f"{primary} Hours",
            "E",
            summary_tab,
            _solid_fill_xml(PRIMARY_BARS),
            '<c:invertIfNegative val="0"/>',
        )
        + _series_xml(
            1,
            f"{secondary} Hours",
            "F",
            summary_tab,
            _solid_fill_xml(SECONDARY_BARS),
            '<c:invertIfNegative val="0"/>',
        )
        + f"{axes}</c:barChart>"
    )
    line_style = f"<a:ln>{_solid_fill_xml(DIFFERENCE_LINE)}</a:ln>"
    line_chart = (
        '<c:lineChart><c:grouping val="standard"/><c:varyColors val="0"/>'
        + _series_xml(
            0,
            "Hour Difference",
            "G",
            summary_tab,
            line_style,
            "",
            '<c:smooth val="0"/>',
        )
        + f"{axes}</c:lineChart>"
    )
    return [
        _chart_xml(f"{primary} vs {secondary} Hours", "Hours", bar_chart),
        _chart_xml("Hour Difference Per Employee", "Difference", line_chart),
    ]


def _content_types_xml(parts: Iterable[str]) -> str:
    overrides = "".join(
        f'<Override PartName="/{part}" ContentType="application/vnd.openxmlformats-officedocument.{content_type}+xml"/>'
        for part in parts
        for prefix, content_type in _CONTENT_TYPES.items()
        if part.startswith(prefix)
    )
    return (
        f'<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        f'<Default Extension="xml" ContentType="application/xml"/>{overrides}</Types>'
    )


def _links(targets: Iterable[tuple[str, str]]) -> str:
    relationships = "".join(
        f'<Relationship Id="rId{number}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for number, (rel_type, target) in enumerate(targets, 1)
    )
    return f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">{relationships}</Relationships>'


def _stylesheet_xml() -> str:
    fills = "".join(
        f'<fill><patternFill patternType="solid"><fgColor rgb="FF{colour}"/></patternFill></fill>'
        for colour in (HEADER_FILL, MISMATCH_FILL)
    )
    borders = "".join(
        f'<{edge} style="thin"/>' for edge in ("left", "right", "top", "bottom")
    )
    font = '<sz val="11"/><name val="Calibri"/>'
    bordered_attrs = 'borderId="1" xfId="0" applyNumberFormat="1" applyFont="1" applyFill="1" applyBorder="1"'
    return f"""<styleSheet {_SHEET_NAMESPACES}>
<numFmts count="1"><numFmt numFmtId="164" formatCode="dd-mmm-yyyy"/></numFmts>
<fonts count="2"><font>{font}</font><font><b/>{font}</font></fonts>
<fills count="4"><fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill>
{fills}</fills>
<borders count="2"><border/><border>{borders}</border></borders>
<cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs>
<cellXfs count="6">
<xf numFmtId="0" fontId="0" fillId="0" borderId="0" xfId="0"/>
<xf numFmtId="0" fontId="1" fillId="2" {bordered_attrs} applyAlignment="1"><alignment vertical="center" wrapText="1"/></xf>
<xf numFmtId="0" fontId="0" fillId="0" {bordered_attrs}/>
<xf numFmtId="164" fontId="0" fillId="0" {bordered_attrs}/>
<xf numFmtId="2" fontId="0" fillId="0" {bordered_attrs}/>
<xf numFmtId="0" fontId="0" fillId="3" {bordered_attrs}/>
</cellXfs>
<cellStyles count="1"><cellStyle name="Normal" xfId="0" builtinId="0"/></cellStyles>
</styleSheet>"""


def _drawing_xml(num_charts: int) -> str:
    def marker_xml(tag: str, column: int, row: int) -> str:
        return f"<{tag}><col>{column}</col><colOff>0</colOff><row>{row}</row><rowOff>0</rowOff></{tag}>"

    anchors = "".join(
        f"<twoCellAnchor>{marker_xml('from', 1, top_row)}{marker_xml('to', 13, top_row + 22)}<graphicFrame>"
        f'<nvGraphicFramePr><cNvPr id="{number + 1}" name="Chart {number}"/><cNvGraphicFramePr/></nvGraphicFramePr>'
        '<xfrm><a:off x="0" y="0"/><a:ext cx="0" cy="0"/></xfrm>'
        f'<a:graphic><a:graphicData uri="{_SCHEMA_BASE_URL}/drawingml/2006/chart"><c:chart r:id="rId{number}"/>'
        "</a:graphicData></a:graphic></graphicFrame><clientData/></twoCellAnchor>"
        for number, top_row in enumerate(range(1, 24 * num_charts, 24), 1)
    )
    namespaces = f'xmlns="{_SCHEMA_BASE_URL}/drawingml/2006/spreadsheetDrawing" {_CHART_NAMESPACES} xmlns:r="{_RELATIONSHIPS_NS}"'
    return f"<wsDr {namespaces}>{anchors}</wsDr>"


def _chart_xml(title: str, value_axis_title: str, plot_xml: str) -> str:
    def title_xml(text: str) -> str:
        rich_text = f"<c:rich><a:bodyPr/><a:p><a:r><a:t>{escape(text)}</a:t></a:r></a:p></c:rich>"
        return f'<c:title><c:tx>{rich_text}</c:tx><c:overlay val="0"/></c:title>'

    axis_options = (
        '<c:scaling><c:orientation val="minMax"/></c:scaling><c:delete val="0"/>'
    )
    return (
        f"<c:chartSpace {_CHART_NAMESPACES}><c:chart>{title_xml(title)}<c:plotArea>{plot_xml}"
        f'<c:catAx><c:axId val="1"/>{axis_options}<c:axPos val="b"/>{title_xml("Email")}'
        '<c:tickLblPos val="low"/><c:crossAx val="2"/></c:catAx>'
        f'<c:valAx><c:axId val="2"/>{axis_options}<c:axPos val="l"/><c:majorGridlines/>{title_xml(value_axis_title)}'
        '<c:crossAx val="1"/><c:crossBetween val="between"/></c:valAx></c:plotArea>'
        '<c:legend><c:legendPos val="r"/><c:overlay val="0"/></c:legend></c:chart></c:chartSpace>'
    )


def _series_xml(
    index: int,
    name: str,
    column: str,
    summary_tab: _WrittenTab,
    style_xml: str,
    before_data: str,
    after_data: str = "",
) -> str:
    tab_ref = f"'{summary_tab.name}'" if " " in summary_tab.name else summary_tab.name

    def range_xml(letter: str) -> str:
        return (
            f"<c:f>{tab_ref}!${letter}$2:${letter}${max(summary_tab.rows, 1) + 1}</c:f>"
        )

    return (
        f'<c:ser><c:idx val="{index}"/><c:order val="{index}"/><c:tx><c:v>{escape(name)}</c:v></c:tx>'
        f"<c:spPr>{style_xml}</c:spPr>{before_data}<c:cat><c:strRef>{range_xml('A')}</c:strRef></c:cat>"
        f"<c:val><c:numRef>{range_xml(column)}</c:numRef></c:val>{after_data}</c:ser>"
    )


def _solid_fill_xml(colour: str) -> str:
    return f'<a:solidFill><a:srgbClr val="{colour}"/></a:solidFill>'
