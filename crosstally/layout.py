"""Input file layout and parsing configuration."""

from dataclasses import dataclass, field
from datetime import date

# Strings that spreadsheets and CSV exports use for missing values.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Spark datetime patterns for date column headers.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "M/d/yyyy", "d-MMM-yyyy")


@dataclass(frozen=True)
class Layout:
    """Parsing settings for both systems' sheets and the mapping files. Row and column indexes are 1-based.

    ``year`` is used to parse yearless secondary labels such as ``03-Mar``. It defaults to the current year, so
    set it explicitly whenever the sheets may be from a different one.
    """

    year: int = field(default_factory=lambda: date.today().year)
    date_formats: tuple[str, ...] = DATE_FORMATS
    missing_tokens: tuple[str, ...] = MISSING_TOKENS
    total_label: str = "Total"

    # Primary sheets are read by position.
    header_row: int = 20
    first_body_row: int = 22
    name_column: int = 4
    email_column: int = 5
    first_hours_column: int = 6
    hours_unit: str = " H"

    # Header of the alias column in secondary sheets, whose first row is the header row.
    alias_header: str = "Name"

    # Mapping file headers. The email column is the first one whose header contains the hint.
    mapping_email_hint: str = "email"
    mapping_alias_header: str = "proWandName"
    mapping_project_header: str = "projectName"
