"""Column expressions for missing values, whitespace trimming and name normalization."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    lit,
    lower,
    pandas_udf,
    regexp_replace,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StringType

# The characters with Unicode's White_Space property.
_WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def is_missing(text: Column, missing_tokens: Sequence[str]) -> Column:
    """Return whether ``text`` is null or exactly matches a missing-value token. Whitespace-only text is not missing."""
    return text.isNull() | text.isin(*missing_tokens)


def null_if_missing(text: Column, missing_tokens: Sequence[str]) -> Column:
    """Replace missing-value tokens with null, leaving other values unchanged."""
    return when(~text.isin(*missing_tokens), text)


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. The built-in ``trim`` leaves tabs and non-breaking spaces."""
    return btrim(text, lit(_WHITE_SPACE))


def normalize_unicode(text: Column, form: str) -> Column:
    """Apply a Unicode normalization form. Uses a pandas UDF as Spark has no built-in, so apply it after aggregating."""

    def normalize(series: pd.Series) -> pd.Series:
        return series.str.normalize(form)

    # Mark the UDF nondeterministic so Spark does not inline it into filters and push them below the aggregation.
    return pandas_udf(normalize, StringType()).asNondeterministic()(text)


def normalize_text(text: Column) -> Column:
    """Normalize ``text`` to NFC, lowercase it, collapse whitespace runs to a single space, and trim."""
    return trim(regexp_replace(lower(normalize_unicode(text, "NFC")), r"(?U)\s+", " "))


def given_name_first(alias: Column) -> Column:
    """Reorder ``Last, First`` to put the given name first, splitting on the first comma. No-op without a comma."""
    return regexp_replace(alias, r"(?s)^([^,]*+),(.*)", "$2 $1")


def format_label_list(labels: Column) -> Column:
    """Format an array of labels for the report, e.g. ``['01', '17']``."""
    quoted_labels = transform(labels, lambda label: concat(lit("'"), label, lit("'")))
    return concat(lit("["), array_join(quoted_labels, ", "), lit("]"))
