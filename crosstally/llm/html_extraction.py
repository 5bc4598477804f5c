"""Extract the main text of web pages using a wrapper (page template) inferred for each host.

Each page is parsed map-side into a wrapper without its text content. A host's wrappers are merged by tree aggregation,
a few hundred at a time, so a large host is spread across many tasks. The results are then joined back to all pages,
and each page is aligned with its host's wrapper.
"""

from bisect import bisect_left
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    greatest,
    lit,
    lower,
    octet_length,
    regexp_extract,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from crosstally.llm.cluster import SkewedKeys, materialize
from crosstally.llm.columns import text_bytes, text_udf
from crosstally.llm.main_slots import CURRENT_PAGE, extract_main_text
from crosstally.llm.wrappers import (
    Term,
    from_json,
    generalise,
    page_expression,
    to_json,
)

BROADCAST_BYTES = 16 * 2**20
# Each aggregation step merges about 2**BITS_PER_MERGE wrappers into one. This does not affect the result.
BITS_PER_MERGE = 8

_PAGE_NUMBER_BITS = 63
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)"


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return a materialized table of each ``host``, its ``wrapper``, and that wrapper as a readable ``expression``.

    A wrapper is inferred from all pages of its host. Pages are numbered by a hash of their HTML, so duplicates count
    once. Pages whose URL has no host do not share a template and get no wrapper.
    """
    pages = _with_hosts(pages).where("host <> ''")
    max_host_pages = pages.groupBy("host").count().agg(F.max("count")).first()[0] or 1
    parse_udf, merge_udf, format_udf = (
        text_udf(func, pa.string()) for func in (_parse_pages, _merge, _format_wrappers)
    )

    page_number = greatest(
        shiftrightunsigned(xxhash64("html"), 64 - _PAGE_NUMBER_BITS),
        lit(CURRENT_PAGE + 1),
    )
    wrappers = pages.withColumn("number", page_number).select(
        "host", "number", parse_udf("html", "number").alias("wrapper")
    )
    for prefix_bits in reversed(range(0, max_host_pages.bit_length(), BITS_PER_MERGE)):
        groups = wrappers.groupBy(
            "host", shiftright("number", _PAGE_NUMBER_BITS - prefix_bits)
        ).agg(
            F.min("number").alias("number"),
            concat_ws("\n", collect_set("wrapper")).alias("wrappers"),
        )
        wrappers = groups.select(
            "host", "number", merge_udf(text_bytes("wrappers")).alias("wrapper")
        )
    return materialize(
        wrappers.select(
            "host", "wrapper", format_udf(text_bytes("wrapper")).alias("expression")
        )
    )


def extract_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and article ``text``, with blocks in page order joined by a space.

    Character references are decoded and whitespace is collapsed. If a page deviates from its wrapper or has none, a
    copy of the wrapper is first generalized to cover it, so a mismatch never loses text. Null HTML yields empty text,
    null and duplicate IDs pass through, and other columns are ignored.
    """
    pages = _with_hosts(pages)
    wrappers = wrappers.select("host", "wrapper")
    if (
        wrappers.agg(F.sum(octet_length("host") + octet_length("wrapper"))).first()[0]
        or 0
    ) <= BROADCAST_BYTES:
        pages = pages.join(broadcast(wrappers), "host", "left")
    else:
        pages = SkewedKeys(pages.drop("html"), "host").join(
            pages, wrappers, ["host"], "left"
        )
    return pages.select(
        "page_id",
        "url",
        text_udf(_extract_articles, pa.string())("html", "wrapper").alias("text"),
    )


def _with_hosts(pages: DataFrame) -> DataFrame:
    host = lower(
        regexp_extract(coalesce(col("url").cast("string"), lit("")), _HOST_PATTERN, 1)
    )
    return pages.select(
        "page_id", "url", host.alias("host"), text_bytes("html").alias("html")
    )


def _parse_pages(pages: pa.Array, numbers: pa.Array) -> pa.Array:
    decoded_pages = (page.decode(errors="replace") for page in pages.to_pylist())
    return pa.array(
        map(to_json, map(page_expression, decoded_pages, numbers.to_pylist())),
        pa.string(),
    )


def _merge(groups: pa.Array) -> pa.Array:
    merged = []
    for group in groups.to_pylist():
        lines = sorted(group.decode().split("\n"))
        if len(lines) > 1:
            lines = [
                to_json(
                    _merge_by_bits(
                        sorted(map(from_json, lines), key=lambda wrapper: wrapper.pages)
                    )
                )
            ]
        merged += lines
    return pa.array(merged, pa.string())


def _merge_by_bits(wrappers: list[Term]) -> Term:
    """Merge sorted wrappers by recursively splitting on the highest differing bit of their page numbers.

    This keeps the merge order independent of the number of aggregation steps.
    """
    suffix_bits = (wrappers[0].pages[0] ^ wrappers[-1].pages[0]).bit_length()
    if not suffix_bits:
        return reduce(generalise, wrappers)
    split_index = bisect_left(
        wrappers, 1, key=lambda wrapper: wrapper.pages[0] >> (suffix_bits - 1) & 1
    )
    return generalise(
        _merge_by_bits(wrappers[:split_index]), _merge_by_bits(wrappers[split_index:])
    )


def _format_wrappers(wrappers: pa.Array) -> pa.Array:
    return pa.array(
        [str(from_json(wrapper.decode())) for wrapper in wrappers.to_pylist()],
        pa.string(),
    )


def _extract_articles(pages: pa.Array, wrappers: pa.Array) -> pa.Array:
    parse_wrapper, texts = cache(from_json), []
    for page, wrapper in zip(pages.to_pylist(), wrappers.to_pylist()):
        expression = page_expression(page.decode(errors="replace"), CURRENT_PAGE)
        texts.append(
            extract_main_text(
                generalise(parse_wrapper(wrapper), expression)
                if wrapper
                else expression
            )
        )
    return pa.array(texts, pa.string())
