"""Hash-partition documents into blocks of roughly equal size.

A block is the unit of pre-aggregation for the deduplication operators: regardless of how many documents share a key,
each block emits that key once and receives one result for it.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    octet_length,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from crosstally.llm.cluster import group_round_robin, shuffle_partitions
from crosstally.llm.columns import text_bytes

BLOCK_BYTES = 2 * 2**20

# A global address holds the block ID in its high bits and the position within the block in this many low bits.
POSITION_BITS = 32

_BYTES_PER_ROW = 64
_HASH_BITS = 32


@dataclass(frozen=True)
class Blocks:
    """Documents partitioned into ``count`` blocks.

    ``rows`` has ``block`` (less than ``count``), ``doc_id``, ``row_hash``, binary ``text`` and any extra columns.
    All passes over the blocks within one query reuse the same shuffle.
    """

    rows: DataFrame
    count: int

    @classmethod
    def of(
        cls, documents: DataFrame, block_bytes: int, *extra_columns: Column
    ) -> "Blocks":
        """Partition by ``row_hash`` range, which spreads out sources, duplicate groups and texts that share an ID."""
        total_bytes = (
            documents.agg(F.sum(octet_length(text_bytes()) + _BYTES_PER_ROW)).first()[0]
            or 0
        )
        num_partitions = shuffle_partitions(documents.sparkSession)
        num_blocks = num_partitions * max(
            math.ceil(total_bytes / block_bytes / num_partitions), 1
        )
        doc_id = col("doc_id").cast("long")
        df = documents.select(
            doc_id,
            row_hash().alias("row_hash"),
            text_bytes().alias("text"),
            *extra_columns
        )
        return cls(
            df.select(
                shiftright(col("row_hash") * num_blocks, _HASH_BITS).alias("block"), "*"
            ),
            num_blocks,
        )

    def apply(
        self, func: Callable[[int, pa.Table], dict], schema: pa.Schema
    ) -> DataFrame:
        """Apply ``func`` to each block's ID and documents. It must return a dict of columns matching ``schema``."""

        def process_block(key: tuple, documents: pa.Table) -> pa.Table:
            return pa.table(
                func(key[0].as_py(), _sort_documents(documents)), schema=schema
            )

        return group_round_robin(self.rows, "block").applyInArrow(
            process_block, from_arrow_schema(schema)
        )

    def apply_with(
        self,
        other_df: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], dict],
        schema: pa.Schema,
    ) -> DataFrame:
        """Like ``apply``, but cogroup with ``other_df`` on ``block`` and also pass its matching rows to ``func``."""

        def process_block(
            key: tuple, documents: pa.Table, other_rows: pa.Table
        ) -> pa.Table:
            return pa.table(
                func(key[0].as_py(), _sort_documents(documents), other_rows),
                schema=schema,
            )

        cogrouped = group_round_robin(self.rows, "block").cogroup(
            group_round_robin(other_df, "block")
        )
        return cogrouped.applyInArrow(process_block, from_arrow_schema(schema))


def row_hash() -> Column:
    """Return a hash of ``doc_id`` and ``text``."""
    return shiftrightunsigned(
        xxhash64(col("doc_id").cast("long"), text_bytes()), 64 - _HASH_BITS
    )


def global_addresses(block_id: int, positions: np.ndarray) -> np.ndarray:
    """Convert block positions to globally unique addresses. For a given ``doc_id``, they increase with ``row_hash``."""
    return (block_id << POSITION_BITS) + positions


def _sort_documents(documents: pa.Table) -> pa.Table:
    """Sort a block so positions are stable across passes and task retries, since shuffle order is nondeterministic."""
    return documents.sort_by(
        [(name, "ascending") for name in ("doc_id", "row_hash", "text")]
    )
