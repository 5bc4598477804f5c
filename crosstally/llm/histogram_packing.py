"""Corpus-wide best-fit sequence packing, planned on a histogram of piece lengths.

Pieces of equal length are interchangeable, so best-fit-decreasing can run on counts. The planning cost and plan size
depend only on the sequence length, not on the corpus size. Pieces are then assigned to the planned slots by their rank
within their length. Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from crosstally.llm.cluster import shuffle_partitions, materialize
from crosstally.llm.columns import named
from crosstally.llm.tokens import SEQUENCE_LENGTH


class SlotRange(NamedTuple):
    """Assigns the pieces of one length with ranks in [``first_rank``, ``end_rank``) to consecutive sequences."""

    slot_length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    first_offset: int
    per_sequence: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Compute a best-fit-decreasing packing plan from a mapping of piece length to count.

    Consecutive sequences with the same layout are handled as one run. Each length adds at most two runs, and a
    sequence holds fewer than sqrt(2 * capacity) distinct lengths, which bounds the plan size.
    """
    plan = []
    runs = [(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space, first_sequence, num_sequences = runs.pop(
                bisect_left(runs, (length,))
            )
            per_sequence = min(free_space // length, count - rank)
            num_used = min(num_sequences, (count - rank) // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + num_used * per_sequence,
                    first_sequence,
                    capacity - free_space,
                    per_sequence,
                )
            )
            rank += num_used * per_sequence
            insort(runs, (free_space - per_sequence * length, first_sequence, num_used))
            if num_used < num_sequences:
                insort(
                    runs,
                    (free_space, first_sequence + num_used, num_sequences - num_used),
                )
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each (``doc_id``, ``piece``, ``length``) row a ``sequence_id`` and an ``offset`` within that sequence.

    Sequences are numbered from 0 and filled contiguously from offset 0. Existing ``sequence_id`` and ``offset``
    columns are replaced, and all others are preserved. Every row gets its own slot, including duplicates. Rows whose
    length is null, less than 1 or greater than ``capacity`` get null in both columns.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop("sequence_id", "offset"))

    # Lengths can be heavily skewed, so rank within salt buckets and offset each by the row count of preceding buckets.
    salt = pmod(xxhash64("doc_id", "piece"), lit(shuffle_partitions(spark))).alias(
        "lane"
    )
    length = (
        when(col("length").between(1, capacity), col("length"))
        .otherwise(0)
        .alias("length")
    )
    salted_df = pieces.select(
        struct(*map(named, pieces.columns)).alias("row"), length, salt
    )
    bucket_counts = salted_df.groupBy("length", "lane").count()
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    local_rank = (
        row_number().over(
            Window.partitionBy("length", "lane").orderBy("row.doc_id", "row.piece")
        )
        - 1
    )
    ranked_df = salted_df.withColumn("in_lane", local_rank).join(
        bucket_counts.withColumn("before", bucket_offset), ["length", "lane"]
    )
    rank = col("before") + col("in_lane")

    plan = plan_slots(
        dict(salted_df.where("length > 0").groupBy("length").count().collect()),
        capacity,
    )
    plan = pa.table(
        list(np.array(plan, np.int64).reshape(-1, len(SlotRange._fields)).T),
        SlotRange._fields,
    )
    in_range = (
        (col("length") == col("slot_length"))
        & (rank >= col("first_rank"))
        & (rank < col("end_rank"))
    )
    assigned_df = ranked_df.join(
        broadcast(spark.createDataFrame(plan)), in_range, "left"
    )
    return assigned_df.withColumn("nth", rank - col("first_rank")).selectExpr(
        "row.*",
        "first_sequence + nth DIV per_sequence AS sequence_id",
        "first_offset + nth % per_sequence * slot_length AS offset",
    )
