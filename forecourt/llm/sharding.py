"""Deterministic shuffling into equal-sized shards, using a Feistel permutation of the global row numbers.

Implemented entirely with Spark SQL expressions. The permutation needs no lookup table: a row's shard
and slot are computed from its row number alone, and the inverse gives the row for any slot.
"""

from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    transform,
    when,
    xxhash64,
)

from forecourt.llm.rows import content_hash, add_row_numbers


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of ``range(size)``, determined by ``seed``.

    The network's domain is ``size`` rounded up to a perfect square, with each number split into two digits
    (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002). Out-of-range results are
    handled by cycle walking: the network is reapplied until the value is in range.
    """

    size: int
    seed: int = 0
    rounds: int = 6

    def forward(self, index: Column) -> Column:
        """Map ``index`` to its permuted position."""
        return self._walk(index, backward=False)

    def inverse(self, position: Column) -> Column:
        """Map a permuted ``position`` back to its original index."""
        return self._walk(position, backward=True)

    def _walk(self, start: Column, backward: bool) -> Column:
        base = isqrt(max(self.size, 1) - 1) + 1

        def apply_round(value: Column, round_index: Column) -> Column:
            high = call_function("div", value, lit(base))
            low = value % base
            offset = pmod(
                xxhash64(lit(self.seed), round_index, high if backward else low),
                lit(base),
            )
            return (
                pmod(low - offset, lit(base)) * base + high
                if backward
                else low * base + (high + offset) % base
            )

        def apply_network(value: Column) -> Column:
            return aggregate(
                lit(sorted(range(self.rounds), reverse=backward)), value, apply_round
            )

        def reapply_if_out_of_range(value: Column, _step: Column) -> Column:
            return when(value < self.size, value).otherwise(apply_network(value))

        def cycle_walk(initial: Column) -> Column:
            # Cycle walking never repeats a value, so the number of out-of-range values bounds its length.
            # There are fewer than 2 * base of them, and at most that many rows need cycle walking.
            max_steps = when(initial < self.size, 0).otherwise(base * base - self.size)
            return aggregate(
                array_repeat(lit(0), max_steps), initial, reapply_if_out_of_range
            )

        return transform(array(apply_network(start.cast("long"))), cycle_walk)[0]


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and a 0-based ``slot``. Shard sizes differ by at most one row.

    Rows are numbered by ``doc_id`` (nulls first), then by content hash. Every row gets its own slot
    regardless of its text, including duplicates and rows with a null id. The result depends on the
    data and the seed, never on input order or partitioning. Empty input returns an empty result.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    numbered, num_rows = add_row_numbers(
        docs, [col("doc_id"), content_hash(docs)], "row_number"
    )
    shuffled = numbered.withColumn(
        "slot", FeistelPermutation(num_rows, seed).forward(col("row_number"))
    )
    position = col("slot")
    return shuffled.withColumns(
        {
            "shard": (position % num_shards).cast("int"),
            "slot": call_function("div", position, lit(num_shards)),
        }
    )


def sort_by_shard(sharded: DataFrame) -> DataFrame:
    """Sort the output of :func:`assign_shards` by shard and slot. A large shard spans consecutive tasks."""
    return sharded.orderBy("shard", "slot")


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new ``output_dir``, partitioned by shard. Within a shard, file name order is slot order."""
    sort_by_shard(sharded).write.partitionBy("shard").parquet(output_dir)
