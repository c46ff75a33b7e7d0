"""Many-to-one joins that tolerate heavily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    getbit,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from loadloom.series import ROW_ID_COL, all_not_null, named
from loadloom.session import (
    BROADCAST_BYTES,
    BROADCAST_ROWS,
    materialize,
    materialize_with_metrics,
)

# The bitmap used by ``sparse_join`` has 2 ** 18 words of 64 bits.
_BITMAP_WORD_BITS = 18


class LookupTable:
    """A materialized table with one row per join key, for joining to much larger tables.

    Extra ``aggregates`` are computed along with the row count and stored in ``facts``. If ``matches`` names a
    column with the larger table's row count per key, hot keys are detected without counting those rows again.
    """

    def __init__(
        self,
        table: DataFrame,
        on: Sequence[str],
        matches: str | None = None,
        **aggregates: Column,
    ):
        self.table, self.facts = materialize_with_metrics(
            table, size=count("*"), bytes=_total_bytes(table), **aggregates
        )
        self.on, self.matches = list(on), matches
        self.size = self.facts["size"]

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast, which avoids a shuffle."""
        return self.size <= BROADCAST_ROWS.of(self.table) and self.facts[
            "bytes"
        ] <= BROADCAST_BYTES.of(self.table)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the table with a broadcast join if possible, or else a shuffle join with salted hot keys."""
        if self.is_small:
            return df.join(broadcast(self.table), self.on, how)
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salt_counts = broadcast(materialize(self._salts(df, num_partitions)))
        num_salts = coalesce("_salts", lit(1))
        replicated_df = self.table.join(salt_counts, self.on, "left")
        replicated_df = replicated_df.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        ).drop("_salts")
        # Hash the row for a deterministic salt, so a retried task sends each row to the same partition.
        # Rows with a null join key never match, so they can be spread across all partitions.
        hash_input = ROW_ID_COL if ROW_ID_COL in df.columns else "*"
        salt = pmod(
            "_salt",
            when(all_not_null(self.on), num_salts).otherwise(
                num_partitions * num_partitions
            ),
        )
        salted_df = (
            df.withColumn("_salt", xxhash64(hash_input))
            .join(salt_counts, self.on, "left")
            .withColumn("_salt", salt)
        )
        return (
            salted_df.drop("_salts")
            .join(replicated_df, [*self.on, "_salt"], how)
            .drop("_salt")
        )

    def _salts(self, df: DataFrame, num_partitions: int) -> DataFrame:
        """Return the salt count of each key with more rows than an average shuffle partition.

        There are always fewer than ``num_partitions`` such keys.
        """
        if self.matches:
            key_counts = self.table.select(*self.on, col(self.matches).alias("_rows"))
        else:
            key_counts = df.groupBy(*self.on).agg(count("*").alias("_rows"))
        row_fraction = col("_rows") / key_counts.agg(F.sum("_rows")).scalar()
        return key_counts.select(
            *self.on, ceil(row_fraction * num_partitions).alias("_salts")
        ).filter(col("_salts") > 1)


class PeriodBitmap:
    """A bitmap of boolean flags per key and numbered period, such as a day or week.

    Each row packs 64 periods, so it can still be broadcast when a ``LookupTable`` of the periods is far too large.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], period: Column, **flags: Column
    ):
        self.flags = list(flags)
        self.word = shiftright(period, 6)
        self.bit = pmod(period, lit(64))
        period_mask = call_function("shiftleft", lit(1).cast("bigint"), self.bit)
        flag_masks = [
            bit_or(when(flag, period_mask)).alias(name) for name, flag in flags.items()
        ]
        self.lookup = LookupTable(
            table.groupBy(*keys, self.word.alias("_word")).agg(*flag_masks),
            [*keys, "_word"],
        )

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add one column per flag, true if the flag was set on any source row with the same key and period."""
        df = self.lookup.join(df.withColumn("_word", self.word), "left").drop("_word")
        return df.withColumns(
            {name: getbit(name, self.bit).eqNullSafe(1) for name in self.flags}
        )


def lookup_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``table`` that has one row per join key."""
    return LookupTable(table, on).join(df, how)


def sparse_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, semi or anti ``lookup_join`` optimised for wide rows with a low match rate.

    If the table is too large to broadcast, a bitmap of its key hashes is broadcast as a prefilter. Only rows
    that pass this filter and do not exceed the table's maximum key are shuffled for the exact join.
    """
    if how not in ("inner", "semi", "anti"):
        raise ValueError(f"A sparse join is inner, semi or anti, not {how}.")
    lookup = LookupTable(table, on)
    if lookup.is_small:
        return lookup.join(df, how)
    join_key = struct(
        *[named(name).try_cast(table.schema[name].dataType).alias(name) for name in on]
    )
    word_index = shiftrightunsigned(xxhash64(join_key), 64 - _BITMAP_WORD_BITS)
    bit_index = pmod(F.hash(join_key), lit(64))
    word_mask = bit_or(
        call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    ).alias("_marks")
    bitmap = materialize(lookup.table.groupBy(word_index.alias("_word")).agg(word_mask))
    max_key = materialize(lookup.table.agg(F.max(join_key).alias("_greatest"))).scalar()
    probe_df = df.withColumn("_word", word_index).join(
        broadcast(bitmap), "_word", "left"
    )
    may_match = coalesce(
        (getbit("_marks", bit_index) == 1) & (join_key <= max_key), lit(False)
    )
    joined_df = lookup.join(probe_df.filter(may_match).drop(*bitmap.columns), how)
    return (
        joined_df.unionByName(probe_df.filter(~may_match).drop(*bitmap.columns))
        if how == "anti"
        else joined_df
    )


def _total_bytes(table: DataFrame) -> Column:
    """Return an aggregate estimating a table's size: 8 bytes per value, plus string, binary and nested value lengths."""
    variable_width_cols = [
        name
        for name, dtype in table.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    ]
    byte_lengths = [
        zeroifnull(octet_length(named(name).cast("string")))
        for name in variable_width_cols
    ]
    return zeroifnull(
        F.sum(sum(byte_lengths, lit(8 * len(table.columns)).cast("bigint")))
    )
