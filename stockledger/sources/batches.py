"""Parquet tables that are updated incrementally in numbered batches.

Each batch is written to its own folder and is committed by writing its index. Commits are therefore atomic for
readers, and replaying the latest batch is idempotent.

Rows are partitioned, for example by id range or week, and the index maps each partition to the batches that contain
it, so jobs can prune partitions. A partition that spans ``max_batches`` folders is compacted into the next batch;
other partitions are never rewritten. Rows are sorted by key within each partition, so a lookup of a few keys reads
only the Parquet pages that contain them.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.frames import latest_per_key, union_by_name
from stockledger.sources import files
from stockledger.sources.parquet import read_table

BATCH_NO = "_batch_no"
IS_DELETED = "is_deleted"
MAX_BATCHES = 32

IDS_PER_PARTITION = 1 << 20
SKUS_PER_PARTITION = 1 << 12
# Partition numbers wrap around, which bounds the index size regardless of the id distribution.
MAX_PARTITIONS = 4096

# Maximum number of keys to push down to the Parquet reader. More keys would hit most pages anyway.
MAX_PUSHDOWN_KEYS = 2000
ROWS_PER_PAGE = 1024

_PARTITION_COLUMN = "part"
_INDEX = "_index"

Index = dict[int, list[int]]


def partition_by_id_range(column: str, width: int = IDS_PER_PARTITION) -> str:
    """Return a SQL expression that partitions an integer column into fixed-width ranges."""
    return f"{column} DIV {width}"


def partition_by_week(column: str) -> str:
    """Return a SQL expression that partitions a date column into seven-day ranges."""
    return f"unix_date({column}) DIV 7"


def months(column: str) -> str:
    """Return a SQL expression that partitions a date column by calendar month."""
    return f"year({column}) * 12 + month({column})"


class _BatchedTable:
    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        part: str = "0",
        max_batches: int | None = MAX_BATCHES,
        key: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = f"{schema}, {BATCH_NO} bigint"
        self.part = part
        self.max_batches = max_batches
        self.key = list(key)

    def _path(self, batch_no: int) -> str:
        return f"{self.folder}/batch-{batch_no:010d}"

    def _latest(self, before: int | None = None) -> tuple[int, Index]:
        """Return the latest committed batch number, or -1 if there is none, and its partition index."""
        batch_nos = [
            int(name.removeprefix("batch-"))
            for name in files.list_names(self.spark, self.folder)
        ]
        for batch_no in reversed(
            [batch_no for batch_no in batch_nos if before is None or batch_no < before]
        ):
            if index_json := files.read_text(
                self.spark, f"{self._path(batch_no)}/{_INDEX}"
            ):
                partition_expr, index = json.loads(index_json)
                if partition_expr != self.part:
                    raise ValueError(
                        f"{self.folder} is divided by {partition_expr}, not by {self.part}"
                    )
                return batch_no, dict(index)
        return -1, {}

    def _scan(self, index: Index, parts: Collection[int] | None = None) -> DataFrame:
        partitions = index.keys() if parts is None else index.keys() & parts
        folders = (
            f"{self._path(batch_no)}/{_PARTITION_COLUMN}={partition}"
            for partition in partitions
            for batch_no in index[partition]
        )
        return read_table(self.spark, self.schema, *folders)

    def _scan_matching(self, index: Index, keys_df: DataFrame) -> DataFrame:
        leading_key = keys_df.columns[0]
        key_rows = (
            keys_df.select(self.part_number(), leading_key)
            .distinct()
            .take(MAX_PUSHDOWN_KEYS + 1)
        )
        if len(key_rows) > MAX_PUSHDOWN_KEYS:
            df = self._scan(index, self.parts_of(keys_df))
        else:
            in_list = (
                ", ".join(f"'{value}'" for _, value in key_rows if value is not None)
                or "NULL"
            )
            df = self._scan(index, {partition for partition, _ in key_rows}).filter(
                f"{leading_key} IN ({in_list})"
            )
        return df.join(keys_df.distinct(), keys_df.columns, "left_semi").select(
            *df.columns
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        return df

    def _store(self, df: DataFrame, batch_no: int, in_ranges: bool = False) -> None:
        (latest_batch_no, index), path = self._latest(), self._path(batch_no)
        if batch_no < latest_batch_no:
            raise ValueError(
                f"{self.folder} is past batch {batch_no}; has its stream's checkpoint been reset?"
            )
        if batch_no == latest_batch_no:
            # A replayed micro-batch must still be computed, or the stream's state would not be committed.
            df.write.format("noop").mode("overwrite").save()
            return
        batch_df = df.withColumn(BATCH_NO, F.lit(batch_no).cast("bigint"))
        if to_compact := [
            partition
            for partition in index
            if self.max_batches and len(index[partition]) >= self.max_batches
        ]:
            batch_df = self._merge(
                union_by_name(
                    [
                        batch_df,
                        self._scan(
                            {
                                partition: index.pop(partition)
                                for partition in to_compact
                            }
                        ),
                    ]
                )
            )
        partitioned_df = batch_df.withColumn(_PARTITION_COLUMN, self.part_number())
        if to_compact or not in_ranges:
            partitioned_df = partitioned_df.hint("rebalance", _PARTITION_COLUMN)
        writer = partitioned_df.sortWithinPartitions(
            _PARTITION_COLUMN, *self.key
        ).write.option("partitionOverwriteMode", "static")
        writer.option("parquet.page.row.count.limit", ROWS_PER_PAGE).parquet(
            path, "overwrite", partitionBy=_PARTITION_COLUMN
        )
        for name in files.list_names(self.spark, path):
            index.setdefault(
                int(name.removeprefix(f"{_PARTITION_COLUMN}=")), []
            ).append(batch_no)
        files.write_once(
            self.spark, f"{path}/{_INDEX}", json.dumps([self.part, list(index.items())])
        )

    def next_batch_no(self) -> int:
        """Return the latest committed batch number plus one, or 0 for a new table."""
        return self._latest()[0] + 1

    def part_number(self) -> Column:
        """Return a column expression for each row's partition number."""
        return F.pmod(F.expr(self.part), F.lit(MAX_PARTITIONS))

    def parts_of(self, df: DataFrame) -> set[int]:
        """Collect the distinct partition numbers that ``df`` maps to, at most ``MAX_PARTITIONS``."""
        return {
            partition
            for (partition,) in df.select(self.part_number()).distinct().collect()
        }

    def read_numbered(
        self, before: int | None = None, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Read all stored rows with their ``BATCH_NO``, optionally ``before`` a batch or from given partitions."""
        return self._scan(self._latest(before)[1], parts)


class AppendTable(_BatchedTable):
    """An append-only table. Set ``max_batches=None`` to disable compaction."""

    def append(self, df: DataFrame, batch_no: int) -> None:
        """Append the rows, unless this batch is already committed."""
        self._store(df, batch_no)

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally ``before`` a batch or pruned to the partitions that ``near`` maps to."""
        return self.read_numbered(
            before, None if near is None else self.parts_of(near)
        ).drop(BATCH_NO)

    def read_matching(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Read the rows that match the id or date keys in ``keys_df``, optionally ``before`` a batch."""
        return self._scan_matching(self._latest(before)[1], keys_df).drop(BATCH_NO)

    def read_batch(self, batch_no: int) -> DataFrame:
        """Read the rows appended by a single batch."""
        batch_index = {
            partition: [batch_no]
            for partition, batch_nos in self._latest(batch_no + 1)[1].items()
            if batch_no in batch_nos
        }
        return (
            self._scan(batch_index).filter(F.col(BATCH_NO) == batch_no).drop(BATCH_NO)
        )


class UpsertTable(_BatchedTable):
    """A merge-on-read table that keeps the latest row per key, ordered by ``version`` and then by batch number.

    Each batch stores only its changes. A row with ``IS_DELETED`` set is a tombstone. The key determines the partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        version: Sequence[str] = (),
        part: str = "0",
        max_batches: int = MAX_BATCHES,
    ) -> None:
        super().__init__(
            spark, folder, f"{schema}, {IS_DELETED} boolean", part, max_batches, key
        )
        self.version = [*version, BATCH_NO]

    def _merge(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.key, self.version)

    def upsert(self, df: DataFrame, batch_no: int, in_ranges: bool = False) -> None:
        """Upsert rows with unique keys, unless this batch is already committed.

        Set ``in_ranges`` to skip the rebalance if ``df`` is range-partitioned, so each task writes few partitions.
        """
        self._store(df, batch_no, in_ranges)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally ``before`` a batch. ``matching`` filters rows and prunes partitions by key."""
        index = self._latest(before)[1]
        df = (
            self._scan(index)
            if matching is None
            else self._scan_matching(index, matching)
        )
        if any(len(batch_nos) > 1 for batch_nos in index.values()):
            df = self._merge(df)
        return df.filter(~F.col(IS_DELETED).eqNullSafe(True)).drop(IS_DELETED, BATCH_NO)
