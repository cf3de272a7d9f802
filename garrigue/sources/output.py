"""Versioned output tables and per-job output directories.

Data is never overwritten in place. Each write creates a new directory under ``_versions``, then
commits a manifest listing the directories that make up the table. A failed run therefore leaves
the previous table intact, and a job can read the table that it is replacing. External readers
ignore ``_versions``, so they cannot accidentally mix runs; the job report lists the paths to read.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timezone
from itertools import count
from threading import Lock
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from garrigue.functions.expressions import to_columns, quoted
from garrigue.session import scratch_space, get_checkpoint_dir, get_shuffle_partitions
from garrigue.sources.files import VersionedDocument

log = logging.getLogger("garrigue")

# CSV options that let any string round-trip unchanged.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    # Multiline CSV files are not splittable, so each must stay small enough for one task.
    "maxRecordsPerFile": 1_000_000,
}

# Spark reads a quoted empty CSV field as null, so map it to a unique sentinel instead.
_EMPTY_STRING_SENTINEL = uuid.uuid4().hex

# Compaction fan-in: this many versions at one level are merged into one at the next level.
MERGED_AT_ONCE = 8

# Spark coalesces small shuffle buckets and splits large ones; each task writes one file per table
# partition in its bucket. With many buckets, only large table partitions span multiple files.
_BUCKETS_PER_TASK = 32

# Spark's partition directory naming: the escaped characters and the placeholder for null.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_LOCK = Lock()

# The values of a table's partition columns, as strings.
Partition = tuple[str | None, ...]
# A write's idempotency key: an input fingerprint or a batch ID.
Stamp = str | int | None


class _Version(NamedTuple):
    """A version directory, its live partitions, original partition count and compaction level."""

    name: str
    partitions: list[Partition]
    n_written: int
    level: int


class Table:
    """A versioned table partitioned by ``by``. An existing table uses its stored layout.

    Rows in each file are sorted by ``order``, nulls last. Parquet output is first rebalanced by
    partition because downstream steps read it back; text formats are written without a shuffle.

    Every write returns the number of rows written and accepts a ``stamp`` as an idempotency key.
    A write whose stamp matches the table's current stamp is skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        by: Sequence[str] = (),
        order: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, Any] | None = None,
    ):
        self._spark = spark
        self._root = f"{path}/_versions"
        self._note = VersionedDocument(spark, f"{path}/_current")
        self._state = self._note.load()
        requested_layout = list(by), list(order), file_format, options or {}
        self.by, self._order, self._format, self._options = (self._state or {}).get(
            "layout", requested_layout
        )

    def exists(self) -> bool:
        return self._state is not None

    def has_stamp(self, stamp: Stamp) -> bool:
        return stamp is not None and self.exists() and self._state["stamp"] == stamp

    def folders(self) -> list[str]:
        """Return the directories holding exactly the current rows. Others are safe to delete."""
        return self._folders(self._versions())

    def partitions(self) -> set[Partition]:
        return {
            partition
            for version in self._versions()
            for partition in version.partitions
        }

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct table partitions present in ``df``."""
        return {
            tuple(partition)
            for (partition,) in df.selectExpr(self._partition()).distinct().collect()
        }

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the current rows, optionally pruning to ``partitions`` before listing files."""
        if not self.exists():
            raise FileNotFoundError(f"No finished table in {self._root}.")
        return self._read(
            self._versions(
                lambda partition: partitions is None or partition in partitions
            )
        )

    def write(self, df: DataFrame, stamp: Stamp = None) -> int:
        """Replace the entire table with ``df``."""
        return self._publish(df, [], stamp)

    def append(self, df: DataFrame, stamp: Stamp = None) -> int:
        """Append ``df``. Tiered compaction leaves O(log n) versions after n appends."""
        row_count = self._publish(df, self._versions(), stamp)
        for level in count():
            level_versions = [
                version for version in self._versions() if version.level == level
            ]
            if len(level_versions) < MERGED_AT_ONCE:
                return row_count
            other_versions = [
                version for version in self._versions() if version.level != level
            ]
            compacted_version, _ = self._new_version(
                self._read(level_versions), level + 1
            )
            self._save(
                {**self._state, "versions": [*other_versions, compacted_version]}
            )

    def replace(
        self, partitions: Collection[Partition], df: DataFrame, stamp: Stamp = None
    ) -> int:
        """Replace ``partitions`` with ``df``, leaving the other partitions' files untouched."""
        return self._publish(
            df, self._versions(lambda partition: partition not in partitions), stamp
        )

    def _publish(
        self, df: DataFrame, retained_versions: list[_Version], stamp: Stamp
    ) -> int:
        if not self.has_stamp(stamp):
            version, row_count = self._new_version(df)
            # An empty table retains its single file so that CSV output still has a header.
            versions = (
                [*retained_versions, version]
                if row_count or not retained_versions
                else retained_versions
            )
            layout = self.by, self._order, self._format, self._options
            metadata = {
                "schema": df.schema.jsonValue(),
                "stamp": stamp,
                "written": row_count,
            }
            self._save({**metadata, "layout": layout, "versions": versions})
        return self._state["written"]

    def _save(self, state: dict[str, Any]) -> None:
        self._note.save(state)
        self._state = state

    def _new_version(self, df: DataFrame, level: int = 0) -> tuple[_Version, int]:
        name = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        if self.by and self._format == "parquet":
            n_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(self._spark)
            df = df.hint("rebalance", n_buckets, *self.by)
        observation = Observation()
        metric_exprs = to_columns(
            "count(*) AS written", f"collect_set({self._partition()}) AS partitions"
        )
        df = df.observe(observation, *metric_exprs)
        if self._order:
            df = df.sortWithinPartitions(*self.by, *map(F.asc_nulls_last, self._order))
        writer = self._with_format(df.write)
        (writer.partitionBy(*self.by) if self.by else writer).save(
            f"{self._root}/{name}"
        )
        metrics = observation.get
        log.info("wrote %d rows to %s/%s", metrics["written"], self._root, name)
        partitions = metrics["partitions"] if self.by else [()]
        return _Version(name, partitions, len(partitions), level), metrics["written"]

    def _read(self, versions: list[_Version]) -> DataFrame:
        schema = StructType.fromJson(self._state["schema"])
        if not versions:
            return self._spark.createDataFrame([], schema).limit(0)
        # Without ignoreInvalidPartitionPaths, Spark rejects partitions under different parents.
        discovery_options = {
            "basePath": self._root,
            "ignoreInvalidPartitionPaths": True,
        }
        reader = (
            self._with_format(self._spark.read)
            .schema(schema)
            .options(**discovery_options)
        )
        with _limit_listing_parallelism(self._spark):
            df = reader.option("emptyValue", _EMPTY_STRING_SENTINEL).load(
                self._folders(versions)
            )
        return df.selectExpr(*map(self._restored, schema))

    def _restored(self, field: StructField) -> str:
        name = quoted(field.name)
        if (
            self._format != "csv"
            or field.dataType != StringType()
            or field.name in self.by
        ):
            return name
        return f"if({name} = '{_EMPTY_STRING_SENTINEL}', '', {name}) AS {name}"

    def _versions(
        self, predicate: Callable[[Partition], bool] = lambda partition: True
    ) -> list[_Version]:
        versions = []
        for name, partitions, *metadata in (
            self._state["versions"] if self.exists() else []
        ):
            if selected_partitions := list(filter(predicate, map(tuple, partitions))):
                versions.append(_Version(name, selected_partitions, *metadata))
        return versions

    def _folders(self, versions: list[_Version]) -> list[str]:
        return [
            "/".join(
                [self._root, name, *map(_format_partition_dir, self.by, partition)]
            )
            for name, partitions, n_written, _ in versions
            for partition in ([()] if len(partitions) == n_written else partitions)
        ]

    def _partition(self) -> str:
        # Spark writes empty strings and nulls to the same partition directory.
        values = ", ".join(f"nullif(string({column}), '')" for column in self.by)
        return f"CAST(array({values}) AS array<string>)"

    def _with_format(self, reader_or_writer):
        return reader_or_writer.format(self._format).options(**self._options)


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Cap file listing at one task per core unless configured. Spark defaults to one per path."""
    with _LISTING_LOCK:
        if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is not None:
            yield
            return
        spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
        try:
            yield
        finally:
            spark.conf.unset(_LISTING_PARALLELISM_KEY)


def _format_partition_dir(column: str, value: str | None) -> str:
    escaped = _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", value or NULL_PARTITION
    )
    return f"{column}={escaped}"


class JobOutput:
    """The output directory ``out_dir/job``, holding one job's tables, models and report.

    ``out_dir`` defaults to a new directory under the session's checkpoint directory.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None, job: str):
        self.spark, self.job = spark, job
        self.out_dir = str(
            out_dir or f"{get_checkpoint_dir(spark)}/garrigue-{uuid.uuid4().hex}"
        )
        self.path = f"{self.out_dir.rstrip('/')}/{job}"
        self._tables: dict[str, Table] = {}
        self._report = self.document("report")

    def table(
        self, name: str, by: Sequence[str] = (), order: Sequence[str] = ()
    ) -> Table:
        return self._open(name, by, order)

    def csv(
        self,
        name: str,
        by: Sequence[str] = (),
        order: Sequence[str] = (),
        separator: str = ";",
    ) -> Table:
        return self._open(name, by, order, "csv", {**CSV_OPTIONS, "sep": separator})

    def json(self, name: str) -> Table:
        return self._open(name, (), (), "json")

    def document(self, name: str) -> VersionedDocument:
        return VersionedDocument(self.spark, f"{self.path}/{name}")

    def scratch(self) -> AbstractContextManager[Callable[[DataFrame], DataFrame]]:
        """Return a ``scratch_space``, in this directory unless the session has a shared one."""
        return scratch_space(self.spark, self.path)

    def report(self, **metrics: Any) -> None:
        """Log the run's metrics and save them, with each table's ``folders``, as ``report``."""
        log.info("%s: %s", self.job, metrics)
        folders = {name: table.folders() for name, table in self._tables.items()}
        self._report.save({**metrics, "folders": folders})

    def _open(self, name: str, *layout) -> Table:
        self._tables[name] = Table(self.spark, f"{self.path}/{name}", *layout)
        return self._tables[name]
