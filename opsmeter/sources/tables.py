"""Logical table names mapped to DataFrames.

Jobs never hard-code a path: they receive a ``Tables`` mapping, built from a
folder of Parquet files, from catalog tables, or from DataFrames a caller
already holds.  Shared dimensions built from it are memoised per mapping, so
one query that needs the cluster dimension twice plans the same subtree and
Spark can reuse the exchange.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmeter.sources.schemas import DDL, schema_of

# Dimensions within both bounds are broadcast to every task; a larger one is
# joined with a shuffle.  Overridable per session.
BROADCAST_MAX_ROWS_CONF = "opsmeter.broadcast.maxRows"
DEFAULT_BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES_CONF = "opsmeter.broadcast.maxBytes"
DEFAULT_BROADCAST_MAX_BYTES = 64 << 20
# All broadcasts of one query together may take so many times the bytes of one.
BROADCASTS = 4
# Rows in memory take at most about so many times the bytes of their compressed files.
EXPANSION = 50


class Tables(Mapping[str, DataFrame]):
    """Lazy mapping from logical table name to DataFrame."""

    def __init__(self, spark: SparkSession,
                 loader: Callable[[str], DataFrame],
                 overrides: Mapping[str, DataFrame] | None = None) -> None:
        self.spark = spark
        self._loader = loader
        self._frames: dict[str, DataFrame] = dict(overrides or {})
        self._derived: dict[str, DataFrame] = {}
        self._sizes: dict[str, Size] = {}

    # -- construction -----------------------------------------------------
    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str,
                 overrides: Mapping[str, DataFrame] | None = None) -> "Tables":
        """Tables stored as ``<base_dir>/<name>.parquet``, read with their declared schema."""
        root = base_dir.rstrip("/")

        def load(name: str) -> DataFrame:
            reader = spark.read
            if name in DDL:
                reader = reader.schema(schema_of(name))
            return reader.parquet(f"{root}/{name}.parquet")

        return cls(spark, load, overrides)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str | None = None,
                     overrides: Mapping[str, DataFrame] | None = None) -> "Tables":
        """Tables registered in the session catalog, optionally in ``database``."""
        prefix = f"{database}." if database else ""
        return cls(spark, lambda name: spark.table(prefix + name), overrides)

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A copy of this mapping in which some names point at other DataFrames."""
        copy = Tables(self.spark, self._loader, {**self._frames, **frames})
        copy._sizes = {name: size for name, size in self._sizes.items() if name not in frames}
        return copy

    # -- Mapping protocol -------------------------------------------------
    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._frames)

    def __len__(self) -> int:
        return len(self._frames)

    @property
    def known(self) -> set[str]:
        """Names of the declared tables and of those given as DataFrames."""
        return {*DDL, *self._frames}

    # -- shared derived frames ----------------------------------------------
    def derived(self, key: str, build: Callable[["Tables"], DataFrame]) -> DataFrame:
        """Build a derived frame (a shared dimension) once per mapping."""
        if key not in self._derived:
            self._derived[key] = build(self)
        return self._derived[key]

    def pin(self, key: str, frame: DataFrame) -> None:
        """Use ``frame`` (for example a checkpointed copy) for derived ``key``."""
        self._derived[key] = frame

    def _limit(self, conf: str, default: int) -> int:
        return int(self.spark.conf.get(conf, str(default)))

    def fits_broadcast(self, name: str) -> bool:
        """True when table ``name`` stays within both broadcast bounds."""
        self.check_sizes([name])
        return self._sizes[name] <= self._bounds()

    def broadcast_together(self, names: Iterable[str]) -> set[str]:
        """The tables among ``names`` that one query may broadcast at once, smallest first.

        Each stays within the bounds of a single table, and all of them together
        within ``BROADCASTS`` times the bytes allowed for one.  A table named
        twice is held twice.
        """
        names = list(names)
        self.check_sizes(names)
        left, chosen = BROADCASTS * self._bounds().bytes, set()
        for name in sorted(set(names), key=lambda n: self._sizes[n].bytes or 0):
            if self.fits_broadcast(name) and names.count(name) * self._sizes[name].bytes <= left:
                left -= names.count(name) * self._sizes[name].bytes
                chosen.add(name)
        return chosen

    def _bounds(self) -> Size:
        return Size(self._limit(BROADCAST_MAX_ROWS_CONF, DEFAULT_BROADCAST_MAX_ROWS),
                    self._limit(BROADCAST_MAX_BYTES_CONF, DEFAULT_BROADCAST_MAX_BYTES))

    def check_sizes(self, names: Iterable[str]) -> None:
        """Find the size of every named table not known yet, in at most two jobs.

        A table read from files far smaller than the bounds needs no job, nor does
        one whose files alone exceed them.  Of the others the first job counts
        rows, which needs no column and sends one number per task; the second
        adds up the bytes of the tables with few rows.  Answers belong to this
        mapping's DataFrames.
        """
        todo = []
        most = self._bounds()
        for name in dict.fromkeys(names):
            if name not in self._sizes:
                held = _file_bytes(self[name])
                if held is None or min(most.rows, most.bytes // EXPANSION) < held <= most.bytes:
                    todo.append(name)
                else:
                    # A row takes a byte at least, even compressed.
                    self._sizes[name] = Size(held, held * EXPANSION if held <= most.bytes else None)
        rows = self._totals(todo, lambda frame: F.count(F.lit(1)))
        few = [n for n in todo if rows[n] <= most.rows]
        held = self._totals(few, lambda frame: F.coalesce(F.sum(_row_bytes(frame)), F.lit(0)))
        for name in todo:
            self._sizes[name] = Size(rows[name], held.get(name))

    def _totals(self, names: list[str], total: Callable[[DataFrame], Column]) -> dict[str, int]:
        if not names:
            return {}
        parts = [self[n].agg(total(self[n]).cast("long").alias("total"))
                 .select(F.lit(n).alias("name"), "total") for n in names]
        return {row.name: row.total for row in reduce(DataFrame.unionByName, parts).collect()}


@dataclass(frozen=True)
class Size:
    """Rows of a table and their bytes; no bytes if there were too many rows to add them up."""

    rows: int
    bytes: int | None

    def __le__(self, bound: Size) -> bool:
        return self.bytes is not None and self.rows <= bound.rows and self.bytes <= bound.bytes


def _row_bytes(frame: DataFrame) -> Column:
    """Bytes of a row: the text of strings and nested values, eight for anything else."""
    plain = ("string", "binary", "array", "map", "struct")
    return reduce(lambda a, b: a + b, [
        F.coalesce(F.octet_length(F.col(f"`{name}`").cast("string")), F.lit(0)) + 8
        if kind.startswith(plain) else F.lit(8) for name, kind in frame.dtypes], F.lit(0))


def _file_bytes(frame: DataFrame) -> int | None:
    """Bytes of the files behind ``frame``; None if it is more than a plain read of files."""
    plan = frame._jdf.queryExecution().optimizedPlan()
    if plan.getClass().getSimpleName() != "LogicalRelation":
        return None
    return int(plan.stats().sizeInBytes())
