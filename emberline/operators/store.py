"""Writing tables: replace, append, upsert and snapshot, through the Spark catalog.

Every replacing write goes to a fresh version folder under the warehouse root
and then repoints the catalog table, so a job never overwrites the files it
reads and readers never see a half-written table. Tables stored in parts, and sets
of tables that belong together, are changed by replacing one list of their parts'
folders (:class:`TableSet`). Appends add files to the current version. Superseded
folders stay, so running readers finish and a table can be set back; their owner
clears them. Tables are external Parquet tables named ``<layer>.<table>``
(layers ``raw``, ``analytics``, ``snapshot``).
"""

from __future__ import annotations

import datetime as _dt
import json
import posixpath
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberline.operators.snapshot import snapshot_merge
from emberline.session import checkpointed, warehouse_root


# Folder prefix of a table's parts, and the part of a type-2 history for rows that are still open.
_PART, _OPEN = "_part", "open"


def _version() -> str:
    now = _dt.datetime.now(_dt.timezone.utc)
    return f"v{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _types(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


class TableStore:
    """Catalog-backed tables under one warehouse root."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or warehouse_root(spark)

    # ---------------------------------------------------------- catalog

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.table(name)

    def location(self, name: str) -> str | None:
        if not self.exists(name):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}") \
            .where(F.col("col_name") == "Location").collect()
        return rows[0]["data_type"] if rows else None

    def _create_database(self, name: str) -> None:
        if "." in name:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.split('.')[0]}`")

    def _register(self, name: str, path: str) -> None:
        self._create_database(name)
        if self.exists(name):
            new = self.spark.read.parquet(path).schema
            if _types(self.read(name).schema) == _types(new):
                # The table changes over in one step, so readers always find one.
                self.spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{path}'")
                self.spark.catalog.refreshTable(name)
                return
            self.spark.sql(f"DROP TABLE {_quote(name)}")
        self.spark.catalog.createTable(name, path=path, source="parquet")

    def new_path(self, name: str) -> str:
        return posixpath.join(self.root, *name.split("."), _version())

    # ------------------------------------------------------------ writes

    def overwrite(self, name: str, df: DataFrame, skip_empty: bool = False,
                  sort_within: Sequence[str] = ()) -> DataFrame:
        """Replace the table with ``df``. 

        With ``skip_empty`` an empty result keeps the old table, and is returned.
        """
        path = self.new_path(name)
        out = df.sortWithinPartitions(*sort_within) if sort_within else df
        out.write.mode("errorifexists").parquet(path)
        written = self.spark.read.parquet(path)
        if skip_empty and self.exists(name) and written.isEmpty():
            return written
        self._register(name, path)
        return self.read(name)

    def append(self, name: str, batch: DataFrame, initial: DataFrame | None = None) -> DataFrame:
        """Append ``batch`` by column name; columns it lacks become NULL.

        A table not yet in the store is first created from ``initial``.
        """
        if not self.exists(name):
            if initial is None:
                return self.overwrite(name, batch)
            self.overwrite(name, initial)
        target = self.read(name)
        aligned = batch.unionByName(target.limit(0), allowMissingColumns=True) \
            .select(*target.columns)
        aligned = aligned.select(*[F.col(f.name).cast(f.dataType) for f in target.schema.fields])
        aligned.write.mode("append").parquet(self.location(name))
        self.spark.catalog.refreshTable(name)
        return self.read(name)

    # ---------------------------------------------------- tables in parts

    def start_snapshot(self, name: str, empty: DataFrame) -> None:
        """Begin the type-2 history ``name`` anew, without rows."""
        history = TableSet(self, name)
        history.publish(history.stage(HISTORY, empty, F.lit(_OPEN)))

    def merge_snapshot(self, name: str, source: DataFrame, key: Column,
                       run_ts, empty: DataFrame, updated_at: Column | None = None) -> DataFrame:
        """Merge ``source`` into the type-2 history ``name``, rewriting only what changes.

        The history is stored by the month in which its rows were closed. Closed
        rows never take part in a merge, so only the open rows are read and
        written again, and the months that gain closed rows. Readers see all of
        that at once. ``empty`` is an empty history with the right columns, used the
        first time; ``updated_at`` is as in :func:`snapshot_merge`. Returns the whole
        history.
        """
        history = TableSet(self, name)
        if not history.has(HISTORY):
            self.start_snapshot(name, empty)
        month = F.date_format("valid_to", "yyyy-MM")
        merged = checkpointed(snapshot_merge(history.read(HISTORY, [_OPEN]), source, key, run_ts, updated_at))
        closed = merged.where("valid_to IS NOT NULL")
        months = sorted(r[0] for r in closed.select(month).distinct().collect())
        # A run that is repeated closes the same rows again.
        earlier = history.read(HISTORY, months).join(
            closed.select("scd_id", "valid_to"), ["scd_id", "valid_to"], "left_anti")
        # The open rows are most of a history, and one part: they are written from where they lie.
        changes = [history.stage(HISTORY, merged.where("valid_to IS NULL"), F.lit(_OPEN), [_OPEN], gather=False)]
        if months:
            changes.append(history.stage(HISTORY, closed.unionByName(earlier), month, months))
        history.publish(*changes)
        return history.read(HISTORY)

    def history(self, name: str) -> DataFrame:
        """All rows of the type-2 history ``name``."""
        return TableSet(self, name).read(HISTORY)


#: What the part lists call a stored history.
HISTORY = "history"


@dataclass(frozen=True)
class Change:
    """New parts of a table, written but not published, and the parts that they replace (None: all)."""

    table: str
    replaced: frozenset[str] | None
    parts: tuple[tuple[str, str | None, str | None, str], ...]


class TableSet:
    """Tables that change together, each stored in parts.

    A catalog table lists the folder of every part. New parts get new folders, and
    publishing replaces the list in one step: whoever reads a table sees all changes
    of a job or none, and a job that stops before leaves everything as it was. One job
    at a time may write to a set.
    """

    _LIST = "table string, part string, path string, schema string"

    def __init__(self, store: TableStore, name: str):
        self.store, self.name = store, name

    def _parts(self) -> list[tuple]:
        return [tuple(r) for r in self.store.read(self.name).collect()] if self.store.exists(self.name) else []

    def has(self, table: str) -> bool:
        return any(row[0] == table for row in self._parts())

    def folders(self, table: str) -> dict[str, str]:
        """The folder of each part of a table."""
        return {part: path for name, part, path, _ in self._parts() if name == table and path}

    def read(self, table: str, parts: Iterable[str] | None = None) -> DataFrame:
        """The published rows of a table, or of some of its parts."""
        wanted = None if parts is None else set(parts)
        return self._rows([row for row in self._parts() if row[0] == table
                           and (row[1] is None or wanted is None or row[1] in wanted)])

    def staged(self, change: Change) -> DataFrame:
        """The new rows of a change, also before it is published."""
        return self._rows(change.parts)

    def _rows(self, parts: Sequence[tuple]) -> DataFrame:
        schema, paths = T.StructType.fromJson(json.loads(parts[0][3])), [path for _, _, path, _ in parts if path]
        spark = self.store.spark
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def stage(self, table: str, rows: DataFrame, part: Column, replaced: Iterable[str] | None = None,
              gather: bool = True) -> Change:
        """Write ``rows`` as parts named by the text ``part``. They take the place of the parts ``replaced``, or of all.

        Rows of a part are brought together first, so it has few files; without ``gather``
        each task writes its own rows, which saves a shuffle where there is one part.
        """
        path, schema = self.store.new_path(f"{self.name}.{table}"), rows.schema
        named = rows.withColumn(_PART, part)
        (named.hint("rebalance", _PART) if gather else named).write.partitionBy(_PART).parquet(path)
        written = self.store.spark.read.schema(f"{_PART} string").parquet(path).distinct().collect()
        parts = [(table, name, posixpath.join(path, f"{_PART}={name}"), schema.json()) for (name,) in written]
        return Change(table, None if replaced is None else frozenset(replaced),
                      (*parts, (table, None, None, schema.json())))

    def publish(self, *changes: Change) -> None:
        """Let readers see all ``changes``, in one step."""
        parts = self._parts()
        for change in changes:
            # The row without a part only keeps the table's schema.
            stays = lambda row: row[0] != change.table or (
                change.replaced is not None and row[1] is not None and row[1] not in change.replaced)
            parts = [*filter(stays, parts), *change.parts]
        self.store.overwrite(self.name, self.store.spark.createDataFrame(parts, self._LIST).coalesce(1))


def month_of(date: str) -> Column:
    """Name of the part for a date's month."""
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit("none"))


def newer_rows(current: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The rows of ``batch`` whose key ``current`` doesn't have from a later source, by the columns ``order``."""
    later = current.where(F.col(order[0]).isNotNull()).select(
        *[F.col(k).alias(f"_{k}") for k in keys], F.struct(*order).alias("_order"))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return batch.join(later, same & (F.col("_order") > F.struct(*order)), "left_anti")


def stage_upsert(tables: TableSet, table: str, batch: DataFrame, keys: Sequence[str], order: Sequence[str],
                 initial: DataFrame, date: str = "date") -> Change:
    """Upsert ``batch`` into a table stored by the month of its key column ``date``, not yet published.

    Only months that hold batch keys are read and written. The table keeps the
    columns ``order``, which say how new each row's source was: a batch row never
    replaces one from a later source. The first time the table is laid out from
    ``initial``, whose rows give way to any batch.
    """
    batch = checkpointed(batch)
    touched = None
    if tables.has(table):
        touched = [r[0] for r in batch.select(month_of(date)).distinct().collect()]
        current = tables.read(table, touched)
    else:
        current = initial.unionByName(batch.limit(0), allowMissingColumns=True)
    rows = upsert(current, newer_rows(current, batch, keys, order), keys)
    return tables.stage(table, rows, month_of(date), touched)


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is not in ``batch``, plus every batch row (NULLs included).

    Matched rows take all values from the batch; nothing is deleted. Keys are
    compared NULL-safely.
    """
    batch_keys = batch.select(*keys)
    cond = [target[k].eqNullSafe(batch_keys[k]) for k in keys]
    kept = target.join(batch_keys, cond, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def reject_repeated_keys(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fail the job that evaluates ``batch`` if a key occurs twice; otherwise pass it through.

    The check is an aggregation that raises inside the executors, so it needs
    no separate action.
    """
    cols = [c for c in batch.columns if c not in keys]
    grouped = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                       F.first(F.struct(*cols)).alias("_row"))
    checked = grouped.withColumn(
        "_n", F.when(F.col("_n") > 1, F.raise_error(F.lit("batch holds a key twice")))
        .otherwise(F.col("_n")))
    return checked.where(F.col("_n") == 1).select(*keys, "_row.*").select(*batch.columns)
