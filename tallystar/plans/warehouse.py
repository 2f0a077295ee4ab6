"""A star-schema warehouse kept as Parquet folders in shared storage.

Parquet tables cannot be updated in place, so each table is a folder of *parts*, each
written by one Spark job:

- an ``append`` part adds rows;
- a ``snapshot`` part replaces everything before it (tags, upserts, staging).

A part counts only once its job committed (Spark's ``_SUCCESS`` marker). A load that
dies midway leaves an uncommitted part that readers ignore, so repeating the load is
safe. A table may start from an existing Parquet path (the *base*), which is read but
never modified. Facts are partitioned by ``Date`` for partition pruning. One writer at a
time is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.keys import max_id
from tallystar.sources.tables import SCHEMAS, conform

SUCCESS = "_SUCCESS"
# Part folders look like partition folders, so all appends of a table read as one scan.
PART_PREFIX = "part="


class BrokenRules(ValueError):
    """Rows to be written break rules of their table; ``counts`` has the rows per rule."""

    def __init__(self, table: str, counts: dict[str, int]):
        listed = ", ".join(f"{rule}={count}" for rule, count in counts.items())
        super().__init__(f"{table} was not changed, as new rows break its rules: {listed}")
        self.counts = counts


class Warehouse:
    """Tables of one warehouse under ``root``; ``base`` maps tables to starting paths."""

    def __init__(self, spark: SparkSession, root: str, base: dict[str, str] | None = None,
                 schemas: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = dict(base or {})
        self.schemas = {**SCHEMAS, **(schemas or {})}
        self.partitioning: dict[str, list[str]] = {"name_facts": ["Date"]}
        # What compacting sorts by after the partition columns, so that one large
        # partition is written by many tasks.
        self.clustering: dict[str, list[str]] = {"name_facts": ["NameId", "Id"]}
        self._created: set[str] = set()
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # Storage helpers --------------------------------------------------------------------

    def _fs(self, path: str):
        jpath = self._Path(path)
        return jpath.getFileSystem(self._conf), jpath

    def _exists(self, path: str) -> bool:
        fs, jpath = self._fs(path)
        return fs.exists(jpath)

    def _table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def parts(self, table: str) -> list[tuple[int, str, str, bool]]:
        """(sequence, kind, path, committed) of every part of ``table``, oldest first.

        Part folders are named ``part=<sequence>-<kind>-<tag>``.
        """
        folder = self._table_dir(table)
        if not self._exists(folder):
            return []
        fs, jpath = self._fs(folder)
        found = []
        for status in fs.listStatus(jpath):
            if not status.isDirectory():
                continue
            name = status.getPath().getName()
            if not name.startswith(PART_PREFIX):
                continue
            pieces = name[len(PART_PREFIX):].split("-")
            if len(pieces) < 3 or not pieces[0].isdigit():
                continue
            path = f"{folder}/{name}"
            found.append((int(pieces[0]), pieces[1], path, self._exists(f"{path}/{SUCCESS}")))
        return sorted(found)

    def current_paths(self, table: str) -> tuple[str | None, list[str]]:
        """The starting path (base or latest snapshot) and the committed appends after it."""
        start = self.base.get(table)
        appends: list[str] = []
        for _, kind, path, committed in self.parts(table):
            if not committed:
                continue
            if kind == "snapshot":
                start, appends = path, []
            else:
                appends.append(path)
        return start, appends

    # Reading ------------------------------------------------------------------------------

    def _read_paths(self, table: str, paths: list[str]) -> DataFrame:
        schema = self.schemas[table]
        reader = self.spark.read.schema(schema)
        if all(p.startswith(self._table_dir(table) + "/") for p in paths):
            reader = reader.option("basePath", self._table_dir(table))
        return conform(reader.parquet(*paths), schema)

    def read(self, table: str) -> DataFrame:
        """The committed content of ``table``."""
        start, appends = self.current_paths(table)
        schema = self.schemas[table]
        frames = []
        if start is not None:
            frames.append(self._read_paths(table, [start]))
        if appends:
            frames.append(self._read_paths(table, appends))
        if not frames:
            return self.spark.createDataFrame([], schema)
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out

    def read_appends(self, table: str) -> DataFrame:
        """Rows appended to ``table`` since its base or latest snapshot."""
        _, appends = self.current_paths(table)
        if not appends:
            return self.spark.createDataFrame([], self.schemas[table])
        return self._read_paths(table, appends)

    def read_part(self, table: str, path: str) -> DataFrame:
        return self._read_paths(table, [path])

    def has(self, table: str) -> bool:
        start, appends = self.current_paths(table)
        return start is not None or bool(appends)

    def highest_id(self, table: str) -> int:
        """Highest ``Id`` of ``table``, 0 if it has none.

        The answer for each part is stored beside it, so a load reads only the ids of parts
        that were added since, whatever the table's size.
        """
        start, appends = self.current_paths(table)
        return max((self._highest_of(table, p) for p in [start, *appends] if p), default=0)

    def _highest_of(self, table: str, path: str) -> int:
        own = path.startswith(self._table_dir(table) + "/")
        fs, note = self._fs(f"{path}/_highest_id" if own
                            else f"{self._table_dir(table)}/_highest_id_of_base")
        if fs.exists(note):
            stored = fs.open(note)
            try:
                return stored.readLong()
            finally:
                stored.close()
        highest = max_id(self.read_part(table, path))
        self._note_highest(note, highest)
        return highest

    def _note_highest(self, note, highest: int) -> None:
        out = note.getFileSystem(self._conf).create(note, True)
        try:
            out.writeLong(highest)
        finally:
            out.close()

    # Writing ------------------------------------------------------------------------------

    def _next_part(self, table: str, kind: str, tag: str | None = None) -> str:
        seq = max((p[0] for p in self.parts(table)), default=0) + 1
        tag = tag or uuid.uuid4().hex[:8]
        return f"{self._table_dir(table)}/{PART_PREFIX}{seq:06d}-{kind}-{tag}"

    def committed_tag(self, table: str, tag: str) -> str | None:
        """Path of the committed part written with ``tag``, if there is one."""
        for _, _, path, committed in self.parts(table):
            if committed and path.endswith(f"-{tag}"):
                return path
        return None

    def _write(self, table: str, df: DataFrame, kind: str, tag: str | None = None,
               rules: dict[str, Column] | None = None) -> str:
        path = self._next_part(table, kind, tag)
        schema = self.schemas.get(table)
        data = conform(df, schema) if schema is not None else df
        if rules:
            passed = Observation()
            data = data.observe(passed, F.max("Id").alias("highest"), *(
                F.count_if(broken).alias(rule) for rule, broken in rules.items()))
        # A part with rules to keep is marked as complete only after its rows were judged.
        writer = data.write.mode("errorifexists").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", str(not rules).lower())
        partition_by = self.partitioning.get(table)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._created.add(table)
        if rules:
            counts = dict(passed.get)
            self._note_highest(self._Path(f"{path}/_highest_id"), counts.pop("highest") or 0)
            broken = {rule: count for rule, count in counts.items() if count}
            if broken:
                raise BrokenRules(table, broken)
            fs, done = self._fs(f"{path}/{SUCCESS}")
            fs.create(done, True).close()
        return path

    def append(self, table: str, df: DataFrame, tag: str | None = None,
               rules: dict[str, Column] | None = None) -> DataFrame:
        """Append ``df`` as a new part and return that part, read back.

        With a ``tag`` (such as a stream's batch id) the append happens once: when a
        committed part with that tag exists, it is returned instead of writing again.

        ``rules`` are conditions that no row may meet. They are counted while the rows are
        written; if any row breaks one, the part never counts and :class:`BrokenRules` is
        raised.
        """
        if tag is not None:
            done = self.committed_tag(table, tag)
            if done is not None:
                return self.read_part(table, done)
        return self.read_part(table, self._write(table, df, "append", tag, rules))

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a snapshot that supersedes earlier content; return it read back."""
        return self.read_part(table, self._write(table, df, "snapshot"))

    def compact(self, table: str) -> DataFrame:
        """Rewrite ``table``'s committed content as one snapshot.

        Appended parts accumulate with every load; compacting folds them (and the base)
        into one snapshot laid out as the table's partitioning asks, so later reads list
        fewer folders and prune by partition everywhere. Earlier parts are left in place
        for readers that started before; the snapshot supersedes them.
        """
        sort_by = self.partitioning.get(table)
        data = self.read(table)
        if sort_by:
            data = data.repartitionByRange(*sort_by, *self.clustering.get(table, []))
        return self.replace(table, data)

    def drop(self, table: str) -> None:
        """Delete a table this warehouse object created in this run; others are left alone."""
        if table not in self._created:
            return
        fs, jpath = self._fs(self._table_dir(table))
        if fs.exists(jpath):
            fs.delete(jpath, True)
        self._created.discard(table)


STAR_TABLES = ("gender_dim", "state_dim", "name_dim", "name_facts")


def warehouse_over(spark: SparkSession, root: str, tables_dir: str | None) -> Warehouse:
    """A warehouse at ``root`` whose star starts from the tables in ``tables_dir``."""
    base = {}
    if tables_dir is not None:
        base = {t: f"{tables_dir.rstrip('/')}/{t}.parquet" for t in STAR_TABLES}
    return Warehouse(spark, root, base)
