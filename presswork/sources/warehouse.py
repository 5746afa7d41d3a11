"""The article warehouse on plain Parquet folders.

A warehouse is a root folder with one sub-folder per table and a small
manifest table (``_manifest``). Every write lands in a fresh sub-folder and
becomes visible only when its manifest row is appended, so a write that dies
halfway leaves nothing readable behind, and a replace (drop and rebuild) is a
single manifest row rather than a delete. A warehouse may start from a seed
folder of exported tables (``<seed>/wh_<table>.parquet``); the seed is read,
never written, and a replaced table stops reading it.

Only one writer may work on a warehouse at a time.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presswork.schemas import WAREHOUSE, conform

MANIFEST = T.StructType([
    T.StructField("seq", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])


def path_exists(spark: SparkSession, path: str, schema: T.StructType | None = None) -> bool:
    """True when Spark can resolve ``path`` as a Parquet source."""
    try:
        (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)
        return True
    except AnalysisException:
        return False


class Warehouse:
    """Tables of the article warehouse: ``table``, ``append``, ``replace``."""

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None, seed_prefix: str = "wh_"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed.rstrip("/") if seed else None
        self.seed_prefix = seed_prefix
        self._manifest = self._read_manifest()
        self._seed_exists: dict[str, bool] = {}

    # -- reading -----------------------------------------------------------
    def _read_manifest(self) -> list:
        path = f"{self.root}/_manifest"
        if not path_exists(self.spark, path, MANIFEST):
            return []
        rows = self.spark.read.schema(MANIFEST).parquet(path).collect()
        return sorted(rows, key=lambda r: r.seq)

    def _seed_path(self, name: str) -> str | None:
        if not self.seed:
            return None
        path = f"{self.seed}/{self.seed_prefix}{name}.parquet"
        if name not in self._seed_exists:
            self._seed_exists[name] = path_exists(self.spark, path, WAREHOUSE.get(name))
        return path if self._seed_exists[name] else None

    def parts(self, name: str) -> tuple[bool, list[str]]:
        """Whether the seed still counts, and the folders written since the last replace."""
        entries = [r for r in self._manifest if r.table_name == name]
        replaced = [i for i, r in enumerate(entries) if r.kind == "replace"]
        start = replaced[-1] if replaced else 0
        return (not replaced), [r.path for r in entries[start:]]

    def table(self, name: str) -> DataFrame:
        schema = WAREHOUSE.get(name)
        use_seed, paths = self.parts(name)
        frames = []
        seed = self._seed_path(name) if use_seed else None
        if seed:
            frames.append(self.spark.read.schema(schema).parquet(seed) if schema else self.spark.read.parquet(seed))
        if paths:
            frames.append(self.spark.read.schema(schema).parquet(*paths) if schema else self.spark.read.parquet(*paths))
        if not frames:
            if schema is None:
                raise KeyError(f"table {name!r} does not exist")
            return self.spark.createDataFrame([], schema)
        return reduce(lambda a, b: a.unionByName(b), frames)

    def written(self, name: str) -> DataFrame:
        """Only the rows committed to ``name`` in this warehouse folder (the seed left out)."""
        schema = WAREHOUSE.get(name)
        # An exchange of rows lists the seed among the folders that stay.
        paths = [p for p in self.parts(name)[1] if p != self._seed_path(name)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def exists(self, name: str) -> bool:
        use_seed, paths = self.parts(name)
        return bool(paths) or bool(use_seed and self._seed_path(name))

    # -- writing -----------------------------------------------------------
    def append(self, name: str, df: DataFrame) -> None:
        self._write(name, df, "append")

    def replace(self, name: str, df: DataFrame) -> None:
        self._write(name, df, "replace")

    def rename(self, old: str, new: str) -> None:
        """Give ``old``'s current contents the name ``new`` and leave ``old`` empty (one commit)."""
        use_seed, paths = self.parts(old)
        seed = self._seed_path(old) if use_seed else None
        sources = ([seed] if seed else []) + paths
        empty = f"{self.root}/{old}/{_seq()}"
        schema = WAREHOUSE.get(old) or self.table(old).schema
        self.spark.createDataFrame([], schema).write.mode("errorifexists").parquet(empty)
        now = dt.datetime.now(dt.timezone.utc)
        rows = [T.Row(seq=_seq(), table_name=new, path=p, kind="replace" if i == 0 else "append", written_at=now)
                for i, p in enumerate(sources)]
        rows.append(T.Row(seq=_seq(), table_name=old, path=empty, kind="replace", written_at=now))
        self.spark.createDataFrame([tuple(r) for r in rows], MANIFEST).coalesce(1).write.mode("append").parquet(
            f"{self.root}/_manifest")
        self._manifest.extend(rows)

    def compact(self, name: str, files: int | None = None) -> None:
        """Rewrite a table's seed and committed folders as one folder (of ``files`` files).

        Each load adds a folder per table; compacting from time to time keeps
        file listing and small-file overhead flat as the loads pile up.
        """
        df = self.table(name)
        self.replace(name, df.repartition(files) if files else df)

    def replace_all(self, tables: dict[str, DataFrame]) -> None:
        """Rebuild several tables and swap them in with one manifest commit.

        The new contents are written side by side (independent Spark jobs
        from parallel threads); readers see either all old or all new tables.
        """
        paths = {}

        def write(name):
            df = tables[name]
            if name in WAREHOUSE:
                df = conform(df, WAREHOUSE[name])
            paths[name] = f"{self.root}/{name}/{_seq()}"
            df.write.mode("errorifexists").parquet(paths[name])
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            list(pool.map(write, list(tables)))
        self.commit_many([(n, paths[n]) for n in tables], "replace")

    def _write(self, name: str, df: DataFrame, kind: str) -> None:
        schema = WAREHOUSE.get(name)
        if schema is not None:
            df = conform(df, schema)
        path = f"{self.root}/{name}/{_seq()}"
        df.write.mode("errorifexists").parquet(path)
        self.commit(name, path, kind)

    def published(self, path: str) -> bool:
        """Whether a folder of files is already part of some table."""
        return any(r.path == path for r in self._manifest)

    def commit(self, name: str, path: str, kind: str = "append") -> None:
        """Make a folder of Parquet files (written with the table's schema) part of ``name``.

        Appending one manifest row is the commit: readers see all of the
        folder or none of it, and no data is copied.
        """
        self.commit_many([(name, path)], kind)

    def commit_many(self, parts: list[tuple[str, str]], kind: str = "append") -> None:
        """Commit several (table, folder) pairs with one manifest file: all become visible together."""
        self._record([(n, p, kind) for n, p in parts])

    def replace_rows(self, changes: dict[str, tuple[DataFrame, DataFrame]], tables: dict[str, DataFrame] | None = None) -> None:
        """Exchange rows of several tables, and whole ``tables``, with one manifest commit.

        ``changes`` gives for each table the keys of the rows that go (their column
        names say which) and the rows that come. Only folders that hold such
        keys are written again, without these rows; the others stay where they are.
        """
        def exchange(name: str) -> list[tuple[str, str, str]]:
            gone, new = changes[name]
            use_seed, paths = self.parts(name)
            seed = self._seed_path(name) if use_seed else None
            sources = ([seed] if seed else []) + paths
            keep, schema = sources, WAREHOUSE[name]
            if sources:
                held = (self.spark.read.schema(schema).parquet(*sources)
                        .select(*gone.columns, F.url_decode("_metadata.file_path").alias("_file")))
                files = [r._file for r in held.join(gone, gone.columns, "left_semi").select("_file").distinct().collect()]
                touched = [p for p in sources if any(p.split(":", 1)[-1] in f for f in files)]
                keep = [p for p in sources if p not in touched]
                if touched:
                    rest = self.spark.read.schema(schema).parquet(*touched).join(gone, gone.columns, "left_anti")
                    new = conform(rest, schema).unionByName(conform(new, schema))
            path = f"{self.root}/{name}/{_seq()}"
            conform(new, schema).write.mode("errorifexists").parquet(path)
            return [(name, p, "append" if i else "replace") for i, p in enumerate([*keep, path])]

        def rebuild(name: str) -> list[tuple[str, str, str]]:
            path = f"{self.root}/{name}/{_seq()}"
            tables[name].write.mode("errorifexists").parquet(path)
            return [(name, path, "replace")]

        with ThreadPoolExecutor(max_workers=len(changes) + len(tables or ())) as pool:
            done = [*pool.map(exchange, changes), *pool.map(rebuild, tables or ())]
        self._record([entry for entries in done for entry in entries])

    def _record(self, entries: list[tuple[str, str, str]]) -> None:
        """Append (table, folder, kind) entries to the manifest as one file."""
        now = dt.datetime.now(dt.timezone.utc)
        rows = [T.Row(seq=_seq(), table_name=n, path=p, kind=kind, written_at=now) for n, p, kind in entries]
        # From an Arrow table, Spark makes a local relation, which a single small task writes.
        table = pa.Table.from_pylist([r.asDict() for r in rows])
        self.spark.createDataFrame(table, MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.root}/_manifest")
        self._manifest.extend(rows)


def _seq() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
