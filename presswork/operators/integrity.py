"""Declared keys and lengths, checked as set operations instead of per-row inserts."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswork.operators.joins import broadcast_if_small, join_by_frequency
from presswork.session import checkpointed


def _key_text(cols: list[str]) -> Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def _not_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def duplicate_keys(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """Key values held by more than one row: ``duplicate_key`` with the row count."""
    return (df.filter(_not_null(cols)).groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("row_count") > 1)
            .select(F.lit(table).alias("table_name"), F.lit("|".join(cols)).alias("column_name"),
                    _key_text(cols).alias("key_value"), F.lit("duplicate_key").alias("reason"), "row_count"))


def missing_parents(child: DataFrame, table: str, cols: list[str], parent: DataFrame,
                    parent_cols: list[str]) -> DataFrame:
    """Non-NULL foreign-key values with no parent row: ``missing_parent`` with the row count.

    The child is counted per key value first, so a hot value reaches the
    anti join once.
    """
    counts = child.filter(_not_null(cols)).groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count"))
    parents = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, cols)]).distinct()
    return (counts.join(parents, cols, "left_anti")
            .select(F.lit(table).alias("table_name"), F.lit("|".join(cols)).alias("column_name"),
                    _key_text(cols).alias("key_value"), F.lit("missing_parent").alias("reason"), "row_count"))


def enforce_keys(df: DataFrame, pk: list[str] | None = None,
                 fks: list[tuple[list[str], DataFrame, list[str]]] = (),
                 max_len: dict[str, int] | None = None,
                 order: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(ok, rejects)`` by declared primary key, foreign keys and text lengths.

    Like a row-by-row insert into a constrained table, the first row of a
    primary key (in ``order``) that breaks no other rule is accepted and later
    ones are rejected; a NULL key is not checked. Each reject carries ``reason`` and the row as JSON.

    Rows are numbered and stored once. What follows decides on numbers and keys
    alone; texts are only read again, by tasks that leave out the numbers of the
    rejects. Keys held by a large share of the rows are spread over all tasks.
    """
    cols = df.columns
    rows = checkpointed(df.withColumn("_row", F.monotonically_increasing_id()))
    too_long = [F.when(F.length(c) > n, F.lit(f"too_long:{c}")) for c, n in (max_len or {}).items()]
    needed = list(dict.fromkeys([*(pk or []), *(order or []), *[c for fk, _, _ in fks for c in fk]]))
    keys = rows.select("_row", *needed, F.xxhash64(*cols).alias("_content"),
                       F.coalesce(*too_long, F.lit(None).cast("string")).alias("reason"))
    for fk, parent, parent_cols in fks:
        parents = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, fk)])
        orphans = (keys.filter(_not_null(fk)).groupBy(*fk).agg(F.count(F.lit(1)).alias("_n"))
                   .join(parents, fk, "left_anti").withColumn("_orphan", F.lit(f"missing_parent:{'|'.join(fk)}")))
        keys = (join_by_frequency(keys, orphans, fk, "_n")
                .withColumn("reason", F.coalesce("reason", "_orphan")).drop("_orphan"))
    if pk:
        place = F.struct(*[F.col(c) for c in (order or pk)], "_content", "_row")
        repeated = (keys.filter(_not_null(pk) & F.col("reason").isNull()).groupBy(*pk)
                    .agg(F.min(place).alias("_first"), F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
                    .select(*pk, F.col("_first._row").alias("_winner"), "_n"))
        later = F.when(F.col("_winner") != F.col("_row"), F.lit("duplicate_key"))
        keys = join_by_frequency(keys, repeated, pk, "_n").withColumn("reason", F.coalesce("reason", later))
    bad = broadcast_if_small(keys.filter(F.col("reason").isNotNull()).select("_row", "reason"))
    ok = rows.join(bad, "_row", "left_anti").select(*cols)
    rejects = rows.join(bad, "_row").select("reason", F.to_json(F.struct(*[F.col(c) for c in cols])).alias("row"))
    return ok, rejects


# Declared keys of the warehouse: table -> key columns, and child -> (columns, parent, parent columns).
PRIMARY_KEYS = {
    "article": ["_id"], "section": ["section_id"], "highlights": ["highlight_id"], "author": ["authorid"],
    "keyword": ["keyword_id"], "fact_article": ["article_id"], "article_author": ["articleid", "authorid"],
    "article_keyword": ["article_id", "keyword_id"],
}
FOREIGN_KEYS = [
    ("fact_article", ["article_id"], "article", ["_id"]),
    ("fact_article", ["section_id"], "section", ["section_id"]),
    ("fact_article", ["highlight_id"], "highlights", ["highlight_id"]),
    ("article_author", ["articleid"], "article", ["_id"]),
    ("article_author", ["authorid"], "author", ["authorid"]),
    ("article_keyword", ["article_id"], "article", ["_id"]),
    ("article_keyword", ["keyword_id"], "keyword", ["keyword_id"]),
]


def split_by_keys(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table's rows that keep its declared keys as ``<table>_ok``, and all others as ``<table>_rejects``."""
    def split(t: str) -> tuple[DataFrame, DataFrame]:
        fks = [(cols, tables[parent].select(*pcols), pcols) for c, cols, parent, pcols in FOREIGN_KEYS if c == t]
        return enforce_keys(tables[t], PRIMARY_KEYS[t], fks)

    with ThreadPoolExecutor(max_workers=len(PRIMARY_KEYS)) as pool:
        parts = dict(zip(PRIMARY_KEYS, pool.map(split, PRIMARY_KEYS)))
    return {f"{t}_{kind}": df for t, pair in parts.items() for kind, df in zip(("ok", "rejects"), pair)}


def check_warehouse_keys(tables: dict[str, DataFrame], prefix: str = "wh_") -> DataFrame:
    """Every duplicate primary-key value and every orphan foreign-key value across the warehouse."""
    parts = [duplicate_keys(tables[t], prefix + t, cols) for t, cols in PRIMARY_KEYS.items()]
    parts += [missing_parents(tables[c], prefix + c, cols, tables[p], pcols) for c, cols, p, pcols in FOREIGN_KEYS]
    return reduce(lambda a, b: a.unionByName(b), parts)
