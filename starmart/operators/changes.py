"""Change detection between versions of a table. Comparisons are exact and null-safe."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.names import DELETED, ID, LOAD_NO, quoted
from starmart.operators.cleaning import fill_missing_values, fill_missing_sql
from starmart.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    union_tables,
    add_missing_columns,
)
from starmart.operators.skew import SALT, HotKeys
from starmart.runtime.workspace import materialize
from starmart.sources.dumps import DUMP_COLUMNS, following_load, load_numbers

# By default, JSON would drop the microseconds of a timestamp.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def find_singleton_rows(new: DataFrame, old: DataFrame | None) -> DataFrame:
    """Return the rows that occur exactly once across both tables, tagged with their ``Side``.

    An insert yields its ``new`` row, a delete its ``old`` row and an update both. Rows duplicated
    within one side are excluded. If ``old`` is None, every row is returned as new.
    """
    tagged_new = new.withColumn("Side", F.lit("new"))
    if old is None:
        return tagged_new
    combined = union_tables([tagged_new, old.withColumn("Side", F.lit("old"))])
    columns = [quoted(name) for name in combined.columns if name != "Side"]
    return (
        combined.groupBy(columns)
        .agg(F.expr("count(*) AS _copies"), F.expr("max(Side = 'new') AS _is_new"))
        .filter("_copies = 1")
        .selectExpr(*columns, "if(_is_new, 'new', 'old') AS Side")
    )


def changed_keys(new: DataFrame, old: DataFrame, key: str) -> DataFrame:
    """Return the keys inserted, updated or deleted between two versions of a table.

    Only keys and SHA-256 digests are shuffled. The key must be unique and non-null on each side.
    """
    row_json = F.to_json(F.struct(*map(quoted, new.columns)), _LOSSLESS_JSON_OPTIONS)
    digests = [
        df.select(quoted(key), F.unhex(F.sha2(row_json, 256))) for df in (new, old)
    ]
    joined = (
        digests[0].toDF(key, "_new").join(digests[1].toDF(key, "_old"), key, "full")
    )
    return joined.filter("_new IS DISTINCT FROM _old").select(quoted(key))


def find_changed_rows(new: DataFrame, old: DataFrame, key: str) -> DataFrame:
    """Return the rows for ``changed_keys``, with ``Change`` set to ``added`` or ``removed``.

    An update yields one removed and one added row. Columns missing from ``old`` count as null.
    """
    old = add_missing_columns(old, new.schema)
    keys = materialize(changed_keys(new, old, key), "changed-keys")
    keys = broadcast_if_small(keys, keys.count())
    return union_tables(
        df.join(keys, key, "left_semi").select(
            *map(quoted, new.columns), change.alias("Change")
        )
        for df, change in ((new, F.lit("added")), (old, F.lit("removed")))
    )


def compute_upserts_and_deletes(
    source: DataFrame, target: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the minimal upserts and deletes needed to make ``target`` match ``source``."""
    row_sql = f"struct({', '.join(map(quoted, source.columns))})"
    quoted_keys = [quoted(name) for name in key_cols]
    return (
        source.selectExpr(*quoted_keys, f"{row_sql} AS _new")
        .join(
            target.selectExpr(*quoted_keys, f"{row_sql} AS _old"),
            list(key_cols),
            "full",
        )
        .filter("_new IS DISTINCT FROM _old")
        .selectExpr("coalesce(_new, _old) AS _row", f"_new IS NULL AS {DELETED}")
        .select("_row.*", DELETED)
    )


def find_unprocessed_rows(
    dump: DataFrame, master: DataFrame, rejects: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return the dump rows that have no identical row in the master or the rejects.

    The master stores rows with missing values filled and the rejects store them raw, so each is
    compared in the matching form. Otherwise a row with a null would look new on every load. Rows
    stored before a column was added are treated as null in that column.
    """
    master = fill_missing_values(add_missing_columns(master, dump.schema))
    rejects = add_missing_columns(rejects, dump.schema)
    dump = hot_keys.spread(dump)
    master = hot_keys.replicate(master)
    rejects = hot_keys.replicate(rejects.distinct())
    filled_cols = {
        f"_filled_{position}": name for position, name in enumerate(dump.columns)
    }
    probe = dump.selectExpr(
        "*",
        *(
            f"{fill_missing_sql(dump, c)} AS {alias}"
            for alias, c in filled_cols.items()
        ),
    )
    existing = master.selectExpr(
        *(f"{quoted(name)} AS {alias}" for alias, name in filled_cols.items())
    )
    not_in_master = null_safe_join(
        probe, existing, list(filled_cols), "left_anti"
    ).drop(*filled_cols)
    return null_safe_join(not_in_master, rejects, dump.columns, "left_anti").drop(SALT)


def build_change_log(archive: DataFrame) -> DataFrame:
    """Turn successive full dumps into one ``insert``, ``update`` or ``delete`` per load and Id.

    Each row is compared with the previous and next rows for its Id, which has one row per dump.
    """
    value_cols = [name for name in archive.columns if name not in (ID, *DUMP_COLUMNS)]
    loads = load_numbers(archive)
    id_window = Window.partitionBy(ID).orderBy(LOAD_NO)
    changed_cols = [
        F.when(
            ~F.lag(quoted(name)).over(id_window).eqNullSafe(F.col(quoted(name))), name
        )
        for name in value_cols
    ]
    compared = (
        archive.select(ID, LOAD_NO, *map(quoted, value_cols))
        .distinct()
        .withColumn("_following", following_load(loads))
        .select(
            ID,
            LOAD_NO,
            "_following",
            F.lag("_following")
            .over(id_window)
            .eqNullSafe(F.col(LOAD_NO))
            .alias("_was_there"),
            F.lead(LOAD_NO)
            .over(id_window)
            .eqNullSafe(F.col("_following"))
            .alias("_stays"),
            F.concat_ws(",", *changed_cols).alias("_changed"),
            (F.col(LOAD_NO) == min(loads, default=None)).alias("_is_first"),
        )
    )
    events_sql = f"""stack(2,
        {LOAD_NO},
        CASE WHEN _is_first THEN NULL WHEN NOT _was_there THEN 'insert'
             WHEN _changed != '' THEN 'update' END,
        if(_was_there, _changed, NULL),
        _following, if(_stays, NULL, 'delete'), NULL
    ) AS ({LOAD_NO}, Change, ChangedColumns)"""
    return (
        compared.selectExpr(ID, events_sql)
        .filter("Change IS NOT NULL")
        .select(LOAD_NO, ID, "Change", "ChangedColumns")
    )


def build_scd2_history(archive: DataFrame, tracked_cols: Sequence[str]) -> DataFrame:
    """Return one SCD Type 2 row per Id and run of consecutive dumps with equal ``tracked_cols``.

    A version is valid from ``FromLoadNo`` (inclusive) to ``ToLoadNo`` (exclusive). A version is
    also closed when its Id is missing from a dump.
    """
    columns = [quoted(name) for name in tracked_cols]
    loads = load_numbers(archive)
    id_window = Window.partitionBy(ID).orderBy(LOAD_NO)
    expected = F.lag(F.struct(F.col("_following").alias(LOAD_NO), *columns)).over(
        id_window
    )
    return (
        archive.select(ID, LOAD_NO, *columns)
        .distinct()
        .withColumn("_following", following_load(loads))
        .withColumn("_starts", ~expected.eqNullSafe(F.struct(LOAD_NO, *columns)))
        .withColumn("VersionNo", F.count_if("_starts").over(id_window).cast("int"))
        .groupBy(ID, "VersionNo", *columns)
        .agg(
            F.min(LOAD_NO).alias("FromLoadNo"),
            F.max_by("_following", LOAD_NO).alias("ToLoadNo"),
        )
        .withColumn("IsCurrent", F.isnull("ToLoadNo"))
    )
