"""Gap-free surrogate key generation and primary/foreign key validation, in one shuffle each."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    broadcast,
    col,
    count,
    expr,
    get,
    isnull,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from ordermart.operators.joins import union_all
from ordermart.operators.sizing import (
    can_broadcast_keys,
    broadcast_keys_if_small,
    get_shuffle_partitions,
)
from ordermart.sources.storage import materialize

# Keys are grouped into blocks of 64 consecutive values, one per bit of a bigint.
_BLOCK_BITS = 6
_MIN_TASKS = 1024
_SLICES_PER_TASK = 8
_SECTIONS = 32
# A bitmap of this many keys takes 32 MB.
_BROADCAST_KEYS = 2**28
# This many id blocks, each with its bitmap and first surrogate key, also take 32 MB.
_BROADCAST_BLOCKS = 1_400_000


def with_surrogate_key(
    df: DataFrame,
    key_col: str,
    business_key: Sequence[str],
    first: int = 1,
    load_id: Column | None = None,
    load_ids: Sequence[str] = (),
) -> DataFrame:
    """Prepend a gap-free surrogate key column starting at `first`.

    The business key must be unique and consist of integer columns. Rows are numbered in hash order
    of that key, which gives balanced slices without sampling or materializing the input. Each slice
    is numbered independently and offset by the row count of the preceding slices.
    The keys are deterministic: a retried task, or the same load on another cluster, produces the
    same values. Adjacent ids stay together, which keeps the files small.

    If `load_id` assigns each row to one of `load_ids`, the loads are numbered in that order.
    """
    num_tasks = max(_MIN_TASKS, get_shuffle_partitions(df.sparkSession))
    slice_bits = (num_tasks * _SLICES_PER_TASK - 1).bit_length()
    block_ids = ", ".join(
        f"shiftright({column}, {_BLOCK_BITS})" for column in business_key
    )
    block_hash = f"shiftrightunsigned(xxhash64({block_ids}), 1)"
    slice_id = expr(f"shiftright({block_hash}, {63 - slice_bits})")
    num_slices = 2**slice_bits
    if load_ids:
        slice_id += (array_position(lit(list(load_ids)), load_id) - 1) * num_slices
        num_slices *= len(load_ids)

    sliced = df.withColumn("_slice", slice_id).repartition("_slice")
    # This always-true condition makes the count depend on every column, so it reuses the shuffle
    # for row numbering. A plain count would be column-pruned and recompute the input.
    whole_row = when(expr("_slice >= 0"), struct(*df.columns))
    slice_sizes = sliced.groupBy("_slice").agg(count(whole_row).alias("size"))
    slice_window = (
        f"PARTITION BY _slice ORDER BY {block_hash}, {', '.join(business_key)}"
    )
    return (
        sliced.selectExpr("*", f"row_number() OVER ({slice_window}) AS _number")
        .join(_slice_offsets(slice_sizes, num_slices), "_slice", "left")
        .selectExpr(f"{first} + _before + _number - 1 AS {key_col}", *df.columns)
    )


def next_key(df: DataFrame, key: str, first: int) -> int:
    """Return the maximum key plus one, or `first` if there are no keys."""
    max_key = df.agg(F.max(key)).first()[0]
    return first if max_key is None else max_key + 1


def with_member_key(
    df: DataFrame, dimension: DataFrame, key: str, business_key: Sequence[str]
) -> DataFrame:
    """Left-join the surrogate key from the materialized `dimension` table on the business key.

    `with_surrogate_key` numbers the ids in a block consecutively, so all of a block's keys can be
    derived from its first key and a bitmap of its ids. A dimension too large to broadcast directly
    is broadcast in this compressed form, provided there are few enough blocks and they reproduce
    every stored key. Otherwise this falls back to a shuffle join.
    """
    key_mapping = dimension.select(key, *business_key)
    has_single_bigint_key = [dtype for _, dtype in key_mapping.dtypes[1:]] == ["bigint"]
    if has_single_bigint_key and not can_broadcast_keys(key_mapping):
        blocks = _key_blocks(
            key_mapping.dropna(subset=list(business_key)), key, *business_key
        )
        if blocks is not None:
            return _with_block_key(df, blocks, key, *business_key)
    return df.join(broadcast_keys_if_small(key_mapping), list(business_key), "left")


def with_listed_flag(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Add `is_listed`, true if the row's surrogate key exists in the materialized `lookup_df`.

    Surrogate keys are dense, so the lookup keys are packed into bitmap pages with one bit per key.
    The pages are broadcast up to a size limit, which avoids shuffling `df` and preserves its order.
    """
    max_offset = 2**_BLOCK_BITS - 1
    page = expr(f"shiftright({key}, {2 * _BLOCK_BITS})")
    block = f"int(shiftright({key}, {_BLOCK_BITS}) & {max_offset})"
    bit_mask = f"shiftleft(1L, int({key} & {max_offset}))"
    bitmap = f"transform(sequence(0, {max_offset}), n -> coalesce(try_element_at(blocks, n), 0L))"
    pages = (
        lookup_df.dropna(subset=key)
        .groupBy(page.alias("_page"), expr(f"{block} AS block"))
        .agg(expr(f"bit_or({bit_mask}) AS bits"))
        .groupBy("_page")
        .agg(expr("map_from_entries(collect_list(struct(block, bits))) AS blocks"))
        .selectExpr("_page", f"{bitmap} AS _bitmap")
    )
    if next_key(lookup_df, key, first=0) <= _BROADCAST_KEYS:
        pages = broadcast(pages)
    return df.join(pages, page == col("_page"), "left").selectExpr(
        *df.columns, f"coalesce(_bitmap[{block}] & {bit_mask}, 0) <> 0 AS is_listed"
    )


def filter_unlisted(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose surrogate key is not in the materialized `lookup_df`."""
    return (
        with_listed_flag(df, lookup_df, key).filter("NOT is_listed").drop("is_listed")
    )


def pre_deduplicate(df: DataFrame, key: str, tag_col: str) -> DataFrame:
    """Drop `tag_col` and most resulting duplicates from a materialized DataFrame.

    At least one copy of each row is kept. `distinct` shuffles duplicates from different files in
    full; this shuffles only the key and a row hash, to select one tag per distinct row. The selected
    tags are packed into a broadcastable bitmap, and rows with other tags are dropped. Tags must be
    integers; the fewer rows share a tag, the fewer duplicates remain.
    """
    columns = [name for name in df.columns if name != tag_col]
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = xxhash64(*columns, *map(isnull, columns))
    tagged = df.selectExpr(
        *columns, f"pmod(coalesce({tag_col}, 0), {_BROADCAST_KEYS - 1}) AS _tag"
    )
    selected_tags = (
        tagged.groupBy(key, row_hash).agg(F.min("_tag").alias("_tag")).select("_tag")
    )
    return (
        with_listed_flag(tagged, materialize(selected_tags), "_tag")
        .filter("is_listed")
        .select(*columns)
    )


def key_report(
    primary_keys: Mapping[str, DataFrame], foreign_keys: DataFrame | None = None
) -> DataFrame:
    """Report primary key and referential integrity metrics, with one row per `table_name`.

    `primary_keys` maps each table to its key column. `foreign_keys` has one column per referenced
    table, named after that table. `bad_keys` counts null and duplicate primary keys; `orphan_keys`
    counts foreign key values with no matching row. Each block of keys is reduced to two bitmaps
    before the shuffle, so dense keys and hot keys are cheap.
    """
    table_names = list(primary_keys)
    spark = primary_keys[table_names[0]].sparkSession
    # Add a placeholder row per table so that empty tables still appear in the report.
    key_dfs = [
        spark.range(len(table_names), numPartitions=1).selectExpr("int(id) AS table_no")
    ]
    for table_no, keys in enumerate(primary_keys.values()):
        primary_key_exprs = (
            f"{table_no} AS table_no",
            "bigint(key) AS key",
            "true AS is_own",
        )
        key_dfs.append(keys.toDF("key").selectExpr(*primary_key_exprs))
    if foreign_keys is not None:
        stack_args = ", ".join(
            f"{table_names.index(name)}, bigint({name})"
            for name in foreign_keys.columns
        )
        stack_expr = (
            f"stack({len(foreign_keys.columns)}, {stack_args}) AS (table_no, key)"
        )
        key_dfs.append(foreign_keys.selectExpr(stack_expr, "false AS is_own"))

    bit_mask = f"shiftleft(1L, int(key & {2**_BLOCK_BITS - 1}))"
    blocks = (
        union_all(key_dfs)
        .groupBy("table_no", expr(f"shiftright(key, {_BLOCK_BITS}) AS block"))
        .agg(
            expr("count_if(is_own) AS holders"),
            expr("count_if(NOT is_own) AS pointers"),
            expr("min(if(is_own, key, NULL)) AS min_key"),
            expr("max(if(is_own, key, NULL)) AS max_key"),
            expr(f"coalesce(bit_or(if(is_own, {bit_mask}, 0)), 0) AS held"),
            expr(f"coalesce(bit_or(if(is_own, 0, {bit_mask})), 0) AS used"),
        )
    )
    return blocks.groupBy(get(lit(table_names), "table_no").alias("table_name")).agg(
        expr("sum(holders) AS row_count"),
        expr("min(min_key) AS min_key"),
        expr("max(max_key) AS max_key"),
        expr("sum(holders - bit_count(held)) AS bad_keys"),
        expr("sum(bit_count(used & held)) AS used_members"),
        expr("sum(if(block IS NULL, 0, pointers)) AS linked_rows"),
        expr("sum(if(block IS NULL, pointers, 0)) AS unlinked_rows"),
        expr("sum(bit_count(used & ~held)) AS orphan_keys"),
    )


def _key_blocks(key_mapping: DataFrame, key: str, id_col: str) -> DataFrame | None:
    """Encode each id block as a bitmap and first key, or return None if too large or lossy."""
    block = shiftright(id_col, _BLOCK_BITS)
    if key_mapping.agg(approx_count_distinct(block)).first()[0] > _BROADCAST_BLOCKS:
        return None
    blocks = key_mapping.groupBy(block.alias("_block")).agg(
        expr(f"bit_or(shiftleft(1L, int({id_col} & {2**_BLOCK_BITS - 1}))) AS _ids"),
        F.min(key).alias("_first"),
    )
    reconstructed = _with_block_key(key_mapping, blocks, "_restated", id_col)
    return None if reconstructed.filter(f"NOT {key} <=> _restated").count() else blocks


def _with_block_key(
    df: DataFrame, blocks: DataFrame, key: str, id_col: str
) -> DataFrame:
    # The shift discards the bits of higher ids and moves this row's bit into the sign bit.
    shifted_bitmap = f"shiftleft(_ids, int(~{id_col} & {2**_BLOCK_BITS - 1}))"
    in_block = shiftright(id_col, _BLOCK_BITS) == col("_block")
    return df.join(broadcast(blocks), in_block, "left").selectExpr(
        *df.columns,
        f"if({shifted_bitmap} < 0, _first + bit_count({shifted_bitmap}) - 1, NULL) AS {key}",
    )


def _slice_offsets(slice_sizes: DataFrame, num_slices: int) -> DataFrame:
    """Return each slice's offset: the total row count of all preceding slices.

    The running total is partitioned into sections of slices. Each section is seeded with an extra
    row, slice -1, that holds the total of the preceding sections.
    """
    slice_section = f"_slice * {_SECTIONS} div {num_slices}"
    running_total = "sum(size) OVER (PARTITION BY section ORDER BY _slice)"
    return (
        slice_sizes.selectExpr(
            "*", f"explode(sequence({slice_section}, {_SECTIONS - 1})) AS section"
        )
        .groupBy(
            "section", expr(f"if(section = {slice_section}, _slice, -1) AS _slice")
        )
        .agg(expr("sum(size) AS size"))
        .selectExpr("_slice", f"{running_total} - size AS _before")
        .filter("_slice >= 0")
    )
