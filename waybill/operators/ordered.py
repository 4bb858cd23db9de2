"""Skew-proof scans in order within groups: previous row, running maximum.

``Window.partitionBy(group).orderBy(...)`` sends every row of a group to one
task; when one tracking id or one topic partition holds a third of the log,
that task holds a third of the data. These operators instead range-partition
on the full sort key (group + order), so a hot group is cut into many
balanced tasks, and then stitch the cuts back together:

1. ``repartitionByRange(group + order)`` and sort within partitions
   (one shuffle; Spark samples the key to choose balanced bounds);
2. a vectorised Arrow pass over each sorted partition computes the result
   for every row from the rows before it in the same partition;
3. a tiny edge table, one row per partition (at most
   ``spark.sql.shuffle.partitions`` rows, so it is safe to broadcast), carries
   the state at the end of each partition into the next one.

Both branches read the output of the same Arrow pass, so their plans below
it are identical and Spark runs the range exchange once for both: the edge
table always describes the very partitions the rows were scanned in (range
bounds are sampled, and two separate exchanges could sample different ones).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _partitions(df: DataFrame, num_partitions):
    if num_partitions:
        return int(num_partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _sorted_parts(df, group_cols, order_cols, num_partitions, distinct):
    key = list(group_cols) + list(order_cols)
    parted = df.repartitionByRange(_partitions(df, num_partitions), *[F.col(c) for c in key])
    if distinct:
        # Copies of one record are equal on every column and share the whole
        # key, so they meet in one range partition; dropping them here is a
        # hash aggregate that needs no further shuffle.
        parted = parted.distinct()
    parted = parted.sortWithinPartitions(*key).withColumn("_wb_part", F.spark_partition_id())
    if df.sparkSession.conf.get("spark.sql.exchange.reuse", "true").lower() != "true":
        # The edge table and the rows must see one and the same range
        # partitioning. Without exchange reuse each branch would sample its
        # own bounds, so the partitions are written out once instead.
        parted = parted.checkpoint(eager=True)
    return parted, key


def _row_comparer():
    """A function telling where two lists of Arrow columns hold equal rows; NULL equals NULL.

    It is made here, not defined in the module, so that Spark ships it to the
    executors by value.
    """

    def same_rows(left, right, m):
        import pyarrow as pa
        import pyarrow.compute as pc

        same = pa.array([True] * m)
        for a, b in zip(left, right):
            both_null = pc.and_(pc.is_null(a), pc.is_null(b))
            same = pc.and_(same, pc.or_(pc.fill_null(pc.equal(a, b), False), both_null))
        return same

    return same_rows


def _previous_rows_fn(group_cols, value_cols):
    # Everything the Arrow pass needs is defined inside it, so Spark ships it
    # to the executors by value and they need no import of this package.
    same_rows = _row_comparer()

    def run(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        carry = None
        for batch in batches:
            m = batch.num_rows
            if m == 0:
                continue

            def shifted(name):
                arr = batch.column(name)
                head = carry[name] if carry is not None else pa.nulls(1, arr.type)
                return pa.concat_arrays([head, arr.slice(0, m - 1)])

            same = same_rows(
                [shifted(g) for g in group_cols], [batch.column(g) for g in group_cols], m
            )
            first = pa.array([carry is None] + [False] * (m - 1))
            same = pc.and_(same, pc.invert(first))
            arrays = list(batch.columns)
            names = list(batch.schema.names)
            for v in value_cols:
                arrays.append(pc.if_else(same, shifted(v), pa.nulls(m, batch.column(v).type)))
                names.append("_wb_prev_" + v)
            arrays.append(first)
            names.append("_wb_first")
            carry = {n: batch.column(n).slice(m - 1, 1) for n in set(group_cols) | set(value_cols)}
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return run


def with_previous(
    df: DataFrame,
    group_cols,
    order_cols,
    value_cols,
    prefix: str = "prev_",
    num_partitions: int = None,
    distinct: bool = False,
) -> DataFrame:
    """Add ``prefix + v`` for each value column: its value on the row just before, in the group.

    Rows are ordered by ``order_cols`` within each group of ``group_cols``;
    the first row of a group gets NULLs. With ``distinct``, rows equal on
    group + order columns count once.
    """
    group_cols, order_cols, value_cols = list(group_cols), list(order_cols), list(value_cols)
    needed = list(dict.fromkeys(group_cols + order_cols + value_cols))
    parted, key = _sorted_parts(df.select(*needed), group_cols, order_cols, num_partitions, distinct)

    fields = list(parted.schema.fields)
    by_name = {f.name: f for f in fields}
    out_schema = T.StructType(
        fields
        + [T.StructField("_wb_prev_" + v, by_name[v].dataType, True) for v in value_cols]
        + [T.StructField("_wb_first", T.BooleanType(), False)]
    )
    local = parted.mapInArrow(_previous_rows_fn(group_cols, value_cols), out_schema)

    # Last row of every non-empty partition, then the one before each partition.
    # The edges are read from the Arrow pass's output, so both branches have
    # the same plan below it and share one range exchange: the partitions the
    # edges describe are exactly the partitions the rows were scanned in.
    edge_cols = list(dict.fromkeys(group_cols + value_cols))
    edges = local.groupBy("_wb_part").agg(
        F.max_by(F.struct(*edge_cols), F.struct(*key)).alias("_wb_e")
    )
    before = Window.orderBy("_wb_part")
    edges = edges.select(
        "_wb_part", F.lag("_wb_e").over(before).alias("_wb_pe")
    ).filter(F.col("_wb_pe").isNotNull())

    joined = local.join(F.broadcast(edges), "_wb_part", "left")
    continues = F.col("_wb_first") & F.col("_wb_pe").isNotNull()
    for g in group_cols:
        continues = continues & F.col(g).eqNullSafe(F.col("_wb_pe." + g))
    result = joined
    for v in value_cols:
        result = result.withColumn(
            prefix + v,
            F.when(continues, F.col("_wb_pe." + v)).otherwise(F.col("_wb_prev_" + v)),
        )
    return result.drop("_wb_pe", "_wb_first", "_wb_part", *["_wb_prev_" + v for v in value_cols])


def _running_max_fn(group_cols, value_col):
    same_rows = _row_comparer()

    def run(batches):
        import numpy as np
        import pandas as pd
        import pyarrow as pa
        import pyarrow.compute as pc

        carry = None  # last row's group columns, as length-1 arrays
        carry_max = None  # running max of that group so far
        for batch in batches:
            m = batch.num_rows
            if m == 0:
                continue

            def shifted(name):
                arr = batch.column(name)
                head = carry[name] if carry is not None else pa.nulls(1, arr.type)
                return pa.concat_arrays([head, arr.slice(0, m - 1)])

            same = np.array(
                same_rows(
                    [shifted(g) for g in group_cols], [batch.column(g) for g in group_cols], m
                ).to_numpy(zero_copy_only=False),
                dtype=bool,
            )
            if carry is None:
                same[0] = False
            continues = bool(same[0])
            seg = np.cumsum(~same)
            values = pd.Series(
                pc.cast(batch.column(value_col), pa.int64()).to_numpy(zero_copy_only=False)
            ).astype("Int64")
            before = values.groupby(seg).cummax().groupby(seg).shift(1)
            if continues:
                head = seg == 0
                part = before[head].fillna(carry_max)
                before[head] = part.where(part >= carry_max, carry_max)
            last = seg == seg[-1]
            last_max = int(values[last].max())
            if continues and seg[-1] == 0:
                last_max = max(last_max, carry_max)
            carry = {g: batch.column(g).slice(m - 1, 1) for g in group_cols}
            carry_max = last_max
            out = pa.array(
                before.to_numpy(dtype="int64", na_value=0), mask=before.isna().to_numpy(), type=pa.int64()
            )
            yield pa.RecordBatch.from_arrays(
                list(batch.columns) + [out], names=list(batch.schema.names) + ["_wb_before"]
            )

    return run


def with_running_max_before(
    df: DataFrame,
    group_cols,
    order_cols,
    value_col: str,
    out_col: str,
    num_partitions: int = None,
    distinct: bool = False,
    keep_cols=(),
) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among earlier rows of the group, NULL for none.

    ``value_col`` must be an integer or timestamp column without NULLs; the
    result has the same type. ``keep_cols`` are carried along unchanged.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    needed = list(dict.fromkeys(group_cols + order_cols + [value_col] + list(keep_cols)))
    parted, key = _sorted_parts(df.select(*needed), group_cols, order_cols, num_partitions, distinct)
    value_type = parted.schema[value_col].dataType
    out_schema = T.StructType(list(parted.schema.fields) + [T.StructField("_wb_before", T.LongType(), True)])
    local = parted.mapInArrow(_running_max_fn(group_cols, value_col), out_schema)

    as_long = F.unix_micros(F.col(value_col)) if isinstance(value_type, T.TimestampType) else F.col(value_col).cast("long")
    # Edges come from the Arrow pass's output so that both branches share one
    # range exchange (see with_previous).
    last_group = local.groupBy("_wb_part").agg(
        F.max_by(F.struct(*group_cols), F.struct(*key)).alias("_wb_g")
    ).select("_wb_part", *[F.col("_wb_g." + g).alias(g) for g in group_cols])
    edge_max = (
        local.join(F.broadcast(last_group), ["_wb_part", *group_cols])
        .groupBy("_wb_part", *group_cols)
        .agg(F.max(as_long).alias("_wb_m"))
    )
    through = Window.partitionBy(*group_cols).orderBy("_wb_part").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    ) if group_cols else Window.orderBy("_wb_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    edge_max = edge_max.withColumn("_wb_m", F.max("_wb_m").over(through))
    before = Window.orderBy("_wb_part")
    prev_edge = edge_max.select(
        "_wb_part", F.lag(F.struct(*group_cols, "_wb_m")).over(before).alias("_wb_pe")
    ).filter(F.col("_wb_pe").isNotNull())

    joined = local.join(F.broadcast(prev_edge), "_wb_part", "left")
    continues = F.col("_wb_pe").isNotNull()
    for g in group_cols:
        continues = continues & F.col(g).eqNullSafe(F.col("_wb_pe." + g))
    combined = F.when(continues, F.greatest(F.col("_wb_before"), F.col("_wb_pe._wb_m"))).otherwise(
        F.col("_wb_before")
    )
    if isinstance(value_type, T.TimestampType):
        combined = F.timestamp_micros(combined)
    else:
        combined = combined.cast(value_type)
    return joined.withColumn(out_col, combined).drop("_wb_pe", "_wb_before", "_wb_part")


def _run_numbers_fn(group_cols, value_cols):
    same_rows = _row_comparer()

    def run(batches):
        import numpy as np
        import pyarrow as pa

        last = None  # last row's columns, as length-1 arrays
        run_before, in_head = 0, True
        for batch in batches:
            m = batch.num_rows
            if m == 0:
                continue

            def same(names):
                columns = [batch.column(n) for n in names]
                heads = [last[n] if last is not None else batch.column(n).slice(0, 1) for n in names]
                shifted = [pa.concat_arrays([h, c.slice(0, m - 1)]) for h, c in zip(heads, columns)]
                return same_rows(shifted, columns, m).to_numpy(zero_copy_only=False).astype(bool)

            same_group = same(group_cols)
            changes = np.cumsum(same_group & ~same(value_cols))
            # Changes up to the start of each row's group don't count for it.
            starts = np.maximum.accumulate(np.where(same_group, -1, np.arange(m)))
            number = np.where(starts < 0, changes + run_before, changes - changes[starts])
            head = (starts < 0) & in_head
            last = {n: batch.column(n).slice(m - 1, 1) for n in [*group_cols, *value_cols]}
            run_before, in_head = int(number[-1]), bool(head[-1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(number), pa.array(head)], names=[*batch.schema.names, "_wb_run", "_wb_head"]
            )

    return run


def with_run_number(df: DataFrame, group_cols, order_cols, value_cols, out_col: str, num_partitions: int = None) -> DataFrame:
    """Add ``out_col``: which run of equal ``value_cols`` the row is in, from 1, in the order of its group.

    Runs are numbered within each range partition first. A group that goes on
    in further partitions then adds up the runs of the earlier ones: prefix
    sums over the edge table, which has one row per partition.
    """
    group_cols, order_cols, value_cols = list(group_cols), list(order_cols), list(value_cols)
    needed = list(dict.fromkeys(group_cols + order_cols + value_cols))
    parted, key = _sorted_parts(df.select(*needed), group_cols, order_cols, num_partitions, False)
    out_schema = T.StructType(
        [*parted.schema.fields, T.StructField("_wb_run", T.LongType()), T.StructField("_wb_head", T.BooleanType())]
    )
    local = parted.mapInArrow(_run_numbers_fn(group_cols, value_cols), out_schema)

    # Edges come from the Arrow pass's output so that both branches share one
    # range exchange (see with_previous).
    place, row = F.struct(*key), F.struct(F.struct(*group_cols).alias("g"), F.struct(*value_cols).alias("v"), "_wb_run", "_wb_head")
    edges = local.groupBy("_wb_part").agg(F.min_by(row, place).alias("a"), F.max_by(row, place).alias("z"))
    in_order = Window.orderBy("_wb_part")
    edges = edges.withColumn("before", F.lag("z").over(in_order))
    goes_on = F.coalesce(F.col("before.g").eqNullSafe(F.col("a.g")) & F.col("before").isNotNull(), F.lit(False))
    # A run that is cut by the partition's edge is not a new one.
    step = F.when(goes_on & ~F.col("before.v").eqNullSafe(F.col("a.v")), 1).otherwise(0)
    # Partitions wholly within one group carry its count on; any other starts a new one.
    carries = goes_on & F.col("z._wb_head")
    edges = edges.select("_wb_part", "z", goes_on.alias("goes_on"), step.alias("step"), carries.alias("carries"))
    edges = edges.withColumn("chain", F.sum(F.when(F.col("carries"), 0).otherwise(1)).over(in_order))
    through = Window.partitionBy("chain").orderBy("_wb_part")
    runs = F.col("z._wb_run") + F.when(F.col("carries"), F.col("step")).otherwise(0)
    edges = edges.withColumn("end", F.sum(runs).over(through))
    offsets = edges.select(
        "_wb_part", F.when(F.col("goes_on"), F.lag("end").over(in_order) + F.col("step")).otherwise(0).alias("_wb_offset")
    )
    joined = local.join(F.broadcast(offsets), "_wb_part")
    number = F.col("_wb_run") + F.when(F.col("_wb_head"), F.col("_wb_offset")).otherwise(0) + 1
    return joined.withColumn(out_col, number).drop("_wb_run", "_wb_head", "_wb_part", "_wb_offset")
