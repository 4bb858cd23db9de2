"""The JSON landing folder: reading its lines, validating them, typed rows.

A landing folder is what the streaming JSON sink writes: ``part-*.json``
files (``part-*.json.gz`` if compressed) plus a ``_spark_metadata`` commit log. Reading the folder path (not a
glob) lets Spark's file index list only files of committed micro-batches, so
files of a failed batch are never read. ``include_uncommitted`` switches to a
``part-*.json`` glob, which ignores the log.

Lines are read as text and validated line by line (see
``waybill.functions.landing_json``) rather than with the JSON data source,
because the JSON reader silently accepts glued objects and coerces types.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions import landing_json as lj
from waybill.functions.once import with_columns_once
from waybill.schemas import LANDING_COLUMNS

DATA_FILE_PATTERN = r"^part-.*\.json$"
# The files themselves may be compressed; their lines are listed under the name without the ending.
STORED_FILE_GLOB = "/part-*.json{,.gz}"
LINE_COLUMNS = ["part_file", "line_no", "line"]


def read_landing_text(spark: SparkSession, folder, include_uncommitted: bool = False) -> DataFrame:
    """Every line of the folder's data files with its position: (part_file, _wb_block, _wb_row, line).

    ``folder`` may be one landing folder or a list of them (a landing area
    written by several streams, each with its own commit log). The position
    columns let ``with_line_numbers`` number any subset of the lines later.
    """
    folders = [f for f in ([folder] if isinstance(folder, str) else folder) if _has_files(spark, f, include_uncommitted)]
    paths = [f.rstrip("/") + STORED_FILE_GLOB if include_uncommitted else f for f in folders]
    out = spark.createDataFrame([], "part_file string, _wb_block long, _wb_row long, line string")
    for path in paths:
        out = out.unionByName(position_lines(spark.read.option("lineSep", "\n").text(path)))
    return out


def position_lines(text: DataFrame) -> DataFrame:
    """Lines of a text scan (``value`` plus the hidden ``_metadata``) with file, split and row id.

    Rows of one file split arrive in file order within one task, so the
    increasing row id orders the lines of each split.
    """
    return text.select(
        F.regexp_replace("_metadata.file_name", r"\.gz$", "").alias("part_file"),
        F.col("_metadata.file_block_start").alias("_wb_block"),
        F.monotonically_increasing_id().alias("_wb_row"),
        F.col("value").alias("line"),
    ).filter(F.col("part_file").rlike(DATA_FILE_PATTERN))


def with_line_numbers(rows: DataFrame, positioned: DataFrame) -> DataFrame:
    """Add the 1-based ``line_no`` to ``rows``, a subset of the ``positioned`` lines.

    Line numbers are exact even when a large file is split across tasks:
    the lines of every split are counted in a small aggregate over
    ``positioned`` (one row per split), and a split's first line number is
    the sum over the file's earlier splits. Only ``rows`` is joined to it, so
    numbering the few rejected lines of a load costs one count of the splits.
    """
    splits = positioned.groupBy("part_file", "_wb_block").agg(
        F.min("_wb_row").alias("_wb_first"), F.count(F.lit(1)).alias("_wb_n")
    )
    earlier = Window.partitionBy("part_file").orderBy("_wb_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn("_wb_before", F.coalesce(F.sum("_wb_n").over(earlier), F.lit(0)))
    numbered = rows.join(splits, ["part_file", "_wb_block"])
    line_no = (F.col("_wb_row") - F.col("_wb_first") + F.col("_wb_before") + 1).cast("int")
    return numbered.withColumn("line_no", line_no).drop("_wb_first", "_wb_n", "_wb_before", "_wb_block", "_wb_row")


def read_landing_lines(spark: SparkSession, folder, include_uncommitted: bool = False) -> DataFrame:
    """Every line of the folder's data files: (part_file, line_no, line)."""
    positioned = read_landing_text(spark, folder, include_uncommitted)
    return with_line_numbers(positioned, positioned).select(*LINE_COLUMNS)


def committed_data_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of committed data files, given a folder listing and its lines.

    ``files`` is a listing (part_file, batch_id, ...) where batch_id is the
    micro-batch that committed the file in the sink log, NULL if absent;
    ``lines`` holds (part_file, line_no, line). The listing has one row per
    file, so the semi join is cheap next to the lines.
    """
    committed = files.filter(
        F.col("batch_id").isNotNull() & F.col("part_file").rlike(DATA_FILE_PATTERN)
    ).select("part_file")
    return lines.join(committed, "part_file", "left_semi").select(*LINE_COLUMNS)


def validate_lines(lines: DataFrame, keep_blank: bool = False) -> DataFrame:
    """Validate every non-blank line: adds parsed_ok, the eight typed fields, accepted, reason.

    Blank lines (empty or white space only) count nowhere and are dropped,
    unless ``keep_blank``: then they stay with ``blank`` true and NULL
    verdicts. ``parsed_ok`` means one JSON object whose present fields have
    their landing types; ``accepted`` additionally needs the required fields.
    The session is set to accept repeated fields in JSON objects.
    """
    # A field given twice is no reason to reject a line; the last one counts.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    blank = lj.is_blank(F.col("line"))
    staged = lines.withColumn("blank", blank) if keep_blank else lines.filter(~blank)
    line = F.when(~F.col("blank"), F.col("line")) if keep_blank else F.col("line")
    for stage in lj.landing_line_columns(line):
        staged = with_columns_once(staged, stage)
    staged = staged.withColumn("parsed_ok", lj.parsed_ok())
    staged = staged.withColumns(
        {name: F.when(F.col("parsed_ok"), expr) for name, expr in lj.landing_fields().items()}
    )
    staged = staged.withColumn("reason", lj.rejection_reason(F.col("parsed_ok")))
    staged = staged.withColumn("accepted", F.col("reason").isNull())
    if keep_blank:
        staged = staged.withColumns(
            {c: F.when(~F.col("blank"), F.col(c)) for c in ["parsed_ok", "reason", "accepted"]}
        )
    return staged.drop(*lj.helper_columns())


def with_rejected_text(validated: DataFrame) -> DataFrame:
    """``validated`` with the text of rejected lines only: all that counts of an accepted one is in its fields."""
    return validated.withColumn("line", F.when(~F.col("accepted"), F.col("line")))


def landing_rows(validated: DataFrame) -> DataFrame:
    """Typed landing rows of lines that parse (required fields may still be missing)."""
    return validated.filter("parsed_ok").select(*LANDING_COLUMNS)


def accepted_rows(validated: DataFrame) -> DataFrame:
    """Typed landing rows of accepted lines."""
    return validated.filter("accepted").select(*LANDING_COLUMNS)


def scan_landing(spark: SparkSession, folder, include_uncommitted: bool = False) -> DataFrame:
    """Landing rows of the folder's committed files, with the fixed landing schema.

    Empty files and blank lines give no rows; lines that are not one JSON
    object of the landing types are left out; missing fields are NULL.
    A folder with no committed file gives zero rows.
    """
    return landing_rows(validate_lines(read_landing_text(spark, folder, include_uncommitted)))


def _has_files(spark: SparkSession, folder: str, include_uncommitted: bool) -> bool:
    """False when the folder is missing, or the uncommitted glob matches nothing."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path
    path = hadoop_path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return False
    if include_uncommitted:
        found = fs.globStatus(hadoop_path(folder.rstrip("/") + STORED_FILE_GLOB))
        return found is not None and len(found) > 0
    return True
