"""Find CSV record boundaries in parallel, even when quoted fields contain line breaks.

Whether a line starts inside quotes depends on all preceding lines, so this is a prefix scan. Each file split is
divided into sections with a bounded line count, and each section is scanned for both initial states: inside and
outside quotes. The final states, one row per section, are then chained on the driver to resolve each section's
actual initial state and record offset.

LF, CRLF and CR line endings may be mixed. A quote opens a quoted field only at the start of the field.
"""

import math
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from matinee.operators.skew import lookup_join
from matinee.session import get_parallelism
from matinee.sources.filesystem import glob_paths, get_size_bytes
from matinee.sources.scratch import materialize
from matinee.validation import DataCheckError

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_CLOSED_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+'
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_CLOSED_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'
_AFTER_LONE_CR_PATTERN = r"(?<=\r)(?!\n)"
_BLANK_LINE_PATTERN = r"\A[\x00-\x20]*+\z"

# Each task sorts the lines it scans, which takes many times their on-disk size in memory.
_SECTION_LINES = 2**15
_BYTES_PER_TASK = 8 * 2**20

_SECTION_FIELDS = {"file": pa.string(), "split": pa.int64(), "section": pa.int64()}
_SECTION_KEYS = list(_SECTION_FIELDS)
_SECTION_START_SCHEMA = pa.schema(
    _SECTION_FIELDS
    | {"inside": pa.bool_(), "in_file": pa.int64(), "in_others": pa.int64()}
)


def has_multiline_records(spark: SparkSession, path: str) -> bool:
    """Return whether any quoted field extends past the line on which it starts."""
    return (
        spark.read.text(path)
        .filter(_has_unclosed_quote(F.col("value")))
        .limit(1)
        .count()
        > 0
    )


def records(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file, is_header, position, text`` per record, stripping its line ending and skipping blank lines.

    ``position`` numbers the data records from 1 across all files, ordered by file name.
    A file that ends inside a quoted field is an error, because the unclosed field consumes all later records.
    """
    lines_df = materialize(
        _add_quote_states(_read_lines(spark, path), _get_scan_task_count(spark, path)),
        "csv-lines",
    )
    section_starts = _resolve_section_starts(
        lines_df.filter("is_last").drop("text").collect()
    )
    path_words = (
        max((len(name.as_buffer()) for name in section_starts["file"]), default=0) // 8
    )
    lines_df = lookup_join(
        lines_df,
        spark.createDataFrame(section_starts),
        _SECTION_KEYS,
        ["line"],
        len(section_starts),
        6 + path_words,
    )

    state = F.when(F.col("inside"), F.col("from_inside")).otherwise(
        F.col("from_outside")
    )
    record_num = F.col("in_file") + state.records
    is_multiline = state.continues | state.goes_on
    lines_df = lines_df.withColumns(
        {"is_header": record_num == 1, "position": F.col("in_others") + record_num - 1}
    )
    record_keys = ["file", "is_header", "position"]
    single_line_df = lines_df.filter(~is_multiline & ~F.col("is_blank")).select(
        *record_keys, "text"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "line", "text")))[
        "text"
    ]
    multiline_df = (
        lines_df.filter(is_multiline)
        .groupBy(record_keys)
        .agg(F.array_join(sorted_lines, ""))
    )
    return single_line_df.union(multiline_df).withColumn(
        "text", F.rtrim("text", F.lit("\r\n"))
    )


def _has_unclosed_quote(line: Column) -> Column:
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def _get_scan_task_count(spark: SparkSession, path: str) -> int:
    size_bytes = sum(
        get_size_bytes(spark, matched_path) for matched_path in glob_paths(spark, path)
    )
    return max(get_parallelism(spark), math.ceil(size_bytes / _BYTES_PER_TASK))


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their endings as ``file, split, section, line, text``; ``line`` increases within a split."""
    text = F.concat("value", F.lit("\n"))
    has_lone_cr = F.instr(text, "\r") != F.instr(text, "\r\n")
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.explode(
            F.when(has_lone_cr, F.split(text, _AFTER_LONE_CR_PATTERN)).otherwise(
                F.array(text)
            )
        ).alias("text"),
    )
    lines_df = lines_df.withColumn("line", F.monotonically_increasing_id())
    return lines_df.withColumn("section", F.expr(f"line DIV {_SECTION_LINES}"))


def _add_quote_states(lines_df: DataFrame, tasks: int) -> DataFrame:
    """Add each line's state for a section starting outside (``from_outside``) or inside (``from_inside``) quotes.

    Each state holds whether the line continues a record (``continues``), whether the record extends to the
    next line (``goes_on``), and the running count of records started in the section (``records``).
    """
    text = F.col("text")
    line_flags = {
        "opens": _has_unclosed_quote(text),
        "stays_open": ~text.contains('"')
        | _has_unclosed_quote(F.concat(F.lit('"'), text)),
        "is_blank": text.rlike(_BLANK_LINE_PATTERN),
    }
    window = Window.partitionBy(_SECTION_KEYS).orderBy("line")
    running_window, preceding_window = (
        window.rowsBetween(Window.unboundedPreceding, end)
        for end in (Window.currentRow, -1)
    )
    # A line preserves the quote state, toggles it, or resets it to a fixed value. Only toggles since the last reset count.
    toggle_count = F.count_if("opens").over(preceding_window)
    toggles_before_reset = F.max(
        F.when(F.col("opens") == F.col("stays_open"), F.col("flips"))
    ).over(preceding_window)

    def build_state(from_inside: bool) -> Column:
        is_continuation = (
            F.col("flips") - F.coalesce("forgotten_flips", F.lit(-int(from_inside)))
        ) % 2 == 1
        return F.struct(
            is_continuation.alias("continues"),
            F.when(is_continuation, F.col("stays_open"))
            .otherwise(F.col("opens"))
            .alias("goes_on"),
            F.count_if(~is_continuation & ~F.col("is_blank"))
            .over(running_window)
            .alias("records"),
        )

    return (
        lines_df.withColumns(line_flags)
        .repartition(tasks, *_SECTION_KEYS)
        .withColumns(
            {"flips": toggle_count, "is_last": F.lead("line").over(window).isNull()}
        )
        .withColumn("forgotten_flips", toggles_before_reset)
        .withColumns(
            {"from_outside": build_state(False), "from_inside": build_state(True)}
        )
        .drop("opens", "stays_open", "flips", "forgotten_flips")
    )


def _resolve_section_starts(last_lines: list[Row]) -> pa.Table:
    """Resolve each section's initial quote state and its record offsets within its file and from earlier files."""
    section_starts, prior_file_records = [], 0
    for file, sections in groupby(
        sorted(last_lines, key=attrgetter(*_SECTION_KEYS)), attrgetter("file")
    ):
        in_quotes, file_records = False, 0
        for row in sections:
            section_starts.append(
                dict(
                    zip(
                        _SECTION_START_SCHEMA.names,
                        (
                            file,
                            row.split,
                            row.section,
                            in_quotes,
                            file_records,
                            prior_file_records,
                        ),
                    )
                )
            )
            end_state = row.from_inside if in_quotes else row.from_outside
            in_quotes = end_state.goes_on
            file_records = file_records + end_state.records
        if in_quotes:
            raise DataCheckError(
                f"{file} ends inside a quoted field of record {file_records - 1}"
            )
        prior_file_records += max(file_records - 1, 0)
    return pa.Table.from_pylist(section_starts, _SECTION_START_SCHEMA)
