"""Read CSV files of any size in parallel while preserving record order.

Deduplication needs that order to find the first occurrence of an id, but Spark does not preserve it.
Its CSV reader also cannot split files with multiline fields. Files are therefore read as text lines,
in task-sized input *splits*, and parsed with these rules:

- A quote opens a quoted field only at the start of a field. Elsewhere, as in `15" screen`, it is literal.
- Inside a quoted field, a doubled quote is an escaped quote, and commas and line breaks are literal.
- Outside a quoted field, LF or CRLF ends the record, and empty lines are skipped.

Each line is evaluated for both starting states: outside and inside a quoted field. Composing these
state transitions in order, first within splits and then across them, gives each line's actual quote state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    lag,
    last,
    lead,
    least,
    lit,
    lpad,
    nullif,
    regexp_extract,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.text import null_if_missing
from tallyhouse.operators.windows import ordered_groups
from tallyhouse.scratch import materialize

# Broadcast up to this many split summaries (about 150 MB as a hash table). Above that, use a shuffle join.
MAX_BROADCAST_PIECES = 1_000_000

SPLIT_KEYS = ["_file", "_block"]
_TOO_MANY_FIELDS = "A record has too many fields:"

_OPEN_QUOTE_PATTERN = '"(?:[^"]++|"")*+'
_FIELD_PATTERN = f'(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+'
_ENDS_IN_QUOTES_PATTERN = rf"^(?:{_FIELD_PATTERN},)*+{_OPEN_QUOTE_PATTERN}\z"

# A line or split either forces the quote state to a fixed value, or preserves or flips the previous state.
_FORCED_STATE_SQL = "IF(_from_outside = _from_inside, _from_outside, NULL)"
_FLIPS_STATE_SQL = "_from_outside AND NOT _from_inside"


def read_ordered_csv(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read `line_no` and `columns`, converting missing-value tokens to null. See `read_records`."""
    records = read_records(spark, path, columns)
    return records.select(
        "line_no", *(null_if_missing(column).alias(column) for column in columns)
    )


def read_records(
    spark: SparkSession,
    path: str,
    header: Sequence[str],
    output_names: Sequence[str] | None = None,
) -> DataFrame:
    """Read each record's `line_no`, `file_name` and string fields, renamed to `output_names` if given.

    `line_no` is consecutive from 1, ordered by file name and then by position in the file. Missing
    trailing fields are null. Extra fields, a mismatched header or an unclosed quote raise ValueError,
    because such input cannot be parsed without data loss.
    """
    field_columns = [f"_field_{index}" for index in range(len(header))]
    lines = materialize(_read_lines(spark, path, header), "csv_lines")
    splits = materialize(_summarize_splits(lines, len(header)), "csv_pieces")
    stats = splits.selectExpr(
        "count(*) AS n_pieces",
        "bool_or(NOT plain) AS any_irregular",
        "min(IF(misheaded, file_name, NULL)) AS misheaded",
        "min(IF(unclosed, file_name, NULL)) AS unclosed",
        "min(IF(plain, overlong, NULL)) AS overlong",
    ).first()
    _raise_if_malformed(stats.misheaded, f"The header is not {list(header)} in")
    _raise_if_malformed(stats.unclosed, "A quote is never closed in")
    _raise_if_malformed(stats.overlong, _TOO_MANY_FIELDS)

    def get_lines(split_df: DataFrame) -> DataFrame:
        joined = lines.join(
            broadcast(split_df) if stats.n_pieces <= MAX_BROADCAST_PIECES else split_df,
            SPLIT_KEYS,
        )
        return joined.filter("_counter >= first_counter")

    if stats.any_irregular:
        counts = (
            _mark_record_starts(get_lines(splits.filter("NOT plain")))
            .groupBy(SPLIT_KEYS)
            .agg(F.max("nth").alias("n"))
        )
        with_counts = splits.join(counts, SPLIT_KEYS, "left").withColumn(
            "records", coalesce("n", "records")
        )
        splits = materialize(with_counts, "csv_pieces")
    splits = _add_record_offsets(splits)

    # A `plain` split has exactly one record per line, so its lines can be numbered without a shuffle.
    line_no = expr("records_before + _counter - first_counter + 1 AS line_no")
    records = get_lines(splits.filter("plain")).select(
        line_no, "file_name", *field_columns
    )
    if stats.any_irregular:
        assembled = _parse_fields(
            _assemble_records(get_lines(splits.filter("NOT plain")), field_columns),
            len(header),
        )
        malformed_text = _text_if_too_many_fields("value", len(header)).alias(
            "overlong"
        )
        assembled = materialize(
            assembled.select(*records.columns, malformed_text), "csv_records"
        )
        _raise_if_malformed(
            assembled.agg(F.min("overlong")).first()[0], _TOO_MANY_FIELDS
        )
        records = records.union(assembled.drop("overlong"))
    return records.toDF("line_no", "file_name", *(output_names or header))


def _read_lines(spark: SparkSession, path: str, header: Sequence[str]) -> DataFrame:
    """Parse each line as a record, with its position. `_text` is null if the fields can reconstruct it."""
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "value",
        "_metadata.file_name AS _file",
        "_metadata.file_block_start AS _block",
        "monotonically_increasing_id() AS _counter",
    )
    header_matches = [
        col(f"_field_{index}") == name for index, name in enumerate(header)
    ]
    has_quote = """contains(value, '"')"""
    derived_columns = {
        "_is_header": least(col("_width") == len(header), *header_matches),
        "_is_empty": col("value").isin("", "\r"),
        "_from_outside": expr(
            f"{has_quote} AND value RLIKE r'{_ENDS_IN_QUOTES_PATTERN}'"
        ),
        "_from_inside": expr(
            f"""NOT {has_quote} OR concat('"', value) RLIKE r'{_ENDS_IN_QUOTES_PATTERN}'"""
        ),
        "_text": expr(
            rf"IF({has_quote} OR _width > {len(header)} OR endswith(value, '\r'), value, NULL)"
        ),
    }
    return _parse_fields(lines, len(header)).withColumns(derived_columns).drop("value")


def _parse_fields(records: DataFrame, num_fields: int) -> DataFrame:
    """Parse and unquote the first `num_fields` fields of `value`, and add the total field count as `_width`."""
    text = r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)"
    cells = rf"""IF(contains(value, '"'),
        regexp_extract_all(concat({text}, ','), r'\G({_FIELD_PATTERN}),', 1), split({text}, ',')) AS _cells"""

    def build_field_expr(index: int) -> str:
        cell = f"get(_cells, {index})"
        unquoted = f"""replace(substring({cell}, 2, length({cell}) - 2), '""', '"')"""
        is_quoted = f"""startswith({cell}, '"') AND endswith({cell}, '"')"""
        return f"IF({is_quoted}, {unquoted}, {cell}) AS _field_{index}"

    tokenized = records.selectExpr("*", cells)
    return tokenized.selectExpr(
        *records.columns,
        "size(_cells) AS _width",
        *map(build_field_expr, range(num_fields)),
    )


def _summarize_splits(lines: DataFrame, num_fields: int) -> DataFrame:
    """Return each split's initial quote state, `plain` flag (one record per line) and parse errors."""
    summaries = lines.groupBy(SPLIT_KEYS).agg(
        expr("min(_counter) + int(_block = 0) AS first_counter"),
        expr("count(*) - int(_block = 0) AS records"),
        expr("_block = 0 AND NOT min_by(_is_header, _counter) AS misheaded"),
        expr("bool_or(_from_outside OR _is_empty) AS irregular"),
        expr(
            f"max_by({_FORCED_STATE_SQL}, IF({_FORCED_STATE_SQL} IS NULL, NULL, _counter)) AS forced"
        ),
        expr(f"max(IF({_FORCED_STATE_SQL} IS NULL, -1, _counter)) AS forced_at"),
        expr(f"collect_list(IF({_FLIPS_STATE_SQL}, _counter, NULL)) AS flips_at"),
        F.min(_text_if_too_many_fields("_text", num_fields)).alias("overlong"),
    )
    flips_state = expr("size(filter(flips_at, at -> at > forced_at)) % 2 = 1")
    transitions = summaries.withColumns(
        {"forced": col("forced") != flips_state, "flips": flips_state}
    )
    file_window = Window.partitionBy("_file").orderBy("_block")
    return _propagate_quote_state(transitions, file_window, lit(False)).select(
        *SPLIT_KEYS,
        expr("url_decode(replace(_file, '+', '%2B')) AS file_name"),
        "first_counter",
        "records",
        col("inside_before").alias("starts_inside"),
        expr("NOT (irregular OR inside_before) AS plain"),
        (col("inside_after") & lead("_block").over(file_window).isNull()).alias(
            "unclosed"
        ),
        "misheaded",
        "overlong",
    )


def _propagate_quote_state(
    transitions: DataFrame, window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Add `inside_before` and `inside_after`, derived from the last forced state and the parity of later flips."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flip_parity = col("_odd")
    last_forced = coalesce(
        last(col("forced") != flip_parity, True).over(running_window), initial_state
    )
    return (
        transitions.withColumn("_odd", count_if("flips").over(running_window) % 2 == 1)
        .withColumn("inside_after", last_forced != flip_parity)
        .withColumn(
            "inside_before", coalesce(lag("inside_after").over(window), initial_state)
        )
    )


def _mark_record_starts(lines: DataFrame) -> DataFrame:
    """Add each line's quote states and `nth`, the inclusive running count of record starts in its split."""
    split_window = Window.partitionBy(SPLIT_KEYS).orderBy("_counter")
    transitions = lines.selectExpr(
        "*", f"{_FORCED_STATE_SQL} AS forced", f"{_FLIPS_STATE_SQL} AS flips"
    )
    record_number = expr("count_if(NOT (inside_before OR _is_empty))").over(
        split_window
    )
    return _propagate_quote_state(
        transitions, split_window, col("starts_inside")
    ).withColumn("nth", record_number)


def _add_record_offsets(splits: DataFrame) -> DataFrame:
    """Add the `records_before` offset. Spark part numbers can exceed five digits, so zero-pad them to sort."""
    part_number = nullif(regexp_extract("file_name", r"^part-(\d{5,10})-", 1), lit(""))
    sort_key = coalesce(concat(lit("part-"), lpad(part_number, 10, "0")), "file_name")
    running_totals = ordered_groups(splits, [], [sort_key, *SPLIT_KEYS]).running_sum(
        "through", "records"
    )
    with_offsets = running_totals.select(
        *splits.columns, expr("through - records AS records_before")
    )
    return materialize(with_offsets, "csv_pieces")


def _assemble_records(lines: DataFrame, field_columns: Sequence[str]) -> DataFrame:
    """Concatenate lines into records, returning `line_no`, `file_name` and the full text as `value`."""
    text = coalesce("_text", concat_ws(",", *field_columns))
    record_lines = _mark_record_starts(lines.withColumn("value", text)).filter(
        "inside_before OR NOT _is_empty"
    )
    sorted_lines = sort_array(collect_list(struct("_block", "_counter", "value")))
    grouped = record_lines.groupBy(expr("records_before + nth AS line_no"), "file_name")
    return grouped.agg(array_join(sorted_lines["value"], "\n").alias("value"))


def _text_if_too_many_fields(text_column: str, num_fields: int) -> Column:
    return when(col("_width") > num_fields, col(text_column))


def _raise_if_malformed(invalid_input: str | None, message: str) -> None:
    if invalid_input is not None:
        raise ValueError(f"{message} {invalid_input}")
