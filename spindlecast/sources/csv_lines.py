"""Line-based parser for telemetry CSV files with varying headers and possibly malformed lines.

Each line is a row of `line_id`, `file_name`, `line_no` and `line_text`; line 1 of a file is its header. Fields are
split on every comma, with no quote handling or trimming. Headers are processed as data, so a single job can parse any
number of schemas.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spindlecast.functions.columns import add_columns, aggregate, array_of, named
from spindlecast.functions.dates import parse_date_string
from spindlecast.functions.metrics import is_finite
from spindlecast.operators.ranking import sum_before, with_sums_before
from spindlecast.operators.skew import lookup_join
from spindlecast.smart import is_metric
from spindlecast.sources.scratch import materialize

KEY_COLUMNS = ("serial_number", "model", "dt")
STATUS_OK = "ok"

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_INT_CODE_PATTERN = r"\A[0-9]{1,9}\z"

_IS_NUMBER = f"_fields[i] RLIKE r'{_DECIMAL_PATTERN}' AND {is_finite('try_cast(_fields[i] AS DOUBLE)')}"
_ALL_FIELDS_VALID = f"forall(_checked, i -> _fields[i] = '' OR {_IS_NUMBER} OR lower(_fields[i]) = 'nan')"

# Fast path that avoids hundreds of per-field checks: one regex counts fields that are neither empty nor plain numbers.
# If non-metric columns account for all matches in a line, every metric is valid.
_NON_PLAIN_NUMBER_PATTERN = r",(?=[^,])(?![0-9]{1,30}+(?:\.[0-9]*+)?+(?:,|\z))"
_ALL_METRICS_PLAIN_NUMBERS = f"""
    regexp_count(concat(',', line_text), r'{_NON_PLAIN_NUMBER_PATTERN}')
    = size(filter(_non_metrics, i -> concat(',', _fields[i]) RLIKE r'{_NON_PLAIN_NUMBER_PATTERN}'))"""


def read_lines(
    spark: SparkSession,
    paths: Sequence[str],
    first_id: int = 0,
    short_names: bool = False,
) -> DataFrame:
    """Read text files as lines, assigning sequential IDs from `first_id` in file path and line order.

    `file_name` is the full path, or the base name if `short_names` is set. Large files are read in parallel blocks,
    and line numbers are derived from the per-block line counts.
    """
    text_df = materialize(
        spark.read.text(list(paths)).selectExpr(
            "monotonically_increasing_id() AS read_no",
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS block",
            "value AS line_text",
        )
    )
    block_key = ["path", "block"]
    block_sizes_df = aggregate(
        text_df, block_key, {"first_read": "min(read_no)", "n_lines": "count(*)"}
    )
    offsets_df = with_sums_before(
        block_sizes_df, {"in_all": "n_lines"}, (), block_key
    ).selectExpr(
        *block_key,
        f"in_all + {first_id} - first_read AS to_id",
        f"{sum_before('n_lines', ['path'], 'block')} + 1 - first_read AS to_number",
    )
    file_name = "substring_index(path, '/', -1)" if short_names else "path"
    return lookup_join(
        text_df, materialize(offsets_df), block_key, "inner", spread_by="read_no"
    ).selectExpr(
        "read_no + to_id AS line_id",
        f"{file_name} AS file_name",
        "read_no + to_number AS line_no",
        "line_text",
    )


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    return aggregate(
        lines_df.filter("line_no = 1"),
        ["file_name"],
        {"names": "split(min_by(line_text, line_id), ',')"},
    )


def _string_array_sql(names: Sequence[str]) -> str:
    return array_of(f"'{name}'" for name in names)


def find_files_missing_columns(
    lines_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return one row per file missing any of `columns`, listed in `lacking`. A headerless file is missing them all."""
    files_df = (
        lines_df.select("file_name")
        .distinct()
        .join(_parse_headers(lines_df), "file_name", "left")
    )
    missing_expr = (
        f"array_except({_string_array_sql(columns)}, coalesce(names, array()))"
    )
    return files_df.selectExpr("file_name", f"{missing_expr} AS lacking").filter(
        "size(lacking) > 0"
    )


def parse_lines(
    lines_df: DataFrame,
    metrics: Sequence[str],
    check_all_metrics: bool = True,
    as_readings: bool = True,
) -> DataFrame:
    """Map each data line's fields to the column names in its file's header, then cast and validate them.

    The result has the input columns, `manufacturer`, the key columns, `metrics` and two validation columns.
    `has_all_columns` is true if the header contains the key columns and metrics. `verdict` is the first failed check
    among no_header, field_count, bad_key, bad_day and bad_number, or ok if all pass. Metrics that were not requested
    are validated only if `check_all_metrics` is set. Missing columns, empty fields and 'nan' become null.

    If `as_readings` is false, a line needs neither a disk key nor a valid date. `dt` is then parsed as an integer, and
    `dt` and `model` are invalid only if they are neither empty nor one to nine digits.
    """
    if non_metrics := [name for name in metrics if not is_metric(name)]:
        raise ValueError(f"not metrics: {non_metrics}")
    columns = ["manufacturer", *KEY_COLUMNS, *dict.fromkeys(metrics)]
    positions_df = _get_column_positions(lines_df, columns, check_all_metrics)
    split_df = lookup_join(
        lines_df.filter("line_no != 1"),
        positions_df,
        ["file_name"],
        spread_by="line_id",
    ).selectExpr("*", "split(line_text, ',') AS _fields")
    field_exprs = {
        name: f"nullif(get(_fields, get(_places, {i})), '')"
        for i, name in enumerate(columns)
    }
    fields_df = split_df.selectExpr("*", *named(field_exprs)).selectExpr(
        "*", "model AS _model_text", "dt AS _dt_text"
    )
    cast_exprs = {
        "model": _parse_int_code_sql("model"),
        "dt": parse_date_string("dt") if as_readings else _parse_int_code_sql("dt"),
        **{name: f"nanvl(try_cast({name} AS DOUBLE), NULL)" for name in metrics},
    }
    if as_readings:
        bad_key = "serial_number IS NULL OR model IS NULL"
        bad_day = "dt IS NULL"
    else:
        bad_key, bad_day = (
            f"{name} IS NULL AND _{name}_text IS NOT NULL" for name in ("model", "dt")
        )
    numbers_are_valid = (
        f"{_ALL_METRICS_PLAIN_NUMBERS} OR {_ALL_FIELDS_VALID}"
        if check_all_metrics
        else _ALL_FIELDS_VALID
    )
    status_expr = f"""
        CASE WHEN _n_fields IS NULL THEN 'no_header'
             WHEN size(_fields) != _n_fields THEN 'field_count'
             WHEN {bad_key} THEN 'bad_key'
             WHEN {bad_day} THEN 'bad_day'
             WHEN {numbers_are_valid} THEN '{STATUS_OK}'
             ELSE 'bad_number' END"""
    validation_exprs = {
        "has_all_columns": "coalesce(has_all_columns, false)",
        "verdict": status_expr,
    }
    return add_columns(fields_df, cast_exprs).selectExpr(
        *lines_df.columns, *columns, *named(validation_exprs)
    )


def _parse_int_code_sql(column: str) -> str:
    return f"if({column} RLIKE r'{_INT_CODE_PATTERN}', try_cast({column} AS INT), NULL)"


def _get_column_positions(
    lines_df: DataFrame, columns: Sequence[str], check_all_metrics: bool
) -> DataFrame:
    """Return each file's header positions for `columns`, the metrics to validate and the non-metric fields."""

    def positions_where(condition: str) -> str:
        return f"filter(sequence(0, size(names) - 1), i -> {condition})"

    is_metric_expr = "startswith(names[i], 'smart_')"
    required_columns = [name for name in columns if name != "manufacturer"]
    return (
        _parse_headers(lines_df)
        .selectExpr(
            "*",
            f"transform({_string_array_sql(columns)}, name -> int(array_position(names, name)) - 1) AS _places",
        )
        .selectExpr(
            "file_name",
            "_places",
            "size(names) AS _n_fields",
            f"{positions_where(is_metric_expr if check_all_metrics else f'{is_metric_expr} AND array_contains(_places, i)')} AS _checked",
            f"{positions_where(f'NOT {is_metric_expr}')} AS _non_metrics",
            f"size(array_except({_string_array_sql(required_columns)}, names)) = 0 AS has_all_columns",
        )
    )
