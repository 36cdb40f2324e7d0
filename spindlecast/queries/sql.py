"""Shared DuckDB SQL fragments for the reference implementations of the queries.

The fragments favor clarity over scalability and share no logic with the Spark code.
Functions that return a relation return a parenthesized subquery, ready for a FROM clause.
"""

from collections.abc import Iterable, Sequence

from spindlecast.smart import (
    DEVIATION_METRICS,
    LEVEL_METRICS,
    MEAN_METRICS,
    RATE_METRICS,
    USED_METRICS,
    COMMON_METRICS,
)

DISK_KEY = "serial_number, model"
ID_COLUMNS = "row_id, serial_number, model, dt"
TRAINING = "dt BETWEEN DATE '2018-03-01' AND DATE '2018-05-31'"
VALIDATION = "dt BETWEEN DATE '2018-06-01' AND DATE '2018-07-31'"
AUGUST = "dt BETWEEN DATE '2018-08-01' AND DATE '2018-08-31'"
SEPTEMBER = "dt BETWEEN DATE '2018-09-01' AND DATE '2018-09-30'"
SPLIT = f"CASE WHEN {TRAINING} THEN 'train' WHEN {VALIDATION} THEN 'validation' END"
LABEL = "CASE WHEN fault_time <= dt + 30 THEN 1 ELSE 0 END"


def for_each_metric(template: str, metrics: Iterable[str]) -> str:
    """Render the template for each metric, substituting its name for `{x}`, and join the results with commas."""
    return ", ".join(template.format(x=name) for name in metrics)


def day(
    column: str, pattern: str = "[1-9][0-9]{7}|[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}"
) -> str:
    text = f"CAST({column} AS VARCHAR)"
    parsed = f"try_strptime(replace({text}, '-', ''), '%Y%m%d')::DATE"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {parsed} END"


def cast_telemetry(table: str) -> str:
    return f"""(
        SELECT COLUMNS(lambda name: name NOT LIKE 'smart%' AND name != 'dt'), {day("dt")} AS dt,
               CASE WHEN isfinite(COLUMNS('^smart_.*')) THEN COLUMNS('^smart_.*') END
        FROM {table})"""


def readings(table: str) -> str:
    return f"(FROM {cast_telemetry(table)} WHERE serial_number IS NOT NULL AND model IS NOT NULL AND dt IS NOT NULL)"


LOGS = readings("smart_logs")
TEST_LOGS = readings("smart_test_logs")
DAILY = readings("smart_daily")
LOGS_AND_SET_B = (
    f"(FROM {LOGS} UNION ALL BY NAME FROM {TEST_LOGS} WHERE test_set = 'b')"
)
FIRST_SEEN = f"""(
    SELECT {DISK_KEY}, min(dt) AS first_time FROM (FROM {LOGS} UNION ALL BY NAME FROM {TEST_LOGS}) GROUP BY ALL)"""
METRIC_VALUES = "(FROM smart_logs UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^smart_.*'))))"

FAULT_TIME = day("fault_time", "[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}")


def faults(*tables: str) -> str:
    selects = (
        f"SELECT {DISK_KEY}, {FAULT_TIME} AS fault_time, coalesce(tag, -1) AS tag FROM {table}"
        for table in tables
    )
    return f"(FROM ({' UNION ALL '.join(selects)}) WHERE serial_number IS NOT NULL AND model IS NOT NULL)"


FAULTS = faults("fault_tags", "fault_tags_extra")


def join_first_fault(relation: str, fault_records: str = FAULTS) -> str:
    first_faults = f"(SELECT {DISK_KEY}, min(fault_time) AS fault_time FROM {fault_records} GROUP BY ALL)"
    return f"(SELECT *, {LABEL} AS label FROM {relation} LEFT JOIN {first_faults} USING ({DISK_KEY}))"


def join_all_faults(relation: str, fault_records: str = FAULTS) -> str:
    return f"""(
        SELECT * REPLACE (coalesce(tag, -1) AS tag), {LABEL} AS label FROM {relation} LEFT JOIN {fault_records} USING ({DISK_KEY}))"""


def with_lag(
    relation: str, metrics: Sequence[str], partition_by: str = DISK_KEY
) -> str:
    """Add `x_shift`, the previous non-null value of each metric, with an unbounded lookback."""
    return f"""(
        SELECT *, {for_each_metric("last_value({x} IGNORE NULLS) OVER earlier AS {x}_shift", metrics)} FROM {relation}
        WINDOW earlier AS (
            PARTITION BY {partition_by} ORDER BY dt, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""


def with_bounded_lag(
    relation: str, metrics: Sequence[str], predicate: str = "true", dated_by: str = "dt"
) -> str:
    """Select rows matching `predicate` and add `x_shift` from earlier rows whose `dated_by` is in the last 21 days."""
    lag_columns = for_each_metric(
        "arg_max(past.{x}, (past.dt, past.row_id)) AS {x}_shift", metrics
    )
    return f"""(
        FROM (FROM {relation} WHERE {predicate}) LEFT JOIN (
            SELECT now.row_id, {lag_columns}
            FROM (FROM {relation} WHERE {predicate}) now JOIN {relation} past USING ({DISK_KEY})
            WHERE past.{dated_by} BETWEEN now.dt - 21 AND now.dt AND (past.dt, past.row_id) < (now.dt, now.row_id)
            GROUP BY now.row_id
        ) USING (row_id))"""


FORWARD_FILLED = "coalesce({x}, {x}_shift)"
CHANGE_RATE = (
    "CASE WHEN {x}_shift != 0 THEN least(abs(("
    + FORWARD_FILLED
    + " - {x}_shift) / {x}_shift), 1) END"
)


def usage_columns(days: str) -> str:
    def per_power_cycle(numerator: str) -> str:
        return f"""
            CASE WHEN smart_12raw != 0 THEN {numerator} / smart_12raw WHEN smart_12raw = 0 AND {numerator} != 0 THEN -1 END"""

    return f"""
        smart_5raw - smart_197raw AS remap_cnt, smart_197raw + smart_198raw AS bad_sector_cnt,
        smart_241raw + smart_242raw AS io_total, io_total / nullif({days}, 0) AS io_avg,
        {per_power_cycle("io_total")} AS io_avg_start, {per_power_cycle(days)} AS time_per_start"""


def forest_inputs(lagged: str) -> str:
    levels = for_each_metric(FORWARD_FILLED + " AS {x}", LEVEL_METRICS)
    rates = for_each_metric(CHANGE_RATE + " AS {x}_diff_rate", RATE_METRICS)
    filled = f"(SELECT {ID_COLUMNS}, {levels}, {rates} FROM {lagged})"
    return f"(SELECT *, {usage_columns('smart_9raw')} FROM (SELECT * REPLACE (smart_9raw / 24 AS smart_9raw) FROM {filled}))"


def trailing_agg(statistic: str, days: int) -> str:
    """Return a window expression template that aggregates `{x}` over the disk's preceding `days` days."""
    frame = (
        f"RANGE BETWEEN INTERVAL {days} DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING"
    )
    return f"{statistic}({{x}}) OVER (PARTITION BY {DISK_KEY} ORDER BY dt {frame})"


def with_trailing_means(relation: str, metrics: Sequence[str]) -> str:
    """Add `x_mean_N_days` for all six windows."""
    means = ", ".join(
        for_each_metric(f"{trailing_agg('avg', n)} AS {{x}}_mean_{n}_days", metrics)
        for n in (1, 3, 5, 7, 15, 30)
    )
    return f"(SELECT *, {means} FROM {relation})"


def point_in_time_means(metrics: Sequence[str]) -> str:
    """Select the daily feed's on-time rows and add `x_mean_N_days`, using only data delivered by each row's date."""
    means = ", ".join(
        for_each_metric(
            f"avg(CASE WHEN past.dt >= now.dt - {n} THEN past.{{x}} END) AS {{x}}_mean_{n}_days",
            metrics,
        )
        for n in (1, 3, 5, 7, 15, 30)
    )
    return f"""(
        FROM (FROM {DAILY} WHERE dt = file_day) LEFT JOIN (
            SELECT {DISK_KEY}, now.dt, {means}
            FROM (SELECT DISTINCT {DISK_KEY}, dt FROM {DAILY}) now JOIN {DAILY} past USING ({DISK_KEY})
            WHERE past.dt BETWEEN now.dt - 30 AND now.dt - 1 AND past.file_day <= now.dt
            GROUP BY ALL
        ) USING ({DISK_KEY}, dt))"""


def boosted_inputs(rows_with_means: str) -> str:
    means = ", ".join(
        for_each_metric(f"{{x}}_mean_{n}_days", MEAN_METRICS) for n in (3, 5, 7, 15)
    )
    diffs = ", ".join(
        for_each_metric(
            f"{{x}} - {{x}}_mean_{n}_days AS {{x}}_{n}_days_diff", DEVIATION_METRICS
        )
        for n in (1, 3, 5, 7, 15)
    )
    return f"""(
        SELECT {ID_COLUMNS}, {for_each_metric("{x}", USED_METRICS)}, dt - first_time AS time_to_first, {means}, {diffs},
               {for_each_metric("{x}_mean_30_days AS {x}_mean", MEAN_METRICS)},
               {for_each_metric("{x} - {x}_mean_30_days AS {x}_recent_month_diff", DEVIATION_METRICS)}
        FROM {rows_with_means} LEFT JOIN {FIRST_SEEN} USING ({DISK_KEY}))"""


def tree_values(inputs: str, ensemble: str) -> str:
    """Return one row per reading and saved tree, with the leaf's `node_value` after eight traversal steps."""
    traversal = "(SELECT row_id, unnest((SELECT list(tree_no) FROM nodes WHERE node = 0)) AS tree_no, 0 AS node FROM inputs)"
    for _ in range(8):
        traversal = f"""(
            SELECT row_id, tree_no,
                   CASE WHEN left_child = -1 THEN node WHEN coalesce(value, -1) <= threshold THEN left_child
                        ELSE right_child END AS node
            FROM {traversal} JOIN nodes USING (tree_no, node) LEFT JOIN input_values USING (row_id, split_feature))"""
    return f"""(
        WITH inputs AS MATERIALIZED (FROM {inputs}),
        input_values AS MATERIALIZED (
            UNPIVOT (SELECT row_id, COLUMNS(* EXCLUDE (row_id, serial_number, dt))::DOUBLE FROM inputs)
            ON COLUMNS(* EXCLUDE row_id) INTO NAME split_feature VALUE value),
        nodes AS MATERIALIZED (
            SELECT tree_no, generate_subscripts(left_child, 1) - 1 AS node,
                   unnest(COLUMNS('split_feature|threshold|left_child|right_child|node_value'))
            FROM saved_trees WHERE ensemble = '{ensemble}')
        SELECT {ID_COLUMNS}, tree_no, node_value
        FROM {traversal} JOIN nodes USING (tree_no, node) JOIN inputs USING (row_id))"""


def forest_scores(relation: str, predicate: str = "true", dated_by: str = "dt") -> str:
    leaf_values = tree_values(
        forest_inputs(with_bounded_lag(relation, LEVEL_METRICS, predicate, dated_by)),
        "forest",
    )
    return f"(SELECT {ID_COLUMNS}, sum(node_value) / count(*) AS pred FROM {leaf_values} GROUP BY ALL)"


def boosted_scores(rows_with_means: str, predicate: str) -> str:
    leaf_values = tree_values(
        boosted_inputs(f"(FROM {rows_with_means} WHERE {predicate})"), "boosted"
    )
    return f"(SELECT {ID_COLUMNS}, 1 / (1 + exp(-sum(node_value))) AS pred FROM {leaf_values} GROUP BY ALL)"


SET_B_SCORES = boosted_scores(
    with_trailing_means(LOGS_AND_SET_B, MEAN_METRICS),
    f"test_set = 'b' AND model = 2 AND {AUGUST}",
)


def top_scores(scores: str, k: int = 19, per: str = "dt") -> str:
    rank = f"row_number() OVER (PARTITION BY {per} ORDER BY pred DESC, serial_number, model, row_id)"
    return f"(SELECT *, ({rank})::INT AS alert_rank FROM {scores} QUALIFY alert_rank <= {k})"


def first_threshold_crossings(scores: str) -> str:
    return f"""
        SELECT 'A' AS manufacturer, model, serial_number, dt, pred FROM {scores} WHERE pred > 0.00866
        QUALIFY row_number() OVER (PARTITION BY {DISK_KEY} ORDER BY dt, pred DESC) = 1"""


def roc_area(scores: str, group_by: str) -> str:
    """Compute ROC AUC per group with the rank-sum formula, giving tied scores their mean rank."""
    return f"""(
        SELECT {group_by}, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
               (sum(mean_rank * label) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY pred)
                      + (count(*) OVER (PARTITION BY {group_by}, pred) - 1) / 2 AS mean_rank
            FROM {scores})
        GROUP BY {group_by})"""


COMMON_METRIC_COLUMNS = for_each_metric("{x}", COMMON_METRICS)

FIELD = "nullif(fields[list_position(names, '{x}')], '')"
_PARSE_NUMBER = "CASE WHEN lower({field}) != 'nan' THEN try_cast({field} AS DOUBLE) END"
METRIC_FIELD = _PARSE_NUMBER.format(field=FIELD)
_IS_INVALID_NUMBER = r"""NOT ({field} = '' OR lower({field}) = 'nan' OR
    regexp_full_match({field}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(coalesce(try_cast({field} AS DOUBLE), 'inf')))"""
HAS_INVALID_NUMBER = f"""list_bool_or(list_transform(names, lambda name, i:
    starts_with(name, 'smart_') AND {_IS_INVALID_NUMBER.format(field="fields[i]")}))"""


def split_lines(table: str) -> str:
    """Split non-header lines into `fields` and attach the column `names` from each file's header."""
    return f"""(
        FROM (SELECT *, string_split(line_text, ',') AS fields FROM {table} WHERE line_no != 1)
        LEFT JOIN (
            SELECT file_name, string_split(arg_min(line_text, line_id), ',') AS names
            FROM {table} WHERE line_no = 1 GROUP BY file_name
        ) USING (file_name))"""


VALIDATED_LINES = f"""(
    SELECT *, {for_each_metric(FIELD + " AS {x}", ["serial_number", "manufacturer"])},
           CASE WHEN regexp_full_match({FIELD.format(x="model")}, '[0-9]{{1,9}}')
                THEN {FIELD.format(x="model")}::INT END AS model,
           {day(FIELD.format(x="dt"))} AS dt,
           CASE WHEN names IS NULL THEN 'no_header'
                WHEN len(fields) != len(names) THEN 'field_count'
                WHEN serial_number IS NULL OR model IS NULL THEN 'bad_key'
                WHEN dt IS NULL THEN 'bad_day'
                WHEN {HAS_INVALID_NUMBER} THEN 'bad_number'
                ELSE 'ok' END AS verdict
    FROM {split_lines("smart_csv_lines")})"""

# Parseable lines from files that have every metric the saved forest requires (`wanted`), with the values in `metrics`.
PROJECTED_LINES = f"""(
    WITH needed AS (
        SELECT list(feature ORDER BY seq_no) FROM feature_manifest WHERE ensemble = 'forest' AND list_name = 'raw'),
    lines AS (
        SELECT *, list_transform(wanted, lambda name: fields[list_position(names, name)]) AS texts
        FROM (SELECT *, (FROM needed) AS wanted FROM {VALIDATED_LINES})
        WHERE verdict IN ('ok', 'bad_number') AND list_has_all(names, wanted))
    SELECT *, list_transform(texts, lambda field: {_PARSE_NUMBER.format(field="field")}) AS metrics
    FROM lines WHERE NOT list_bool_or(list_transform(texts, lambda field: {_IS_INVALID_NUMBER.format(field="field")})))"""
