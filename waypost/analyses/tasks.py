"""Parse the JSON parameters of analysis tasks and compute their results."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypost.analyses.passages import filter_by_date_range, daily_counts
from waypost.functions.fields import with_pushdown_barrier, valid_count, valid_date

# The keys of a task's JSON object.
PARAMETER_KEYS = ("startDate", "endDate", "topNum", "areaName")

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_malformed",
}
# Spark's parser ignores content after the first value. No trailing content is valid in both an array and an object.
_NO_TRAILING_CONTENT = (
    "json_array_length('[' || task_param || ']') = 1 "
    """AND array_size(json_object_keys('{"value":' || task_param || '}')) = 1"""
)
# Captures the text before the next integer in valid JSON (strings, floats and punctuation), then the integer.
_NEXT_INTEGER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|-?\d++[.eE][\d.eE+-]++|[^"\d-]++)*+)(-?\d++)'
)


def _extract_parameter(key: str) -> Column:
    """Extract the string at ``key`` from the ``quoted`` JSON column, either a scalar or an array's first element.

    Each key is parsed separately, so a value that Spark cannot represent does not affect the other keys.
    """
    raw_value = F.from_json("quoted", f"{key} variant")[key]
    value = F.coalesce(F.try_variant_get(raw_value, "$[0]", "variant"), raw_value)
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string")).alias(
        key
    )


def task_parameters(tasks: DataFrame) -> DataFrame:
    """Parse each task's date range, ``top_num`` and ``area_name``, returning null for missing or invalid values.

    A task is ``runnable`` if both dates are present, ``start_date <= end_date`` and ``top_num`` is at least 1.
    """
    parsed_json = F.from_json(
        "task_param", f"{PARAMETER_KEYS[0]} string, _malformed string", _STRICT_JSON
    )
    # Quote integers to preserve their original text regardless of magnitude or sign.
    quoted_json = F.regexp_replace("task_param", _NEXT_INTEGER_PATTERN, '$1"$2"')
    return (
        tasks.select(
            "task_id",
            "task_param",
            with_pushdown_barrier(parsed_json.alias("document")),
        )
        .withColumn(
            "quoted",
            F.when(
                F.expr(f"document._malformed IS NULL AND {_NO_TRAILING_CONTENT}"),
                quoted_json,
            ),
        )
        .select(
            "task_id", with_pushdown_barrier(*map(_extract_parameter, PARAMETER_KEYS))
        )
        .select(
            "task_id",
            valid_date(F.col("startDate")).alias("start_date"),
            valid_date(F.col("endDate")).alias("end_date"),
            valid_count(F.col("topNum")).alias("top_num"),
            F.expr("nullif(areaName, '') AS area_name"),
        )
        .withColumn(
            "runnable", F.expr("(start_date <= end_date AND top_num >= 1) IS TRUE")
        )
    )


def task_passages(
    passages: DataFrame, tasks: DataFrame, areas: DataFrame, task_id: int
) -> DataFrame:
    """Filter passages to a task's date range and area name. Return an empty DataFrame if either is missing."""
    task = task_parameters(tasks.filter(F.col("task_id") == task_id)).first()
    if task is None or None in (task.start_date, task.end_date, task.area_name):
        return passages.limit(0)
    matching_areas = areas.filter(F.col("area_name") == task.area_name).filter(
        "area_id <> ''"
    )
    passages_in_range = filter_by_date_range(passages, task.start_date, task.end_date)
    return passages_in_range.join(matching_areas, "area_id", "left_semi").select(
        *passages.columns
    )


def _month_index(date_col: str) -> Column:
    return F.expr(f"year({date_col}) * 12 + month({date_col})")


def _join_on_date_range(
    tasks: DataFrame, counts: DataFrame, *join_keys: str
) -> DataFrame:
    """Join each task to the daily counts in its date range, using an equi-join on the months it spans."""
    task_months = tasks.withColumn(
        "month",
        F.explode(F.sequence(_month_index("start_date"), _month_index("end_date"))),
    )
    counts_with_month = counts.withColumn("month", _month_index("date"))
    return task_months.join(counts_with_month, ["month", *join_keys]).filter(
        "date BETWEEN start_date AND end_date"
    )


def task_top_checkpoints(passages: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return the ``top_num`` busiest checkpoints in each runnable task's date range.

    Passages are aggregated once by day and checkpoint, regardless of the number of tasks.
    """
    runnable_tasks = task_parameters(tasks).filter("runnable")
    rank_window = Window.partitionBy("task_id").orderBy(
        F.desc("car_count"), "monitor_id"
    )
    return (
        _join_on_date_range(runnable_tasks, daily_counts(passages, "monitor_id"))
        .groupBy("task_id", "top_num", "monitor_id")
        .agg(F.expr("sum(count) AS car_count"))
        .withColumn("flow_rank", F.row_number().over(rank_window).cast("bigint"))
        .filter("flow_rank <= top_num")
        .select("task_id", "flow_rank", "monitor_id", "car_count")
    )


def task_area_top_roads(
    passages: DataFrame, tasks: DataFrame, areas: DataFrame
) -> DataFrame:
    """Return the ``top_num`` busiest roads, including ties, per runnable task and area matching its ``area_name``."""
    task_areas = (
        task_parameters(tasks).filter("runnable").join(areas.distinct(), "area_name")
    )
    rank_window = Window.partitionBy("task_id", "area_id").orderBy(F.desc("cnt"))
    return (
        _join_on_date_range(
            task_areas, daily_counts(passages, "area_id", "road_id"), "area_id"
        )
        .groupBy("task_id", "top_num", "area_id", "road_id")
        .agg(F.expr("sum(count) AS cnt"))
        .withColumn("rk", F.rank().over(rank_window).cast("bigint"))
        .filter("rk <= top_num")
        .drop("top_num")
    )
