"""Route mixed input files by name into one table of lines per file type."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode_outer,
    when,
)

from reeltally.operators.filters import filter_nonblank
from reeltally.sources.files import list_hidden_paths
from reeltally.sources.publish import publish_tables
from reeltally.sources.text import (
    ROUTES,
    Paths,
    as_list,
    base_name,
    read_lines,
    scan_routed,
)

IGNORED = "ignored"
HIDDEN = "hidden"


def summarize_file_routes(
    lines: DataFrame, routes: Mapping[str, str] = ROUTES
) -> DataFrame:
    """Count non-empty and empty lines per file and route.

    Files that match no route are reported as ``ignored`` so that misnamed files get noticed.
    """
    file_name = base_name("file_path")
    matches = (
        when(file_name.contains(substring), route)
        for route, substring in routes.items()
    )
    matched_routes = array_compact(array(*matches))
    return (
        lines.groupBy("file_path")
        .agg(
            count_if(col("line") != "").alias("n_lines"),
            count_if(col("line") == "").alias("n_empty"),
        )
        .select(
            "file_path",
            explode_outer(matched_routes).alias("route"),
            "n_lines",
            "n_empty",
        )
        .fillna({"route": IGNORED})
    )


def route_files(
    spark: SparkSession, paths: Paths, output: str, routes: Mapping[str, str] = ROUTES
) -> DataFrame:
    """Publish each route's non-empty lines and a file summary (``account``); return the summary.

    Spark skips files and folders whose names start with ``_`` or a dot. These are reported
    with the route ``hidden`` and null counts.
    """
    routed = scan_routed(spark, paths, routes)
    tables = {route: filter_nonblank(lines) for route, lines in routed.items()}
    summary = summarize_file_routes(read_lines(spark, paths), routes)
    hidden_rows = [
        (path, HIDDEN)
        for root in as_list(paths)
        for path in list_hidden_paths(spark, root)
    ]
    if hidden_rows:
        hidden_df = spark.createDataFrame(hidden_rows, "file_path string, route string")
        summary = summary.unionByName(hidden_df, allowMissingColumns=True)
    return publish_tables(output, account=summary, **tables)["account"]
