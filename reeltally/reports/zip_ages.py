"""Report of the zip codes with the lowest average user age."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, desc, row_number, when

from reeltally.functions.formatting import to_tsv_line
from reeltally.ingest.layouts import Field, Layout, tally
from reeltally.operators.aggregates import avg_by
from reeltally.operators.ranking import bottom_k
from reeltally.reports.output import publish_report, read_rejected, write_rejected
from reeltally.session import run_concurrently
from reeltally.sources.files import exists, make_folder, publishing, raise_if_exists
from reeltally.sources.sinks import write_report, write_tsv
from reeltally.sources.text import Paths, read_lines, scan_tsv

# Default number of zip codes in the report, and the output path suffix for the staging directory.
DEFAULT_SIZE = 105
STAGING_SUFFIX = "temp"

STAGED_SCHEMA = "zip string, avg_age double"
TAB_IN_ZIP = "tab_in_zip"

_USER_LAYOUT = Layout(
    (Field(), Field(), Field("age", "double"), Field(), Field("zip")), tokenized=True
)


def zip_means(users: DataFrame) -> DataFrame:
    """Compute ``avg_age`` per zip code over all records that have both a zip code and an age."""
    return avg_by(users.dropna(subset=["zip", "age"]), ["zip"], "age", "avg_age")


def select_youngest_zips(means: DataFrame, k: int = DEFAULT_SIZE) -> DataFrame:
    """Select the ``k`` lowest means, breaking ties by zip, with ``position`` by descending age."""
    position = row_number().over(Window.orderBy(desc("avg_age"), "zip")).cast("bigint")
    return bottom_k(means, "avg_age", k, ["zip"]).withColumn("position", position)


def youngest_zipcodes(users: DataFrame, k: int = DEFAULT_SIZE) -> DataFrame:
    """Return the ``k`` zip codes with the lowest average age, without staging."""
    return select_youngest_zips(zip_means(users), k)


def stage_means(spark: SparkSession, users: Paths, staging_dir: str) -> None:
    """Stage ``zip<TAB>mean`` lines, rejecting zip codes with tabs as they would corrupt the TSV."""
    validated = _USER_LAYOUT.validate(read_lines(spark, users))
    status = when(col("zip").contains("\t"), TAB_IN_ZIP).otherwise(col("status"))
    validated = validated.withColumn("status", status)
    means, rejected = tally(validated, ["zip"], avg("age").alias("avg_age"))
    with publishing(spark, staging_dir) as temp_dir:
        run_concurrently(
            spark,
            lambda: write_tsv(means, temp_dir, mode="append"),
            lambda: write_rejected(rejected, temp_dir),
        )


def publish(
    spark: SparkSession, users: Paths, output: str, k: int = DEFAULT_SIZE
) -> DataFrame:
    """Stage all means in ``<output>temp``, then publish the youngest zip codes as one sorted file.

    Staged means from an interrupted run are reused without rereading the input. Staged means from
    a completed run raise ``FileExistsError``, since the input may have changed.
    """
    staging_dir = output.rstrip("/") + STAGING_SUFFIX
    success_marker = f"{staging_dir}/_ranked"
    raise_if_exists(spark, output)
    if exists(spark, success_marker):
        raise FileExistsError(f"{staging_dir} already exists, from a run that finished")
    if not exists(spark, staging_dir):
        stage_means(spark, users, staging_dir)
    means = scan_tsv(spark, staging_dir, STAGED_SCHEMA)
    rejected = read_rejected(spark, staging_dir)
    rows = publish_report(
        output, lambda: select_youngest_zips(means, k), _write, rejected
    )
    make_folder(spark, success_marker)
    return rows


def _write(rows: DataFrame, folder: str) -> None:
    write_report(
        rows, folder, to_tsv_line("zip", "avg_age"), ["position"], mode="append"
    )
