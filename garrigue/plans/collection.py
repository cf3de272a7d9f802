"""Plan weather downloads, and parse the downloaded files and saved web pages."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garrigue.functions.expressions import literal
from garrigue.operators.rows import get_last_row_per_key
from garrigue.operators.skew import skew_aware_join
from garrigue.session import materialize
from garrigue.sources.code_lists import scrape_commune_codes
from garrigue.sources.output import JobOutput, log
from garrigue.sources.tables import read_table
from garrigue.sources.weather_files import (
    HEADER_NAMES,
    audit_files,
    file_lines,
    header_lines,
    read_weather_folder,
    skipped_files,
    surplus_columns,
    surplus_fields,
    wide_columns,
)

PLANNED_YEARS = (2025,)
LAST_PLANNED_DAY = "06-05"


def plan_requests(
    stations: DataFrame,
    years: Sequence[int] = PLANNED_YEARS,
    last_day: str = LAST_PLANNED_DAY,
) -> DataFrame:
    """Build one request per open station and year, from 1 January to ``last_day`` (``MM-DD``)."""
    if not years:
        raise ValueError("Name at least one year to plan for.")
    end_dates = {year: date.fromisoformat(f"{year:04d}-{last_day}") for year in years}
    periods = ", ".join(
        f"struct({year} AS annee, '{year:04d}-01-01T00:00:00Z' AS period_start,"
        f" {literal(f'{end_date}T23:59:59Z')} AS period_end)"
        for year, end_date in end_dates.items()
    )
    requests = stations.where("poste_ouvert").selectExpr(
        "*", f"inline(array({periods}))"
    )
    file_name_expr = "concat(dep, '/', dep, '_', replace(nom, ' ', '_'), '_', annee, '.csv') AS file_name"
    return requests.selectExpr(
        "poste", "annee", "period_start", "period_end", file_name_expr
    )


def station_request_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] = PLANNED_YEARS,
    last_day: str = LAST_PLANNED_DAY,
) -> DataFrame:
    """Plan the weather downloads: one request and target file per open station and year.

    Files are named after stations, and ``name_clash`` flags collisions where one download would
    overwrite another. Writes the ``plan`` table without downloading anything.
    """
    requests = plan_requests(read_table(spark, data_dir, "stations"), years, last_day)
    collision_flags = requests.groupBy("file_name").agg(
        F.expr("count(*) > 1 AS name_clash")
    )
    output = JobOutput(spark, out_dir, "station_request_plan")
    plan_table = output.table("plan")
    flagged_requests = skew_aware_join(requests, collision_flags, ["file_name"])
    output.report(
        requests=plan_table.write(
            flagged_requests.select(*requests.columns, "name_clash")
        )
    )
    return plan_table.read()


def station_downloads_pending(
    spark: SparkSession, data_dir: str, years: Sequence[int] = PLANNED_YEARS
) -> DataFrame:
    """List the planned downloads that were never fetched, or whose latest attempt has no data."""
    requests = plan_requests(read_table(spark, data_dir, "stations"), years)
    files = read_table(spark, data_dir, "weather_files")
    order_by = ["fetched_at", "file_id"]
    attempts = get_last_row_per_key(
        files, ["file_name"], order_by, ["file_id"], "count(*) AS n_attempts"
    )
    usable_files = (
        file_lines(files, {})
        .where("extra_fields <= 0")
        .selectExpr("file_id", "true AS done")
    )
    attempts = attempts.join(usable_files.distinct(), "file_id", "left")
    pending = skew_aware_join(requests, attempts, ["file_name"]).where("done IS NULL")
    return pending.selectExpr(
        "poste",
        "annee",
        "file_name",
        "if(file_id IS NULL, 'never_fetched', 'unusable') AS reason",
        "coalesce(n_attempts, 0) AS n_attempts",
        "file_id AS last_file_id",
    )


def weather_files_compile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Union station files with varying delimiters and column orders, keeping values as strings.

    Reads the ``weather_files`` table, or the ``DEP/NAME.csv`` files under ``files_dir``. Lines with
    too many fields are skipped and those with too few are padded. Writes ``compiled``, a
    comma-separated CSV partitioned by department with every column found, and ``skipped_files``.
    Returns the station, date and selected measures.

    An oversized header, e.g. from a file with missing line endings, does not affect other files.
    The file is listed in ``oversized_files``, and its extra columns go to ``surplus_fields``.
    """
    output = JobOutput(spark, out_dir, "weather_files_compile")
    if files_dir:
        files, raw_lines = read_weather_folder(spark, files_dir)
        files = headers = materialize(files)
    else:
        files = read_table(spark, data_dir, "weather_files")
        raw_lines = None
        headers = materialize(header_lines(files))
    n_skipped = output.table("skipped_files").write(skipped_files(headers))
    any_readable = headers.count() > n_skipped
    if not any_readable:
        log.warning(
            "None of the %d weather files is readable, so nothing is compiled.",
            n_skipped,
        )

    output_columns = wide_columns(headers) or list(HEADER_NAMES.values())
    fields = {f"field_{index}": header for index, header in enumerate(output_columns)}
    lines = file_lines(files, fields, raw_lines).where("extra_fields <= 0")
    sorted_lines = lines.drop("line").sortWithinPartitions("dep", "file_id", "line_no")
    wide_df = sorted_lines.select("dep", *fields).toDF(
        *_disambiguate_column_names(["dep", *output_columns])
    )
    extra_columns = materialize(surplus_columns(headers, output_columns))
    oversized = extra_columns.groupBy("file_id", "file_name").agg(
        F.expr("count(*) AS surplus_columns")
    )
    n_oversized = output.table("oversized_files").write(oversized)
    extra_values = surplus_fields(
        extra_columns, lines if n_oversized else lines.limit(0)
    )
    output.report(
        any_file_readable=any_readable,
        skipped_files=n_skipped,
        compiled_lines=output.csv("compiled", ["dep"], separator=",").write(wide_df),
        oversized_files=n_oversized,
        surplus_fields=output.table("surplus_fields").write(extra_values),
    )
    readings = file_lines(files, HEADER_NAMES, raw_lines).where("extra_fields <= 0")
    return readings.select("file_id", "line_no", "dep", *HEADER_NAMES)


def _disambiguate_column_names(names: Sequence[str]) -> list[str]:
    """Append underscores to case-insensitive duplicate column names, which Spark cannot write."""
    unique_names: dict[str, str] = {}
    for name in names:
        while name.lower() in unique_names:
            name += "_"
        unique_names[name.lower()] = name
    return list(unique_names.values())


def weather_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each downloaded weather file was parsed and how many lines were dropped."""
    return audit_files(read_table(spark, data_dir, "weather_files"))


def commune_codes_scrape(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract postal code, name and commune code from the saved HTML lists.

    Overwrites the ``codes`` JSON output from any previous run, and reads the records back with
    their declared schema.
    """
    output = JobOutput(spark, out_dir, "commune_codes_scrape")
    codes = output.json("codes")
    output.report(
        codes=codes.write(
            scrape_commune_codes(read_table(spark, data_dir, "web_files"))
        )
    )
    return codes.read()
