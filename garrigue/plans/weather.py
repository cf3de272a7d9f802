"""Weather jobs: parse station readings, add towns and moving averages, and upsert the archive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from garrigue.columns import (
    MOVING_AVERAGE_WINDOWS,
    AVERAGED_MEASURES,
    MOVING_AVERAGE_COLUMNS,
    DAY_ORDER,
    CORSICA_CODE,
    MEASURES,
    QUALITY_FLAGS,
    UNUSED_MEASURES,
)
from garrigue.departments import Departments
from garrigue.functions.dates import parse_compact_date
from garrigue.functions.expressions import (
    all_not_null,
    with_column_evaluated_once,
    literal,
    with_exprs,
)
from garrigue.functions.text import (
    parse_decimal,
    plain_decimals,
    extract_commune_code,
    normalize_station_id,
    title_case,
)
from garrigue.operators.rows import get_last_row_per_key, value_counts
from garrigue.operators.series import centred_means, with_series_features
from garrigue.operators.skew import skew_aware_join
from garrigue.operators.upsert import upsert
from garrigue.plans.collection import commune_codes_scrape
from garrigue.session import materialize, run_concurrently
from garrigue.sources.output import JobOutput
from garrigue.sources.tables import read_table
from garrigue.sources.weather_files import file_lines, skipped_files

ON_ISLAND = f"dep = {literal(CORSICA_CODE)}"
STATION_DAY = ("poste", "obs_date")
READING_ORDER = (*STATION_DAY, "row_id")

# Sort order for deduplicating downloads: the last line per station and day is the latest version.
DOWNLOAD_ORDER = ("fetched_at", "file_id", "line_no")

# Above this many measures, parsing in Arrow batches is worth the Python serialisation overhead.
_MAX_MEASURES_IN_SQL = 10

_RAW_KEY = ("row_id", "dep", "poste", "date_txt")
_REJECTION_REASON = (
    f"CASE WHEN {normalize_station_id('poste')} IS NULL THEN 'bad_poste'"
    f" WHEN {parse_compact_date('date_txt')} IS NULL THEN 'bad_date' END"
)


def read_raw_readings(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = MEASURES,
    repartition: bool = True,
) -> DataFrame:
    """Read unparsed ``station_days`` rows with the given measures."""
    return read_table(
        spark, data_dir, "station_days", [*_RAW_KEY, *measures], spread=repartition
    )


def valid_readings(raw_readings: DataFrame) -> DataFrame:
    """Keep rows with a valid station ID and date, parsing ``obs_date`` and the numeric measures."""
    key_expr = f"struct({normalize_station_id('poste')} AS poste, {parse_compact_date('date_txt')} AS obs_date)"
    key_fields = {"poste": "_key.poste", "date_txt": "_key.obs_date"}
    valid_rows = with_column_evaluated_once(raw_readings, "_key", key_expr).where(
        all_not_null(key_fields.values())
    )
    readings = valid_rows.selectExpr(
        *(key_fields.get(name, name) for name in raw_readings.columns)
    )
    measures = [name for name in raw_readings.columns if name in MEASURES]
    if len(measures) <= _MAX_MEASURES_IN_SQL:
        return with_exprs(readings, {name: parse_decimal(name) for name in measures})
    return readings.withColumns({name: plain_decimals(name) for name in measures})


def get_invalid_readings(raw_readings: DataFrame) -> DataFrame:
    """Return the raw rows rejected by ``valid_readings``, with a ``reason`` column."""
    return raw_readings.selectExpr("*", f"{_REJECTION_REASON} AS reason").where(
        "reason IS NOT NULL"
    )


def downloaded_readings(lines: DataFrame) -> DataFrame:
    """Parse the valid readings from weather file lines."""
    return valid_readings(lines.where("extra_fields <= 0").drop("line", "extra_fields"))


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines rejected by ``downloaded_readings``, with a ``reason`` column."""
    reason_expr = f"if(extra_fields > 0, 'overlong', {_REJECTION_REASON}) AS reason"
    return lines.selectExpr("file_id", "line_no", "line", reason_expr).where(
        "reason IS NOT NULL"
    )


def build_official_town_lookup(communes: DataFrame) -> DataFrame:
    """Map commune codes to postal codes and town names, title-cased to match the fire register."""
    return communes.selectExpr(
        "code_insee", "code_postal", f"{title_case('commune')} AS ville"
    )


def build_scraped_town_lookup(scraped_codes: DataFrame) -> DataFrame:
    """Map scraped commune codes, which cover Corsican stations, to postal codes and town names."""
    return scraped_codes.selectExpr(
        "code_insee", "code_postale AS code_postal", "nom_de_la_commune AS ville"
    )


def with_town(readings: DataFrame, town_lookup: DataFrame) -> DataFrame:
    """Join readings to their station's commune. Duplicate lookup keys produce duplicate readings."""
    readings_with_code = with_exprs(
        readings, {"code_insee": extract_commune_code("poste")}
    )
    insert_index = readings.columns.index("obs_date") + 1
    columns = [
        *readings.columns[:insert_index],
        *town_lookup.columns,
        *readings.columns[insert_index:],
    ]
    return skew_aware_join(readings_with_code, town_lookup, ["code_insee"]).selectExpr(
        *columns
    )


def with_station_averages(
    readings: DataFrame, department_filter: Departments = Departments()
) -> DataFrame:
    """Add centred moving averages per station, then apply ``department_filter``.

    Averages use all of a matching station's rows, including those in other departments. Other
    stations are filtered out before the sort.
    """
    if department_filter.codes:
        stations = department_filter.select(readings).select("poste").distinct()
        readings = skew_aware_join(readings, stations, ["poste"], "left_semi")
    averages = centred_means(AVERAGED_MEASURES, MOVING_AVERAGE_WINDOWS)
    return department_filter.select(
        with_series_features(readings, ["poste"], DAY_ORDER, averages)
    )


def weather_clean_mainland(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    departments: Sequence[str] | None = None,
) -> DataFrame:
    """Parse the mainland readings, drop flags and unused measures, and add town and postal code.

    Writes ``readings`` as CSV and invalid rows to ``quarantine``. Only the given ``departments``
    (all by default) are read, and only their partitions are overwritten in both outputs.
    """
    out = JobOutput(spark, out_dir, "weather_clean_mainland")
    department_filter = Departments(departments)
    archive = department_filter.select(
        read_table(spark, data_dir, "station_days", spread=True)
    )
    raw_readings = archive.drop(*QUALITY_FLAGS, *UNUSED_MEASURES).where(
        f"NOT {ON_ISLAND}"
    )
    town_lookup = build_official_town_lookup(read_table(spark, data_dir, "communes"))
    readings = with_town(valid_readings(raw_readings), town_lookup)
    out.report(
        readings=department_filter.store(
            out.csv("readings", ["dep"], READING_ORDER), readings
        ),
        quarantined=department_filter.store(
            out.table("quarantine", ["dep"]), get_invalid_readings(raw_readings)
        ),
    )
    return readings


def weather_clean_island(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the Corsican readings and look up their towns in the scraped code list.

    Writes ``readings`` as CSV and invalid rows to ``quarantine``. Codes listed more than once
    duplicate readings in the join and are reported in ``repeated_codes``.
    """
    out = JobOutput(spark, out_dir, "weather_clean_island")
    raw_readings = read_raw_readings(spark, data_dir).where(ON_ISLAND).drop("dep")
    scraped_codes = commune_codes_scrape(spark, data_dir, out.out_dir)
    readings = with_town(
        valid_readings(raw_readings), build_scraped_town_lookup(scraped_codes)
    )
    duplicate_codes = value_counts(scraped_codes, "code_insee").where("count > 1")
    out.report(
        readings=out.csv("readings", order=READING_ORDER).write(readings),
        quarantined=out.table("quarantine").write(get_invalid_readings(raw_readings)),
        repeated_codes=out.table("repeated_codes").write(duplicate_codes),
    )
    return readings


def weather_moving_averages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    departments: Sequence[str] | None = None,
) -> DataFrame:
    """Average rainfall, evapotranspiration, wind and minimum temperature over 31 and 365 readings.

    Windows are centred and partitioned by station. Writes ``readings`` as CSV with all measures and
    the eight moving averages, overwriting only the given ``departments`` (all by default).
    """
    out = JobOutput(spark, out_dir, "weather_moving_averages")
    department_filter = Departments(departments)
    readings = with_station_averages(
        valid_readings(read_raw_readings(spark, data_dir)), department_filter
    )
    csv_output = out.csv("readings", ["dep"], READING_ORDER)
    out.report(readings=department_filter.store(csv_output, readings))
    return department_filter.read(csv_output).selectExpr(
        "row_id", *STATION_DAY, *MOVING_AVERAGE_COLUMNS
    )


def weather_archive_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new downloads into the stored archive, keeping one reading per station and day.

    The first run loads ``archive``, partitioned by department and year, from ``station_days``. The
    latest downloaded line takes precedence, followed by the last archived row. Rows track their
    source, so replaying the same or older files is a no-op. Only partitions with incoming readings
    are rewritten. Invalid input goes to the three ``quarantine`` tables.
    """
    out = JobOutput(spark, out_dir, "weather_archive_upsert")
    files = read_table(spark, data_dir, "weather_files")
    archive = out.table("archive", ["dep", "annee"])

    def parse_updates(lines: DataFrame) -> DataFrame:
        return with_exprs(downloaded_readings(lines), {"row_id": "bigint(NULL)"})

    def bootstrap_archive() -> None:
        if not archive.exists():
            raw_readings = read_raw_readings(spark, data_dir)
            out.table("quarantine_rows").write(get_invalid_readings(raw_readings))
            empty_updates = parse_updates(file_lines(files)).limit(0)
            initial_readings = valid_readings(raw_readings).unionByName(
                empty_updates, allowMissingColumns=True
            )
            archive.write(_deduplicate_readings(initial_readings))

    def ingest_downloads() -> tuple[DataFrame, dict[str, int]]:
        lines = materialize(file_lines(files))
        return materialize(_deduplicate_readings(parse_updates(lines))), {
            "quarantined_files": out.table("quarantine_files").write(
                skipped_files(files)
            ),
            "quarantined_lines": out.table("quarantine_lines").write(
                get_rejected_lines(lines)
            ),
        }

    with out.scratch():
        _, (updates, quarantine_counts) = run_concurrently(
            spark, bootstrap_archive, ingest_downloads
        )
        upsert(archive, updates, STATION_DAY, _deduplicate_readings, moving=["dep"])
    out.report(**quarantine_counts)
    change_kind_expr = (
        "CASE WHEN file_id IS NULL THEN 'kept' WHEN row_id IS NULL THEN 'inserted'"
        " ELSE 'replaced' END AS change_kind"
    )
    return archive.read().selectExpr(*STATION_DAY, "dep", change_kind_expr, *MEASURES)


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the latest row per station and day, preserving ``row_id`` if the archive had that day."""
    order_by = [*DOWNLOAD_ORDER, "row_id"]
    columns = ["dep", *DOWNLOAD_ORDER, *MEASURES]
    latest_readings = get_last_row_per_key(
        readings, STATION_DAY, order_by, columns, "max(row_id) AS row_id"
    )
    return latest_readings.selectExpr("*", "year(obs_date) AS annee")
