"""Fire register jobs: ingest exports, upsert the register and build the fire history."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from garrigue.columns import COORDINATES, FIRE_DETAIL_COLUMNS
from garrigue.functions.dates import alert_time
from garrigue.functions.expressions import all_not_null, with_exprs
from garrigue.functions.text import normalize_department_code
from garrigue.operators.rows import get_last_row_per_key, value_counts
from garrigue.operators.skew import skew_aware_join
from garrigue.operators.upsert import upsert
from garrigue.session import materialize
from garrigue.sources.fire_exports import (
    USUAL_PREAMBLE_LINES,
    export_lines,
    exported_fires,
    read_export_folder,
)
from garrigue.sources.output import JobOutput
from garrigue.sources.tables import read_table

_EXPORT_ORDER = ("export_id", "line_no")
# Map out-of-range years to null so that a typo does not create a new partition.
_FILED_YEAR = "if(annee BETWEEN 1900 AND 2199, annee, NULL) AS filed_year"
_DETAILS_HASH = f"sha2(to_json(struct({', '.join(FIRE_DETAIL_COLUMNS)})), 256)"


def clean_fires(fires: DataFrame) -> DataFrame:
    """Drop fires without a town, pad ``departement`` and parse ``alert_time``."""
    cleaning_exprs = {
        "departement": normalize_department_code("departement"),
        "alert_time": alert_time("date_alerte"),
    }
    return with_exprs(fires.where("nom_commune IS NOT NULL"), cleaning_exprs)


def build_fire_history(fires: DataFrame, town_coords: DataFrame) -> DataFrame:
    """Join cleaned fires to coordinates on the exact town name, returning one row per match."""
    valid_coords = town_coords.where(all_not_null(COORDINATES)).withColumnRenamed(
        "ville", "nom_commune"
    )
    return skew_aware_join(
        clean_fires(fires), valid_coords, ["nom_commune"]
    ).selectExpr(
        "numero",
        "departement",
        "code_insee",
        "nom_commune",
        *COORDINATES,
        "alert_time",
        "surface_m2",
        "nature",
        "1 AS feux",
    )


def read_fire_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input tables and apply ``build_fire_history``."""
    return build_fire_history(
        *(read_table(spark, data_dir, name) for name in ("fires", "town_coords"))
    )


def fire_exports_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
    skip_lines: int | Mapping[str, int] = USUAL_PREAMBLE_LINES,
) -> DataFrame:
    """Read register exports, skip their preambles and union them by column name.

    Reads the ``fire_exports`` table, or the files under ``files_dir`` with ``skip_lines`` preamble
    lines. Writes ``register`` as CSV and lines with extra fields to ``quarantine``.
    """
    out = JobOutput(spark, out_dir, "fire_exports_ingest")
    if files_dir:
        lines = read_export_folder(spark, files_dir, skip_lines)
    else:
        lines = export_lines(read_table(spark, data_dir, "fire_exports"))
    lines = materialize(lines)
    fires = exported_fires(lines)
    malformed_lines = lines.where("extra_fields > 0").select(*_EXPORT_ORDER, "line")
    out.report(
        fires=out.csv("register", order=_EXPORT_ORDER).write(fires),
        quarantined=out.table("quarantine").write(malformed_lines),
    )
    return fires


def fire_history_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the fire history: parsed alert times, town coordinates and the fire flag.

    Fires without a town are dropped and counted. Writes ``history`` (CSV), ``unreadable_times`` and
    ``ambiguous_towns`` (names with multiple coordinate rows, which duplicate fires in the join).
    """
    out = JobOutput(spark, out_dir, "fire_history_build")
    fires, coords = (
        read_table(spark, data_dir, name) for name in ("fires", "town_coords")
    )
    history = build_fire_history(fires, coords)
    invalid_times = (
        clean_fires(fires).where("alert_time IS NULL").select("numero", "date_alerte")
    )
    ambiguous_towns = value_counts(
        coords.where(all_not_null(COORDINATES)), "ville"
    ).where("count > 1")
    out.report(
        history_rows=out.csv("history", order=["numero"]).write(history),
        dropped_without_town=fires.where("nom_commune IS NULL").count(),
        unreadable_times=out.table("unreadable_times").write(invalid_times),
        ambiguous_towns=out.table("ambiguous_towns").write(ambiguous_towns),
    )
    return history


def fire_register_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new exports into the stored register, keeping the latest version of each fire.

    The first run loads ``register``, partitioned by year, from ``fires``; ``change_kind`` compares
    each fire with that initial load. Rows track their source export, so replaying the same or older
    exports is a no-op. Lines with extra fields or a null ``numero`` go to ``quarantine``.
    """
    out = JobOutput(spark, out_dir, "fire_register_upsert")
    register = out.table("register", ["filed_year"])
    if not register.exists():
        audit_exprs = {
            "export_id": "bigint(NULL)",
            "line_no": "int(NULL)",
            "first_digest": _DETAILS_HASH,
        }
        fires = read_table(spark, data_dir, "fires").distinct()
        register.write(with_exprs(fires, audit_exprs).selectExpr("*", _FILED_YEAR))
    lines = materialize(export_lines(read_table(spark, data_dir, "fire_exports")))
    rejected_lines = lines.where("extra_fields > 0 OR numero IS NULL")
    reason_expr = "if(extra_fields > 0, 'overlong', 'no_numero') AS reason"
    n_rejected = out.table("quarantine").write(
        rejected_lines.selectExpr(*_EXPORT_ORDER, "line", reason_expr)
    )
    updates = exported_fires(lines).where("numero IS NOT NULL")
    updates = _get_latest_versions(
        with_exprs(updates, {"first_digest": "string(NULL)"})
    )
    upsert(register, updates, ["numero"], _get_latest_versions, moving=["filed_year"])
    out.report(quarantined=n_rejected)
    change_kind_expr = (
        f"CASE WHEN first_digest IS NULL THEN 'inserted' WHEN export_id IS NULL"
        f" OR first_digest = {_DETAILS_HASH} THEN 'unchanged' ELSE 'updated' END AS change_kind"
    )
    return register.read().selectExpr("numero", *FIRE_DETAIL_COLUMNS, change_kind_expr)


def _get_latest_versions(fires: DataFrame) -> DataFrame:
    columns = [*FIRE_DETAIL_COLUMNS, *_EXPORT_ORDER]
    digest_expr = "max(first_digest) AS first_digest"
    return get_last_row_per_key(
        fires, ["numero"], _EXPORT_ORDER, columns, digest_expr
    ).selectExpr("*", _FILED_YEAR)


def register_csv_handover(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the register as semicolon-delimited CSV and return the data read back from it.

    The round trip preserves all values, except that empty strings become null. The files are read
    with their declared schema, and a mismatched header raises an error.
    """
    out = JobOutput(spark, out_dir, "register_csv_handover")
    csv_output = out.csv("register", order=["numero"])
    out.report(fires=csv_output.write(read_table(spark, data_dir, "fires")))
    return csv_output.read().replace("", None)
