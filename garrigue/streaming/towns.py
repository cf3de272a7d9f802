"""Streaming jobs that maintain each town's drought state and fire risk from daily records."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from garrigue.columns import DAY_ORDER, TOWN_KEY, TOWN_ROW_COLUMNS
from garrigue.functions.expressions import to_columns
from garrigue.operators.rows import get_last_row_per_key
from garrigue.operators.skew import skew_aware_join
from garrigue.operators.upsert import upsert
from garrigue.plans.features import HOT_DAY_CELSIUS
from garrigue.plans.risk import read_weather_model
from garrigue.plans.survival_data import WEATHER_FEATURES
from garrigue.session import materialize
from garrigue.sources.output import JobOutput, Partition, Table
from garrigue.streaming.runner import TriggerConfig, read_stream, run_stream
from garrigue.survival.baseline import PROBABILITY_COLUMNS
from garrigue.survival.model import RiskModel, saved_model

_SORT_KEY = f"struct({', '.join(DAY_ORDER)})"

# Per-row expressions for the state columns. Each town stores the maximum (latest) value.
_LATEST_MARKER_EXPRS = {
    "last_day": "obs_date",
    "last_fire_date": "if(feux = 1, obs_date, NULL)",
    "last_wet": f"if(rr != 0, {_SORT_KEY}, NULL)",
    "last_mild": f"if(tx <= {HOT_DAY_CELSIUS}, {_SORT_KEY}, NULL)",
}


def stream_town_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each town's current dry and hot streaks and days since its last fire in ``towns``.

    A late-arriving wet day can break a streak at any point, so rows in active streaks are stored
    in ``streak_rows``. Rows before a break can never rejoin the streak and are dropped.
    """
    output = JobOutput(spark, out_dir, "stream_town_state")
    towns_table = output.table("towns", ["dep"])
    streak_rows_table = output.table("streak_rows", ["dep"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_partitions = towns_table.partitions_of(batch_df)
        marker_exprs = (
            f"{expr} AS {name}" for name, expr in _LATEST_MARKER_EXPRS.items()
        )
        updates_df = batch_df.selectExpr(*TOWN_KEY, "1L AS n_rows", *marker_exprs)
        state_aggs = to_columns(
            "sum(n_rows) AS n_rows",
            *(f"max({name}) AS {name}" for name in _LATEST_MARKER_EXPRS),
        )
        state_df = materialize(
            _union_with_stored(updates_df, towns_table, affected_partitions)
            .groupBy(*TOWN_KEY)
            .agg(*state_aggs)
        )

        streak_exprs = (
            f"{_SORT_KEY} AS place",
            "rr = 0 AS dry",
            f"tx > {HOT_DAY_CELSIUS} AS hot",
        )
        candidates_df = _union_with_stored(
            batch_df.selectExpr(*TOWN_KEY, *streak_exprs),
            streak_rows_table,
            affected_partitions,
        )
        streak_rows_table.replace(
            affected_partitions,
            _filter_active_streak_days(candidates_df, state_df),
            batch_id,
        )
        streak_aggs = to_columns(
            "int(count_if(dry)) AS dry_days", "int(count_if(hot)) AS hot_days"
        )
        streaks_df = (
            streak_rows_table.read(affected_partitions)
            .groupBy(*TOWN_KEY)
            .agg(*streak_aggs)
        )
        towns_table.replace(
            affected_partitions,
            state_df.join(streaks_df, list(TOWN_KEY), "left").fillna(0),
            batch_id,
        )

    stream_df = read_stream(
        spark, data_dir, "town_days", trigger, [*TOWN_ROW_COLUMNS, "feux", "rr", "tx"]
    )
    return run_stream(
        stream_df.where("ville IS NOT NULL"),
        process_batch,
        towns_table,
        output,
        trigger,
    ).selectExpr(
        *TOWN_KEY,
        *("n_rows", "last_day", "dry_days", "hot_days", "last_fire_date"),
        "datediff(last_day, last_fire_date) AS days_since_fire",
    )


def _union_with_stored(
    df: DataFrame, table: Table, partitions: Collection[Partition]
) -> DataFrame:
    return df.union(table.read(partitions).select(df.columns)) if table.exists() else df


def _filter_active_streak_days(
    candidates_df: DataFrame, state_df: DataFrame
) -> DataFrame:
    flagged_df = skew_aware_join(
        candidates_df.where("dry OR hot"), state_df, TOWN_KEY, "inner"
    ).selectExpr(
        *TOWN_KEY,
        "place",
        "dry AND (last_wet IS NULL OR place > last_wet) AS dry",
        "hot AND (last_mild IS NULL OR place > last_mild) AS hot",
    )
    return flagged_df.where("dry OR hot")


def stream_risk_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score incoming daily records and maintain each town's current and peak risk in ``risks``.

    The job saves a snapshot of the linear ``model`` before its first batch and never refits it,
    so that all scores are comparable. The streaming state is one row per town.
    """
    output = JobOutput(spark, out_dir, "stream_risk_scoring")
    model_doc = output.document("model")
    model = RiskModel.load(model_doc)
    if model is None:
        model = saved_model(
            model_doc, lambda: read_weather_model(spark, data_dir, output.out_dir)
        )
    stream_df = read_stream(
        spark, data_dir, "town_days", trigger, [*TOWN_ROW_COLUMNS, *WEATHER_FEATURES]
    )
    latest_scores_df = get_last_row_per_key(
        model.score(stream_df.where("ville IS NOT NULL")),
        TOWN_KEY,
        DAY_ORDER,
        ["row_id", "obs_date", *PROBABILITY_COLUMNS],
        "max(proba_7) AS peak_proba_7",
        "count(*) AS n_scored",
    )
    risks_table = output.table("risks", ["dep"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state only when the batch is evaluated, so materialize it even on replay.
        upsert(risks_table, materialize(batch_df), TOWN_KEY, stamp=batch_id)

    return run_stream(
        latest_scores_df, process_batch, risks_table, output, trigger
    ).selectExpr(
        *TOWN_KEY,
        "row_id",
        "obs_date",
        *PROBABILITY_COLUMNS,
        "peak_proba_7",
        "n_scored",
    )
