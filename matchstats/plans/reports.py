"""Whole study reports: many small result tables folded into one long, printable table.

Every section of a report is an ordinary result DataFrame. :func:`long_form`
turns each into rows of (section, key, metric, value) with ``unpivot``, and the
sections are unioned, so the whole report is one lazy plan. The sections of
single players cover every player, or those with one of the given display names
(exact match, an unknown name gives no rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchstats.functions.columns import AGE_BRACKETS, AGE_COHORTS
from matchstats.plans import age, careers
from matchstats.plans.matches import latest_matches
from matchstats.sources.storage import materialize
from matchstats.sources.tables import read_match_results

REPORT_COLUMNS = ["section_order", "section", "key", "metric", "value"]
PLAYER_SECTIONS = (
    "player_career_summary", "player_surface_record", "player_specialization_trend", "career_surface_shifts",
    "player_trajectory", "player_age_record", "year_over_year_change", "wins_losses_by_surface", "grand_slam_record",
)
"""Sections with rows for single players; the size of the others doesn't depend on the number of players."""


def long_form(order: int, section: str, df: DataFrame, keys: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Rows (section, key, metric, value): ``keys`` joined as ``k=v; ...``, one row per metric."""
    key = F.concat_ws(
        "; ", *[F.concat(F.lit(f"{k}="), F.coalesce(F.col(k).cast("string"), F.lit("null"))) for k in keys]
    )
    values = df.select(key.alias("key"), *[F.col(m).cast("double").alias(m) for m in metrics])
    return values.unpivot("key", list(metrics), "metric", "value").select(
        F.lit(order).alias("section_order"), F.lit(section).alias("section"), "key", "metric", "value"
    )


def select_players(rows: DataFrame, names: Sequence[str], name_col: str = "player_name") -> DataFrame:
    """Rows of the players whose display name is exactly one of ``names``."""
    return rows.where(F.col(name_col).isin(*names))


def drill_down_ids(deliveries: DataFrame, names: Sequence[str]) -> DataFrame:
    """Ids and names of the players displayed under ``names``."""
    return select_players(careers.player_display_name(deliveries), names).select("player_id", "player_name")


def _report(
    sections: list[tuple[str, DataFrame, Sequence[str], Sequence[str]]], deliveries: DataFrame, names: Sequence[str] | None
) -> DataFrame:
    if names is not None:
        players = materialize(drill_down_ids(deliveries, names)).select("player_id")
        sections = [
            (name, df.join(players, "player_id", "left_semi") if name in PLAYER_SECTIONS else df, keys, metrics)
            for name, df, keys, metrics in sections
        ]
    parts = [long_form(i, name, df, keys, metrics) for i, (name, df, keys, metrics) in enumerate(sections, start=1)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def age_study(deliveries: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Records by bracket and whole age, peaks, correlations, specialisation and player drill-downs."""
    deliveries = latest_matches(deliveries)
    record = materialize(age.age_surface_record(deliveries))
    whole = materialize(age.win_rate_by_whole_age(deliveries))
    return _report(
        [
            ("win_rate_by_age", age.win_rate_by_age(deliveries), ["age_bracket", "surface"], ["matches", "win_rate"]),
            ("age_surface_record", record, ["age_bracket", "surface"], ["matches", "wins", "win_rate"]),
            ("win_rate_by_whole_age", whole, ["whole_age", "surface"], ["matches", "win_rate"]),
            ("peak_age", age.peak_age(deliveries), ["surface", "peak_age"], ["win_rate", "matches"]),
            ("peak_age_bracket", age.peak_age_bracket(record), ["surface", "age_bracket"], ["win_rate"]),
            ("top_ages", age.top_ages(whole), ["surface", "rank", "whole_age"], ["win_rate", "matches"]),
            ("age_outcome_correlation", age.age_outcome_correlation(deliveries), ["surface"], ["r", "n_rows"]),
            ("age_rate_correlation", age.age_rate_correlation(whole), ["surface"], ["r", "n_ages"]),
            ("age_bracket_change", age.age_bracket_change(record), ["surface"], ["early_change", "late_change"]),
            (
                "specialization_by_age",
                age.specialization_by_age(deliveries),
                ["age_bracket"],
                ["avg_specialization", "avg_spread", "n_players"],
            ),
            (
                "gated_specialization_by_age",
                age.gated_specialization_by_age(deliveries),
                ["age_bracket"],
                ["avg_specialization", "avg_range", "n_players"],
            ),
            (
                "player_career_summary",
                careers.player_career_summary(deliveries),
                ["player_id", "player_name"],
                ["total_matches", "min_age", "max_age", "first_season", "last_season"],
            ),
            (
                "player_surface_record",
                careers.player_surface_record(deliveries),
                ["player_id", "player_name", "surface"],
                ["matches", "wins", "win_rate"],
            ),
            (
                "player_specialization_trend",
                careers.player_specialization_trend(deliveries),
                ["player_id", "age_bracket", "best_surface", "worst_surface"],
                ["total_matches", "dev", "range"],
            ),
            (
                "career_surface_shifts",
                careers.career_surface_shifts(deliveries),
                ["player_id", "age_bracket", "best_surface"],
                ["total_matches", "best_rate"],
            ),
            (
                "player_trajectory",
                careers.player_trajectory(deliveries),
                ["player_id", "season", "surface"],
                ["matches", "win_rate"],
            ),
            (
                "player_age_record",
                careers.player_age_record(deliveries),
                ["player_id", "age_bracket", "surface"],
                ["matches", "win_rate"],
            ),
        ],
        deliveries,
        names,
    )


def career_study(deliveries: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Cohorts, career-half changes, specialists, early-versus-later preferences and major-event records."""
    deliveries = latest_matches(deliveries)
    cohorts = materialize(age.cohort_surface_record(deliveries))
    improvement = materialize(careers.career_half_improvement(deliveries))
    spread = materialize(careers.gated_spread(deliveries))
    preferences = materialize(careers.preference_development(deliveries))
    trajectory = materialize(careers.player_trajectory(deliveries))
    return _report(
        [
            ("cohort_surface_record", cohorts, ["cohort", "surface"], ["matches", "wins", "win_rate"]),
            ("cohort_relative_strength", age.cohort_relative_strength(cohorts), ["cohort", "surface"], ["relative"]),
            ("participant_age_by_year", age.participant_age_by_year(deliveries), ["season", "surface"], ["player_rows", "avg_age"]),
            ("top_improvers", careers.top_improvers(improvement), ["surface", "rank", "player_id", "player_name"], ["improvement"]),
            ("top_decliners", careers.top_decliners(improvement), ["surface", "rank", "player_id", "player_name"], ["improvement"]),
            (
                "widest_gated_spread",
                careers.widest_gated_spread(spread),
                ["rank", "player_id", "player_name", "best_surface", "worst_surface"],
                ["spread", "total_matches"],
            ),
            (
                "narrowest_gated_spread",
                careers.narrowest_gated_spread(spread),
                ["rank", "player_id", "player_name", "best_surface", "worst_surface"],
                ["spread", "total_matches"],
            ),
            ("spread_by_period", careers.spread_by_period(preferences), ["period"], ["avg_spread", "n_players"]),
            ("best_surface_change_rate", careers.best_surface_change_rate(preferences), [], ["n_players", "n_changed", "pct"]),
            (
                "changed_surface_examples",
                careers.changed_surface_examples(preferences).withColumn("changed", F.lit(1)),
                ["rank", "player_id", "player_name", "early_best", "later_best"],
                ["changed"],
            ),
            ("player_trajectory", trajectory, ["player_id", "season", "surface"], ["matches", "win_rate"]),
            (
                "year_over_year_change",
                careers.year_over_year_change(trajectory),
                ["player_id", "surface", "prev_season", "season"],
                ["change"],
            ),
            ("wins_losses_by_surface", careers.wins_losses_by_surface(deliveries), ["player_id", "surface"], ["wins", "losses"]),
            ("grand_slam_record", careers.grand_slam_record(deliveries), ["player_id", "surface"], ["wins", "losses"]),
        ],
        deliveries,
        names,
    )


def reading_order(key: str) -> list[tuple]:
    """Sort key of a report line: age groups from young to old, numbers by value, other values as text."""
    groups = {label: i for i, (label, *_) in enumerate((*AGE_BRACKETS, *AGE_COHORTS))}
    values = [part.partition("=")[2] for part in key.split("; ")]
    numbers = [groups[v] if v in groups else float(v) if v.lstrip("-").replace(".", "", 1).isdecimal() else None for v in values]
    return [(n is None, 0 if n is None else n, v) for n, v in zip(numbers, values)]


def print_report(report: DataFrame, players: bool = False) -> None:
    """Print a report section by section.

    Only with ``players`` are the sections of single players printed too; ask for
    them where the report was made for a few names.
    """
    current = None
    report = report if players else report.where(~F.col("section").isin(*PLAYER_SECTIONS))
    for row in sorted(report.collect(), key=lambda r: (r["section_order"], reading_order(r["key"]), r["metric"])):
        if row["section"] != current:
            current = row["section"]
            print(f"\n== {current} ==")
        value = "null" if row["value"] is None else f"{row['value']:.4f}"
        print(f"  {row['key']:<60} {row['metric']:<20} {value}")


def run_age_study_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_study(read_match_results(spark, data_dir)).select(*REPORT_COLUMNS)


def run_career_study_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return career_study(read_match_results(spark, data_dir)).select(*REPORT_COLUMNS)
