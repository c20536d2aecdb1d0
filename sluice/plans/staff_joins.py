"""Joins and set operations across employees, departments and the team roster."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.rules import all_not_null, first_match
from sluice.operators.joins import (
    broadcast_if_small,
    left_join_with_indicator,
    full_join_with_indicators,
    prepare_skew_join,
    with_match,
    without_match,
)
from sluice.operators.reshape import union_with_labels
from sluice.operators.sets import intersect_distinct, except_all
from sluice.sources.datasets import load
from sluice.sources.rows import from_rows


def _load_staff_and_roster(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the id and name columns of ``employees`` and ``team_roster``."""
    return [
        load(spark, data_dir, dataset).select("id", "name")
        for dataset in ("employees", "team_roster")
    ]


def roster_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union employees and the roster, both with and without duplicates."""
    employees_df, roster_df = _load_staff_and_roster(spark, data_dir)
    union_df = employees_df.union(roster_df)
    return union_with_labels(
        "union_kind", {"all": union_df, "distinct": union_df.distinct()}
    )


ROSTER_UNION_SQL = """
WITH people AS (SELECT id, name FROM employees UNION ALL SELECT id, name FROM team_roster)
SELECT 'all' AS union_kind, * FROM people UNION ALL SELECT DISTINCT 'distinct', * FROM people
"""


def roster_intersection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (id, name) pairs present in both employees and the roster."""
    return intersect_distinct(*_load_staff_and_roster(spark, data_dir))


ROSTER_INTERSECTION_SQL = """
SELECT id, name FROM employees INTERSECT SELECT id, name FROM team_roster
"""


def roster_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract employees from the roster (EXCEPT ALL), leaving extra memberships and mismatches."""
    employees_df, roster_df = _load_staff_and_roster(spark, data_dir)
    return except_all(roster_df, employees_df)


ROSTER_SURPLUS_SQL = (
    "SELECT id, name FROM team_roster EXCEPT ALL SELECT id, name FROM employees"
)


def employees_with_location(
    spark: SparkSession,
    data_dir: str,
    departments: Iterable[Sequence] | None = None,
    schema: str | Sequence[str] = ("department", "location"),
) -> DataFrame:
    """Inner join employees to the department lookup to add their location.

    To use a custom lookup, pass its rows as ``departments``. ``schema`` is either a DDL string or
    a sequence of column names, in which case the types are inferred.
    """
    if departments is None:
        lookup_df = load(spark, data_dir, "departments")
    else:
        lookup_df = from_rows(spark, departments, schema)
    lookup_df = lookup_df.select(
        F.col("department").alias("listed_department"), "location"
    )
    employees_df = load(spark, data_dir, "employees").select(
        "id", "name", "salary", "department"
    )
    return employees_df.join(
        broadcast_if_small(lookup_df), F.col("department") == F.col("listed_department")
    )


EMPLOYEES_WITH_LOCATION_SQL = """
SELECT id, name, salary, department, department AS listed_department, location
FROM employees JOIN departments USING (department)
"""


def roster_with_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the roster to employees on id and flag the matched rows."""
    roster_df = load(spark, data_dir, "team_roster").select(
        "id", "team", F.col("name").alias("roster_name")
    )
    employees_df = load(spark, data_dir, "employees").withColumnRenamed(
        "name", "employee_name"
    )
    return left_join_with_indicator(
        roster_df, employees_df.drop("join_date"), ["id"], found="is_employee"
    )


ROSTER_WITH_EMPLOYEE_SQL = """
SELECT entry.id, team, entry.name AS roster_name, staff.name AS employee_name, department, salary,
    staff.id IS NOT NULL AS is_employee
FROM employees staff RIGHT JOIN team_roster entry ON entry.id = staff.id
"""


def department_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join employees and departments, labeling each row with its match status."""
    employees_df = load(spark, data_dir, "employees")
    departments_df = load(spark, data_dir, "departments")
    unmatched_conditions = {
        "employee_only": ~F.col("in_lookup"),
        "department_only": ~F.col("in_facts"),
    }
    match_status = first_match(unmatched_conditions, "both").alias("match_status")
    joined_df = full_join_with_indicators(employees_df, departments_df, ["department"])
    return joined_df.select(
        "department", "id", "name", "salary", "location", match_status
    )


DEPARTMENT_RECONCILIATION_SQL = """
SELECT department, id, name, salary, location,
    CASE WHEN id IS NULL THEN 'department_only'
        WHEN departments.department IS NULL THEN 'employee_only' ELSE 'both' END AS match_status
FROM employees FULL JOIN departments USING (department)
"""


def employees_on_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees with at least one roster entry (left semi join)."""
    return with_match(
        load(spark, data_dir, "employees"), load(spark, data_dir, "team_roster"), ["id"]
    )


EMPLOYEES_ON_TEAMS_SQL = "SELECT * FROM employees SEMI JOIN team_roster USING (id)"


def employees_without_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees with no roster entry (left anti join)."""
    roster_df = load(spark, data_dir, "team_roster")
    return without_match(load(spark, data_dir, "employees"), roster_df, ["id"])


EMPLOYEES_WITHOUT_TEAM_SQL = "SELECT * FROM employees ANTI JOIN team_roster USING (id)"


def teammate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team member's teammates and the roster entry pairs formed with them.

    Uses aggregates to avoid a self-join, whose output would be quadratic in team size.
    """
    roster_df = load(spark, data_dir, "team_roster").filter(all_not_null("team", "id"))
    member_counts_df = roster_df.groupBy("team", "id").agg(
        F.count("*").alias("n_entries")
    )
    team_counts_df = member_counts_df.groupBy("team").agg(
        F.count("*").alias("people"), F.sum("n_entries").alias("entries")
    )
    return member_counts_df.join(prepare_skew_join(team_counts_df), "team").selectExpr(
        "team",
        "id",
        "people - 1 AS n_teammates",
        "n_entries * (entries - n_entries) AS n_pairings",
    )


TEAMMATE_COUNTS_SQL = """
SELECT team, id, count(*) OVER (PARTITION BY team) - 1 AS n_teammates,
    (count(*) * (sum(count(*)) OVER (PARTITION BY team) - count(*)))::BIGINT AS n_pairings
FROM team_roster WHERE team IS NOT NULL AND id IS NOT NULL GROUP BY team, id
"""
