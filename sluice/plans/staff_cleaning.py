"""Queries that profile, clean and publish employee data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.jobs.staff import enrich_staff, publish_staff
from sluice.operators.quality import (
    impute_mean,
    profile_nulls,
    find_duplicate_keys,
    remove_outliers,
)
from sluice.operators.reshape import union_with_labels
from sluice.operators.shards import summarize_shard_balance
from sluice.plans.feed_sql import strict_cast_sql
from sluice.plans.workspace import Workspace
from sluice.session import cached, materialize
from sluice.sources.datasets import load


def employee_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich employees, write them to a directory and a table, and read the table back."""
    workspace = Workspace(spark, data_dir)
    enriched_df = enrich_staff(
        load(spark, data_dir, "employees"), load(spark, data_dir, "departments")
    )
    return publish_staff(
        enriched_df, workspace.path("staff_by_department"), workspace.qualified("staff")
    )


EMPLOYEE_BATCH_JOB_SQL = f"""
SELECT id, coalesce(name, 'Unknown') AS name, department, pay AS salary,
    {strict_cast_sql("join_date", "DATE")} AS join_date, pay / 10 AS bonus, pay + pay / 10 AS total_comp,
    CASE WHEN pay >= 7000 THEN 'High' WHEN pay >= 5000 THEN 'Medium' ELSE 'Low' END
        AS salary_category,
    CASE WHEN pay > 6000 AND department = 'Engineering' THEN 'Top Performer'
        WHEN pay > 5000 THEN 'Good Performer' ELSE 'Average' END AS performance,
    location
FROM (SELECT *, coalesce(salary, 0) AS pay FROM employees) LEFT JOIN departments USING (department)
"""


def employee_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of ``employees``."""
    return profile_nulls(load(spark, data_dir, "employees"))


EMPLOYEE_NULL_PROFILE_SQL = """
SELECT count(*) AS n_rows, count(*) - count(id) AS id_nulls, count(*) - count(name) AS name_nulls,
    count(*) - count(department) AS department_nulls, count(*) - count(salary) AS salary_nulls,
    count(*) - count(join_date) AS join_date_nulls,
    count(id || name || department || salary || join_date) AS complete_rows
FROM employees
"""


def drop_incomplete_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows left by each ``dropna`` policy: any null, null salary, under two non-nulls."""
    employees_df = load(spark, data_dir, "employees")
    dfs_by_policy = {
        "any": employees_df.dropna(),
        "subset": employees_df.dropna(subset="salary"),
        "threshold": employees_df.dropna(thresh=2),
    }
    return union_with_labels("policy", dfs_by_policy)


DROP_INCOMPLETE_EMPLOYEES_SQL = """
SELECT 'any' AS policy, * FROM employees WHERE COLUMNS(*) IS NOT NULL
UNION ALL SELECT 'subset', * FROM employees WHERE salary IS NOT NULL
UNION ALL SELECT 'threshold', * FROM employees
WHERE list_count([id::VARCHAR, name, department, salary::VARCHAR, join_date]) >= 2
"""


def fill_and_replace_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the results of filling nulls by type, filling nulls by column and replacing a value."""
    employees_df = load(spark, data_dir, "employees")
    dfs_by_treatment = {
        "fill_zero": employees_df.fillna(0),
        "fill_columns": employees_df.fillna({"name": "Unknown", "salary": 0}),
        "replace": employees_df.replace(
            {"Sales": "Sales Department"}, subset="department"
        ),
    }
    return union_with_labels("treatment", dfs_by_treatment)


FILL_AND_REPLACE_VALUES_SQL = """
SELECT 'fill_zero' AS treatment, * REPLACE (coalesce(salary, 0) AS salary) FROM employees
UNION ALL
SELECT 'fill_columns', * REPLACE (coalesce(salary, 0) AS salary, coalesce(name, 'Unknown') AS name)
FROM employees
UNION ALL
SELECT 'replace', * REPLACE (if(department = 'Sales', 'Sales Department', department) AS department)
FROM employees
"""


def impute_mean_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null salaries with the mean of the non-null salaries."""
    employees_df = load(spark, data_dir, "employees")
    return impute_mean(employees_df.select("id", "department", "salary"), "salary")


IMPUTE_MEAN_SALARY_SQL = """
SELECT id, department, coalesce(salary, mean) AS salary,
    known.salary IS NULL AND mean IS NOT NULL AS was_imputed
FROM (SELECT *, avg(salary) OVER () AS mean FROM employees) known
"""


def salary_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove salary outliers by the interquartile range (IQR) rule and include the bounds used."""
    employees_df = load(spark, data_dir, "employees")
    return remove_outliers(employees_df.select("id", "department", "salary"), "salary")


def duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by more than one employee."""
    return find_duplicate_keys(load(spark, data_dir, "employees"), ["name"])


DUPLICATE_NAMES_SQL = (
    "SELECT name, count(*) AS n_rows FROM employees GROUP BY 1 HAVING n_rows > 1"
)


def redistribute_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition balance for round-robin, hash-by-department and coalesced layouts."""
    with cached(
        load(spark, data_dir, "employees").select("department", "salary")
    ) as employees_df:
        round_robin_df = employees_df.repartition(4)
        dfs_by_layout = {
            "even": round_robin_df,
            "by_department": employees_df.repartition(4, "department"),
            "merged": round_robin_df.coalesce(2),
        }
        summaries = {
            name: summarize_shard_balance(df, "department", "salary")
            for name, df in dfs_by_layout.items()
        }
        report_df = materialize(union_with_labels("layout", summaries))
    return report_df.withColumnsRenamed(
        {
            "n_keys": "n_departments",
            "total": "total_salary",
            "split_keys": "split_departments",
        }
    )
