"""Headcount and payroll aggregations, company-wide and by department."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.jobs.staff import LOWEST_BAND, SALARY_BANDS, salary_band
from sluice.operators.aggregates import aggregate
from sluice.operators.reshape import pivot
from sluice.operators.sql import run_sql
from sluice.sources.datasets import load


def company_salary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute company-wide headcount and salary statistics."""
    aggregations = {
        "total_count": ("*", "count"),
        "total_salary": ("salary", "sum"),
        "avg_salary": ("salary", "mean"),
        "min_salary": ("salary", "min"),
        "max_salary": ("salary", "max"),
        "stddev_salary": ("salary", "stddev"),
    }
    return aggregate(load(spark, data_dir, "employees"), [], aggregations)


COMPANY_SALARY_TOTALS_SQL = """
SELECT count(*) AS total_count, sum(salary)::BIGINT AS total_salary, avg(salary) AS avg_salary,
    min(salary) AS min_salary, max(salary) AS max_salary, stddev_samp(salary) AS stddev_salary
FROM employees
"""


def department_salary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headcount and salary statistics per department."""
    aggregations = {
        "employee_count": ("*", "count"),
        "avg_salary": ("salary", "mean"),
        "total_salary": ("salary", "sum"),
        "min_salary": ("salary", "min"),
        "max_salary": ("salary", "max"),
    }
    return aggregate(load(spark, data_dir, "employees"), ["department"], aggregations)


DEPARTMENT_SALARY_TOTALS_SQL = """
SELECT department, count(*) AS employee_count, avg(salary) AS avg_salary,
    sum(salary)::BIGINT AS total_salary, min(salary) AS min_salary, max(salary) AS max_salary
FROM employees GROUP BY department
"""

# This query has the same semantics in Spark and DuckDB.
SQL_WELL_PAID_DEPARTMENTS_SQL = """
WITH pay AS (
    SELECT department, count(*) AS emp_count, avg(salary) AS avg_salary FROM employees GROUP BY ALL
)
SELECT * FROM pay WHERE avg_salary > 5000
"""


def sql_well_paid_departments(
    spark: SparkSession, data_dir: str, query: str = SQL_WELL_PAID_DEPARTMENTS_SQL
) -> DataFrame:
    """Run a SQL query on ``employees``. The default finds departments with mean salary over 5000."""
    return run_sql(spark, query, {"employees": load(spark, data_dir, "employees")})


def salary_band_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot total salary into one row per department and one column per salary band."""
    employees_df = load(spark, data_dir, "employees").withColumn(
        "band", salary_band(F.col("salary"))
    )
    bands = [*SALARY_BANDS, LOWEST_BAND]
    payroll_df = pivot(employees_df, ["department"], "band", F.sum("salary"), bands)
    return payroll_df.toDF("department", *map(str.lower, bands))


SALARY_BAND_PIVOT_SQL = """
SELECT department, (sum(salary) FILTER (salary >= 7000))::BIGINT AS high,
    (sum(salary) FILTER (salary BETWEEN 5000 AND 6999))::BIGINT AS medium,
    (sum(salary) FILTER (salary < 5000))::BIGINT AS low
FROM employees GROUP BY department
"""
