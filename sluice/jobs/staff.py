"""Compensation rules and the batch job that cleans, enriches and publishes staff records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.rules import band, first_match
from sluice.functions.times import parse_date
from sluice.operators.joins import broadcast_if_small
from sluice.session import run_in_parallel
from sluice.sources.formats import write_folder

# Minimum monthly salary for each band.
SALARY_BANDS = {"High": 7000, "Medium": 5000}
LOWEST_BAND = "Low"


def salary_band(salary: Column) -> Column:
    """Return the salary band label. Null salaries fall into the lowest band."""
    return band(salary, SALARY_BANDS, LOWEST_BAND)


def compensation_columns(salary: Column) -> list[Column]:
    """Return the ``bonus`` (10% of salary) and ``total_comp`` (salary plus bonus) columns."""
    bonus = salary / 10
    return [bonus.alias("bonus"), (salary + bonus).alias("total_comp")]


def enrich_staff(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Fill nulls, parse join dates, and add compensation, salary band, performance and location."""
    salary = F.col("salary")
    rating_rules = {
        "Top Performer": (salary > 6000) & (F.col("department") == "Engineering"),
        "Good Performer": salary > 5000,
    }
    filled = employees.fillna({"name": "Unknown", "salary": 0})
    return filled.join(broadcast_if_small(departments), "department", "left").select(
        "id",
        "name",
        "department",
        "salary",
        parse_date(F.col("join_date")).alias("join_date"),
        *compensation_columns(salary),
        salary_band(salary).alias("salary_category"),
        first_match(rating_rules, "Average").alias("performance"),
        "location",
    )


def publish_staff(staff: DataFrame, output_dir: str, table_name: str) -> DataFrame:
    """Overwrite a Parquet folder, partitioned by department, and a named table; return the table.

    The table is not partitioned, so that it keeps an empty department apart from a missing one.
    """
    write_tasks = [
        lambda: write_folder(staff, output_dir, partition_by=["department"]),
        lambda: staff.write.saveAsTable(table_name, format="parquet", mode="overwrite"),
    ]
    run_in_parallel(staff.sparkSession, write_tasks)
    return staff.sparkSession.table(table_name)
