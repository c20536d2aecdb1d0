"""Row-level employee queries: filters and derived numeric, string, date and category columns."""

from __future__ import annotations

from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.rules import apply_batch_udf, apply_scalar_udf
from sluice.functions.times import parse_date
from sluice.jobs.staff import LOWEST_BAND, SALARY_BANDS, compensation_columns
from sluice.plans.feed_sql import strict_cast_sql
from sluice.plans.workspace import REFERENCE_TIME
from sluice.sources.datasets import load

_TODAY = REFERENCE_TIME.date()


def filter_well_paid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Sales employees earning over 5000. Both predicates are pushed down to Parquet."""
    filtered_df = load(spark, data_dir, "employees").where(
        "department = 'Sales' AND salary > 5000"
    )
    return filtered_df.withColumnRenamed("name", "employee_name").drop("join_date")


FILTER_WELL_PAID_SALES_SQL = """
SELECT id, name AS employee_name, department, salary FROM employees
WHERE department = 'Sales' AND salary > 5000
"""


def salary_figures(
    spark: SparkSession, data_dir: str, benchmark: int = 6000
) -> DataFrame:
    """Derive salary in thousands, absolute difference from ``benchmark``, bonus and total pay."""
    salary = F.col("salary")
    # Decimal division is exact here, so 5005 rounds to 5.01 rather than 5.00.
    salary_thousands = salary.cast("decimal(10,0)") / 1000
    return load(spark, data_dir, "employees").select(
        "id",
        salary.cast("double"),
        F.round(salary_thousands, 2).cast("double").alias("salary_k"),
        F.ceil(salary_thousands).cast("bigint").alias("salary_ceil"),
        F.floor(salary_thousands).cast("bigint").alias("salary_floor"),
        F.abs(salary.cast("bigint") - benchmark).alias("abs_diff"),
        *compensation_columns(salary),
    )


SALARY_FIGURES_SQL = """
SELECT id, salary::DOUBLE AS salary, round(salary * 0.001, 2)::DOUBLE AS salary_k,
    ceil(salary / 1000)::BIGINT AS salary_ceil, floor(salary / 1000)::BIGINT AS salary_floor,
    abs(salary::BIGINT - 6000) AS abs_diff, salary / 10 AS bonus, salary + bonus AS total_comp
FROM employees
"""


def name_text_forms(
    spark: SparkSession, data_dir: str, substitution: tuple[str, str] = ("o", "0")
) -> DataFrame:
    """Apply case, length, substring, concat, trim and regex replace functions to each name.

    ``substitution`` is the ``(pattern, replacement)`` pair passed to ``regexp_replace``.
    """
    string_columns = {
        "upper_name": F.upper("name"),
        "lower_name": F.lower("name"),
        "name_length": F.char_length("name"),
        "first_3_chars": F.left("name", F.lit(3)),
        "concat_result": F.concat("name", F.lit(" - "), "department"),
        "trimmed": F.trim("name"),
        "replaced": F.regexp_replace("name", *substitution),
    }
    return (
        load(spark, data_dir, "employees")
        .withColumns(string_columns)
        .select("id", *string_columns)
    )


NAME_TEXT_FORMS_SQL = """
SELECT id, upper(replace(name, 'ß', 'ss')) AS upper_name, lower(name) AS lower_name,
    length(name)::INT AS name_length, left(name, 3) AS first_3_chars,
    name || ' - ' || department AS concat_result, trim(name, ' ') AS trimmed,
    replace(name, 'o', '0') AS replaced
FROM employees
"""


def tenure_dates(
    spark: SparkSession, data_dir: str, as_of_date: date = _TODAY
) -> DataFrame:
    """Derive date parts and tenure from each join date. Unparseable dates yield nulls."""
    join_date = F.col("join_date")
    date_columns = {
        "join_year": F.year(join_date),
        "join_month": F.month(join_date),
        "join_day": F.day(join_date),
        "day_of_week": F.dayofweek(join_date),
        "today": F.lit(as_of_date),
        "days_employed": F.date_diff(F.lit(as_of_date), join_date),
        "one_year_later": join_date + 365,
        "year_month": F.date_format(join_date, "yyyy-MM"),
    }
    parsed_df = load(spark, data_dir, "employees").select(
        "id", parse_date(join_date).alias("join_date")
    )
    return parsed_df.withColumns(date_columns)


TENURE_DATES_SQL = f"""
SELECT id, joined AS join_date, year(joined)::INT AS join_year, month(joined)::INT AS join_month,
    day(joined)::INT AS join_day, dayofweek(joined)::INT + 1 AS day_of_week,
    DATE '{_TODAY}' AS today, (today - joined)::INT AS days_employed,
    joined + 365 AS one_year_later, strftime(joined, '%Y-%m') AS year_month
FROM (SELECT id, {strict_cast_sql("join_date", "DATE")} AS joined FROM employees)
"""


def custom_salary_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign salary bands with both a scalar Python UDF and a vectorized pandas UDF."""
    sorted_bands = sorted(
        (min_salary, label) for label, min_salary in SALARY_BANDS.items()
    )

    def classify_salary(salary: int | None) -> str:
        matches = [
            label
            for min_salary, label in sorted_bands
            if salary is not None and salary >= min_salary
        ]
        return matches[-1] if matches else LOWEST_BAND

    def classify_salary_batch(salaries: pd.Series) -> pd.Series:
        labels = pd.Series(LOWEST_BAND, index=salaries.index)
        for min_salary, label in sorted_bands:
            labels[salaries >= min_salary] = label
        return labels

    return load(spark, data_dir, "employees").select(
        "id",
        "salary",
        apply_scalar_udf(classify_salary, "salary", "string").alias("category_single"),
        apply_batch_udf(classify_salary_batch, "salary", "string").alias(
            "category_batch"
        ),
    )


CUSTOM_SALARY_RULE_SQL = """
SELECT id, salary,
    CASE WHEN salary >= 7000 THEN 'High' WHEN salary >= 5000 THEN 'Medium' ELSE 'Low' END
        AS category_single,
    category_single AS category_batch
FROM employees
"""
