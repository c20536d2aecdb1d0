"""Window queries over employees: ranks, running totals, lag/lead and top N.

Department has low cardinality regardless of company size, so a standard window would run in only
a few tasks and leave most of the cluster idle. These queries split their windows instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.ordering import Descending
from sluice.operators.ranking import get_top_n_per_group, get_top_n
from sluice.operators.sql import run_sql
from sluice.operators.windows import WindowFrame, SplitWindow
from sluice.sources.datasets import load

_SALARY_DESC_ORDER = (Descending("salary"), "name", "id")
_BEST_PAID_FIRST_SQL = "ORDER BY salary DESC NULLS LAST, name NULLS FIRST, id"


def _department_salary_window(spark: SparkSession, data_dir: str) -> SplitWindow:
    """Build a window partitioned by department and ordered by ascending salary, nulls first."""
    employees_df = load(spark, data_dir, "employees").select(
        "id", "department", "salary"
    )
    return SplitWindow(employees_df, ["department"], ["salary"], tie_break=["id"])


_PAY_ORDER_SQL = """
FROM employees WINDOW
    whole AS (PARTITION BY department),
    by_salary AS (PARTITION BY department ORDER BY salary NULLS FIRST),
    by_row AS (PARTITION BY department ORDER BY salary NULLS FIRST, id)
"""


def employees_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each employee a global row number by descending salary, then name, then id."""
    employees_df = load(spark, data_dir, "employees").select("id", "name", "salary")
    window = SplitWindow(employees_df, [], _SALARY_DESC_ORDER)
    return window.select("*", window.row_number().alias("position"))


EMPLOYEES_SORTED_SQL = f"""
SELECT id, name, salary, row_number() OVER ({_BEST_PAID_FIRST_SQL}) AS position FROM employees
"""


def top_paid_employees(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the ``n`` highest-paid employees in the company."""
    return get_top_n(
        load(spark, data_dir, "employees"), _SALARY_DESC_ORDER, n, "position"
    )


TOP_PAID_EMPLOYEES_SQL = f"""
SELECT *, (row_number() OVER ({_BEST_PAID_FIRST_SQL}))::INT AS position FROM employees
QUALIFY position <= 3
"""


def top_earners_per_department(
    spark: SparkSession, data_dir: str, n: int = 2
) -> DataFrame:
    """Return the ``n`` highest-paid employees per department, including ties."""
    return get_top_n_per_group(
        load(spark, data_dir, "employees"), ["department"], "salary", n
    ).drop("rank")


TOP_EARNERS_PER_DEPARTMENT_SQL = """
SELECT * FROM employees
QUALIFY rank() OVER (PARTITION BY department ORDER BY salary DESC NULLS LAST) <= 2
"""


def department_salary_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's row number, ranks and tercile by salary within their department."""
    window = _department_salary_window(spark, data_dir)
    return window.select(
        "*",
        window.row_number().alias("row_num"),
        window.rank().alias("salary_rank"),
        window.dense_rank().alias("salary_dense_rank"),
        window.percent_rank().alias("salary_percent_rank"),
        window.ntile(3).alias("tercile"),
    )


DEPARTMENT_SALARY_RANKS_SQL = f"""
SELECT id, department, salary, row_number() OVER by_row AS row_num,
    rank() OVER by_salary AS salary_rank, dense_rank() OVER by_salary AS salary_dense_rank,
    percent_rank() OVER by_salary AS salary_percent_rank, (ntile(3) OVER by_row)::INT AS tercile
{_PAY_ORDER_SQL}
"""


def department_salary_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add department salary aggregates and a running total by ascending salary, including ties."""
    window = _department_salary_window(spark, data_dir)
    return window.select(
        "*",
        window.mean("salary", WindowFrame.GROUP).alias("dept_avg_salary"),
        window.max("salary", WindowFrame.GROUP).alias("dept_max_salary"),
        window.sum("salary", WindowFrame.GROUP).alias("dept_total_salary"),
        window.sum("salary", WindowFrame.THROUGH_TIES).alias("running_total"),
    )


DEPARTMENT_SALARY_CONTEXT_SQL = f"""
SELECT id, department, salary, avg(salary) OVER whole AS dept_avg_salary,
    max(salary) OVER whole AS dept_max_salary,
    (sum(salary) OVER whole)::BIGINT AS dept_total_salary,
    (sum(salary) OVER by_salary)::BIGINT AS running_total
{_PAY_ORDER_SQL}
"""


def salary_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the previous, next, first and last salary within each department, in ascending order."""
    window = _department_salary_window(spark, data_dir)
    return window.select(
        "*",
        window.lag("salary").alias("prev_salary"),
        window.lead("salary").alias("next_salary"),
        window.first("salary").alias("first_in_dept"),
        window.last("salary").alias("last_in_dept"),
    )


SALARY_NEIGHBOURS_SQL = f"""
SELECT id, department, salary,
    lag(salary) OVER by_row AS prev_salary, lead(salary) OVER by_row AS next_salary,
    min(salary) OVER whole AS first_in_dept, max(salary) OVER whole AS last_in_dept
{_PAY_ORDER_SQL}
"""


def running_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running salary total per department, ordered by join date, then id."""
    employees_df = load(spark, data_dir, "employees").select(
        "id", "department", "join_date", "salary"
    )
    window = SplitWindow(employees_df, ["department"], ["join_date"], tie_break=["id"])
    return window.select("*", window.sum("salary").alias("running_total"))


RUNNING_PAYROLL_SQL = """
SELECT id, department, join_date, salary,
    (sum(salary) OVER (PARTITION BY department ORDER BY join_date NULLS FIRST, id))::BIGINT
        AS running_total
FROM employees
"""


def salary_moving_average(
    spark: SparkSession, data_dir: str, window_size: int = 3
) -> DataFrame:
    """Compute a company-wide moving average of salary, ordered by join date."""
    employees_df = load(spark, data_dir, "employees").select(
        "id", "join_date", "salary"
    )
    window = SplitWindow(employees_df, [], ["join_date"], tie_break=["id"])
    return window.select(
        "*", window.moving_mean("salary", window_size).alias("moving_avg")
    )


SALARY_MOVING_AVERAGE_SQL = """
SELECT id, join_date, salary,
    avg(salary) OVER (ORDER BY join_date NULLS FIRST, id ROWS 2 PRECEDING) AS moving_avg
FROM employees
"""


def salary_share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each salary's percentage and cumulative percentage of payroll, highest first."""
    employees_df = load(spark, data_dir, "employees").select("id", "salary")
    salary = F.col("salary")
    window = SplitWindow(employees_df, [], [Descending("salary")], tie_break=["id"])
    total_payroll = window.sum("salary", WindowFrame.GROUP)

    def to_percentage(amount: Column) -> Column:
        return F.when(salary.isNotNull(), F.try_divide(amount * 100.0, total_payroll))

    return window.select(
        "*",
        to_percentage(salary).alias("percentage"),
        to_percentage(window.sum("salary")).alias("cumulative_percentage"),
    )


SALARY_SHARE_OF_TOTAL_SQL = """
SELECT id, salary, 100 * salary::DOUBLE / nullif(sum(salary) OVER (), 0) AS percentage,
    CASE WHEN salary IS NOT NULL THEN 100 * sum(salary) OVER (ORDER BY salary DESC NULLS LAST, id)
        / nullif(sum(salary) OVER (), 0) END AS cumulative_percentage
FROM employees
"""

# RANK() would sort each department in a single task. Instead, rank the distinct salaries, whose
# cardinality stays low regardless of headcount, and join the ranks back.
_RANK_BY_SALARY_LEVEL = """
WITH levels AS (
    SELECT department, salary,
        1 + sum(count(*)) OVER (PARTITION BY department ORDER BY salary DESC) - count(*) AS dept_rank
    FROM employees GROUP BY department, salary
)
SELECT staff.id, staff.name, staff.department, staff.salary, levels.dept_rank
FROM employees staff
JOIN levels ON staff.department <=> levels.department AND staff.salary <=> levels.salary
"""


def sql_department_rank(
    spark: SparkSession, data_dir: str, query: str = _RANK_BY_SALARY_LEVEL
) -> DataFrame:
    """Run a SQL query on ``employees``. The default ranks salaries within each department."""
    return run_sql(spark, query, {"employees": load(spark, data_dir, "employees")})


SQL_DEPARTMENT_RANK_SQL = """
SELECT id, name, department, salary,
    rank() OVER (PARTITION BY department ORDER BY salary DESC NULLS LAST) AS dept_rank
FROM employees
"""
