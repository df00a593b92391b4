"""Staff application: roster filters, headcounts, exclusions and location joins.

Inputs: ``staff`` (roster rows in arrival order ``seq``), ``staff_exclusions``
(employees to leave out, with their own arrival ``seq``) and
``staff_locations`` (state per employee). Ids and departments compare as
exact text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.joins import equi_join, hinted_join, listed_before, off_list
from tidepool.operators.ordered import row_number
from tidepool.session import work_dir
from tidepool.sinks.text import tuple_line, write_delimited, write_lines
from tidepool.sources.tables import read_table

STAFF, EXCLUSIONS, LOCATIONS = "staff", "staff_exclusions", "staff_locations"


def staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STAFF)


def n_names(df: DataFrame, prefix: str = "N") -> DataFrame:
    """Rows whose name starts with ``prefix`` (case-sensitive; null names never match)."""
    return df.where(F.col("name").startswith(prefix))


def filter_rows(spark: SparkSession, tables_dir: str, prefix: str = "N") -> DataFrame:
    """Roster rows whose name starts with an upper-case N."""
    return n_names(staff(spark, tables_dir), prefix).select("seq", "emp_id", "name")


def prefix_counts(df: DataFrame, prefix: str = "N") -> DataFrame:
    return n_names(df, prefix).groupBy("name").agg(F.count("*").alias("n"))


def prefix_count(spark: SparkSession, tables_dir: str, prefix: str = "N",
                 out: str | None = None) -> DataFrame:
    """How often each distinct name starting with N occurs, also written as ``name n`` lines."""
    result = prefix_counts(staff(spark, tables_dir), prefix)
    write_delimited(result, out or work_dir(spark, "name_counts"), sep=" ", line_sep="\n")
    return result


def running_prefix_count(spark: SparkSession, tables_dir: str, prefix: str = "N") -> DataFrame:
    """Running count per N-name as roster rows arrive."""
    rows = n_names(staff(spark, tables_dir), prefix).select("seq", "name")
    return row_number(rows, "seq", "n", partition_by=["name"])


def kept_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster rows of employees on no exclusion entry (the whole list, whenever it arrived)."""
    excluded = read_table(spark, tables_dir, EXCLUSIONS).select("emp_id")
    return off_list(staff(spark, tables_dir), excluded, "emp_id")


def exclusion_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop roster rows of employees on the exclusion list."""
    return kept_staff(spark, tables_dir).select("seq", "emp_id", "name", "role", "dept", "dept_code")


def running_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running headcount per department over the kept roster rows."""
    rows = kept_staff(spark, tables_dir).select("seq", "dept")
    return row_number(rows, "seq", "n", partition_by=["dept"], bounds_from=staff(spark, tables_dir))


def headcounts(kept: DataFrame) -> DataFrame:
    return kept.groupBy("dept").agg(F.count("*").alias("headcount"))


def headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final headcount per department: the last running count of each."""
    return headcounts(kept_staff(spark, tables_dir))


def evolving_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exclude roster rows using only exclusion entries that arrived before them."""
    excl = read_table(spark, tables_dir, EXCLUSIONS).select("emp_id", F.col("seq").alias("listed_seq"))
    kept = listed_before(staff(spark, tables_dir), excl, "emp_id", "seq", "listed_seq",
                         strict=True, keep=False)
    return kept.select("seq", "emp_id", "dept")


def _people(spark, d):
    return staff(spark, d).select("emp_id", "name")


def _places(spark, d):
    return read_table(spark, d, LOCATIONS).select("emp_id", "state")


def join_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees with their location state, for ids on both sides."""
    return equi_join(_people(spark, tables_dir), _places(spark, tables_dir), "emp_id", "inner")


def join_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employee with their state; a missing state reads ``NULL``."""
    return equi_join(_people(spark, tables_dir), _places(spark, tables_dir), "emp_id", "left",
                     fill="NULL", fill_cols=["state"])


def join_right(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every location row with its employee name; a missing name reads ``NULL``."""
    return equi_join(_people(spark, tables_dir), _places(spark, tables_dir), "emp_id", "right",
                     fill="NULL", fill_cols=["name"])


def join_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both sides, unmatched rows included; missing values read ``NULL``."""
    return equi_join(_people(spark, tables_dir), _places(spark, tables_dir), "emp_id", "full",
                     fill="NULL", fill_cols=["name", "state"])


def join_hinted(spark: SparkSession, tables_dir: str, strategy: str = "shuffle_hash",
                build_side: str = "right") -> DataFrame:
    """The inner employee-location join under a chosen strategy and build side."""
    return hinted_join(_people(spark, tables_dir), _places(spark, tables_dir), "emp_id",
                       strategy, build_side).select("emp_id", "name", "state")


def _read_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.text(folder).select(F.col("value").alias("line"))


def text_sink(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write final headcounts as ``(dept,headcount)`` lines and read the lines back."""
    out = out or os.path.join(work_dir(spark, "text_sink"), "lines")
    write_lines(headcount(spark, tables_dir), out, tuple_line("dept", "headcount"))
    return _read_lines(spark, out)


def delimited_sink(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the N-name counts as ``name n`` lines (newline rows, space fields) and read them back."""
    out = out or os.path.join(work_dir(spark, "delimited_sink"), "lines")
    prefix_count(spark, tables_dir, out=out)
    return _read_lines(spark, out)


# Reference SQL (DuckDB dialect) stating what each job returns.

FILTER_ROWS_SQL = "SELECT seq, emp_id, name FROM staff WHERE starts_with(name, 'N')"
PREFIX_COUNT_SQL = "SELECT name, COUNT(*) AS n FROM staff WHERE starts_with(name, 'N') GROUP BY name"
RUNNING_PREFIX_COUNT_SQL = """
SELECT seq, name, row_number() OVER (PARTITION BY name ORDER BY seq) AS n
FROM staff WHERE starts_with(name, 'N')
"""
_KEPT = "(SELECT * FROM staff s WHERE NOT EXISTS (SELECT 1 FROM staff_exclusions e WHERE e.emp_id = s.emp_id))"
EXCLUSION_JOIN_SQL = f"SELECT seq, emp_id, name, role, dept, dept_code FROM {_KEPT}"
RUNNING_HEADCOUNT_SQL = f"SELECT seq, dept, row_number() OVER (PARTITION BY dept ORDER BY seq) AS n FROM {_KEPT}"
HEADCOUNT_SQL = f"SELECT dept, COUNT(*) AS headcount FROM {_KEPT} GROUP BY dept"
EVOLVING_LOOKUP_SQL = """
SELECT seq, emp_id, dept FROM staff s
WHERE NOT EXISTS (SELECT 1 FROM staff_exclusions e WHERE e.emp_id = s.emp_id AND e.seq < s.seq)
"""
JOIN_INNER_SQL = "SELECT s.emp_id, s.name, l.state FROM staff s JOIN staff_locations l ON s.emp_id = l.emp_id"
JOIN_HINTED_SQL = JOIN_INNER_SQL
JOIN_LEFT_SQL = """
SELECT s.emp_id, s.name, COALESCE(l.state, 'NULL') AS state
FROM staff s LEFT JOIN staff_locations l ON s.emp_id = l.emp_id
"""
JOIN_RIGHT_SQL = """
SELECT l.emp_id, COALESCE(s.name, 'NULL') AS name, l.state
FROM staff s RIGHT JOIN staff_locations l ON s.emp_id = l.emp_id
"""
JOIN_FULL_SQL = """
SELECT COALESCE(s.emp_id, l.emp_id) AS emp_id, COALESCE(s.name, 'NULL') AS name,
       COALESCE(l.state, 'NULL') AS state
FROM staff s FULL JOIN staff_locations l ON s.emp_id = l.emp_id
"""
TEXT_SINK_SQL = f"SELECT '(' || dept || ',' || CAST(COUNT(*) AS VARCHAR) || ')' AS line FROM {_KEPT} GROUP BY dept"
DELIMITED_SINK_SQL = """
SELECT name || ' ' || CAST(COUNT(*) AS VARCHAR) AS line FROM staff WHERE starts_with(name, 'N') GROUP BY name
"""
