"""Helpers for inspecting the columns and row counts shuffled by a query."""

import re

from pyspark.sql import DataFrame


def _get_formatted_plan(df: DataFrame) -> str:
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the input columns of each shuffle exchange in the DataFrame's physical plan."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", _get_formatted_plan(df))
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def estimate_shuffled_rows(df: DataFrame) -> float:
    """Collect the DataFrame and return the approximate number of rows shuffled."""
    df.collect()
    return sum(
        map(
            float,
            re.findall(
                r"ShuffleQueryStage .*rowCount=([\d.E+]+)", _get_formatted_plan(df)
            ),
        )
    )
