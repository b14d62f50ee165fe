"""Fixtures for the corpus operators."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame


@pytest.fixture
def no_python_in_tasks(monkeypatch):
    """Fail the test if the plan for a Parquet write or collect runs Python on the executors."""

    def with_plan_check(action, get_df):
        def wrapper(self, *args, **kwargs):
            plan = get_df(self)._jdf.queryExecution().executedPlan().toString()
            assert not re.search("EvalPython|InPandas|InArrow", plan)
            return action(self, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        with_plan_check(DataFrameWriter.parquet, lambda writer: writer._df),
    )
    monkeypatch.setattr(
        DataFrame, "collect", with_plan_check(DataFrame.collect, lambda df: df)
    )
