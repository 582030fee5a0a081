"""Every stored KPI statement gives the rows of the KPI function of the same name."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException, ParseException

from contrail.plans import jobs, warehouse_sql
from contrail.plans.pipeline import Warehouse
from tests.conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_holds_each_kpi(spark, folder):
    tables = f"{data_dir()}/{folder}"
    report = jobs.stored_kpi_report(spark, tables)
    assert {r.statement for r in report.select("statement").distinct().collect()} <= set(warehouse_sql.KPI_STATEMENTS)
    for name in warehouse_sql.KPI_STATEMENTS:
        want = getattr(jobs, name)(spark, tables)
        got = report.filter(report.statement == name)
        assert_same_rows(got.select(*want.columns).collect(), want.collect(), name)
        others = [c for c in report.columns if c not in (*want.columns, "statement")]
        assert all(value is None for row in got.select(*others).collect() for value in row)


def test_statements_only_read_a_loaded_warehouse(spark, tmp_path):
    with pytest.raises(ParseException):
        warehouse_sql.run_sql(spark, Warehouse(str(tmp_path)), "DROP VIEW fact_flight")
    with pytest.raises(AnalysisException):
        warehouse_sql.write_kpi_report(spark, Warehouse(str(tmp_path)), str(tmp_path / "report"))
