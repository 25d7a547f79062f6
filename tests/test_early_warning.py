"""Counter rates, disk error forecasts and alert lead times against their SQL definitions."""

import pytest
from pyspark.sql import functions as F

from conftest import assert_same
from faultlens.learners.bayes import naive_bayes_decisions
from faultlens.operators.counters import COUNTER_RATES_SQL
from faultlens.plans import early_warning as ew
from faultlens.plans import jobs


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [(jobs.meter_counter_rates, COUNTER_RATES_SQL),
                                      (jobs.device_error_forecast, ew.DEVICE_ERROR_FORECAST_SQL),
                                      (jobs.alert_lead_time, ew.ALERT_LEAD_TIME_SQL)])
def test_job_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)


@pytest.mark.parametrize("labels, expected", [([], 0), ([1.0, 1.0], 1), ([0.0], 0)])
def test_decisions_without_two_classes(spark, labels, expected):
    rows = spark.range(3).select(F.lit(1.0).alias("label"))
    train = spark.createDataFrame([(v,) for v in labels], "label double")
    assert {r["predicted"] for r in naive_bayes_decisions(train, rows).collect()} == {expected}
