"""Results after the tables below a folder changed, and results read after the job ran again."""

import shutil
from churnwise.plans import retail


def test_feature_table_stays_readable_when_the_job_runs_again(spark, sf001):
    first = retail.customer_churn_features(spark, sf001)
    again = retail.customer_churn_features(spark, sf001)
    assert first.exceptAll(again).count() == 0 and first.count() == again.count() > 0
