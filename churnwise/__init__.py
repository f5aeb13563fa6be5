"""churnwise: customer-retention analytics on Spark.

Raw invoice lines go in; a clean transaction table, leakage-free churn
features and labels, tuned churn classifiers, RFM personas and
dashboard-ready report tables come out, all as DataFrames.
"""

from churnwise.params import RetentionParams

__all__ = ["RetentionParams"]
__version__ = "0.1.0"
