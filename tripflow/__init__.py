"""Taxi trip lakehouse and fare estimator built on PySpark.

Raw trip records (bronze) are cleaned into one trip table (silver), transformed into features and
route statistics (gold), and used to train and serve fare and duration models.
"""

__version__ = "0.1.0"
