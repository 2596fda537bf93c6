"""Payment analytics and fraud-risk monitoring on Apache Spark.

``payweir.plans`` provides prebuilt jobs that run on a directory of tables. They are built from
``payweir.operators`` (DataFrame transformations), ``payweir.ml`` (fitted models) and
``payweir.streaming`` (restartable streams), all of which can be used on their own.
"""

__version__ = "0.1.0"
