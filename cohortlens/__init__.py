"""cohortlens: patient-outcome analytics on Apache Spark.

The library turns raw patient-record exports (patients, a long measurement
log, visits, diagnoses) into one labelled feature row per patient, prepares
the features, trains logistic-regression, random-forest and boosted-tree
mortality classifiers with Spark MLlib, evaluates stored model runs and
compares the summaries kept in an artifact store.  Every step is a Spark
DataFrame job, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
