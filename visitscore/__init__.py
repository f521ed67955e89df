"""Propensity modelling on clickstream sessions, as Spark DataFrame and MLlib jobs.

The package turns nested daily web sessions into one feature row per visitor,
profiles and cleans that table, trains and evaluates logistic propensity
models, and publishes daily scores and audience bands. Every job keeps the
rows on the cluster; only statistics, coefficients and bounded vocabularies
reach the Spark driver.

Sub-packages:

* ``sources``   -- readers and writers for sessions, scores and CRM lists.
* ``functions`` -- column helpers: exact rounding, text views, statistics.
* ``operators`` -- DataFrame-to-DataFrame building blocks.
* ``plans``     -- end-to-end jobs (feature build, training, serving).
* ``streaming`` -- incremental daily scoring over newly landed shards.
"""

__version__ = "0.1.0"
