"""Spark analytics for cervical-screening appointment, result and follow-up data.

Sub-packages:

* ``sources``   – declared schemas, table access and the typed-ingest job.
* ``functions`` – column helpers: date parsing, ages, exact rounding, histograms, ranking.
* ``operators`` – DataFrame transforms: master table, views, reports, KPIs, QA, risk, model.
* ``plans``     – end-to-end queries and jobs over a folder of extracts.
* ``streaming`` – Structured Streaming versions of the incremental jobs.
"""
