"""parcelmart: warehouse ETL and parcel-logistics analytics as PySpark DataFrame jobs.

Layout:

* ``functions``  Column-level rules (dates, phones, text, channels, vectors).
* ``operators``  DataFrame-level building blocks (cleaning, joins, keyed
  maintenance, reshaping, ranking).
* ``sources``    Readers and writers: tables, landed report files, staging
  loads, spreadsheets, databases, the tracking service.
* ``plans``      The marts and reports, each a function of
  ``(spark, tables_root, **parameters)`` returning a DataFrame.
* ``streaming``  Structured Streaming versions of the incremental loads.
"""

__version__ = "0.1.0"
