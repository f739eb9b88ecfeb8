"""Remaining-useful-life analytics for run-to-failure fleets, on Spark.

Modules:

- ``sources``: typed table readers and the raw text parsers.
- ``operators``: DataFrame-to-DataFrame building blocks (cleaning, labels,
  windowed features, datasets, profiling, evaluation, tree ensembles, models).
- ``plans``: end-to-end jobs and the query functions of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
