"""lintab: tabular data preparation and linear models on Apache Spark.

The library reads raw tables (Parquet, CSV, LIBSVM text held in a table),
cleans them, encodes categories by frequency, assembles feature vectors,
splits rows repeatably by key, fits logistic, elastic-net and linear SVM
models, and reports metrics as DataFrames.  Everything is expressed with
the DataFrame API and stock MLlib so that Catalyst plans it and the work
is spread over the cluster.

Sub-packages:

* ``sources``   - table readers and writers (Parquet, CSV, LIBSVM, models)
* ``functions`` - reusable column expressions (keyed hash, dot products,
  missing-value predicates, number grammar)
* ``operators`` - DataFrame-to-DataFrame building blocks (cleaning,
  dictionaries, ranking, splitting, vectors, models, metrics)
* ``plans``     - end-to-end batch pipelines built from the operators
* ``streaming`` - Structured Streaming jobs and the keyed table they merge into
* ``jobs``      - ready-made jobs over a folder of the five raw tables,
  each a function of ``(spark, tables_dir)``
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs"]
