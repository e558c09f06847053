"""reviewlens: review-site analytics on Spark DataFrames and pyspark.ml.

Sub-packages:

* ``sources``   - declared schemas and readers for the review-site tables and raw deliveries.
* ``functions`` - column expressions (tokenizers, word counts, check-in map arithmetic, hashing).
* ``operators`` - DataFrame -> DataFrame building blocks (histograms, top-k, cohorts, itemsets,
  indexing, regression, factorisation, topics, embeddings, sketches).
* ``plans``     - one function per named query, taking ``(spark, data_dir)`` and returning a DataFrame.
* ``streaming`` - Structured Streaming jobs for continuous ingestion and running aggregates.
"""

__version__ = "0.1.0"
