"""tabscope: profile, prepare and model tabular data with Spark.

Subpackages: ``functions`` (column expressions), ``sources`` (tables, uploads
and files), ``operators`` (distributed profile, preparation, evaluation,
model and store operators), ``plans`` (named jobs of ``(spark, base_dir)``)
and ``streaming`` (Structured Streaming jobs).
"""
