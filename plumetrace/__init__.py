"""Labelling satellite SO2 / NO2 observations with their likely emission source, on Spark.

Sub-packages: ``sources`` (table readers, granule decoding, documents), ``functions`` (column
expressions), ``operators`` (DataFrame to DataFrame steps), ``plans`` (end-to-end jobs and the
named queries), ``streaming`` (incremental versions of the jobs).
"""
