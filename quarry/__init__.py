"""quarry: Spark-native analytics over tables and streams.

The package is a library of ``DataFrame -> DataFrame`` operators built on
Spark SQL, Structured Streaming and MLlib:

* ``quarry.sources``   table, text, topic and image inputs and the sinks that
  write results back out;
* ``quarry.functions`` column expressions (tokenizers, Java-style splitting,
  JSON paths, vector arithmetic);
* ``quarry.operators`` relational, ordered, graph, feature, statistics,
  similarity and gradient-training operators;
* ``quarry.streaming`` runners that apply the same operators to unbounded
  input with checkpoints, watermarks and custom state;
* ``quarry.plans``     ready-made jobs over the bundled table layout; every
  job is a function ``(spark, data_dir) -> DataFrame``.
"""

__version__ = "0.1.0"
