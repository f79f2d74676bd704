"""Real-time analytics pipelines expressed as Spark DataFrame jobs.

Layers:

* ``rivulet.sources``   -- table loading, JSON decoding, change-feed parsing, connectors.
* ``rivulet.operators`` -- reusable DataFrame operators (windows, rolling frames,
  as-of and band joins, top-k, change-data-capture, changelogs).
* ``rivulet.functions`` -- scalar column helpers (rounding, cosine similarity, ...).
* ``rivulet.plans``     -- one module per business domain; each public function
  maps input DataFrames to a result DataFrame and works the same in batch and
  inside a streaming ``foreachBatch``.
* ``rivulet.streaming`` -- jobs that keep results current from file or Kafka streams.
"""

__version__ = "0.1.0"
