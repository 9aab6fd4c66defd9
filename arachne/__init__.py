"""arachne: web link-graph analytics on Spark.

Crawl-metadata (WAT) records and text edge lists go in; host-level and
per-domain page-level link graphs and their PageRank come out.  Every
operator is a plain function from DataFrames to a DataFrame, so jobs are
built by composing them (``df.transform``) and Catalyst plans the whole
pipeline.

Sub-packages:

* ``arachne.functions`` -- column expressions (URL keys, link resolution,
  edge-list tokens, rank text).
* ``arachne.sources`` -- readers and writers for edge lists, vertex
  indexes, WAT archives and manifests.
* ``arachne.operators`` -- extraction, graph, ranking, data-quality and
  approximate operators.
* ``arachne.plans`` -- end-to-end batch jobs (extraction, ranking,
  restartable and incremental variants).
* ``arachne.streaming`` -- Structured Streaming versions of the
  extraction and counting jobs.
"""

__version__ = "0.1.0"
