"""tessera: a metadata-driven bronze / silver / gold curation engine on Apache Spark.

Control tables describe every dataset (``entity``) and every column mapping
(``entity_schema``).  The engine reads raw Parquet extracts, applies the mapped
cleansing rules and casts, keeps one version per key, and loads silver tables by
full refresh or keyed upsert.  From silver it builds gold dimensions and facts
with hashed surrogate keys, publishes reporting views, and records every load in
a partitioned audit table.

Everything is expressed with the public DataFrame and SQL APIs so that Catalyst
plans the work and it scales with the cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
