"""marquee: ratings analytics and recommendation as Spark jobs.

The package turns a movie catalogue, a rating export, free user tags, a tag
dictionary with relevance scores, outside metadata and live interaction feeds
into keyed tables, features, a rating model and recommendations for whole
tables of users.

Layout:

* ``sources``   declared schemas, readers and writers, snapshot storage
* ``functions`` column expressions (title cleaning, genres, seeded hashing),
  dense indexing and skew-safe per-group top-k
* ``operators`` ``DataFrame -> DataFrame`` building blocks, one module per area
* ``plans``     end-to-end jobs of ``(spark, data_dir)`` that read the raw
  tables and return a result DataFrame
* ``streaming`` Structured Streaming forms of the live write paths
"""

__version__ = "0.1.0"
