"""caisse: retail data jobs on Spark.

Store, product and customer dimensions, purchase and sensor landing tables,
contact batches and the producer send log are processed as DataFrame plans:
validation and deduplication of landed records, sales and footfall reports,
stock tracking, message encoding and routing, reproducible generation of
dimension rows and events, and Structured Streaming versions of the ingest
jobs.

Layout:

* ``caisse.sources``   - table readers with declared schemas, database and
  message sinks, versioned (all-or-nothing) table publication.
* ``caisse.functions`` - column expressions: deterministic draws, money,
  time text, JSON / dict-text encoders, text normalization.
* ``caisse.operators`` - DataFrame-in, DataFrame-out building blocks.
* ``caisse.plans``     - join and partitioning helpers shared by operators.
* ``caisse.streaming`` - Structured Streaming jobs.
* ``caisse.jobs``      - one function per report or job, taking
  ``(spark, base_dir)`` where ``base_dir`` holds the tables as Parquet.
"""

__version__ = "0.1.0"
