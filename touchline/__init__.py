"""Soccer tracking analytics on Spark.

The package turns a recorded or live sensor feed of ball and player readings into
prepared per-period feeds, player/ball pairs, running ball possession, shots on goal,
feed-quality audits and possession scores against human annotations.  Every job is a
DataFrame transformation keyed by ``(match_id, period)`` so one run covers many matches.

Layout:

* ``sources``   – table loading, wire/annotation/log text decoding, text sinks
* ``functions`` – column expressions (units, clocks, geometry, constants)
* ``operators`` – DataFrame -> DataFrame building blocks (feed preparation, alignment,
  possession, shots, audits, validation)
* ``plans``     – complete jobs of the form ``job(spark, data_dir) -> DataFrame``
* ``streaming`` – Structured Streaming versions of the live analyses
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
