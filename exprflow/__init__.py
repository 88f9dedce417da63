"""exprflow: RNA-seq expression analytics as Spark DataFrame jobs.

From raw counts and sample sheets to normalized, quality-controlled, staged
measurements, per-gene statistics and ranked tumor-versus-normal signatures.
See ``exprflow.plans.queries`` for ready-made jobs over a folder of tables.
"""

__version__ = "0.1.0"
