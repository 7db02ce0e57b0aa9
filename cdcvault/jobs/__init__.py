"""Ready-made jobs over a folder of input tables, one per report or load.

Each job is a function ``(spark, tables_dir) -> DataFrame``; see
:mod:`cdcvault.jobs.common` for the input tables it reads.
"""
