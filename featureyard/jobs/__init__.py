"""Batch jobs that read input tables, apply transformations, publish to a workspace and return the result.

Every job takes ``(spark, data_dir)``. Jobs that write output also take ``work_dir``, a workspace that
persists across runs. It defaults to a new directory under ``spark.checkpoint.dir``.
"""
