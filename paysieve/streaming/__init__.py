"""Streaming jobs.

Each job takes ``(spark, data_dir, output_dir)``, processes the files that have
arrived since its last run with that ``output_dir``, and returns its output
table. No job uses a watermark, so late-arriving payments are never dropped.
"""
