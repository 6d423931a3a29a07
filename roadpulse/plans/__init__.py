"""End-to-end jobs and reports over a folder of tables.

Every public function here takes ``(spark, tables_dir)`` plus optional
parameters and returns a DataFrame, so the same report can be scheduled,
tested, or read back after a job has written its outputs.
"""
