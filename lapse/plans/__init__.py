"""The game preset's jobs and reports.

Each public function takes ``(spark, root)``, where ``root`` is a folder with
one Parquet table per name, and returns a DataFrame. Jobs that store results
write under a new folder of the session's checkpoint root.
"""
