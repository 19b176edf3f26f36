"""Job entry points that run against a data directory.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that
write output also take ``output_dir``. Rerunning a job with the same ``output_dir`` resumes or updates
the existing output; if omitted, output goes to a scratch directory that is removed when the application exits.

Most modules have a companion ``*_sql`` module with equivalent queries in plain DuckDB SQL. These are
reference implementations for the tests and are not used by the jobs.
"""
