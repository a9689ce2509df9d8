"""Named queries over a data directory, grouped by domain.

Every public function in a domain's ``queries`` module takes ``(spark, data_dir)``, reads the feeds
declared in ``paytide.schemas.FEED_SCHEMAS``, and returns a DataFrame. Queries that run a job write its
output to a scratch directory and return the stored result; call the job directly to choose the directory.

Where a result can be expressed in plain SQL, a ``.sql`` file next to the query provides a DuckDB
reference implementation. It is written for clarity rather than speed, and the tests validate the query against it.
"""
