"""Ready-made queries. Each takes a session and the folder of the business's Parquet tables.

Queries that write do so under a fresh folder in the cluster's checkpoint directory; call the
functions in ``stockcast.jobs`` to choose the destination. Beside each module, a ``*_sql`` module
states the same results in plain DuckDB SQL, which the tests compare with.
"""
