"""Jobs over a folder of Parquet tables.

Each public function takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns the job's result as a DataFrame.  Jobs that
have a closed-form statement also carry it as DuckDB SQL over the same
tables, in a ``*_SQL`` constant next to the job; the tests compare the two.
"""
