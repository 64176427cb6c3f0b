"""DataFrame operators over stored tables and feed batches, with their table-level jobs.

Each module pairs plain ``DataFrame -> DataFrame`` functions with jobs of the form
``job(spark, tables_dir, **parameters)`` that read the stored tables under
``tables_dir`` and return the result DataFrame.
"""
