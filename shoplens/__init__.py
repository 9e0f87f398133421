"""shoplens: order analytics for an online shop, built on Spark DataFrames.

The library reads five raw shop tables (customers, products, order headers,
order lines and payments), settles their repeated and conflicting rows, and
answers reporting, integrity, warehouse-loading, streaming and modelling
questions over them with built-in Spark SQL operators.

Layout:

* ``sources``   -- reading the raw tables, CSV/JSON files and the warehouse.
* ``functions`` -- column expressions shared by many jobs (money text,
  normalised spellings, line value, contact checks).
* ``operators`` -- DataFrame-to-DataFrame building blocks (settling rows,
  joins, order totals, numbering, graph components, sketches, baskets).
* ``plans``     -- the jobs users run: each takes ``(spark, tables_dir)`` and
  returns a DataFrame.
* ``streaming`` -- Structured Streaming versions of the live reports.
"""

__version__ = "0.1.0"
