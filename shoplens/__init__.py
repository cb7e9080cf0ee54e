"""shoplens: retail analytics for small-shop data on Apache Spark.

Reports are functions of (spark, folder of tables) in ``shoplens.plans``;
``shoplens.catalog.REPORTS`` names them all and ``python -m shoplens`` runs
them from the command line.
"""

__version__ = "0.1.0"
