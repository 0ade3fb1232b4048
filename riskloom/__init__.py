"""riskloom: payment-dispute risk analytics on Spark.

The package joins raw payment, order and dispute feeds into a labelled
table, diagnoses that table, builds prior-order customer and merchant
histories, fits MLlib risk models, routes the riskiest payments to review
and evaluates the result. Every step is a DataFrame transformation, so the
same code runs on a laptop and on a cluster.

Layout:

- ``sources``: reading the raw feeds with declared types, writing stages,
  audit trails and models.
- ``functions``: column expressions (time parsing, calendar parts, flags)
  and exact or approximate order statistics.
- ``operators``: labelling joins, diagnostics, history windows, feature
  encoding, splits, models, metrics and decisions.
- ``plans``: end-to-end jobs that read a folder of raw tables and return
  a report or table.
- ``streaming``: Structured Streaming jobs for arriving payments and
  disputes.
"""

__version__ = "0.1.0"
