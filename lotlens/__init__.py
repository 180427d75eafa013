"""lotlens: lot traceability and quality analysis for a multi-department plant, on Spark.

Reports are plain functions from DataFrames to a lazy DataFrame over all lots at once (see
``lotlens.plans``); ``lotlens.jobs`` wires them to stored tables.
"""
