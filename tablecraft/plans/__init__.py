"""One module per workload, containing its schemas, business rules and ``run_*`` jobs.

Business rules are DataFrame transformations. Jobs take a SparkSession and paths, write their
results, and can be rerun after an interruption.
"""
