"""End-to-end jobs, one module per subject.

Each job takes DataFrames (and table names for the steps that store
results) and returns a DataFrame.  Functions named ``run_*`` take
``(spark, root)``, read the job's input tables from ``root`` and run the
whole job.
"""
