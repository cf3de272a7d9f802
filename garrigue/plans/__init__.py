"""Batch jobs.

A job is a function ``job(spark, data_dir)`` that reads input tables from ``data_dir`` and returns
a DataFrame. Jobs that write output also take ``out_dir``. Each module also exposes the steps of
its jobs as plain DataFrame transformations.
"""
