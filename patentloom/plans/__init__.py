"""Batch jobs, grouped by subject.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame; keyword arguments configure the query.
Jobs that write output also take ``out_dir`` and ``overwrite`` (see ``OutputFolder``). Jobs that can be expressed in
SQL have a reference ``.sql`` file of the same name next to the code, and the tests check that the results match.
"""
