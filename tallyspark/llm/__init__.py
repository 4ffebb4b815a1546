"""Operators that prepare text corpora for training language models.

Each module holds one operator: functions from DataFrames to DataFrames and a
ready-made job `(spark, folder)` over a folder of tables. Words are runs of
characters other than the six ASCII white-space characters.
"""
