"""Built-in jobs, grouped by data domain.

Every job takes a SparkSession and the directory containing its datasets, and returns a DataFrame.
Jobs that persist data also take ``RunOptions`` and return the result read back from storage. Where
SQL can express the result, ``sql/<job>.sql`` next to the job's module provides a reference query.
"""
