"""Table-level queries and end-to-end jobs.

Each public function takes a SparkSession and the folder that holds the input tables
(one Parquet file or folder per table, named after the table) and returns a DataFrame.
"""
