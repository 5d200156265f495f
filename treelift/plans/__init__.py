"""Jobs and reports over the retail tables.

Every public function here takes a SparkSession and the folder holding the tables
and returns a DataFrame; the jobs that persist results also take output folders.
"""
