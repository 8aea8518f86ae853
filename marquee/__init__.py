"""marquee: recommendation and recommendation-analytics jobs on Apache Spark.

Every public function takes and returns DataFrames (or, for the jobs in
``marquee.queries``, a SparkSession and the folder holding the input tables).
"""

__version__ = "0.1.0"
