"""treelift: retail sales feature engineering and gradient-boosted trees on Spark.

The library loads landed sales lines and store attributes, cleans and encodes them
into feature vectors, trains boosted regression and classification trees with a
distributed histogram algorithm, tunes them by holdout error and scores new rows.
Everything runs as Spark DataFrame jobs; only small, data-size-independent state
(split statistics, fitted vocabularies, tree arrays) ever reaches the driver.
"""

__version__ = "0.1.0"
