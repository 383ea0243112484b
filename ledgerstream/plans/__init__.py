"""Jobs: read the stored tables under a base folder, run operators with the
standard parameters, and return the result DataFrame.  Each job takes
``(spark, base)`` where ``base`` holds ``<table>.parquet`` folders."""
