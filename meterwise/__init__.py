"""Profile, clean and model taxi trips with Apache Spark.

Package layers, from lowest to highest:

- ``functions``: column expressions.
- ``sources``: explicit schemas, readers and writers.
- ``operators``: DataFrame transformations.
- ``ml``: fitted transforms, regressors and model evaluation.
- ``plans``: batch jobs over a directory of tables.
- ``streaming``: streaming jobs over incoming trips.
"""

__version__ = "0.1.0"
