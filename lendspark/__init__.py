"""lendspark: lending-portfolio and market-expansion analytics on Spark.

Operators live in ``lendspark.operators`` (DataFrame in, DataFrame out), jobs
over a data folder in ``lendspark.plans``, readers and writers in
``lendspark.sources``, shared column expressions in ``lendspark.functions`` and
the payment-feed streams in ``lendspark.streaming``.
"""

__version__ = "0.1.0"
