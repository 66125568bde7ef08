"""demandlens: service-request demand analytics on Apache Spark.

The package turns raw service-request rows and daily weather archives into
the four analyses a city operations team asks for:

* how many snow and ice requests arrive each day (``plans.demand``),
* which days are unusually busy (``plans.demand``),
* which requests stay open for more than a week (``plans.closure``),
* which communities have similar request profiles (``plans.community``).

Everything is written as DataFrame transformations and Spark ML estimators so
that Catalyst plans the work and it scales with the cluster.  ``plans.jobs``
holds one ``(spark, data_dir) -> DataFrame`` function per published query.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
