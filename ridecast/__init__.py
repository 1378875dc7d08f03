"""ridecast: weather-aware transit ridership analytics and forecasting on Apache Spark.

The library turns raw boarding records, stop coordinate sources and daily
weather observations into a modelling table, trains and compares regression
models with and without weather, and scores tables of forecast requests.
Every step is a DataFrame (or Spark ML) job, so the same code runs on a laptop
and on a cluster.
"""

__version__ = "0.1.0"
