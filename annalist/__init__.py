"""annalist: a Spark-native warehouse for economic indicator time series.

The package ingests recorded paged-JSON and SDMX-XML feeds, stages their
observations with first-write-wins semantics, rebuilds a star schema holding
annual, quarterly and monthly data side by side, checks its quality and answers
cross-country, single-series and peak queries.  Every step is a DataFrame
operator, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
