"""gaugework: Spark operators for daily measurement series from monitoring stations.

The package turns raw station feature lists, daily readings and fetched response
pages into typed, labelled and summarised tables.  Every operator takes and returns
a Spark DataFrame, so a whole job stays one lazy plan that Catalyst can prune,
push down and run in parallel.
"""

__version__ = "0.1.0"
