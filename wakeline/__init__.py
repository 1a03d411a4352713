"""wakeline: ship-track (AIS) analytics on Spark.

Daily position reports go in; voyages, voyage features, traffic profiles,
data-quality checks and ship-type classifiers come out, all as DataFrame
transforms and Spark ML stages that scale with the cluster.

Layout:
    sources/    table readers, CSV line and zip ingestion, stage files, sinks
    functions/  column expressions (division rule, leg distance, hashing, bins)
    operators/  DataFrame -> DataFrame building blocks (segmentation, profiles, ...)
    models/     estimators, evaluation and model-as-table exports
    streaming/  delivery-driven incremental maintenance with Structured Streaming
    plans/      whole jobs: one function per query, taking (spark, data_dir)
"""

__version__ = "0.1.0"
