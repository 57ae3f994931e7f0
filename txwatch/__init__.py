"""txwatch: flag unusually large Ethereum and Bitcoin transactions with Spark.

Thresholds are learned from history (the k-th largest metric of a trailing
window of calendar days), raw broker messages are deduplicated, validated and
decoded, and each transaction at or above its rule's threshold becomes a JSON
alert, in batch jobs and in one Structured Streaming job. ``txwatch.warehouse``
lists every job; the subpackages hold the building blocks.
"""
