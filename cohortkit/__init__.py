"""cohortkit: user-profile analytics on Spark.

Turns event logs and nested behaviour profiles into model-ready features,
derives demographic labels from registration data, trains and scores
random-forest classifiers, merges interest tags and computes
classification, regression, clustering and ranking metrics. Every
operator is a plain ``DataFrame -> DataFrame`` function built from
built-in Spark SQL expressions, so Catalyst can prune, push down and
code-generate the whole plan.
"""

__version__ = "0.1.0"
