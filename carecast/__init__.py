"""carecast: weekly claim-risk analytics for care facilities on Apache Spark.

The package turns raw facility records (stays, vital signs, incidents, injuries,
hospital events, functional assessments) into a labelled resident-week panel,
trains and applies two-stage next-week claim models, evaluates them exactly,
prices intervention strategies and profiles the source tables.  Every operator
takes and returns Spark DataFrames; only bounded metadata (pivot values,
medians, category levels, model coefficients) ever reaches the Spark driver.
"""

__all__ = ["session"]
