"""pixclass: binary classification of labelled pixel measurements on Spark.

The library reads labelled samples (typed exports or raw headerless CSV lines),
rebalances the two classes, makes repeatable train/test splits, fits naive Bayes,
linear SVM, logistic regression, decision tree, random forest, boosted trees or a
single-layer network with ``pyspark.ml``, saves and reloads the fitted models,
scores tables and reports accuracy, sensitivity, specificity and ROC curves.

Every job is a DataFrame plan: filters and projections reach the Parquet scan,
aggregations combine map-side, and nothing row-sized passes through the driver.
"""

from pixclass.settings import JobSettings

__all__ = ["JobSettings"]
