"""shopspark: cleaning, feature building and churn modelling for marketplace order data.

Every job is a plain function over Spark DataFrames. Raw tables are read from a
folder of Parquet (or CSV) files, cleaned into named tables, joined into the
wide order table, reduced to per-person churn features and turned into a
balanced, scaled training set for a boosted-tree classifier.
"""

__version__ = "0.1.0"
