"""E-commerce behaviour analytics on Spark.

The package cleans clickstream events and order lines, builds session and
customer features, measures funnels, activity patterns, category rankings and
price-band conversion, segments sessions and customers with K-Means, mines
frequent category sets and association rules, and prepares saved assistant
conversations.  Every operator is a function from DataFrame to DataFrame;
the jobs in :mod:`shoplens.plans` and :mod:`shoplens.streaming` wire them to
tables on disk.
"""

__version__ = "0.1.0"
