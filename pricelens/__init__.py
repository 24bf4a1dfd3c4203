"""pricelens: listing-price analytics on Spark.

Raw listing files land in a staging layer, are validated and typed into a
cleaned layer, and aggregate into a price mart with exact means and medians;
reports, data-quality profiles, listing history and feed jobs read those
layers.  Every job is a DataFrame function built from Spark expressions.
"""

__version__ = "0.1.0"
