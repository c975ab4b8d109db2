"""DataFrame-to-DataFrame transformations.

Most take grouping columns as ``by``, so one Spark job covers every model, segment or period.
Groups may be heavily skewed, with a single group holding a large share of the rows.
"""
