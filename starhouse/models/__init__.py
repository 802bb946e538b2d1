"""Models trained on warehouse data with Spark aggregations and MLlib.

Predictive models are backtested: they are trained only on data up to a cutoff before ``as_of``, and
their output includes actuals alongside predictions.
"""
