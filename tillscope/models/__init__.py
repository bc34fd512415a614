"""User, purchase and demand models, trained and applied on Spark.

Predictive models train only on data before a cutoff and return the actual outcome alongside each prediction,
so their accuracy can be evaluated on held-out data.
"""
