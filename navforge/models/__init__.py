"""Solvers, optimisers and predictive models.

Spark aggregates the data into compact model inputs, such as sums of products or one short series per fund. NumPy
does the remaining computation on Arrow batches inside the Spark tasks.
"""
