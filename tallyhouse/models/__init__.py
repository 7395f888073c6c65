"""Feature preparation, model fitting and evaluation.

Every pass over the data runs as a Spark job. Only model-sized results are collected to the driver: a
vocabulary, a scatter matrix or a weight vector.
"""
