"""Preprocessing, regressors, tuning and evaluation as ``pyspark.ml`` stages.

Linear models and forests come from MLlib. This package adds what MLlib lacks: exact-median
imputation, boosting with robust losses, neural network regression, and cross-validation in which
all candidates and folds share each pass over the data.
"""
