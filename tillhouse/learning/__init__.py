"""Machine learning on warehouse data: scoring, forecasting, segmentation and recommendations.

As in ``analytics``, each model is a function of DataFrames with a convenience wrapper that reads raw feeds.
"""
