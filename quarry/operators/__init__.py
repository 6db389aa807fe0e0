"""Reusable DataFrame operators (DataFrame in, DataFrame out), composable with ``df.transform``."""
