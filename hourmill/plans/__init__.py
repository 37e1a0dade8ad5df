"""Transformation logic: DataFrame-to-DataFrame functions that do not publish output."""
