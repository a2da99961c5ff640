"""Models for distributed training and scoring on DataFrames."""
