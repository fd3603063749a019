"""The holdout split: articles reserved for evaluation and excluded from training."""

IS_HELD_OUT = "article_id % 5 = 0"
"""Selects every fifth article. These get predictions, but their links and labels are not used for
training."""
