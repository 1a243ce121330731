"""Predictive models. Each trains only on rows before a cutoff date, leaving later rows as a holdout set."""
