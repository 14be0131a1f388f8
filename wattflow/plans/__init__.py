"""Composed pipelines and the runnable jobs built on them."""
