"""DataFrame operators of the metering and billing pipeline."""
