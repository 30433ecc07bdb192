"""DataFrame operators: validation, latest-per-key, features, quantile buckets, reports,
splits, scaling, models and metrics. Each takes and returns DataFrames and stays lazy unless
it fits, evaluates or writes."""
