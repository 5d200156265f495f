"""DataFrame operators: cleaning, joins, statistics, splits, features and audits."""
