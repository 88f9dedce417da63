"""DataFrame operators: validation, normalization, staging, gene statistics, conditions,
differential expression and audits."""
