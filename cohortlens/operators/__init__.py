"""DataFrame -> DataFrame operators: preparation, quality checks and cohort kernels."""
